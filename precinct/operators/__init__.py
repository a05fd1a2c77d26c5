"""DataFrame operators: feeds, taxonomy, quality, dedup, proximity, census, reports."""
