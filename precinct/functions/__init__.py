"""Column-level functions: text cleaning, dates, rates and projections."""
