"""Small tables for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def docs_of(spark):
    """Documents of the given texts, numbered from 0."""
    def make(texts, start=0):
        rows = [(start + i, t, "en", "made", len(t or "")) for i, t in enumerate(texts)]
        return spark.createDataFrame(rows, "doc_id bigint, text string, lang string, "
                                           "source string, n_chars bigint")
    return make
