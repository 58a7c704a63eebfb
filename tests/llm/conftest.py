"""Small made-up tables with the odd rows that every corpus operator must stand."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Made-up texts: nulls, blanks, repeats, a very long text and extra columns."""
    words = " ".join(f"word{i % 97}" for i in range(30_000))
    rows = [(1, "The same text here", "en", "a", 1), (2, "the SAME text here", "en", "a", 1), (3, None, None, None, 0),
            (4, "", "en", None, 0), (5, " \t\n ", None, "b", 0), (6, words, "en", "b", 0), (6, words, "en", "b", 0),
            (None, "no id at all, but a line that is long", "en", "a", 0), (8, "É é 的 😀 123", "fr", "c", 0),
            (9, "a" * 40_000, None, "c", 0)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, row_hash int")


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.limit(0)
