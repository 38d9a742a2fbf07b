"""Rows for the corpus operators: a small table with every awkward case, made up for the tests."""

import pytest

WORDS = "the of river stone green window letter seven autumn paper night market garden"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty and blank texts, null keys and sources, repeated rows, one long text, extra columns."""
    words = WORDS.split()
    long_text = " ".join(f"{words[i % 13]}{i % 997}" for i in range(60_000))
    rows = [(1, None, "en", "a", 0), (2, "", None, "a", 0), (3, " \t\n ", "en", None, 4), (4, "One word", "en", None, 8),
            (None, WORDS, "en", "b", 80), (6, WORDS, "en", "b", 80), (6, WORDS, "en", "b", 80), (7, "12 34 !?", None, "c", 8),
            (8, long_text, "en", "b", len(long_text)), (9, WORDS + "\n" + WORDS, "en", "a", 160)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    # Names that the operators use themselves.
    return df.selectExpr("*", "1 as size", "2 as print", "3 as place", "4 as score", "5 as copies", "6 as ids")
