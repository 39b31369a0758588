"""Small document tables, with the odd rows that real corpora have."""

import pytest

# Made-up sentences; each is a document of its own kind.
PLAIN = "the quick brown fox jumps over the lazy dog near the quiet river bank while seven small birds sing in tall old trees"
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, _key string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Nulls in every column, empty and long texts, repeated rows, and a column whose name operators use inside."""
    texts = [None, "", " \n\t ", PLAIN, PLAIN, PLAIN + " again", "Ünï çödé 漢字 \x1c x", "word " * 30_000, "x" * 50_000]
    rows = [(i, t, "en" if i % 2 else None, None if i == 3 else f"s{i % 2}", len(t or ""), "clash", f"own {i}") for i, t in enumerate(texts)]
    rows += [rows[3], (None, "no id at all", None, None, None, None, None)]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], SCHEMA)
