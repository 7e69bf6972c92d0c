import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
# Columns that the operators also use as names of their own.
CLASHING = ("size", "spans", "hash", "text_key", "words", "id", "row", "root", "key", "part", "found", "score")


@pytest.fixture(scope="session")
def make_docs(spark):
    """Documents from (id, text, lang, source) rows, with extra columns whose names may clash."""
    def make(rows):
        full = [(i, t, la, s, len(t or "")) for i, t, la, s in rows]
        docs = spark.createDataFrame(full, SCHEMA)
        return docs.selectExpr("*", *[f"'x' AS {c}" for c in CLASHING])
    return make


@pytest.fixture(scope="session")
def odd_rows():
    """Made-up rows: nulls everywhere, empty and very long texts, repeated rows and ids, no letters."""
    long_text = "the house on the hill was quiet and the river ran past it " * 3000
    text = "a cat sat on the mat by the old red door, then it left the room"
    return [
        (1, text, "en", "a"), (1, text, "en", "a"), (1, "another text under the same id", "en", "b"),
        (None, "text without an id", "en", None), (None, None, None, None), (2, None, "en", "a"), (3, "", "en", "a"),
        (4, " \n\t ", None, "b"), (5, "12345 67890 !!!", "en", "c"), (6, long_text, "en", "a"),
        (7, "x" * 200_000, "en", "b"), (8, "7" * 100_000 + "@", None, "c"), (9, "\u0000 \U0001f600 é ß", "de", "c"),
    ]
