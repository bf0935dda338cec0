import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long, score string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up documents: nulls, blanks, a very long text, repeated rows and a clashing column name."""
    long = "word " * 150_000 + "end"
    rows = [(1, None, None, None, None, "x"), (2, "", "en", "a", 0, "x"), (3, " \n\t ", "en", "a", 4, "x"),
            (4, long, "en", "a", len(long), "x"), (5, "one two three", "en", None, 13, None),
            (5, "one two three", "en", None, 13, None), (6, "12 34 !?", None, "b", 8, "x"),
            (7, "emoji \U0001F600 text", "en", "b", 12, "x")]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCS)
