import pytest


@pytest.fixture(scope="session")
def docs(spark):
    """Build a ``documents`` frame from ``(doc_id, text)`` pairs; the other columns are made up."""

    def make(rows):
        rows = [(i, t, "en", None, len(t or "")) for i, t in rows]
        return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")

    return make
