import pytest

from tests.conftest import data_root, odd, scratch, sf001, sf0001, spark  # fixtures of the whole suite

DDL = "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT, score STRING, component_id STRING"

@pytest.fixture(scope="session")
def documents(spark):
    """Made-up documents: ``documents(texts)`` numbers them from 0 and adds clashing columns."""

    def make(texts, ids=None):
        ids = range(len(texts)) if ids is None else ids
        rows = [(i, t, "en", None, None, "clash", "clash") for i, t in zip(ids, texts, strict=True)]
        return spark.createDataFrame(rows, DDL)

    return make

@pytest.fixture(scope="session")
def odd_documents(documents):
    """Null and empty texts, blanks, a long text, ties, a repeated row and a null id."""
    long = " ".join(f"word{i % 7000}" for i in range(60_000))
    texts = [None, "", " \n\t ", long, "same text here", "same text here", "same text here", "no id"]
    return documents(texts, [0, 1, 2, 3, 4, 5, 5, None])
