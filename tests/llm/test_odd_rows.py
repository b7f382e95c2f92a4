"""Every operator gives a defined row for odd documents, and nothing for empty tables."""

import pytest
from pyspark.sql import functions as F

from courtside.llm import (
    chat, contamination, language, licences, packing, passages, quality_model, runs, secrets, simhash,
    text_rules,
)


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, "same text here"), (2, None), (None, "no id")], "item_id BIGINT, text STRING")


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(3, 1), (4, 0), (5, None), (None, 1)], "doc_id BIGINT, quality INT")


OPERATORS = {
    "text rules": lambda d, i, q: text_rules.judge_texts(d),
    "near duplicates": lambda d, i, q: simhash.near_duplicates(d),
    "licences": lambda d, i, q: licences.licence_report(d),
    "passages": lambda d, i, q: passages.repeat_report(d),
    "quality": lambda d, i, q: quality_model.quality_report(d, q),
    "contamination": lambda d, i, q: contamination.contamination_report(d, i),
    "languages": lambda d, i, q: language.language_report(d),
    "periodic runs": lambda d, i, q: runs.run_report(d),
    "secrets": lambda d, i, q: secrets.secret_report(d),
    "packing": lambda d, i, q: packing.pack_documents(d).where("piece = 0"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_row_for_each_odd_row(odd_documents, items, labels, name):
    got = [r.doc_id for r in OPERATORS[name](odd_documents, items, labels).collect()]
    assert sorted(got, key=str) == sorted([0, 1, 2, 3, 4, 5, 5, None], key=str)


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_tables_give_no_rows(odd_documents, items, labels, name):
    none = [df.where(F.lit(False)) for df in (odd_documents, items, labels)]
    assert OPERATORS[name](*none).collect() == []


def test_empty_conversations(spark):
    none = spark.createDataFrame([], "conv_id BIGINT, turn BIGINT, role STRING, text STRING")
    assert chat.conversation_digests(none).collect() == []
