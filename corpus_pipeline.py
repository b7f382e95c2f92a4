"""From raw documents to packed training sequences, one written table after another.

``STAGES`` lists the steps.  Each takes (spark, docs, folder), where ``docs`` is what the step
before has kept and ``folder`` holds the other tables, and returns a DataFrame.  All but the last
return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.llm import contamination, language, packing, secrets, simhash
from courtside.operators.picking import pick_rows
from courtside.session import cut_lineage

COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def numbered(docs: DataFrame, name: str) -> DataFrame:
    """``docs`` with a number of its own for each row in ``row``, as ids may repeat or be missing.

    The table is written, so that a row has the same number each time it is read.
    """
    rows = docs.select(*COLUMNS).withColumn("row", F.monotonically_increasing_id())
    return cut_lineage(docs.sparkSession, rows, name)


def by_row(docs: DataFrame) -> DataFrame:
    """The texts of ``numbered`` documents with the row's number as their id."""
    return docs.select(F.col("row").alias("doc_id"), "text")


def known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep texts in a language that the labelled documents have; write it into ``lang``."""
    docs = docs.select(*COLUMNS)
    model = language.fit_centroids(docs)
    return language.label_languages(docs, model)


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: that with the smallest id, if any has one."""
    docs = numbered(docs, "numbered_for_duplicates")
    groups = simhash.near_duplicates(by_row(docs)).select(F.col("doc_id").alias("row"), "component_id")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row"))
    kept = docs.select("row", "doc_id").join(groups, "row").groupBy("component_id").agg(first.alias("first"))
    return pick_rows(docs, kept.select("first.row"), keep=True).select(*COLUMNS)


def no_benchmark_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents of which a twentieth or more repeats benchmark items."""
    benchmark = spark.read.parquet(f"{folder}/benchmark.parquet")
    docs = numbered(docs, "numbered_for_benchmark")
    report = contamination.contamination_report(by_row(docs), benchmark)
    dropped = report.filter("contaminated").select(F.col("doc_id").alias("row"))
    return pick_rows(docs, dropped, keep=False).select(*COLUMNS)


def no_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask credentials inside the texts; no document is dropped."""
    masked = secrets.mask_secrets(docs.select(*COLUMNS))
    return masked.withColumn("n_chars", F.char_length("text").cast("bigint"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Tokenise what is left and pack it into training sequences."""
    return packing.pack_documents(docs)


STAGES = [
    ("language", known_languages),
    ("near duplicates", one_of_each_group),
    ("benchmark text", no_benchmark_text),
    ("secrets", no_secrets),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for name, stage in STAGES:
        docs = cut_lineage(spark, stage(spark, docs, folder), f"corpus_{name.replace(' ', '_')}")
    return docs
