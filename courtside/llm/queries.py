"""The operators over the tables of a folder, with the parameters they run with in production."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from courtside.llm import (
    contamination,
    language,
    licences,
    neighbours,
    packing,
    passages,
    quality_model,
    secrets,
    simhash,
    text_rules,
)


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def text_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by word statistics and by its perplexity for its language."""
    return text_rules.judge_texts(table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group near-duplicate documents by SimHash over three words, within three bits."""
    return simhash.near_duplicates(table(spark, folder, "documents"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Tokenise all documents and pack them into sequences of 4096 tokens."""
    return packing.pack_documents(table(spark, folder, "documents"))


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Find the licence notices and licence texts inside every document."""
    return licences.licence_report(table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Remove passages of fifty words and more that an earlier document has."""
    return passages.repeat_report(table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document's quality with a model learned from the labelled ones."""
    return quality_model.quality_report(
        table(spark, folder, "documents"), table(spark, folder, "labels")
    )


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Measure how much of every document repeats benchmark items."""
    return contamination.contamination_report(
        table(spark, folder, "documents"), table(spark, folder, "benchmark")
    )


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Predict every document's language with centroids learned from the labelled ones."""
    return language.language_report(table(spark, folder, "documents"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Find credentials and random strings in every document."""
    return secrets.secret_report(table(spark, folder, "documents"))


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Find the 20 nearest neighbours of every twentieth vector."""
    return neighbours.neighbour_report(table(spark, folder, "embeddings"))
