"""File sources and sinks: JSON page files, key lists, label files and CSV reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

#: Pages of one compressed file, about 150 MB of text: a reader can't split such a file.
PAGES_PER_FILE = 10_000


def json_page_scan(spark: SparkSession, path: str, schema: StructType | None,
                   recursive: bool = True) -> DataFrame:
    """Read JSON page files (one page per line) under ``path``.

    Only ``*.json`` and ``*.json.gz`` files are read, so key lists or label files beside the pages
    are never parsed as pages; subfolders are read when ``recursive``.  A malformed line fails the
    job rather than silently becoming a row of nulls.  With ``schema=None`` the schema is
    inferred, which depends on the sample and is meant for exploration only.
    """
    reader = spark.read.option("mode", "FAILFAST").option("pathGlobFilter", "*.{json,json.gz}")
    if recursive:
        reader = reader.option("recursiveFileLookup", "true")
    if schema is not None:
        reader = reader.schema(schema)
    return reader.json(path)


def require_data(pages: DataFrame) -> DataFrame:
    """``pages`` unchanged, but reading a page without ``data`` fails the job."""
    message = F.lit("a page file holds a page without data")
    return pages.withColumn("data", F.coalesce("data", F.raise_error(message).cast(pages.schema["data"].dataType)))


def key_list_scan(spark: SparkSession, path: str) -> DataFrame:
    """One row per line of key-list text files, as the string column ``value``."""
    return spark.read.text(path)


def key_list_sink(keys: DataFrame, column: str, path: str) -> None:
    """Append one key per line to the key-list folder at ``path``; a second run doubles it."""
    keys.select(F.col(column).cast("string").alias("value")).write.mode("append").text(path)


def label_sink(labels: DataFrame, column: str, path: str) -> None:
    """Replace the text folder at ``path`` with one label per line, in no particular order."""
    labels.select(F.col(column).alias("value")).write.mode("overwrite").text(path)


def csv_sink(df: DataFrame, path: str, header: bool = True, mode: str = "error") -> None:
    """Write ``df`` as a folder of CSV part files.  By default the folder must not exist."""
    df.write.mode(mode).option("header", "true" if header else "false").csv(path)


def json_lines_sink(df: DataFrame, column: str, path: str, mode: str = "error") -> None:
    """Write the JSON documents in ``column`` one per line to a new folder of gzip files."""
    df.select(F.col(column).alias("value")).write.mode(mode).option("maxRecordsPerFile", PAGES_PER_FILE) \
        .text(path, compression="gzip")


def raw_page_sink(pages: DataFrame, path: str, mode: str = "error") -> None:
    """Land page rows as compact JSON lines (crawl, feed, page and fetch time as fields, so
    many pages share a gzip file).  Fetch times keep their microseconds.  By default the folder
    must not exist."""
    pages.write.mode(mode).option("maxRecordsPerFile", PAGES_PER_FILE) \
        .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX").json(path, compression="gzip")
