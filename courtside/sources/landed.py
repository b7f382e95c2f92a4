"""Readers for the landing tables, always with their declared schemas.

Each reader takes the path of one Parquet table.  ``tables(spark, folder)`` is a convenience
that resolves the usual ``<folder>/<name>.parquet`` layout.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtside import schemas


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    return spark.read.schema(schema).parquet(path)


def read_game_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses of the games endpoint: one row per fetched page."""
    return _read(spark, path, schemas.GAME_PAGES_SCHEMA)


def read_stat_pages(spark: SparkSession, path: str) -> DataFrame:
    """Landed responses of the box-score endpoint: one row per fetched page."""
    return _read(spark, path, schemas.STAT_PAGES_SCHEMA)


def read_fetch_log(spark: SparkSession, path: str) -> DataFrame:
    """The fetcher's request log: one row per HTTP attempt."""
    return _read(spark, path, schemas.FETCH_LOG_SCHEMA)


def read_watchlists(spark: SparkSession, path: str) -> DataFrame:
    """Users' lists of team names to follow in one season."""
    return _read(spark, path, schemas.WATCHLISTS_SCHEMA)


def read_id_lists(spark: SparkSession, path: str) -> DataFrame:
    """Raw lines of hand-made game-id list files."""
    return _read(spark, path, schemas.ID_LISTS_SCHEMA)


_READERS = {
    "game_pages": read_game_pages,
    "stat_pages": read_stat_pages,
    "fetch_log": read_fetch_log,
    "watchlists": read_watchlists,
    "id_lists": read_id_lists,
}

_SCHEMAS = {
    "game_pages": schemas.GAME_PAGES_SCHEMA,
    "stat_pages": schemas.STAT_PAGES_SCHEMA,
    "fetch_log": schemas.FETCH_LOG_SCHEMA,
}


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read landing table ``name`` from ``folder`` with its declared schema."""
    return _READERS[name](spark, table_path(folder, name))


def stream_location(spark: SparkSession, path: str) -> tuple[str, str | None]:
    """Folder and file-name filter for streaming the table at ``path``.

    A streaming file source watches a folder.  A table kept as a folder of part files is
    streamed as it is; a table kept as one file is streamed as its folder, filtered to that
    file's name.
    """
    jvm = spark.sparkContext._jvm
    jpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.exists(jpath) and fs.getFileStatus(jpath).isFile():
        return jpath.getParent().toString(), jpath.getName()
    return path, None


def stream_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Landing table ``name`` of ``folder`` as a stream of its files, with its declared schema."""
    source, glob = stream_location(spark, table_path(folder, name))
    reader = spark.readStream.schema(_SCHEMAS[name])
    return (reader.option("pathGlobFilter", glob) if glob else reader).parquet(source)
