"""Session helpers: where jobs keep the tables they write."""

from __future__ import annotations

import os
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for written tables.

    This is the session's checkpoint directory (``spark.checkpoint.dir``), else its
    warehouse directory.  Jobs that cut lineage or keep stored tables write under it, so
    every executor sees the same files and the data survives the loss of any one machine.
    """
    path = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        path = spark.conf.get("spark.sql.warehouse.dir")
    return path


def cut_lineage(spark: SparkSession, df, name: str):
    """Write ``df`` as Parquet under the shared folder and read it back.

    Used between the rounds of iterative jobs, so a lost executor recomputes from the last
    written table instead of from the start of the plan.
    """
    path = new_output_dir(spark, name)
    df.write.parquet(path, compression="zstd")
    return spark.read.parquet(path)


def new_output_dir(spark: SparkSession, name: str) -> str:
    """A fresh, not yet existing folder under the shared folder for one run's output."""
    return os.path.join(shared_dir(spark), "courtside", name, uuid.uuid4().hex)


@contextmanager
def small_batches(spark: SparkSession, rows: int = 128) -> Iterator[None]:
    """Within it, tasks read Parquet in batches of so few rows.

    A landed page holds many whole records, and a batch of Spark's usual 4096 pages fills the
    memory of a small machine.  It holds for what runs within it, not for later actions.
    """
    name = "spark.sql.parquet.columnarReaderBatchSize"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
