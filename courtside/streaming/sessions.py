"""Sessions of the fetcher: each endpoint's requests, split where it paused.

The stream keeps one small row per session, however many requests it had, and no row is ever too
late: a late request can join two sessions into one.  So every micro-batch gives all sessions anew,
and they replace the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.operators.merge import read_stored, replace_table

#: Requests this far apart still belong together; the microsecond makes the end inclusive.
PAUSE = "15 minutes 1 microsecond"

#: Merges each task's sessions before the shuffle, so an endpoint's requests never meet in one task.
MERGE_FIRST = "spark.sql.streaming.sessionWindow.merge.sessions.in.local.partition"


def fetch_sessions(log: DataFrame) -> DataFrame:
    """Sessions per endpoint, of a batch or streaming request log."""
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    return log.groupBy("endpoint", F.session_window("requested_at", PAUSE)).agg(
        F.min("requested_at").alias("started"), F.max("requested_at").alias("last_request"),
        F.count(F.lit(1)).alias("requests"), F.count(F.when(failed, 1)).alias("failures"),
        F.coalesce(F.sum("bytes"), F.lit(0)).alias("bytes")).drop("session_window")


def start_fetch_sessions(spark: SparkSession, log: DataFrame, table_path: str, checkpoint: str) -> StreamingQuery:
    """Keep the stored sessions up to date from a streaming request log, then stop at its end."""
    def store(batch: DataFrame, batch_id: int) -> None:
        replace_table(batch.sparkSession, batch, table_path)

    before = spark.conf.get(MERGE_FIRST)
    spark.conf.set(MERGE_FIRST, "true")
    try:
        return fetch_sessions(log).writeStream.outputMode("complete").foreachBatch(store) \
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    finally:
        spark.conf.set(MERGE_FIRST, before)


def stored_sessions(spark: SparkSession, table_path: str) -> DataFrame | None:
    return read_stored(spark, table_path)
