"""Streaming request health: requests and failures per endpoint in ten-minute windows.

The log is read as a stream and aggregated by endpoint and a tumbling ten-minute window of
request time, aligned to the UTC epoch.  There is deliberately no watermark: a row counts
however late it arrives.  The state this keeps is one small row per endpoint and window, so
it grows with elapsed time, not with the number of requests.  In update mode every
micro-batch emits the new totals of the windows it touched.  They are added to the table with
the batch's number (see ``deltas``), and the totals of the latest batch count, which makes a
replayed batch harmless.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside import schemas
from courtside.streaming import deltas

WINDOW = "10 minutes"
KEY, ORDER = ("endpoint", "window_start"), ("batch",)


def window_counts(log: DataFrame) -> DataFrame:
    """Requests and failures (no status, or a status other than 200) per endpoint and
    ten-minute window; works on a batch or a streaming DataFrame."""
    failed = F.col("http_status").isNull() | (F.col("http_status") != 200)
    return log.groupBy("endpoint", F.window("requested_at", WINDOW).alias("w")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(failed, 1)).alias("failures"),
    ).select("endpoint", F.col("w.start").alias("window_start"), "requests", "failures")


def start_fetch_monitor(
    spark: SparkSession,
    source: str,
    table_path: str,
    checkpoint: str,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
    file_glob: str | None = None,
    late_rows_within: str | None = None,
    compact_every: int = 20,
) -> StreamingQuery:
    """Start the monitor over the request-log files at ``source``.

    By default every window's state is kept, so a row counts however late it arrives.  With
    ``late_rows_within`` (such as ``"2 hours"``) a watermark on request time lets Spark drop
    the state of windows older than that; rows arriving later than it are then not counted.
    """
    reader = spark.readStream.schema(schemas.FETCH_LOG_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    log = reader.parquet(source)
    if late_rows_within:
        log = log.withWatermark("requested_at", late_rows_within)
    counts = window_counts(log)

    def upsert(batch: DataFrame, batch_id: int) -> None:
        totals = batch.withColumn("batch", F.lit(batch_id).cast("bigint"))
        deltas.add_batch(totals, table_path, KEY, ORDER, batch_id, compact_every)

    writer = (counts.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def current_window_counts(spark: SparkSession, table_path: str) -> DataFrame | None:
    """The totals of every window as the stream has counted them so far."""
    table = deltas.current_rows(spark, table_path, KEY, ORDER)
    return None if table is None else table.select(*KEY, "requests", "failures")
