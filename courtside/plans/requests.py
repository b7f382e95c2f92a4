"""Jobs over the fetcher's request log: error rates, retries and latency."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def utc_hour(ts) -> F.Column:
    """The timestamp truncated to its UTC hour, whatever the session's time zone (a zone with
    a half-hour offset would shift ``date_trunc``)."""
    hour_us = 3_600_000_000
    return F.timestamp_micros(F.floor(F.unix_micros(ts) / hour_us) * hour_us)


def fetch_error_rates(log: DataFrame) -> DataFrame:
    """Per endpoint and UTC hour: requests, successes, HTTP errors, timeouts, error share."""
    status = F.col("http_status")
    per_hour = log.groupBy("endpoint", utc_hour("requested_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("requests"),
        F.count(F.when(status == 200, 1)).alias("ok"),
        F.count(F.when(status.isNotNull() & (status != 200), 1)).alias("http_errors"),
        F.count(F.when(status.isNull(), 1)).alias("timeouts"),
    )
    return per_hour.withColumn(
        "error_share", ((F.col("http_errors") + F.col("timeouts")) / F.col("requests")).cast("double"))


def retry_outcomes(log: DataFrame) -> DataFrame:
    """Per requested page: attempts made, the last attempt's status, and whether any
    attempt succeeded."""
    last = F.max_by(F.col("http_status"), F.struct("requested_at", "request_id"))
    any_ok = F.max((F.col("http_status") == 200).cast("int")) == 1
    return log.groupBy("crawl_id", "endpoint", "feed", "page").agg(
        F.count(F.lit(1)).cast("int").alias("attempts"),
        last.alias("last_status"),
        F.coalesce(any_ok, F.lit(False)).alias("succeeded"),
    ).withColumn("gave_up", ~F.col("succeeded"))


def request_latency_percentiles(log: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 95th and 99th percentile response time of successful requests
    per endpoint; every value returned is one that occurs in the log."""
    ok = log.where(F.col("http_status") == 200)
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    per = ok.groupBy("endpoint").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
    return per.select("endpoint", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p95"),
                      F.col("_q")[2].alias("p99"))
