"""Response-time percentiles over any period, from one stored summary per endpoint and day.

A summary is a KLL sketch of the day's response times.  Sketches merge without growing in error,
so a period's percentiles come from its days' sketches, in any order and however many.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside.streaming import deltas

#: Size of a sketch.  Ranks are then off by about 0.15 % of the values, and small days are exact.
SKETCH_K = 4096

KEY, ORDER = ("endpoint", "day"), ("batch",)


def utc_day(timestamp: str) -> F.Column:
    """The UTC date, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(timestamp) / 86_400_000_000).cast("int"))


def daily_summaries(log: DataFrame) -> DataFrame:
    """Successful requests per endpoint and UTC day: their number and a sketch of their times."""
    return log.where("http_status = 200").groupBy("endpoint", utc_day("requested_at").alias("day")).agg(
        F.count("elapsed_ms").alias("n"), F.kll_sketch_agg_bigint("elapsed_ms", SKETCH_K).alias("sketch"))


def store_days(spark: SparkSession, log: DataFrame, table: str, first: dt.date | None = None,
               last: dt.date | None = None) -> None:
    """Store the summaries of the days from ``first`` to ``last``; only their requests are read.

    A day that is stored already with as many requests stays as it is, so storing it again
    changes nothing.  A day that has grown is replaced.
    """
    def midnight(day: dt.date) -> F.Column:
        return F.timestamp_micros(F.lit((day - dt.date(1970, 1, 1)).days * 86_400_000_000))

    if first:
        log = log.where(F.col("requested_at") >= midnight(first))
    if last:
        log = log.where(F.col("requested_at") < midnight(last + dt.timedelta(days=1)))
    new, held = daily_summaries(log), deltas.current_rows(spark, table, KEY, ORDER)
    if held is not None:
        new = new.join(held.select(*KEY, "n"), [*KEY, "n"], "left_anti")
    new = new.persist()
    if held is None or not new.isEmpty():
        batch = deltas.next_batch(spark, table)
        deltas.add_batch(new.withColumn("batch", F.lit(batch).cast("bigint")), table, KEY, ORDER, batch, 30)
    new.unpersist()


def period_percentiles(spark: SparkSession, table: str) -> DataFrame:
    """Median, 95th and 99th percentile of every period between two years that have requests,
    both included, from the stored summaries alone."""
    days = deltas.current_rows(spark, table, KEY, ORDER)
    years = days.groupBy("endpoint", F.year("day").alias("year")).agg(
        F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_K).alias("sketch"))
    bounds = years.groupBy("endpoint").agg(F.collect_set("year").alias("years")).select(
        "endpoint", F.explode("years").alias("from_year"), "years") \
        .select("endpoint", "from_year", F.explode("years").alias("to_year")).where("from_year <= to_year")
    merged = bounds.join(years, "endpoint").where("year between from_year and to_year") \
        .groupBy("endpoint", "from_year", "to_year").agg(
            F.sum("n").alias("n"), F.kll_merge_agg_bigint("sketch", SKETCH_K).alias("sketch"))
    return merged.select("endpoint", "from_year", "to_year", "n", *[
        F.kll_sketch_get_quantile_bigint("sketch", F.lit(q)).alias(name)
        for name, q in (("p50", 0.5), ("p95", 0.95), ("p99", 0.99))])
