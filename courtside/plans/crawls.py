"""Crawls that ran at the same time, found by an interval join through time cells."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.session import cut_lineage


def crawl_spans(log: DataFrame) -> DataFrame:
    """From when to when each crawl of an endpoint sent requests."""
    return log.groupBy("endpoint", "crawl_id").agg(
        F.min("requested_at").alias("started"), F.max("requested_at").alias("ended"))


def overlapping_spans(spans: DataFrame) -> DataFrame:
    """Pairs ``crawl_a < crawl_b`` of one endpoint whose spans share a moment, ends included.

    Time is cut into cells whose width is a power of two microseconds.  A span is filed under the
    width that just exceeds its length, where it touches two cells at most, and it looks up
    spans of its own and of every greater width.  So each pair meets by equality of a cell, and
    counts in the first cell that both touch.
    """
    start, end = F.unix_micros("started"), F.unix_micros("ended")
    sized = spans.withColumn("width", F.length(F.bin(end - start)))
    # At most 64 different widths.
    widths = [row.width for row in sized.select("width").distinct().collect()]

    def cells(side: str, width: str) -> DataFrame:
        at = [F.expr(f"shiftright(unix_micros({t}), {width})") for t in ("started", "ended")]
        return sized.withColumn("cell_width", F.expr(width)).select(
            "endpoint", "cell_width", F.explode(F.sequence(*at)).alias("cell"), at[0].alias(f"first_{side}"),
            F.struct("width", "crawl_id", "started", "ended").alias(side))

    wider = F.explode(F.filter(F.lit(widths).cast("array<int>"), lambda w: w >= F.col("width")))
    longer = cells("a", "width")
    sized = sized.withColumn("looked_up", wider)
    shorter = cells("b", "looked_up")
    a, b = F.col("a"), F.col("b")
    pairs = longer.join(shorter, ["endpoint", "cell_width", "cell"]).where(
        (F.col("cell") == F.greatest("first_a", "first_b"))
        & (F.struct(a["width"], a["crawl_id"]) > F.struct(b["width"], b["crawl_id"]))
        & (a["started"] <= b["ended"]) & (b["started"] <= a["ended"]))
    return pairs.select(
        "endpoint", F.least("a.crawl_id", "b.crawl_id").alias("crawl_a"),
        F.greatest("a.crawl_id", "b.crawl_id").alias("crawl_b"),
        F.greatest("a.started", "b.started").alias("overlap_start"),
        F.least("a.ended", "b.ended").alias("overlap_end"))


def overlapping_crawls(log: DataFrame) -> DataFrame:
    """Crawls of one endpoint that ran at the same time, and how many pages both asked for.

    Shared pages are counted from the pages of the crawl that asked for fewer.
    """
    spark = log.sparkSession
    pairs = cut_lineage(spark, overlapping_spans(crawl_spans(log)), "overlapping_crawls")
    pages = log.select("endpoint", "crawl_id", "feed", "page").distinct()
    sizes = pages.groupBy("endpoint", "crawl_id").agg(F.count(F.lit(1)).alias("n"))
    keys = ["endpoint", "crawl_a", "crawl_b"]
    sized = pairs.select(*keys)
    for side in "ab":
        sized = sized.join(sizes.select("endpoint", F.col("crawl_id").alias(f"crawl_{side}"), F.col("n").alias(f"n_{side}")),
                           ["endpoint", f"crawl_{side}"])
    fewer = F.col("n_a") <= F.col("n_b")
    sided = sized.select(*keys, F.when(fewer, F.col("crawl_a")).otherwise(F.col("crawl_b")).alias("crawl_id"),
                         F.when(fewer, F.col("crawl_b")).otherwise(F.col("crawl_a")).alias("other_id"))
    shared = sided.join(pages, ["endpoint", "crawl_id"]) \
        .join(pages.withColumnRenamed("crawl_id", "other_id"), ["endpoint", "other_id", "feed", "page"]) \
        .groupBy(*keys).agg(F.count(F.lit(1)).alias("shared_pages"))
    return pairs.join(shared, keys, "left").fillna(0, ["shared_pages"]).select(
        *keys, "overlap_start", "overlap_end", "shared_pages")
