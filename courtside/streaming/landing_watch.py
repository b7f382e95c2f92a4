"""Watch requests and landings as streams, and tell which successful requests never landed.

Two streams fill the table: ``requests`` holds every successful request, ``landed`` the ids of
those whose page arrived.  A request that finds its landing leaves the join's state at once, and
both sides leave it when no partner can come any more.  What never landed is the difference of the
two, at any time, the last requests included.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

REQUEST_DDL = "request_id BIGINT, crawl_id BIGINT, endpoint STRING, feed STRING, page BIGINT, requested_at TIMESTAMP"
COLUMNS = ("request_id", "crawl_id", "endpoint", "feed", "page", "requested_at")


def successful_requests(log: DataFrame) -> DataFrame:
    return log.where("http_status = 200").select(*COLUMNS)


def landed_requests(log: DataFrame, game_pages: DataFrame, stat_pages: DataFrame, late_rows_within: str) -> DataFrame:
    """Ids of the successful requests whose page landed within a minute, each once."""
    landings = None
    for endpoint, pages in (("games", game_pages), ("stats", stat_pages)):
        part = pages.where("data is not null and meta is not null").select(
            F.lit(endpoint).alias("landed_endpoint"), F.col("crawl_id").alias("landed_crawl"),
            F.col("feed").alias("landed_feed"), F.col("page").alias("landed_page"), "fetched_at")
        landings = part if landings is None else landings.unionByName(part)
    requests = successful_requests(log).withWatermark("requested_at", late_rows_within)
    return requests.join(
        landings.withWatermark("fetched_at", late_rows_within),
        F.expr("crawl_id = landed_crawl AND endpoint = landed_endpoint AND feed = landed_feed AND page = landed_page "
               "AND fetched_at >= requested_at AND fetched_at <= requested_at + INTERVAL 1 MINUTE"),
        "left_semi").select("request_id")


def start_landing_watch(log: DataFrame, game_pages: DataFrame, stat_pages: DataFrame, table: str, checkpoint: str,
                        late_rows_within: str = "30 days") -> list[StreamingQuery]:
    """Start both streams over what is there now; started again, they go on where they stopped.

    Rows may arrive in any order within one batch, and up to ``late_rows_within`` behind the
    latest one of earlier batches.
    """
    landed = landed_requests(log, game_pages, stat_pages, late_rows_within)
    return [
        rows.writeStream.format("parquet").option("path", f"{table}/{name}")
        .option("checkpointLocation", f"{checkpoint}/{name}").trigger(availableNow=True).start()
        for name, rows in (("requests", successful_requests(log)), ("landed", landed))
    ]


def unlanded_requests(spark: SparkSession, table: str) -> DataFrame:
    """Successful requests seen so far whose page has not landed."""
    requests = spark.read.schema(REQUEST_DDL).parquet(f"{table}/requests")
    landed = spark.read.schema("request_id BIGINT").parquet(f"{table}/landed")
    return requests.join(landed, "request_id", "left_anti").select(*COLUMNS)
