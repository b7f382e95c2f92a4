"""Fetching pages of the remote API on the executors, and landing them.

A fetch takes a DataFrame of requests (endpoint, feed, page) and runs them in Spark tasks:
``mapInArrow`` hands each task a batch of requests, and the task calls a *transport* for
each one.  A transport is a picklable callable ``(endpoint, query) -> (status, body)``;
``HttpTransport`` talks to the real API, and tests replay recorded responses.  The number of
partitions caps how many requests run at once.

Fetching is a side effect inside a lazy plan: a second action, or a retried task, would
request the pages again.  ``fetch_and_store`` therefore writes every response once to the
shared folder and returns that table; landed pages and the request log are derived from it.

A paged feed is fetched in two rounds: page 1 of every feed first, to learn its
``meta.total_pages``, then pages 2..N.  A feed with ``total_pages`` 0 stops after page 1.
"""

from __future__ import annotations

import sys
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from courtside import schemas
from courtside.session import new_output_dir

RESPONSE_DDL = (
    "endpoint STRING, feed STRING, page BIGINT, attempt INT, requested_at TIMESTAMP, "
    "http_status INT, error STRING, elapsed_ms BIGINT, bytes BIGINT, final BOOLEAN, body STRING"
)

# The fetch closure and the transports are shipped to executors by value, so a task needs
# nothing of this package installed to run a fetch.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Statuses worth another attempt: rate limiting and server errors; None is a timeout.
RETRY_STATUSES = frozenset({429, 500, 502, 503, 504})


class HttpTransport:
    """GET ``{base_url}/{endpoint}?{query}`` with a timeout; returns (status, body), or
    (None, None) when no response arrived.

    A ``file://`` base URL reads a mirror of the API on a shared file system, one file per
    request named ``<endpoint>?<query>``; such responses carry no status and count as 200.
    """

    def __init__(self, base_url: str, timeout: float = 30.0, headers: dict | None = None):
        self.base_url = base_url.rstrip("/")
        self.timeout = timeout
        self.headers = dict(headers or {})

    def __call__(self, endpoint: str, query: str):
        req = urllib.request.Request(f"{self.base_url}/{endpoint}?{query}", headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout) as resp:
                status = resp.status if resp.status is not None else 200
                return status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as err:
            return err.code, err.read().decode("utf-8", errors="replace")
        except (urllib.error.URLError, TimeoutError, OSError):
            return None, None


def _query(feed: str, page: int) -> str:
    return f"page={page}" if feed == "" else f"{feed}&page={page}"


def _fetch_batches(transport: Callable, max_attempts: int, backoff: float):
    import pyarrow as pa

    names = ["endpoint", "feed", "page", "attempt", "requested_at", "http_status", "error",
             "elapsed_ms", "bytes", "final", "body"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = {n: [] for n in names}
            for endpoint, feed, page in zip(*(batch.column(i).to_pylist() for i in range(3))):
                for attempt in range(1, max_attempts + 1):
                    started = time.time()
                    status, body = transport(endpoint, _query(feed, page))
                    elapsed = int((time.time() - started) * 1000)
                    retry = (status is None or status in RETRY_STATUSES) and attempt < max_attempts
                    row = {
                        "endpoint": endpoint, "feed": feed, "page": page, "attempt": attempt,
                        "requested_at": int(started * 1_000_000), "http_status": status,
                        "error": None if status == 200 else (body if body is not None else "timeout"),
                        "elapsed_ms": elapsed,
                        "bytes": None if body is None else len(body.encode("utf-8")),
                        "final": not retry, "body": body,
                    }
                    for n in names:
                        out[n].append(row[n])
                    if not retry:
                        break
                    time.sleep(min(backoff * (2 ** (attempt - 1)), 60.0))
            yield pa.RecordBatch.from_pydict(out, schema=_arrow_schema())
    return run


def _arrow_schema():
    import pyarrow as pa
    return pa.schema([
        ("endpoint", pa.string()), ("feed", pa.string()), ("page", pa.int64()),
        ("attempt", pa.int32()), ("requested_at", pa.timestamp("us", tz="UTC")),
        ("http_status", pa.int32()), ("error", pa.string()), ("elapsed_ms", pa.int64()),
        ("bytes", pa.int64()), ("final", pa.bool_()), ("body", pa.string()),
    ])


def fetch(requests: DataFrame, transport: Callable, concurrency: int = 8,
          max_attempts: int = 3, backoff: float = 1.0) -> DataFrame:
    """Run every request (endpoint, feed, page) through ``transport`` on the executors,
    retrying timeouts, 429 and 5xx with exponential backoff.  One row per attempt; the last
    attempt of each request has ``final`` set and carries the body."""
    reqs = requests.select("endpoint", "feed", F.col("page").cast("bigint")).repartition(concurrency)
    return reqs.mapInArrow(_fetch_batches(transport, max_attempts, backoff), RESPONSE_DDL)


def fetch_and_store(spark: SparkSession, requests: DataFrame, transport: Callable,
                    name: str, **options) -> DataFrame:
    """Fetch once, write every attempt to the shared folder, and return the stored table."""
    path = new_output_dir(spark, name)
    fetch(requests, transport, **options).write.parquet(path)
    return spark.read.parquet(path)


def land_responses(responses: DataFrame, body_schema: str, crawl_id: int) -> DataFrame:
    """Final responses as landed page rows: ``data`` and ``meta`` parsed from a 200 body,
    null for error responses.  A 200 body that is not valid JSON fails the job."""
    page_body = F.when(F.col("http_status") == 200, F.col("body"))
    # A step of its own, so that each body is parsed once for both data and meta.
    return responses.where(F.col("final")).select(
        F.lit(crawl_id).cast("bigint").alias("crawl_id"), "feed", "page",
        F.col("requested_at").alias("fetched_at"),
        F.from_json(page_body, body_schema, {"mode": "FAILFAST"}).alias("parsed"),
    ).select("crawl_id", "feed", "page", "fetched_at", "parsed.data", "parsed.meta")


def request_log(responses: DataFrame, crawl_id: int) -> DataFrame:
    """Every attempt in the layout of the fetcher's request log."""
    rid = F.xxhash64("endpoint", "feed", "page", "attempt", "requested_at")
    return responses.select(
        rid.alias("request_id"), F.lit(crawl_id).cast("bigint").alias("crawl_id"), "endpoint",
        "feed", "page", "attempt", "requested_at", "http_status", "error", "elapsed_ms", "bytes")


def _later_pages(first: DataFrame, body_schema: str) -> DataFrame:
    """Requests for pages 2..total_pages of every feed whose page 1 came back.

    Only ``meta`` is parsed here; the records are when the page lands.
    """
    meta = StructType([StructType.fromDDL(body_schema)["meta"]])
    totals = first.where(F.col("final") & (F.col("http_status") == 200)).select(
        "endpoint", "feed", F.from_json("body", meta, {"mode": "FAILFAST"})["meta"]["total_pages"].alias("n"))
    # A filter on n would parse the bodies of longer feeds twice.
    later = F.when(F.col("n") >= 2, F.sequence(F.lit(2).cast("bigint"), F.col("n")))
    return totals.select("endpoint", "feed", F.explode(later).alias("page"))


def landed_bodies(responses: DataFrame, crawl_id: int) -> DataFrame:
    """Pages that came back, each with its whole body as a VARIANT: fields that no schema
    declares are kept too."""
    return responses.where(F.col("final") & (F.col("http_status") == 200)).select(
        F.lit(crawl_id).cast("bigint").alias("crawl_id"), "endpoint", "feed", "page",
        F.col("requested_at").alias("fetched_at"), F.parse_json("body").alias("body"))


def fetch_feeds(spark: SparkSession, feeds: DataFrame, transport: Callable, body_schema: str,
                name: str, max_pages: int | None = None, **options) -> DataFrame:
    """Every response of every page of every feed (endpoint, feed): page 1 first, then the rest.

    ``max_pages`` stops each feed after that many pages.  The responses are stored once and
    read back.
    """
    firsts = feeds.select("endpoint", "feed", F.lit(1).cast("bigint").alias("page")).distinct()
    first = fetch_and_store(spark, firsts, transport, f"{name}/first", **options)
    rest = _later_pages(first, body_schema)
    if max_pages is not None:
        rest = rest.where(F.col("page") <= max_pages)
    later = fetch_and_store(spark, rest, transport, f"{name}/rest", **options)
    return first.unionByName(later)


def crawl_feeds(spark: SparkSession, feeds: DataFrame, transport: Callable, body_schema: str,
                crawl_id: int, name: str, max_pages: int | None = None, **options):
    """Fetch every page of every feed; returns (landed pages, request log).  Refused pages land
    as error rows."""
    responses = fetch_feeds(spark, feeds, transport, body_schema, name, max_pages, **options)
    return land_responses(responses, body_schema, crawl_id), request_log(responses, crawl_id)


def pages_given_up(log: DataFrame, refused: bool = False) -> DataFrame:
    """Requests whose last attempt timed out or met a busy or failing server; with
    ``refused`` also those that got any other answer than a page."""
    last = log.groupBy("endpoint", "feed", "page").agg(
        F.max_by("http_status", "attempt").alias("http_status"))
    status = F.col("http_status")
    failed = (status != 200) if refused else (status == 429) | (status >= 500)
    return last.where(status.isNull() | failed)


def require_all_pages(log: DataFrame, refused: bool = False) -> None:
    """Fail, naming the first few, if any page of a crawl was given up (or ``refused``)."""
    missing = pages_given_up(log, refused).orderBy("endpoint", "feed", "page").limit(10).collect()
    if missing:
        names = ", ".join(f"{r.endpoint}?{r.feed} page {r.page}" for r in missing)
        raise RuntimeError(f"pages could not be fetched: {names}")


def all_games_feed(spark: SparkSession) -> DataFrame:
    """The unfiltered games feed as a one-row feed table."""
    return spark.createDataFrame([("games", "")], "endpoint STRING, feed STRING")


def team_season_feeds(teams: DataFrame) -> DataFrame:
    """Per-team season feeds of the games endpoint from (season, team_id) rows."""
    return teams.select(
        F.lit("games").alias("endpoint"),
        F.concat(F.lit("seasons[]="), F.col("season").cast("string"),
                 F.lit("&team_ids[]="), F.col("team_id").cast("string")).alias("feed"),
    ).distinct()


def game_feed_query() -> F.Column:
    """Query string of one game's box scores from ``game_id`` and ``season``; without a known
    season it names the game alone."""
    g = F.concat(F.lit("game_ids[]="), F.col("game_id").cast("string"))
    return F.coalesce(F.concat(F.lit("seasons[]="), F.col("season").cast("string"), F.lit("&"), g), g)


def game_box_score_feeds(games: DataFrame) -> DataFrame:
    """Per-game feeds of the box-score endpoint from (game_id, season) rows, one per
    distinct game; the season is left out of the query when unknown."""
    return games.select(F.lit("stats").alias("endpoint"), game_feed_query().alias("feed")).distinct()


def landed_schema(endpoint: str) -> str:
    return schemas.GAME_BODY_SCHEMA if endpoint == "games" else schemas.STAT_BODY_SCHEMA
