"""Crawls, sessions, latency summaries and the landing watch over built request logs."""

import datetime as dt
import math
import os
import random

import pytest

from courtside import schemas
from courtside.plans import crawls, latency
from courtside.streaming import landing_watch, sessions

START = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def request_log(spark, rows):
    """Rows of (crawl, endpoint, page, seconds after the start, status, elapsed)."""
    return spark.createDataFrame(
        [(i, crawl, endpoint, "", page, 1, START + dt.timedelta(seconds=at), status, None, elapsed, 10)
         for i, (crawl, endpoint, page, at, status, elapsed) in enumerate(rows)], schemas.FETCH_LOG_SCHEMA)


def test_overlapping_crawls_equal_brute_force(spark):
    rng, rows = random.Random(4), []
    for crawl in range(60):
        at, length = rng.randrange(5000), rng.choice([0, 1, 7, 300, 2500])
        rows += [(crawl, rng.choice(["games"] * 3 + ["stats"]), rng.randrange(6), at + t, 200, 5)
                 for t in (0, length, length // 2)]
    spans, pages = {}, {}
    for crawl, endpoint, page, at, _, _ in rows:
        spans.setdefault((endpoint, crawl), []).append(at)
        pages.setdefault((endpoint, crawl), set()).add(page)
    want = {(e, a, b, max(min(spans[e, a]), min(spans[e, b])), len(pages[e, a] & pages[e, b]))
            for e, a in spans for f, b in spans if e == f and a < b
            and min(spans[e, a]) <= max(spans[e, b]) and min(spans[e, b]) <= max(spans[e, a])}
    found = crawls.overlapping_crawls(request_log(spark, rows))
    got = [(r.endpoint, r.crawl_a, r.crawl_b, r.overlap_start, r.shared_pages) for r in found.collect()]
    seconds = {(e, a, b, int((at.replace(tzinfo=dt.timezone.utc) - START).total_seconds()), n) for e, a, b, at, n in got}
    assert len(got) == len(want) and seconds == want


def test_overlaps_are_found_by_equality(spark):
    spans = crawls.overlapping_spans(crawls.crawl_spans(request_log(spark, [(1, "games", 1, 0, 200, 5)])))
    plan = spans._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_sessions_split_after_fifteen_minutes(spark):
    at = [0, 900, 1801, 1802, 5000]
    rows = request_log(spark, [(1, "games", 1, t, 200 if t else None, 5) for t in at])
    got = sorted((r.requests, r.failures, r.bytes) for r in sessions.fetch_sessions(rows).collect())
    assert got == [(1, 0, 10), (2, 0, 20), (2, 1, 20)]


def test_a_late_request_joins_two_sessions(spark, scratch):
    source = os.path.join(scratch, "log")

    def run(seconds):
        request_log(spark, [(1, "games", 1, t, 200, 5) for t in seconds]).write.mode("append").parquet(source)
        log = spark.readStream.schema(schemas.FETCH_LOG_SCHEMA).parquet(source)
        sessions.start_fetch_sessions(spark, log, f"{scratch}/t", f"{scratch}/c").awaitTermination()
        return sorted(r.requests for r in sessions.stored_sessions(spark, f"{scratch}/t").collect())

    assert run([0, 10, 1600]) == [1, 2]
    assert run([800]) == [4]


def test_percentiles_come_from_stored_days_within_their_bound(spark, scratch):
    rng, day = random.Random(5), 86_400
    values = [(d, int(rng.lognormvariate(5, 1))) for d in (0, 1, 400, 401, 402) for _ in range(6000)]
    log = request_log(spark, [(1, "games", 1, d * day + i % day, 200, v) for i, (d, v) in enumerate(values)])
    table = f"{scratch}/days"
    for offset in (402, 0, 400, 401, 1, 400):  # in any order, and one of them twice
        only = (START + dt.timedelta(days=offset)).date()
        latency.store_days(spark, log, table, only, only)
    assert len(os.listdir(f"{table}/delta")) == 5
    for r in latency.period_percentiles(spark, table).collect():
        held = sorted(v for d, v in values if r.from_year <= (START + dt.timedelta(days=d)).year <= r.to_year)
        assert r.n == len(held)
        for q, value in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            ranks = [i + 1 for i, v in enumerate(held) if v == value]
            wanted = math.ceil(q * r.n)
            assert ranks and ranks[0] - 0.01 * r.n <= wanted <= ranks[-1] + 0.01 * r.n


@pytest.mark.parametrize("stops", [1, 3])
def test_landing_watch_resumes(spark, scratch, stops):
    # Every third page never lands; page 7 lands twice, page 8 too late.
    log = [(page, "games", page, page * 100, 200 if page != 5 else 503, 5) for page in range(30)]
    late = {8: 61}
    page_rows = [(page, "", page, START + dt.timedelta(seconds=page * 100 + late.get(page, page % 2 * 60)), [], (1, 1, None, 25, 0))
                 for page in [*range(30), 7] if page % 3]
    for part in range(stops):
        request_log(spark, log).where(f"crawl_id % {stops} = {part}").write.mode("append").parquet(f"{scratch}/log")
        spark.createDataFrame(page_rows, schemas.GAME_PAGES_SCHEMA).where(f"(crawl_id + 1) % {stops} = {part}") \
            .write.mode("append").parquet(f"{scratch}/games")
        spark.createDataFrame([], schemas.STAT_PAGES_SCHEMA).write.mode("append").parquet(f"{scratch}/stats")
        streams = [spark.readStream.schema(ddl).parquet(f"{scratch}/{name}") for name, ddl in (
            ("log", schemas.FETCH_LOG_SCHEMA), ("games", schemas.GAME_PAGES_SCHEMA), ("stats", schemas.STAT_PAGES_SCHEMA))]
        for query in landing_watch.start_landing_watch(*streams, f"{scratch}/t", f"{scratch}/c"):
            query.awaitTermination()
    got = sorted(r.page for r in landing_watch.unlanded_requests(spark, f"{scratch}/t").collect())
    assert got == sorted([8, *range(0, 30, 3)])
