"""Fetching through invented transports: paging, retries and landing."""

import json
import sys

import pytest
from pyspark import cloudpickle

from courtside import schemas
from courtside.sources import fetch

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _page(records, page, per_page, total):
    pages = max(0, -(-total // per_page))
    return json.dumps({"data": records, "meta": {
        "total_pages": pages, "current_page": page, "next_page": page + 1 if page < pages else None,
        "per_page": per_page, "total_count": total}})


def _line(i, game):
    # Invented box-score line for the test.
    return {"id": i, "pts": i % 30, "stl": 1, "min": "12:00",
            "game": {"id": game, "season": 2021}, "player": {"id": 100 + i, "first_name": "P",
                                                             "last_name": str(i)},
            "team": {"id": 1}}


class BoxScoreApi:
    """Serves game 7 with 26 lines over two pages of 25; game 8 has no lines."""

    def __init__(self, failures_before_success=0, always_fail=False):
        self.failures = failures_before_success
        self.always_fail = always_fail
        self.seen = {}

    def __call__(self, endpoint, query):
        if self.always_fail:
            return 503, "busy"
        n = self.seen.get(query, 0)
        self.seen[query] = n + 1
        if n < self.failures:
            return None, None
        params = dict(p.split("=", 1) for p in query.split("&"))
        page = int(params["page"])
        game = int(params["game_ids[]"])
        lines = [_line(i, game) for i in range(26)] if game == 7 else []
        return 200, _page(lines[(page - 1) * 25: page * 25], page, 25, len(lines))


def _feeds(spark):
    return spark.createDataFrame([("stats", "seasons[]=2021&game_ids[]=7"),
                                  ("stats", "seasons[]=2021&game_ids[]=8")], "endpoint STRING, feed STRING")


def test_every_page_of_every_feed(spark):
    landed, log = fetch.crawl_feeds(spark, _feeds(spark), BoxScoreApi(), schemas.STAT_BODY_SCHEMA,
                                    5, "t_pages", backoff=0.0)
    rows = landed.collect()
    assert sorted((r.feed[-1], r.page) for r in rows) == [("7", 1), ("7", 2), ("8", 1)]
    lines = sum(len(r.data) for r in rows)
    assert lines == 26
    assert all(r.crawl_id == 5 for r in rows)
    assert log.count() == 3


def test_first_page_only(spark):
    landed, _ = fetch.crawl_feeds(spark, _feeds(spark), BoxScoreApi(), schemas.STAT_BODY_SCHEMA,
                                  5, "t_first", max_pages=1, backoff=0.0)
    assert sum(len(r.data) for r in landed.collect()) == 25


def test_retry_after_timeout(spark):
    landed, log = fetch.crawl_feeds(spark, _feeds(spark), BoxScoreApi(failures_before_success=1),
                                    schemas.STAT_BODY_SCHEMA, 5, "t_retry", backoff=0.0)
    assert landed.where("data is null").count() == 0
    attempts = sorted((r.page, r.attempt, r.http_status) for r in log.where("feed like '%=7'").collect())
    assert attempts == [(1, 1, None), (1, 2, 200), (2, 1, None), (2, 2, 200)]


def test_give_up_after_max_attempts(spark):
    landed, log = fetch.crawl_feeds(spark, _feeds(spark), BoxScoreApi(always_fail=True),
                                    schemas.STAT_BODY_SCHEMA, 5, "t_fail", max_attempts=3, backoff=0.0)
    rows = landed.collect()
    assert len(rows) == 2 and all(r.data is None and r.meta is None for r in rows)
    assert log.count() == 6
    assert {r.http_status for r in log.collect()} == {503}


def test_empty_feed_stops_after_page_one(spark):
    feeds = spark.createDataFrame([("stats", "seasons[]=2021&game_ids[]=8")], "endpoint STRING, feed STRING")
    landed, log = fetch.crawl_feeds(spark, feeds, BoxScoreApi(), schemas.STAT_BODY_SCHEMA, 1,
                                    "t_empty", backoff=0.0)
    rows = landed.collect()
    assert len(rows) == 1 and rows[0].data == [] and rows[0].meta.total_pages == 0


def test_each_body_is_parsed_once(spark):
    page = _page([_line(1, 7)], 1, 25, 26)
    # Made-up responses: a page, a refusal, a timeout, an answer without a body and a first attempt.
    rows = [("stats", "a", 1, 1, None, 200, None, 1, 1, True, page), ("stats", "b", 1, 1, None, 404, "no", 1, 1, True, page),
            ("stats", "c", 1, 1, None, None, "timeout", 1, None, True, None), ("stats", "d", 1, 1, None, 200, None, 1, None, True, None),
            ("stats", "e", 1, 1, None, 503, "busy", 1, 4, False, "busy")]
    responses = spark.createDataFrame(rows, fetch.RESPONSE_DDL)
    landed = fetch.land_responses(responses, schemas.STAT_BODY_SCHEMA, 5)
    later = fetch._later_pages(responses, schemas.STAT_BODY_SCHEMA)
    got = {r.feed: (r.data and r.data[0].id, r.meta and r.meta.total_pages) for r in landed.collect()}
    assert got == {"a": (1, 2), "b": (None, None), "c": (None, None), "d": (None, None)}
    assert [tuple(r) for r in later.collect()] == [("stats", "a", 2)]
    for df in (landed, landed.select("data.id", "meta.total_count"), later):
        assert df._jdf.queryExecution().optimizedPlan().toString().count("from_json(") == 1


def test_a_page_that_times_out_lands_nothing(spark, scratch):
    import os

    from courtside.plans import acquisition
    pages = os.path.join(scratch, "pages")

    def land(api):
        return acquisition.land_feeds(spark, _feeds(spark), api, schemas.STAT_BODY_SCHEMA, 5, "t_timeout", pages,
                                      max_attempts=2, backoff=0.0)
    with pytest.raises(RuntimeError, match=r"game_ids\[\]=7 page 1, .*game_ids\[\]=8 page 1"):
        land(BoxScoreApi(failures_before_success=2))
    assert not os.path.exists(pages)
    # One timeout before each page does no harm.
    assert land(BoxScoreApi(failures_before_success=1)).count() == spark.read.parquet(pages).count() == 3


class CountingGames:
    """Serves a five-page unfiltered game feed and records every page it was asked for."""

    def __init__(self, log_dir):
        self.log_dir = log_dir

    def __call__(self, endpoint, query):
        import os
        import uuid
        page = int(dict(p.split("=", 1) for p in query.split("&"))["page"])
        with open(os.path.join(self.log_dir, f"{page}-{uuid.uuid4().hex}"), "w"):
            pass
        records = [{"id": page * 100 + i, "season": 2021} for i in range(2)]
        return 200, _page(records, page, 2, 10)


def test_http_transport_reads_a_mirror(spark, scratch):
    import os

    # A made-up mirror of the games endpoint: one response file per request.
    for page in (1, 2):
        records = [{"id": page * 10 + i, "season": 2021} for i in range(2 if page == 1 else 1)]
        with open(os.path.join(scratch, f"games?page={page}"), "w") as f:
            f.write(_page(records, page, 2, 3))
    transport = fetch.HttpTransport("file://" + scratch, timeout=5)
    landed, log = fetch.crawl_feeds(spark, fetch.all_games_feed(spark), transport,
                                    schemas.GAME_BODY_SCHEMA, 9, "t_mirror", backoff=0.0)
    assert sorted(x.id for r in landed.collect() for x in r.data) == [10, 11, 20]
    assert {r.http_status for r in log.collect()} == {200}


class TeamGames:
    """Made-up API for the test: team 7 has two pages of games, team 8 none, team 9 is refused."""

    def __call__(self, endpoint, query):
        if query.startswith("seasons[]=2021&team_ids[]=7&"):
            page = int(query[-1])
            return 200, _page([{"id": page * 10 + i, "season": 2021} for i in range(2)], page, 2, 4)
        return (200, _page([], 1, 2, 0)) if "team_ids[]=8&" in query else (404, "no such team")


def test_team_id_list_lands_every_page(spark, scratch):
    import os

    from courtside.plans import acquisition
    pages = os.path.join(scratch, "pages")
    got = acquisition.land_team_id_list(spark, "7, 8,,7", 2021, TeamGames(), 4, pages, backoff=0.0)
    feed = "seasons[]=2021&team_ids[]=7"
    assert sorted(tuple(r) for r in got.collect()) == [(7, feed, 1, 4, [10, 11]), (7, feed, 2, 4, [20, 21])]
    assert spark.read.parquet(pages).where("crawl_id = 4 and data is not null and meta is not null").count() == 3


def test_team_id_list_fails_without_landing(spark, scratch):
    import os

    from courtside.plans import acquisition
    pages = os.path.join(scratch, "pages")
    with pytest.raises(RuntimeError, match="team_ids\\[\\]=9 page 1"):
        acquisition.land_team_id_list(spark, "7,9", 2021, TeamGames(), 4, pages, backoff=0.0)
    assert not os.path.exists(pages)
