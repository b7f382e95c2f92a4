"""Properties: latest versions against a brute-force pick, partition-count independence,
the report's row count, and malformed bodies failing the fetch."""

import datetime as dt
import os
import sys

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark import cloudpickle

from courtside import schemas
from courtside.operators.current import current_lines
from courtside.plans import reports
from courtside.sources import fetch
from courtside.sources.landed import read_table
from tests.oracle import duck, rows_of_spark

cloudpickle.register_pickle_by_value(sys.modules[__name__])

T0 = dt.datetime(2024, 1, 1)

# Made-up landings: a few line ids landed by several crawls, feeds and pages, with ties on
# fetch time, null points, empty pages and error rows.
line = st.fixed_dictionaries({
    "id": st.integers(1, 6),
    "pts": st.one_of(st.none(), st.integers(0, 50)),
    "game": st.fixed_dictionaries({"id": st.integers(1, 3)}),
})
landing = st.tuples(
    st.integers(1, 3),                                   # crawl_id
    st.sampled_from(["seasons[]=2021&game_ids[]=1", "seasons[]=2023", ""]),
    st.integers(1, 3),                                   # page
    st.integers(0, 4),                                   # fetch time, in hours; ties are likely
    st.one_of(st.none(), st.lists(line, max_size=4)),    # None: an error row
)


def _pages(spark, landings):
    rows = []
    for crawl, feed, page, hours, data in landings:
        meta = None if data is None else {"total_pages": 3, "current_page": page, "next_page": None,
                                          "per_page": 25, "total_count": len(data)}
        rows.append((crawl, feed, page, T0 + dt.timedelta(hours=hours), data, meta))
    return spark.createDataFrame(rows, schemas.STAT_PAGES_SCHEMA)


def _brute_latest(landings):
    best = {}
    for crawl, feed, page, hours, data in landings:
        for rec in data or []:
            key = (hours, crawl, feed, page)
            cur = best.get(rec["id"])
            if cur is None or key > cur[0]:
                best[rec["id"]] = (key, rec)
            elif key == cur[0] and rec != cur[1]:
                best[rec["id"]] = (key, None)  # two different versions in one landing: either may win
    return best


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(landing, max_size=8))
def test_latest_lines_match_brute_force(spark, landings):
    got = {r.stat_id: r for r in current_lines(_pages(spark, landings), ["pts", "game_id"]).collect()}
    want = _brute_latest(landings)
    assert set(got) == set(want)
    for sid, (_, rec) in want.items():
        if rec is not None:
            assert (got[sid].pts, got[sid].game_id) == (rec["pts"], rec["game"]["id"])


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_report_does_not_depend_on_partitions(spark, odd, partitions):
    previous = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
    try:
        gp = read_table(spark, odd, "game_pages").repartition(partitions)
        sp = read_table(spark, odd, "stat_pages").repartition(partitions)
        got = rows_of_spark(reports.box_score_report(gp, sp))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", previous)
    base = rows_of_spark(reports.box_score_report(read_table(spark, odd, "game_pages"),
                                                  read_table(spark, odd, "stat_pages")))
    assert got == base


def test_report_rows_are_occurrences_times_lines(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    report = reports.box_score_report(read_table(spark, folder, "game_pages"),
                                      read_table(spark, folder, "stat_pages"))
    per_game = {r.game_id: r["count"] for r in report.groupBy("game_id").count().collect()}
    con = duck(folder)
    occurrences = dict(con.execute("""
        SELECT r.id, count(DISTINCT feed) FROM (SELECT feed, unnest(data) AS r FROM game_pages
        WHERE data IS NOT NULL AND meta IS NOT NULL AND feed IN ('seasons[]=2021&team_ids[]=1',
        'seasons[]=2021&team_ids[]=13', 'seasons[]=2021&team_ids[]=17', 'seasons[]=2021&team_ids[]=24'))
        GROUP BY 1""").fetchall())
    lines = dict(con.execute("""
        SELECT gid, count(*) FROM (
          SELECT arg_max(r.game.id, ROW(fetched_at, crawl_id, feed, page)) AS gid
          FROM (SELECT *, unnest(data) AS r FROM stat_pages WHERE data IS NOT NULL AND meta IS NOT NULL
                AND regexp_full_match(feed, 'seasons\\[\\]=[0-9]+&game_ids\\[\\]=[0-9]+'))
          GROUP BY r.id) GROUP BY gid""").fetchall())
    want = {g: n * lines[g] for g, n in occurrences.items() if g in lines}
    assert per_game == want
    assert sum(want.values()) == report.count()


class TruncatedBodies:
    """Answers every request with a 200 whose body is cut off (made up for the test)."""

    def __call__(self, endpoint, query):
        return 200, '{"data": [{"id": 1'


def test_malformed_body_fails_the_crawl(spark):
    with pytest.raises(Exception):
        landed, _ = fetch.crawl_feeds(spark, fetch.all_games_feed(spark), TruncatedBodies(),
                                      schemas.GAME_BODY_SCHEMA, 1, "t_truncated", backoff=0.0)
        landed.collect()
