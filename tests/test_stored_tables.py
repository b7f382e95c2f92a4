"""Stored tables after later and earlier landings, and reports from files."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from courtside import jobs
from courtside.functions.columns import clean_id_text, id_text_status, minutes_seconds
from courtside.operators import merge
from courtside.operators.merge import committed_versions, merge_by_key, merge_groups
from courtside.plans import lines, report_store, statement
from courtside.sources import fetch, files
from courtside.sources.landed import read_table
from tests.oracle import assert_same, duck


def test_groups_are_replaced_whole(spark, scratch):
    ddl = "game_id BIGINT, valid_from INT, status STRING"
    table = f"{scratch}/history"
    merge_groups(spark, spark.createDataFrame([(1, 5, "Final"), (2, 1, "new"), (None, 1, "x")], ddl), table, "game_id")
    # An earlier landing moves the start of game 1's run.
    moved = spark.createDataFrame([(1, 3, "Final"), (None, 1, "x")], ddl)
    got = merge_groups(spark, moved, table, "game_id")
    assert got.columns == ["game_id", "valid_from", "status"]
    assert {tuple(r) for r in got.collect()} == {(1, 3, "Final"), (2, 1, "new"), (None, 1, "x")}
    merge_groups(spark, moved, table, "game_id")
    assert len(committed_versions(spark, table)) == 2


def test_merge_keeps_columns_and_null_keys(spark, scratch):
    ddl = "name STRING, id BIGINT, at INT"
    table = f"{scratch}/teams"
    merge_by_key(spark, spark.createDataFrame([("a", 1, 5), ("n", None, 1)], ddl), table, "id", order=("at",))
    got = merge_by_key(
        spark, spark.createDataFrame([("old", 1, 4), ("n", None, 1), ("b", 2, 1)], ddl), table, "id", order=("at",))
    assert got.columns == ["name", "id", "at"]
    assert {tuple(r) for r in got.collect()} == {("a", 1, 5), ("n", None, 1), ("b", 2, 1)}


def test_a_changed_table_is_replaced_without_joining_it(spark, scratch, monkeypatch):
    table, ddl = f"{scratch}/t", "id BIGINT, x BIGINT"
    merge.replace_if_changed(spark, spark.createDataFrame([(1, 1), (None, 2)], ddl), table, "id")
    merge.replace_if_changed(spark, spark.createDataFrame([(None, 2), (1, 1)], ddl), table, "id")
    assert committed_versions(spark, table) == [1]
    monkeypatch.delattr(merge, "same_group")  # what the join needs
    got = merge.replace_if_changed(spark, spark.createDataFrame([(1, 2), (None, 1)], ddl), table, "id")
    assert {tuple(r) for r in got.collect()} == {(1, 2), (None, 1)}


def test_report_from_files_equals_the_report_from_tables(spark, odd):
    assert_same(jobs.report_from_page_files(spark, odd), duck(odd), statement("box_score_report"))


def test_page_files_keep_microseconds_and_refuse_missing_data(spark, scratch):
    at = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    pages = spark.createDataFrame([(at, [1]), (at, None)], "fetched_at TIMESTAMP, data ARRAY<INT>")
    files.raw_page_sink(pages, f"{scratch}/pages")
    read = files.json_page_scan(spark, f"{scratch}/pages", "fetched_at TIMESTAMP, data ARRAY<INT>")
    assert {r.fetched_at for r in read.collect()} == {at}
    with pytest.raises(Exception, match="without data"):
        files.require_data(read).collect()


def test_line_ends_are_no_part_of_numbers(spark):
    # Made-up id lines and minutes that end in unusual line terminators.
    df = spark.createDataFrame([("25 ",), ("25\u0085",), ("25\n",), ("25",)], "x STRING")
    got = df.select(id_text_status(clean_id_text("x")), minutes_seconds("x")).collect()
    assert [tuple(r) for r in got] == [("invalid", 0), ("invalid", 0), ("ok", 0), ("ok", 1500)]


def test_streaks_of_null_players_are_the_same_on_both_paths(spark):
    ddl = "player_id BIGINT, season BIGINT, game_date DATE, game_id BIGINT, stat_id BIGINT, pts BIGINT"
    day = dt.date(2024, 1, 1)
    rows = [(p, s, day + dt.timedelta(i), i, i, 30 if i < 4 else 1)
            for p, s in ((None, 2024), (1, None), (2, 2024)) for i in range(6)]
    df = spark.createDataFrame(rows, ddl)
    window = lines._streaks(df, 20, 3, "window", 10**6)
    ordered = lines._streaks(df, 20, 3, "ordered", 0)
    assert sorted(map(str, window.collect())) == sorted(map(str, ordered.collect()))
    assert {r.longest_streak for r in ordered.collect()} == {4}


def test_a_page_that_was_given_up_fails_the_run(spark):
    log = spark.createDataFrame(
        [("games", "f", 1, 1, 503), ("games", "f", 1, 2, 200), ("games", "g", 1, 1, None), ("stats", "h", 2, 1, 404)],
        "endpoint STRING, feed STRING, page BIGINT, attempt INT, http_status INT")
    with pytest.raises(RuntimeError, match=r"games\?g page 1$"):
        fetch.require_all_pages(log)
    fetch.require_all_pages(log.where(F.col("feed") != "g"))


def test_applying_landings_again_leaves_the_stored_report(spark, odd, scratch):
    pages = [read_table(spark, odd, name) for name in ("game_pages", "stat_pages")]
    store = f"{scratch}/report_store"
    first = report_store.refresh_report(spark, *pages, store)
    again = report_store.refresh_report(spark, *pages, store)
    assert committed_versions(spark, f"{store}/report") == [1]
    assert {r.change for r in report_store.report_changes(first, again).collect()} == {"same"}
