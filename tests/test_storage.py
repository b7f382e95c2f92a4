"""Stored-table merges and the file sources and sinks, on small rows built here."""

import datetime as dt
import os

import pytest

from courtside import schemas
from courtside.operators.merge import committed_versions, merge_by_key, read_stored
from courtside.sources import files

T0 = dt.datetime(2024, 1, 1)
DDL = "stat_id BIGINT, pts BIGINT, fetched_at TIMESTAMP"


def test_merge_newer_wins_and_rerun_changes_nothing(spark, scratch):
    table = os.path.join(scratch, "lines")
    first = spark.createDataFrame([(1, 10, T0), (2, 20, T0), (2, 21, T0 + dt.timedelta(1))], DDL)
    merge_by_key(spark, first, table, "stat_id", order=("fetched_at",))
    assert sorted(tuple(r) for r in read_stored(spark, table).collect()) == [
        (1, 10, T0), (2, 21, T0 + dt.timedelta(1))]
    v = committed_versions(spark, table)
    merge_by_key(spark, first, table, "stat_id", order=("fetched_at",))
    assert committed_versions(spark, table) == v
    # A late, older landing never replaces the newer line; a correction does.
    late = spark.createDataFrame([(2, 99, T0), (1, 11, T0 + dt.timedelta(2))], DDL)
    merge_by_key(spark, late, table, "stat_id", order=("fetched_at",))
    assert sorted(tuple(r) for r in read_stored(spark, table).collect()) == [
        (1, 11, T0 + dt.timedelta(2)), (2, 21, T0 + dt.timedelta(1))]


def test_key_list_appends_and_labels_replace(spark, scratch):
    keys = spark.createDataFrame([(5,), (5,), (7,)], "game_id BIGINT")
    path = os.path.join(scratch, "keys")
    files.key_list_sink(keys, "game_id", path)
    files.key_list_sink(keys, "game_id", path)
    assert sorted(r.value for r in files.key_list_scan(spark, path).collect()) == ["5"] * 4 + ["7"] * 2
    labels = os.path.join(scratch, "labels")
    files.label_sink(spark.createDataFrame([("A (ID: 1)",)], "label STRING"), "label", labels)
    files.label_sink(spark.createDataFrame([("B (ID: 2)",)], "label STRING"), "label", labels)
    assert [r.value for r in spark.read.text(labels).collect()] == ["B (ID: 2)"]


def test_json_pages_round_trip_and_failures(spark, scratch):
    root = os.path.join(scratch, "pages")
    os.makedirs(os.path.join(root, "sub"))
    page = '{"data": [{"id": 1, "season": 2021}], "meta": {"total_pages": 1, "current_page": 1}}'
    with open(os.path.join(root, "p1.json"), "w") as f:
        f.write(page + "\n")
    with open(os.path.join(root, "sub", "p2.json"), "w") as f:
        f.write(page.replace('"id": 1', '"id": 2') + "\n")
    with open(os.path.join(root, "ids.txt"), "w") as f:
        f.write("not json\n")
    got = files.json_page_scan(spark, root, schemas.GAME_BODY_SCHEMA)
    assert sorted(r.data[0].id for r in got.collect()) == [1, 2]

    bad = os.path.join(scratch, "bad")
    os.makedirs(bad)
    with open(os.path.join(bad, "p.json"), "w") as f:
        f.write('{"data": [{"id": 1}\n')
    with pytest.raises(Exception):
        files.json_page_scan(spark, bad, schemas.GAME_BODY_SCHEMA).collect()


def test_raw_page_sink_fails_when_folder_exists(spark, scratch):
    rows = spark.createDataFrame([(1, "", 1)], "crawl_id BIGINT, feed STRING, page BIGINT")
    path = os.path.join(scratch, "landed")
    files.raw_page_sink(rows, path)
    with pytest.raises(Exception):
        files.raw_page_sink(rows, path)
    assert spark.read.json(path).count() == 1


@pytest.mark.parametrize("job,table", [
    ("current_games_upsert", "current_games"),
    ("current_stat_lines_upsert", "current_stat_lines"),
    ("team_dimension", "teams_by_landing"),
    ("player_dimension", "players_by_landing"),
])
def test_rerunning_an_upsert_job_changes_nothing(spark, odd, job, table):
    from courtside import jobs
    first = sorted(map(tuple, getattr(jobs, job)(spark, odd).collect()))
    path = jobs.table_dir(spark, table, odd)
    versions = committed_versions(spark, path)
    second = sorted(map(tuple, getattr(jobs, job)(spark, odd).collect()))
    assert versions and committed_versions(spark, path) == versions
    assert first == second


def test_json_pages_infer_a_schema_when_asked(spark, scratch):
    root = os.path.join(scratch, "pages")
    os.makedirs(root)
    with open(os.path.join(root, "p.json"), "w") as f:
        f.write('{"data": [{"id": 7, "status": "Final"}], "meta": {"total_pages": 1}}\n')
    df = files.json_page_scan(spark, root, None)
    assert df.schema["data"].dataType.elementType["id"].dataType.simpleString() == "bigint"
    assert df.first().data[0].status == "Final"


def test_draft_report_file_has_no_header(spark, sf0001):
    import glob

    from courtside import jobs
    from courtside.session import shared_dir
    root = shared_dir(spark).removeprefix("file:")
    before = set(glob.glob(f"{root}/courtside/draft_report/*"))
    report = jobs.draft_report(spark, sf0001)
    (written,) = set(glob.glob(f"{root}/courtside/draft_report/*")) - before
    lines = [line for part in glob.glob(f"{written}/part-*.csv") for line in open(part, encoding="utf-8")]
    assert len(lines) == report.count() > 0
    assert not any(report.columns[0] in line for line in lines)
