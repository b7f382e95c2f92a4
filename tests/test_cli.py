"""The command-line runner lists the jobs and writes a job's result."""

import os

from courtside import __main__ as cli


def test_lists_every_job(capsys):
    assert cli.main(["--list"]) == 0
    names = {line.split(":")[0] for line in capsys.readouterr().out.splitlines()}
    assert {"box_score_report", "team_season_records", "streaming_fetch_monitor"} <= names


def test_runs_a_job(spark, sf0001, scratch):
    out = os.path.join(scratch, "records")
    assert cli.main(["team_season_records", sf0001, out]) == 0
    assert spark.read.parquet(out).count() > 0
