"""The golden report case: invented teams, games and lines served by an invented API."""

import glob
import json
import os
import sys

from pyspark import cloudpickle

from courtside.plans import acquisition, reports

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _team(i, name):
    return {"id": i, "abbreviation": name[:3].upper(), "city": name.split()[0].rstrip(","),
            "conference": "East", "division": "Atlantic", "full_name": name, "name": name.split()[-1]}


# Invented teams, games and lines for the test.
OWLS, FOXES, BEARS = _team(1, "Alder Owls"), _team(2, "Birch Foxes"), _team(3, "Cedar, Bears")


def _game(gid, home, hs, visitor, vs):
    return {"id": gid, "date": "2021-10-20T00:00:00.000Z", "season": 2021, "postseason": False,
            "period": 4, "status": "Final", "time": "", "home_team_score": hs,
            "visitor_team_score": vs, "home_team": home, "visitor_team": visitor}


GAMES = [_game(10, OWLS, 30, FOXES, 12), _game(11, BEARS, 9, OWLS, 7), _game(12, FOXES, 5, BEARS, 4)]


def _line(sid, gid, team_id, first, last, pts):
    return {"id": sid, "min": "30", "pts": pts, "stl": 2, "game": {"id": gid, "season": 2021},
            "player": {"id": sid, "first_name": first, "last_name": last, "team_id": 5},
            "team": {"id": team_id}}


LINES = [_line(1, 10, 1, "Ann", "Lee", 30), _line(2, 10, 2, "Bo", "Ray Jr.", 12),
         _line(3, 11, 3, "Cy", "Fox", 9), _line(4, 11, 9, "Di", "Orr", 7),
         _line(5, 99, 1, "Ann", "Lee", 8)]


def _body(records):
    return json.dumps({"data": records, "meta": {"total_pages": 1, "current_page": 1,
                                                 "next_page": None, "per_page": 25,
                                                 "total_count": len(records)}})


class LeagueApi:
    def __call__(self, endpoint, query):
        params = dict(p.split("=", 1) for p in query.split("&"))
        if endpoint == "games":
            if "team_ids[]" not in params:
                return 200, _body(GAMES)
            t = int(params["team_ids[]"])
            return 200, _body([g for g in GAMES if t in (g["home_team"]["id"], g["visitor_team"]["id"])])
        g = int(params["game_ids[]"])
        return 200, _body([line for line in LINES if line["game"]["id"] == g])


EXPECTED = {
    "10,Alder Owls,30,Birch Foxes,12,1,Ann Lee,30,Alder Owls,0": 2,
    "10,Alder Owls,30,Birch Foxes,12,2,Bo Ray Jr.,12,Birch Foxes,0": 2,
    '11,"Cedar, Bears",9,Alder Owls,7,3,Cy Fox,9,"Cedar, Bears",0': 1,
    '11,"Cedar, Bears",9,Alder Owls,7,9,Di Orr,7,Alder Owls,0': 1,
}
HEADER = ("game_id,home_team_name,home_team_score,visitor_team_name,visitor_team_score,"
          "team_id,player_name,points,team,nb_steals")


def test_season_report_for_teams_golden_csv(spark, scratch):
    directory, _ = acquisition.fetch.crawl_feeds(
        spark, acquisition.fetch.all_games_feed(spark), LeagueApi(),
        acquisition.schemas.GAME_BODY_SCHEMA, 1, "golden_directory", backoff=0.0)
    names = spark.createDataFrame([("Alder Owls",), ("Birch Foxes",), ("alder owls",)], "team_name STRING")
    out = os.path.join(scratch, "report")
    report = acquisition.season_report_for_teams(spark, names, 2021, directory, LeagueApi(), 2, out, backoff=0.0)
    assert report.columns == list(reports.REPORT_COLUMNS)
    lines = []
    for part in sorted(glob.glob(os.path.join(out, "part-*.csv"))):
        with open(part, encoding="utf-8") as f:
            lines += f.read().splitlines()
    body = [line for line in lines if line != HEADER]
    assert lines.count(HEADER) >= 1
    counts = {}
    for line in body:
        counts[line] = counts.get(line, 0) + 1
    assert counts == EXPECTED


def test_report_fails_on_existing_folder(spark, scratch):
    import pytest
    from courtside.sources.files import csv_sink
    df = spark.createDataFrame([(1,)], "x INT")
    path = os.path.join(scratch, "out")
    csv_sink(df, path)
    with pytest.raises(Exception):
        csv_sink(df, path)
