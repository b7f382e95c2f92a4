"""A season report that is run again fetches only what changed, and fails as a whole."""

import glob
import json
import os
import sys

import pytest
from pyspark import cloudpickle

from courtside.plans import acquisition, season_update
from courtside.sources.fetch import all_games_feed
from courtside import schemas

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def _body(records):
    return json.dumps({"data": records, "meta": {"total_pages": 1 if records else 0, "total_count": len(records)}})


class League:
    """Made-up API for the test: games as (id, status, home score); final games have two lines."""

    def __init__(self, games, refused=None):
        self.games, self.refused = games, refused

    def __call__(self, endpoint, query):
        if self.refused and self.refused in query:
            return 404, "gone"
        if endpoint == "games":
            return 200, _body([
                {"id": i, "season": 2023, "status": status, "home_team_score": score, "visitor_team_score": 3,
                 "home_team": {"id": 1, "full_name": "Owls"}, "visitor_team": {"id": 2, "full_name": "Foxes"}}
                for i, status, score in self.games])
        game = int(dict(p.split("=", 1) for p in query.split("&"))["game_ids[]"])
        score = next(s for i, status, s in self.games if i == game)
        final = any(i == game and status == "Final" for i, status, _ in self.games)
        return 200, _body([{"id": game * 10 + k, "pts": score, "game": {"id": game}, "team": {"id": 1},
                            "player": {"id": k, "first_name": "A", "last_name": None if k else "B"}}
                           for k in range(2)] if final else [])


def _asked(spark, store):
    log = spark.read.parquet(f"{store}/requests").where("endpoint = 'stats'")
    return sorted((r.crawl_id, int(r.feed.split("=")[-1])) for r in log.collect())


def test_only_changed_games_are_fetched_again(spark, scratch):
    store = f"{scratch}/store"

    def run(crawl, games):
        report = season_update.update_season_report(
            spark, 2023, (1, 2), League(games), crawl, store, f"{scratch}/csv{crawl}", backoff=0.0)
        return sorted((r.stat_id, r.points, r.player_name, r.run) for r in report.collect())

    first = run(1, [(5, "Final", 90), (6, "7:30 PM ET", 0), (7, "Final", 70)])
    assert first == [(50, 90, "A B", 1), (51, 90, None, 1), (70, 70, "A B", 1), (71, 70, None, 1)]
    second = run(2, [(5, "Final", 90), (6, "Final", 80), (7, "Final", 71), (8, "Final", 60)])
    assert [(i, p, n) for i, p, _, n in second] == [
        (50, 90, 1), (51, 90, 1), (60, 80, 2), (61, 80, 2), (70, 71, 2), (71, 71, 2), (80, 60, 2), (81, 60, 2)]
    assert run(3, [(5, "Final", 90), (6, "Final", 80), (7, "Final", 71), (8, "Final", 60)]) == second
    assert _asked(spark, store) == [(1, 5), (1, 6), (1, 7), (2, 6), (2, 7), (2, 8)]
    lines = [line for part in glob.glob(f"{scratch}/csv2/part-*.csv") for line in open(part, encoding="utf-8")]
    assert sum(line.startswith("stat_id,game_id,home_team_name") for line in lines) >= 1


def test_a_refused_request_fails_and_the_next_run_catches_up(spark, scratch):
    store, games = f"{scratch}/store", [(5, "Final", 90), (6, "Final", 80)]
    with pytest.raises(RuntimeError, match="game_ids\\[\\]=6 page 1"):
        season_update.update_season_report(spark, 2023, (1,), League(games, "game_ids[]=6"), 1, store,
                                           f"{scratch}/csv", backoff=0.0)
    assert not os.path.exists(f"{scratch}/csv")
    report = season_update.update_season_report(spark, 2023, (1,), League(games), 2, store, f"{scratch}/csv", backoff=0.0)
    assert report.count() == 4


@pytest.mark.parametrize("refused", ["team_ids[]=1", "game_ids[]=6"])
def test_report_for_teams_fails_without_a_file(spark, scratch, refused):
    games = [(5, "Final", 90), (6, "Final", 80)]
    directory = acquisition.land_feeds(spark, all_games_feed(spark), League(games), schemas.GAME_BODY_SCHEMA, 1, "names")
    names = spark.createDataFrame([("Owls",)], "team_name STRING")
    with pytest.raises(RuntimeError, match="could not be fetched"):
        acquisition.season_report_for_teams(spark, names, 2023, directory, League(games, refused), 2,
                                            f"{scratch}/report", backoff=0.0)
    assert not os.path.exists(f"{scratch}/report")


def test_landing_keeps_whole_bodies_or_nothing(spark, scratch):
    games = [(5, "Final", 90)]
    got = acquisition.land_all_games(spark, League(games), 9, pages_path=f"{scratch}/pages",
                                     bodies_path=f"{scratch}/bodies", backoff=0.0)
    assert [tuple(r) for r in got.collect()] == [(9, "", 1, 1, 1, [5])]
    body = spark.read.parquet(f"{scratch}/bodies").selectExpr("to_json(body) as b").first().b
    assert json.loads(body) == json.loads(League(games)("games", "page=1")[1])
    with pytest.raises(RuntimeError, match="page 1"):
        acquisition.land_all_games(spark, League(games, "page=1"), 9, pages_path=f"{scratch}/none", backoff=0.0)
    assert not os.path.exists(f"{scratch}/none")
