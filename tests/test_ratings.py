"""Elo ratings against a plain loop over the same final games."""

import math

import pytest

from courtside.plans import ratings
from courtside.sources.landed import read_table
from tests.oracle import duck

FINALS = """
SELECT CAST(substr(r.date, 1, 10) AS DATE) AS d, r.id, r.home_team.id, r.visitor_team.id,
       r.home_team_score, r.visitor_team_score
FROM (SELECT r, row_number() OVER (PARTITION BY r.id
                                   ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) AS rn
      FROM (SELECT *, unnest(data) AS r FROM game_pages WHERE data IS NOT NULL AND meta IS NOT NULL))
WHERE rn = 1 AND r.status = 'Final'
ORDER BY d, r.id
"""


def _loop(rows):
    rating, games = {}, {}
    for _, _, h, v, hs, vs in rows:
        rh, rv = rating.get(h, 1500.0), rating.get(v, 1500.0)
        e = 1 / (1 + 10 ** ((rv - rh) / 400))
        s = 1.0 if hs > vs else 0.0 if hs < vs else 0.5
        rating[h], rating[v] = rh + 20 * (s - e), rv - 20 * (s - e)
        games[h], games[v] = games.get(h, 0) + 1, games.get(v, 0) + 1
    return rating, games


@pytest.mark.parametrize("chunk_rows", [1_000_000, 97])
def test_elo_matches_loop(spark, odd, chunk_rows):
    want_rating, want_games = _loop(duck(odd).execute(FINALS).fetchall())
    got = {r.team_id: r for r in ratings.elo_ratings(
        spark, read_table(spark, odd, "game_pages"), chunk_rows=chunk_rows).collect()}
    assert set(got) == set(want_rating)
    for t, r in got.items():
        assert math.isclose(r.rating, want_rating[t], rel_tol=1e-12, abs_tol=1e-9)
        assert r.games == want_games[t]


@pytest.mark.parametrize("chunk_rows", [1_000_000, 61])
def test_pre_game_ratings_match_loop(spark, odd, chunk_rows):
    rows = duck(odd).execute(FINALS).fetchall()
    rating, want = {}, {}
    for _, gid, h, v, hs, vs in rows:
        rh, rv = rating.get(h, 1500.0), rating.get(v, 1500.0)
        e = 1 / (1 + 10 ** ((rv - rh) / 400))
        want[gid] = (rh, rv, e)
        s = 1.0 if hs > vs else 0.0 if hs < vs else 0.5
        rating[h], rating[v] = rh + 20 * (s - e), rv - 20 * (s - e)
    got = {r.game_id: (r.home_rating, r.visitor_rating, r.home_win_expectancy)
           for r in ratings.elo_game_ratings(spark, read_table(spark, odd, "game_pages"),
                                             chunk_rows=chunk_rows).collect()}
    assert set(got) == set(want)
    for g, w in want.items():
        assert all(math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-9) for a, b in zip(got[g], w)), g
