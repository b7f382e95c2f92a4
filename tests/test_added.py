"""Season scoring leaders and career highs against plain Python over the current lines."""

from collections import defaultdict

from courtside import jobs
from tests.oracle import duck

CURRENT = """
SELECT r.id, r.player.id, r.game.id, r.game.season, r.pts, r.reb, r.ast
FROM (SELECT r, row_number() OVER (PARTITION BY r.id
                                   ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) AS rn
      FROM (SELECT *, unnest(data) AS r FROM stat_pages WHERE data IS NOT NULL AND meta IS NOT NULL))
WHERE rn = 1
"""


def test_season_scoring_leaders(spark, odd):
    rows = duck(odd).execute(CURRENT).fetchall()
    totals = defaultdict(lambda: [set(), 0])
    for _, player, game, season, pts, _, _ in rows:
        t = totals[(season, player)]
        t[0].add(game)
        t[1] += pts or 0
    want = {}
    for season in {s for s, _ in totals}:
        ranked = sorted(((-t[1], p, len(t[0]), t[1]) for (s, p), t in totals.items() if s == season),
                        key=lambda x: (x[0], x[1] is not None, x[1] or 0))[:10]
        for i, (_, p, g, pts) in enumerate(ranked, 1):
            want[(season, i)] = (p, g, pts)
    got = {(r.season, r.rank): (r.player_id, r.games, r.pts)
           for r in jobs.season_scoring_leaders(spark, odd).collect()}
    assert got == want


def test_player_career_highs(spark, odd):
    rows = duck(odd).execute(CURRENT).fetchall()
    best = {}
    for sid, player, game, _, pts, reb, ast in rows:
        b = best.setdefault(player, {})
        for name, v in (("pts", pts), ("reb", reb), ("ast", ast)):
            if v is None:
                continue
            cur = b.get(name)
            if cur is None or (v, -sid) > (cur[0], -cur[2]):
                b[name] = (v, game, sid)
    got = {r.player_id: r for r in jobs.player_career_highs(spark, odd).collect()}
    assert set(got) == set(best)
    for p, b in best.items():
        r = got[p]
        for name, (value, game) in (("pts", (r.max_pts, r.max_pts_game_id)),
                                    ("reb", (r.max_reb, r.max_reb_game_id)),
                                    ("ast", (r.max_ast, r.max_ast_game_id))):
            assert (value, game) == (b[name][:2] if name in b else (None, None)), (p, name)


FINALS = """
SELECT r.id, r.season, CAST(substr(r.date, 1, 10) AS DATE), r.home_team.id, r.visitor_team.id,
       r.home_team_score, r.visitor_team_score
FROM (SELECT r, row_number() OVER (PARTITION BY r.id
                                   ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) AS rn
      FROM (SELECT *, unnest(data) AS r FROM game_pages WHERE data IS NOT NULL AND meta IS NOT NULL))
WHERE rn = 1 AND r.status = 'Final'
"""


def test_team_rest_days(spark, odd):
    games = duck(odd).execute(FINALS).fetchall()
    sides = sorted([(h, d, g, "home") for g, _, d, h, _, _, _ in games]
                   + [(v, d, g, "visitor") for g, _, d, _, v, _, _ in games],
                   key=lambda x: (x[0] is not None, x[0] or 0, x[1] is not None, x[1] or 0, x[2], x[3]))
    rest = {}
    for i, (team, day, game, side) in enumerate(sides):
        prev = sides[i - 1] if i > 0 else None
        if prev is not None and prev[0] == team and day is not None and prev[1] is not None:
            rest[(game, side)] = (day - prev[1]).days
    want = defaultdict(lambda: [0, 0])
    for g, season, _, _, _, hs, vs in games:
        if (g, "home") in rest and (g, "visitor") in rest:
            b = max(-3, min(3, rest[(g, "home")] - rest[(g, "visitor")]))
            want[(season, b)][0] += 1
            want[(season, b)][1] += int(hs is not None and vs is not None and hs > vs)
    got = {(r.season, r.rest_advantage): [r.games, r.home_wins]
           for r in jobs.team_rest_days(spark, odd).collect()}
    assert got == dict(want)
