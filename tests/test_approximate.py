"""Approximate results checked against exact answers within their promised error."""

import math

import pytest

from courtside import jobs
from tests.oracle import duck

LATEST_LINES = """
WITH lines AS (
  SELECT r.id AS stat_id, r.game.season AS season, r.game.date AS d, fetched_at,
         row_number() OVER (PARTITION BY r.id
                            ORDER BY fetched_at DESC, crawl_id DESC, feed DESC, page DESC) AS rn
  FROM (SELECT *, unnest(data) AS r FROM stat_pages WHERE data IS NOT NULL AND meta IS NOT NULL)
)
SELECT season,
       (epoch_us(fetched_at) - epoch_us(CAST(substr(d, 1, 10) AS DATE)::TIMESTAMP)) / 3.6e9 AS lag
FROM lines WHERE rn = 1
"""


def _rank_ok(sorted_values, value, q, slack=0.01):
    """True when ``value`` occurs at a rank within slack*n of ceil(q*n)."""
    n = len(sorted_values)
    target = math.ceil(q * n)
    ranks = [i + 1 for i, v in enumerate(sorted_values) if math.isclose(v, value, rel_tol=1e-9, abs_tol=1e-9)]
    return any(abs(r - target) <= slack * n + 1e-9 for r in ranks)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_request_latency_percentiles(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    con = duck(folder)
    got = {r.endpoint: r for r in jobs.request_latency_percentiles(spark, folder).collect()}
    rows = con.execute("SELECT endpoint, elapsed_ms FROM fetch_log WHERE http_status = 200").fetchall()
    per = {}
    for e, v in rows:
        per.setdefault(e, []).append(v)
    assert set(got) == set(per)
    for e, values in per.items():
        values.sort()
        r = got[e]
        assert r.n == len(values)
        for q, v in ((0.5, r.p50), (0.95, r.p95), (0.99, r.p99)):
            assert _rank_ok(values, v, q), (e, q, v)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_landing_lag_quantiles(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    per = {}
    for season, lag in duck(folder).execute(LATEST_LINES).fetchall():
        per.setdefault(season, []).append(lag)
    got = {r.season: r for r in jobs.landing_lag_quantiles(spark, folder).collect()}
    assert set(got) == set(per)
    for season, lags in per.items():
        lags = sorted(x for x in lags if x is not None)
        r = got[season]
        assert r.n == len(per[season])
        assert _rank_ok(lags, r.p50, 0.5)
        assert _rank_ok(lags, r.p90, 0.9)


@pytest.mark.parametrize("folder_fixture", ["sf001", "odd"])
def test_distinct_players_approx(spark, request, folder_fixture):
    folder = request.getfixturevalue(folder_fixture)
    exact = duck(folder).execute("""
        SELECT r.game.season, count(DISTINCT r.player.id), count(DISTINCT r.id)
        FROM (SELECT unnest(data) AS r FROM stat_pages WHERE data IS NOT NULL AND meta IS NOT NULL)
        GROUP BY 1""").fetchall()
    got = {r.season: r for r in jobs.distinct_players_approx(spark, folder).collect()}
    assert set(got) == {s for s, _, _ in exact}
    for season, players, lines in exact:
        assert got[season].lines == lines
        assert abs(got[season].players - players) <= 0.02 * players
