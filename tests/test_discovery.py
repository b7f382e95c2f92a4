"""Undeclared fields, misspelt names, skylines and player ratings against brute force."""

import random
from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from courtside import schemas
from courtside.operators.ordered import carry_forward
from courtside.operators.skyline import skyline
from courtside.plans import fields, player_ratings, spelling


def test_undeclared_fields_at_any_depth(spark):
    # Made-up bodies for the test.
    bodies = ['{"data":[{"id":1,"t":{"id":1,"new":[1,{"a":null}]},"x":{}},{"id":2,"t":null,"X":"s","ID":true}],"meta":{"n":1},"extra":1.5}',
              '{"data":null,"meta":3}', '{"data":[{"id":null,"t":{"new":"text"}}]}']
    given = spark.createDataFrame([("g", b) for b in bodies] + [("other", '{"z":1}')], "endpoint STRING, body STRING") \
        .select("endpoint", F.parse_json("body").alias("body"))
    declared = {"g": "data array<struct<id:bigint,t:struct<id:bigint>>>, meta struct<n:bigint>"}
    found = fields.undeclared_fields(given, declared)
    assert {(r.path, r.json_type, r.n) for r in found.collect()} == {
        ("extra", "number", 1), ("data.x", "object", 1), ("data.X", "string", 1), ("data.ID", "boolean", 1),
        ("data.t.new", "array", 1), ("data.t.new", "number", 1), ("data.t.new", "object", 1),
        ("data.t.new", "string", 1), ("data.t.new.a", "null", 1)}
    assert sorted(fields.undeclared_fields(given.withColumn("body", F.to_json("body")), declared).collect()) == sorted(found.collect())


def test_undeclared_fields_leave_only_counts(spark):
    # Made-up bodies whose new field holds long texts.
    given = spark.range(200).select(F.lit("g").alias("endpoint"), F.to_json(F.struct(
        F.array_repeat(F.struct(F.repeat(F.lit("x"), 1000).alias("new")), 50).alias("data"))).alias("body"))
    found = fields.undeclared_fields(given, {"g": "data array<struct<id:bigint>>"})
    assert [tuple(r) for r in found.collect()] == [("g", "data.new", "string", 10_000)]


def edits(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_near_names_equal_brute_force(spark):
    rng = random.Random(6)
    known = sorted({"".join(rng.choice("abé") for _ in range(rng.randrange(0, 7))) for _ in range(60)})
    typed = sorted({"".join(rng.choice("abéc") for _ in range(rng.randrange(0, 8))) for _ in range(60)})
    found = spelling.near_names(spark.createDataFrame([(t,) for t in typed], "form STRING"),
                                spark.createDataFrame([(k,) for k in known], "known_form STRING"))
    got = sorted((r.form, r.known_form) for r in found.collect())
    assert got == sorted((t, k) for t, k in product(typed, known) if edits(t, k) <= 2)


def test_suggestion_only_if_one_name_is_close(spark):
    def team(name):
        return (1, None, None, None, None, name, None)
    records = [(1, None, 2021, None, None, None, None, 1, 2, team(a), team(b))
               for a, b in [("Alder Owls", "Birch Foxes"), ("Birch Boxes", None)]]
    pages = spark.createDataFrame([(1, "", 1, None, records, None)], schemas.GAME_PAGES_SCHEMA)
    names = ["alder  owl", "Birch Fxes", "ALDER OWLS", "nobody", None, "", "alder  owl"]
    lists = spark.createDataFrame([(i, 2021, n, None) for i, n in enumerate(names)], schemas.WATCHLISTS_SCHEMA)
    got = {tuple(r) for r in spelling.misspelt_team_names(lists, pages).collect()}
    assert got == {("alder  owl", 2, 1, "Alder Owls"), ("Birch Fxes", 1, 2, None), ("nobody", 1, 0, None), ("", 1, 0, None)}


@pytest.mark.parametrize("top", [4, 40])
def test_skyline_equals_brute_force(spark, top):
    rng = random.Random(top)
    rows = [(rng.randrange(2), *(rng.randrange(top) for _ in range(3))) for _ in range(400)]
    want = {a for a in rows if not any(a[0] == b[0] and a != b and all(y >= x for x, y in zip(a, b)) for b in rows)}
    given = spark.createDataFrame(rows, "g BIGINT, x BIGINT, y BIGINT, z BIGINT").repartition(5)
    got = [tuple(r) for r in skyline(given, "g", ["x", "y", "z"]).collect()]
    assert len(got) == len(want) and set(got) == want


def test_last_value_is_carried_over_blocks(spark):
    values = [None, None, 3, None, None, None, None, None, None, 4, None]
    rows = spark.createDataFrame(list(enumerate(values)), "_g BIGINT, v INT")
    got = [r.v_last for r in carry_forward(rows, "v", block=2).orderBy("_g").collect()]
    assert got == [None, None, 3, 3, 3, 3, 3, 3, 3, 4, 4]


def test_player_ratings_solve_the_penalised_least_squares(spark):
    rng = random.Random(7)
    games, lines = [], []
    for g in range(40):
        games.append((g, None, 2021, None, 4, "Final", None, rng.randrange(60, 120), rng.randrange(60, 120),
                      (1,) + (None,) * 6, (2,) + (None,) * 6))
        lines += [(g, side, side * 10 + p, rng.choice(["30", "12:30", "5", "0:00", ""]))
                  for side in (1, 2) for p in range(6) if rng.random() < 0.7]
    meta = (1, 1, None, 25, 1)
    pages = spark.createDataFrame([(1, "", 1, None, games, meta)], schemas.GAME_PAGES_SCHEMA)
    numbered = spark.createDataFrame([(i, *line) for i, line in enumerate(lines)], "id BIGINT, g BIGINT, t BIGINT, p BIGINT, m STRING")
    stats = numbered.select(F.to_json(F.struct(
        F.lit(1).alias("crawl_id"), F.lit("").alias("feed"), F.lit(1).alias("page"), F.struct(F.lit(1).alias("total_pages")).alias("meta"),
        F.array(F.struct("id", F.col("m").alias("min"), F.struct(F.col("g").alias("id")).alias("game"),
                         F.struct(F.col("p").alias("id")).alias("player"), F.struct(F.col("t").alias("id")).alias("team"))).alias("data"))
    ).alias("j")).select(F.from_json("j", schemas.STAT_PAGES_SCHEMA).alias("r")).select("r.*")
    seconds = {"30": 1800, "12:30": 750, "5": 300, "0:00": 0, "": 0}
    players = sorted({p for _, _, p, m in lines if seconds[m]})
    x = np.zeros((len(games), len(players) + 1))
    x[:, -1] = 1
    for g, side, p, m in lines:
        if seconds[m]:
            x[g, players.index(p)] += (1 if side == 1 else -1) * seconds[m] / 2880
    y = np.array([g[7] - g[8] for g in games], float)
    penalty = np.diag([20.0] * len(players) + [0.0])
    want = np.linalg.solve(x.T @ x + penalty, x.T @ y)
    got = {r.player_id: r.rating for r in player_ratings.player_margin_ratings(pages, stats).collect()}
    assert sorted(got) == players
    assert all(abs(got[p] - w) < 1e-4 for p, w in zip(players, want))
