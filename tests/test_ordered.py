"""Ordered operators: positions, neighbours, and the window variants of the same results."""

import random

import pytest

from courtside.operators.ordered import global_order, with_neighbour
from courtside.plans import games, lines
from courtside.sources.landed import read_table


def test_global_order_with_a_hot_key(spark):
    rng = random.Random(1)
    # One key holds most rows; null keys and repeats of other keys are mixed in.
    rows = [(1, i) for i in range(3000)] + [(rng.choice([None, 2, 3, 4]), 10_000 + i) for i in range(500)]
    rng.shuffle(rows)
    df = spark.createDataFrame(rows, "k BIGINT, v BIGINT")
    got = sorted((r._g, r.k, r.v) for r in global_order(df, ["k", "v"], partitions=6).collect())
    want = sorted(rows, key=lambda r: (r[0] is not None, r[0] if r[0] is not None else 0, r[1]))
    assert [(g, k, v) for g, k, v in got] == [(i, k, v) for i, (k, v) in enumerate(want)]


def test_neighbours_stop_at_group_edges(spark):
    df = spark.createDataFrame([(1, 1, "a"), (1, 2, "b"), (2, 1, "c")], "k BIGINT, v BIGINT, x STRING")
    ordered = global_order(df, ["k", "v"], partitions=2)
    prev = with_neighbour(ordered, ["k"], ["x"], -1, "p_")
    got = {(r.k, r.v): (r.p_x, r.p_found) for r in prev.collect()}
    assert got == {(1, 1): (None, False), (1, 2): ("a", True), (2, 1): (None, False)}


def test_team_form_methods_agree(spark, odd):
    from courtside.plans import model
    from tests.oracle import rows_of_spark
    pages = read_table(spark, odd, "game_pages")
    want = rows_of_spark(model.team_form(pages, method="window"))
    assert rows_of_spark(model.team_form(pages, method="ordered")) == want
    assert rows_of_spark(model.team_form(pages, hot_rows=30)) == want


def test_sums_before(spark):
    from courtside.operators.ordered import sums_before
    df = spark.createDataFrame([(i, float(i % 3)) for i in range(50)], "k BIGINT, v DOUBLE")
    got = sums_before(global_order(df, ["k"], partitions=3), ["v"], block=7)
    want, acc = {}, 0.0
    for i in range(50):
        want[i] = acc
        acc += i % 3
    assert {r.k: r.v_before for r in got.collect()} == want
