"""The permutation index against brute force."""

import random

import numpy as np
import pytest

from courtside.llm.neighbours import nearest_neighbours

DDL = "vec_id BIGINT, embedding ARRAY<DOUBLE>, score STRING"


def brute(rows, queries, k):
    held = {(i, tuple(v)) for i, v in rows}
    return {(q, rank, i, score) for q, v in queries for rank, (score, i) in enumerate(
        sorted(((float(np.dot(v, w)), i) for i, w in held if i != q), key=lambda hit: (-hit[0], hit[1]))[:k], 1)}


def rounded(found):
    return {(q, rank, i, round(score, 9)) for q, rank, i, score in found}


@pytest.mark.parametrize("block", [7, 8192])
def test_small_tables_are_answered_exactly(spark, block):
    rng = random.Random(block)
    rows = [(i, [float(rng.randrange(-3, 4)) for _ in range(4)]) for i in range(90)]
    rows = [(i, v) for i, v in rows if any(v)] + [(200 + i, [2.0, 2.0, 2.0, 2.0]) for i in range(40)]
    given = spark.createDataFrame([(*r, "clash") for r in rows + rows[:5]], DDL)
    got = [tuple(r) for r in nearest_neighbours(given, given.filter("vec_id % 5 = 0"), 6, block=block).collect()]
    want = brute(rows, [r for r in rows if r[0] % 5 == 0], 6)
    assert len(got) == len(want) and rounded(got) == rounded(want)


def test_vectors_without_a_direction_take_no_part(spark):
    nan, inf = float("nan"), float("inf")
    odd = [None, [], [0.0, 0.0], [1.0, None], [nan, 1.0], [inf, 1.0]]
    rows = [(i, v, None) for i, v in enumerate(odd)] + [(10, [1.0, 2.0], None), (11, [3.0], None), (None, [1.0, 1.0], None)]
    given = spark.createDataFrame(rows, DDL)
    assert {tuple(r) for r in nearest_neighbours(given, given).collect()} == {(10, 1, 11, 3.0), (11, 1, 10, 3.0)}
    assert nearest_neighbours(given.limit(0), given.limit(0)).collect() == []


def test_recall_on_vectors_without_clusters(spark):
    vectors = np.random.default_rng(4).normal(size=(4000, 32))
    given = spark.createDataFrame([(i, v.tolist(), None) for i, v in enumerate(vectors)], DDL).coalesce(1)
    found = {(r.query_id, r.vec_id) for r in nearest_neighbours(given, given.filter("vec_id % 50 = 0")).collect()}
    want = {(q, i) for q, _, i, _ in brute(list(enumerate(vectors)), [(q, vectors[q]) for q in range(0, 4000, 50)], 20)}
    assert len(found & want) >= 0.9 * len(want)
