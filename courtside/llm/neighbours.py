"""Approximate nearest neighbours by a permutation index.

A vector is represented by the order in which it meets its nearest pivots.  Vectors near each other
see the same pivots in about the same order, so a query compares orders first, by Spearman's
footrule, and vectors only for the best of them.  The index is cut by vectors into blocks, and each
block has an inverted file for every pivot: the vectors that have it among their nearest, with its
place there.  Every vector is in the index.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.rows import map_rows
from courtside.session import cut_lineage

#: Vectors that serve as pivots, and the vectors they are chosen from: those with the lowest hashes.
PIVOTS, PIVOT_SAMPLE = 256, 4096

#: Nearest pivots that represent a vector.
ORDER = 48

#: Share of a block whose vectors are compared after ranking, and the least number of them.
RERANK_SHARE, RERANK_LEAST = 0.2, 512

#: Different vectors in a block of the index, and in a block of queries.
BLOCK = 8192

INDEX = "ids array<array<bigint>>, vectors binary, posted binary, places binary, ends binary, part int"

#: A query vector is known by two 64-bit hashes.
POINTS = "point struct<a: bigint, b: bigint>"


def usable(vectors: DataFrame, id_column: str, vector_column: str) -> DataFrame:
    """``vec_id, vector`` of the rows that take part: with an id and a vector that has a direction."""
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select(F.col(id_column).cast("bigint").alias("vec_id"), F.col(vector_column).cast("array<double>").alias("vector")) \
        .filter(F.col("vec_id").isNotNull() & finite & F.exists("vector", lambda x: x != 0))


def different_vectors(vectors: DataFrame, ids: int) -> DataFrame:
    """Each different vector once, with the ``ids`` smallest ids that have it.

    Copies are equally near to everything, so no more of them can be among the answers.  However
    many copies there are, each task passes on only so many.
    """
    by_id = Window.partitionBy("vector").orderBy("vec_id")
    return vectors.distinct().withColumn("place", F.row_number().over(by_id)).filter(F.col("place") <= ids) \
        .groupBy("vector").agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))


def matrix(vectors: list, size: int) -> np.ndarray:
    """Vectors as rows; shorter ones count as filled up with zeros."""
    out = np.zeros((len(vectors), size))
    for row, vector in zip(out, vectors, strict=True):
        row[: len(vector)] = vector
    return out


def spread_out(vectors: np.ndarray, count: int) -> np.ndarray:
    """Unit vectors of the sample, each as far as can be from those before it.

    So a large group of near copies gives one pivot and not most of them.
    """
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    chosen, nearest = [0], unit @ unit[0]
    while len(chosen) < min(count, len(unit)):
        chosen.append(int(nearest.argmin()))
        nearest = np.maximum(nearest, unit @ unit[chosen[-1]])
    return unit[chosen]


def nearest_pivots(vectors: np.ndarray, pivots: np.ndarray, order: int) -> np.ndarray:
    """The numbers of each vector's nearest pivots by angle, nearest first."""
    return np.argsort(-(vectors @ pivots.T), axis=1, kind="stable")[:, :order]


def build_index(different: DataFrame, pivots: np.ndarray, order: int, block: int) -> DataFrame:
    """Index all vectors; one row for each block, with its vectors and its inverted files."""
    size = pivots.shape[1]

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        ids, held = [], []

        def close() -> tuple:
            vectors = matrix(held, size)
            seen = nearest_pivots(vectors, pivots, order)
            by_pivot = np.argsort(seen.ravel(), kind="stable")
            ends = np.cumsum(np.bincount(seen.ravel(), minlength=len(pivots)))
            return (ids, vectors.tobytes(), (by_pivot // seen.shape[1]).astype(np.int64).tobytes(),
                    (by_pivot % seen.shape[1]).astype(np.int16).tobytes(), ends.astype(np.int64).tobytes(), 0)

        for vector, own_ids in given:
            held.append(vector)
            ids.append(own_ids)
            if len(held) >= block:
                yield close()
                ids, held = [], []
        if held:
            yield close()

    return map_rows(different.select("vector", "ids"), rows, INDEX, batch_rows=1)


def footrule_gains(asked: np.ndarray, posted: np.ndarray, places: np.ndarray, ends: np.ndarray, n: int) -> np.ndarray:
    """Half of how much nearer than without a common pivot each vector's order is to the asked one.

    The footrule distance adds up how far each pivot is from its place in the other order, where a
    missing pivot counts as standing behind all others.  Only the asked pivots' files are read.
    """
    gains, last = np.zeros(n, np.int16), np.int16(len(asked))
    for place, pivot in enumerate(asked.tolist()):
        part = slice(ends[pivot - 1] if pivot else 0, ends[pivot])
        # Half of (last - place) + (last - there) - |there - place|.
        gains[posted[part]] += last - np.maximum(places[part], np.int16(place))
    return gains


def search_block(index: tuple, queries: np.ndarray, asked: np.ndarray, k: int, share: float, least: int) -> Iterator[list[tuple]]:
    """The ``k`` nearest vectors of one index block for each query, as (score, id)."""
    ids, vectors, posted, places, ends = index
    vectors = np.frombuffer(vectors).reshape(len(ids), -1)
    posted, places, ends = (np.frombuffer(b, t) for b, t in ((posted, np.int64), (places, np.int16), (ends, np.int64)))
    wanted = max(least, int(len(ids) * share))
    for query, order in zip(queries, asked, strict=True):
        near = np.arange(len(ids))
        if wanted < len(ids):
            gains = footrule_gains(order, posted, places, ends, len(ids))
            # Vectors that rank equal to the last one wanted are compared too.
            near = np.flatnonzero(gains >= np.partition(gains, -wanted)[-wanted])
        scores = vectors[near] @ query
        if k < len(near):
            keep = scores >= np.partition(scores, -k)[-k]
            near, scores = near[keep], scores[keep]
        found = [(float(s), i) for s, at in zip(scores, near.tolist(), strict=True) for i in ids[at]]
        yield sorted(found, key=lambda hit: (-hit[0], hit[1]))[:k]


def query_blocks(queries: DataFrame, block: int) -> DataFrame:
    """Different queries (``point, vector``) dealt to as few rows as hold about ``block`` each."""
    number = F.pmod("point.a", F.lit(max(1, -(-queries.count() // block)))).alias("number")
    return queries.groupBy(number).agg(F.collect_list(F.struct("point", "vector")).alias("held")) \
        .select("number", F.lit(0).alias("part"), "held")


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
                       vector_column: str = "embedding", pivots: int = PIVOTS, order: int = ORDER,
                       share: float = RERANK_SHARE, least: int = RERANK_LEAST, block: int = BLOCK) -> DataFrame:
    """The ``k`` vectors with the largest inner product for every query, its own id left out.

    ``queries`` are rows of the same layout.  Returns ``query_id, rank`` (from 1), ``vec_id`` and
    ``score``, the inner product in double precision; equal scores go by the smaller id.  Vectors
    that are null, zero, or hold a null or a number that is not finite take no part, nor do rows
    without an id; a repeated row counts once.  Shorter vectors count as filled up with zeros.
    With fewer vectors than ``k`` all are returned, and with none there are no rows.
    """
    spark = vectors.sparkSession
    given = usable(vectors, id_column, vector_column)
    different = cut_lineage(spark, different_vectors(given, k + 1), "different_vectors")
    sample = different.orderBy(F.xxhash64("vector"), "vector").limit(PIVOT_SAMPLE).select("vector").collect()
    if not sample:
        return spark.createDataFrame([], "query_id bigint, rank int, vec_id bigint, score double")
    size = different.agg(F.max(F.size("vector"))).first()[0]
    marks = spread_out(matrix([row.vector for row in sample], size), pivots)
    order = min(order, len(marks))
    index = cut_lineage(spark, build_index(different, marks, order, block), "permutation_index")

    # Queries with the same vector are searched once, in blocks that are broadcast one by one.
    asked = cut_lineage(spark, usable(queries, id_column, vector_column).distinct().withColumn(
        "point", F.struct(F.xxhash64("vector").alias("a"), F.xxhash64("vector", F.lit(1)).alias("b"))), "queries")
    blocks = cut_lineage(spark, query_blocks(asked.select("point", "vector").distinct(), block), "query_blocks")
    hits = None
    for row in blocks.select("number").collect():
        one = F.broadcast(blocks.filter(F.col("number") == row.number).drop("number"))

        def rows(given: Iterator[tuple]) -> Iterator[tuple]:
            for *own, held in given:
                points = matrix([q["vector"] for q in held], size)
                seen = nearest_pivots(points, marks, order)
                for query, found in zip(held, search_block(own, points, seen, k + 1, share, least), strict=True):
                    yield from ((query["point"], -score, vec_id) for score, vec_id in found)

        part = map_rows(index.join(one, "part").drop("part"), rows, f"{POINTS}, away double, vec_id bigint", 20_000)
        hits = part if hits is None else hits.union(part)
    if hits is None:
        hits = spark.createDataFrame([], f"{POINTS}, away double, vec_id bigint")

    nearest = Window.partitionBy("point").orderBy("away", "vec_id")
    best = hits.withColumn("place", F.row_number().over(nearest)).filter(F.col("place") <= k + 1) \
        .groupBy("point").agg(F.sort_array(F.collect_list(F.struct("away", "vec_id"))).alias("found"))
    others = F.filter("found", lambda hit: hit["vec_id"] != F.col("query_id"))
    return asked.select(F.col("vec_id").alias("query_id"), "point").join(best, "point") \
        .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("place", "hit")) \
        .select("query_id", (F.col("place") + 1).alias("rank"), "hit.vec_id", (-F.col("hit.away")).alias("score"))


def neighbour_report(vectors: DataFrame) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector, by id, among all."""
    return nearest_neighbours(vectors, vectors.filter("vec_id % 20 = 0"))
