"""SimHash near-duplicates: exact comparison of all fingerprints, tile by tile."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.components import connected_components
from courtside.llm.rows import map_rows, utf8
from courtside.session import cut_lineage

#: Fingerprints in a tile, about; two tiles of 8-byte fingerprints are compared in one go.
TILE = 32_768

#: Rows of a tile that are compared with another tile at once.
STRIP = 64

#: Shingles whose bits are added up at once.
CHUNK = 65_536

SEED = 42

LOWER = bytes(range(65)) + bytes(range(97, 123)) + bytes(range(91, 256))


def fingerprint(text: bytes, shingle_words: int) -> int:
    """64 bits, each set if more than half of the shingles' hashes have it set.

    Words are lower-cased in A-Z and shingles, repeats included, are joined by single spaces.
    A text of fewer words is one shingle; a text without words has fingerprint 0.
    """
    words = text.translate(LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    n = max(1, len(words) - shingle_words + 1)
    last = ends[-n:].tolist()
    first = [0, *(ends[: n - 1] + 1).tolist()]
    hash64 = xxhash.xxh64_digest
    votes = np.zeros(64, np.int64)
    for at in range(0, n, CHUNK):
        hashes = b"".join(
            [hash64(joined[a:b], SEED) for a, b in zip(first[at : at + CHUNK], last[at : at + CHUNK], strict=True)]
        )
        bits = np.unpackbits(np.frombuffer(hashes, np.uint8).reshape(-1, 8), axis=1)
        votes += bits.sum(axis=0, dtype=np.int32)
    return int.from_bytes(np.packbits(votes * 2 > n).tobytes(), "big")


def fingerprints(documents: DataFrame, shingle_words: int) -> DataFrame:
    """``doc_id`` and ``fingerprint``, a signed 64-bit number, of every row."""

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in given:
            value = fingerprint(text, shingle_words)
            yield doc_id, value - (value >> 63 << 64)

    return map_rows(documents.select("doc_id", utf8("text")), rows, "doc_id bigint, fingerprint bigint")


def quarters(values: np.ndarray) -> np.ndarray:
    """Population counts of the four 16-bit quarters of each fingerprint."""
    return np.bitwise_count(values.view(np.uint16).reshape(-1, 4)).astype(np.int8)


def ordered(tile: bytes) -> tuple[np.ndarray, np.ndarray]:
    """A tile's fingerprints sorted by their quarters' population counts, and those counts."""
    values = np.frombuffer(tile, np.uint64)
    counts = quarters(values)
    order = np.lexsort(counts.T)
    return values[order], counts[order]


def tile_links(left: bytes, right: bytes, radius: int) -> Iterator[tuple[int, int]]:
    """Links between the fingerprints of two tiles that join all that are within ``radius`` bits.

    Every pair whose population counts, whole or by quarters, allow the radius is compared by
    exclusive-or and bit count.  Within a group of many close fingerprints not all pairs are
    returned, but for each new connection one link, so the rows stay in proportion to the tiles.
    """
    (a, a_counts), (b, b_counts) = ordered(left), ordered(right)
    names_a, names_b = np.arange(len(a)), np.arange(len(b)) + len(a)
    if left == right:
        names_b = names_a
    group = np.arange(len(a) + len(b))
    for at in range(0, len(a), STRIP):
        strip, counts = a[at : at + STRIP], a_counts[at : at + STRIP]
        apart = np.maximum(b_counts - counts.max(axis=0), 0) + np.maximum(counts.min(axis=0) - b_counts, 0)
        near = np.flatnonzero(apart.sum(axis=1) <= radius)
        close = np.bitwise_count(strip[:, None] ^ b[near][None, :]) <= radius
        for row in np.flatnonzero(close.any(axis=1)):
            me, others = names_a[at + row], near[close[row]]
            found, where = np.unique(group[names_b[others]], return_index=True)
            for other_group, k in zip(found, where, strict=True):
                if other_group != group[me]:
                    yield int(strip[row]), int(b[others[k]])
                    group[group == other_group] = group[me]


def fingerprint_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links ``a, b`` between distinct fingerprints that join all within ``radius`` bits.

    Fingerprints are cut into tiles of one population count each.  Tiles are paired by an
    equi-join on that count, for counts that differ by the radius at most; other pairs of tiles
    cannot hold a link and are never formed.
    """
    counted = distinct.select("fingerprint", F.bit_count("fingerprint").alias("ones"))
    # At most 65 rows: one for each population count.
    cuts = counted.groupBy("ones").agg(F.ceil(F.count("*") / TILE).alias("cuts"))
    tiles = (
        counted.join(F.broadcast(cuts), "ones")
        .withColumn("cut", F.expr("pmod(xxhash64(fingerprint), cuts)"))
        .groupBy("ones", "cut")
        .agg(F.collect_list("fingerprint").alias("held"))
    )

    def pack(given: Iterator[tuple]) -> Iterator[tuple]:
        for ones, cut, held in given:
            yield ones, cut, np.array(held, np.int64).tobytes()

    tiles = cut_lineage(
        distinct.sparkSession, map_rows(tiles, pack, "ones int, cut bigint, tile binary", 16), "tiles"
    )
    right = tiles.select(
        F.explode(F.sequence(F.col("ones") - radius, F.col("ones"))).alias("other_ones"),
        F.struct("ones", "cut").alias("other"),
        F.col("tile").alias("other_tile"),
    )
    pairs = (
        tiles.join(right, F.col("ones") == F.col("other_ones"))
        .filter(F.struct("ones", "cut") <= F.col("other"))
        .select("tile", "other_tile")
        .repartition(F.xxhash64("tile", "other_tile"))
    )

    def compare(given: Iterator[tuple]) -> Iterator[tuple]:
        for left, other in given:
            for a, b in tile_links(left, other, radius):
                yield a - (a >> 63 << 64), b - (b >> 63 << 64)

    return map_rows(pairs, compare, "a bigint, b bigint")


def near_duplicates(documents: DataFrame, shingle_words: int = 3, radius: int = 3) -> DataFrame:
    """Group documents whose fingerprints are linked, directly or through others.

    Returns ``doc_id``, ``fingerprint`` as 16 hexadecimal digits and ``component_id``, the
    smallest ``doc_id`` of the group.  Texts without words, nulls too, share fingerprint 0.
    Every row gives one row; a group whose ids are all null has a null ``component_id``.
    """
    spark = documents.sparkSession
    prints = cut_lineage(spark, fingerprints(documents, shingle_words), "fingerprints")
    groups = cut_lineage(
        spark, prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprint_groups"
    )
    roots = connected_components(fingerprint_links(groups.select("fingerprint"), radius))
    linked = groups.join(roots, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("root", "fingerprint").alias("root")
    )
    smallest = linked.groupBy("root").agg(F.min("first_id").alias("component_id"))
    members = cut_lineage(spark, linked.join(smallest, "root").select("fingerprint", "component_id"), "members")
    return prints.join(members, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
