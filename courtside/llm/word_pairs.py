"""A model of all word pairs of a corpus, and what each text gains and costs under it.

A pair's probability is its count in other texts, smoothed with the frequency of its second word.
There are about as many different pairs as words, so the model is too large to be sent to every
task.  Each text's pairs go to the part of the model that their hash names instead, are counted
there in sorted arrays, and only one sum for each text and part comes back.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from zlib import crc32

import numpy as np
import pyarrow as pa
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.rows import map_rows, utf8

#: Words are counted by so many hashes, and tasks' counts are added up in blocks of so many.
WORDS, BLOCK = 1 << 20, 1 << 13

#: Pairs of a part of the model, about, and pairs that a task sends out at once.
PART_PAIRS, CHUNK = 4_000_000, 2_000_000

#: What the frequency of the second word weighs, in pairs.
PRIOR = 50.0

#: A word's log frequency is sent in four bits, in steps of this size.
STEP = 1.25

#: The most texts of a chunk, whose numbers have 16 bits, as those of the parts.
CHUNK_TEXTS = (1 << 16) - 1

#: Sums come back in steps of this size.
GAIN_STEP = 0.25


def text_pairs(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A text's different pairs of neighbouring words: both words' hashes and the pair's."""
    words = text.split()
    hashes = np.fromiter(map(crc32, words), np.uint64, len(words))
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) * np.uint64(0xD6E8FEB86659FD93)
    pairs = (pairs ^ pairs >> np.uint64(32)) * np.uint64(0xD6E8FEB86659FD93)
    pairs, first = np.unique(pairs ^ pairs >> np.uint64(32), return_index=True)
    hashes = (hashes % np.uint64(WORDS)).astype(np.int64)
    return hashes[first], hashes[first + 1], pairs


def pack(numbers: np.ndarray) -> bytes:
    return pa.compress(numbers.tobytes(), "zstd", asbytes=True)


def unpack(data: bytes, n: int, kind: type) -> np.ndarray:
    return np.frombuffer(pa.decompress(data, n * np.dtype(kind).itemsize, "zstd", asbytes=True), kind)


def count_words(documents: DataFrame) -> np.ndarray:
    """How many pairs of all texts each hashed word begins, and how many it ends."""

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(2 * WORDS, np.int64)
        held, size = [], 0
        for (text,) in given:
            firsts, seconds, _ = text_pairs(text)
            held += [firsts, seconds + WORDS]
            size += len(firsts)
            if size > CHUNK:
                counts += np.bincount(np.concatenate(held), minlength=2 * WORDS)
                held, size = [], 0
        if held:
            counts += np.bincount(np.concatenate(held), minlength=2 * WORDS)
        yield from ((i, pack(block)) for i, block in enumerate(counts.reshape(-1, BLOCK)))

    def add(given: Iterator[tuple]) -> Iterator[tuple]:
        for i, group in groupby(given, key=lambda row: row[0]):
            yield i, pack(sum(unpack(data, BLOCK, np.int64) for _, data in group))

    schema = "block int, counts binary"
    blocks = map_rows(documents.select(utf8("text")), rows, schema, 64)
    added = map_rows(blocks.repartition("block").sortWithinPartitions("block"), add, schema, 64)
    counts = np.zeros((2 * WORDS // BLOCK, BLOCK), np.int64)
    for i, data in added.collect():  # one row for each block
        counts[i] = unpack(data, BLOCK, np.int64)
    return counts.reshape(2, WORDS)


def pair_gains(codes: np.ndarray, tags: np.ndarray) -> np.ndarray:
    """Log of each pair's smoothed count over that of a pair that no other text has.

    ``codes`` have a pair's hash in the upper 28 bits and its second word's frequency in the lower
    four.  Texts with the same tag are taken for copies of one text, which tell nothing of each other.
    """
    keys = (codes >> np.uint32(4)).astype(np.uint64) << np.uint64(8) | tags
    order = np.argsort(keys)
    keys = keys[order]

    def sizes(values: np.ndarray) -> np.ndarray:
        starts = np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]]))
        lengths = np.diff(np.append(starts, len(values)))
        return np.repeat(lengths, lengths)

    gains = np.empty(len(codes))
    gains[order] = sizes(keys >> np.uint64(8)) - sizes(keys)
    return np.log1p(gains * np.exp((codes & np.uint32(15)) * STEP) / PRIOR)


def score_pairs(documents: DataFrame) -> DataFrame:
    """``text_key, pair_gain, pair_perplexity`` of every different text with two words or more.

    The gain is what its pairs are likelier, for being pairs of other texts too, than their second
    words alone; the perplexity is the negative log probability.  Both are means over its pairs.
    """
    spark = documents.sparkSession
    firsts, seconds = count_words(documents)
    total = max(1, int(seconds.sum()))
    parts = min(-(-total // PART_PAIRS), 1 << 16)
    # The log probability of a pair that no other text has, by its words; and the frequency's step.
    alone = np.log(np.maximum(seconds, 1) / total)
    given = spark.sparkContext.broadcast((
        np.log(firsts + PRIOR).astype(np.float32), alone.astype(np.float32),
        np.clip(np.rint(-alone / STEP), 0, 15).astype(np.uint64)))

    def send(rows: Iterator[tuple]) -> Iterator[tuple]:
        context, word, steps = given.value
        number, held, size = TaskContext.get().partitionId() << 32, [], 0

        def chunk() -> Iterator[tuple]:
            keys, costs, lengths = zip(*((k, c, len(p)) for k, c, p in held), strict=True)
            sent = np.concatenate([p for _, _, p in held])
            part = (sent >> np.uint64(32)) % np.uint64(parts)
            texts = np.repeat(np.arange(len(held), dtype=np.uint64), lengths)
            sent = np.sort(part << np.uint64(48) | texts << np.uint64(32) | sent & np.uint64(0xFFFFFFFF))
            edges = np.append(np.searchsorted(sent, np.arange(parts, dtype=np.uint64) << np.uint64(48)), len(sent))
            tags = np.array([k[0] for k in keys], np.uint8)
            # Negative parts only spread the chunks' own rows.
            own = np.array([lengths, costs], np.float64).tobytes()
            yield number, -1 - TaskContext.get().partitionId(), len(held), b"".join(keys), own, b""
            for i in np.flatnonzero(np.diff(edges)).tolist():
                found = sent[edges[i] : edges[i + 1]]
                of = (found >> np.uint64(32) & np.uint64(0xFFFF)).astype(np.int64)
                counts = np.bincount(of, minlength=len(held)).astype(np.uint32)
                yield number, i, len(held), found.astype(np.uint32).tobytes(), pack(counts), tags[counts > 0].tobytes()

        for (text,) in rows:
            first, second, pairs = text_pairs(text)
            if not len(pairs):
                continue
            cost = float((context[first] - np.log(PRIOR) - word[second]).sum())
            # The upper half names the part, 28 other bits the pair within it.
            pairs = pairs & ~np.uint64(15) | steps[second]
            held.append((xxhash.xxh3_128_digest(text), cost, pairs))
            size += len(pairs)
            if size >= CHUNK or len(held) == CHUNK_TEXTS:
                yield from chunk()
                number, held, size = number + 1, [], 0
        if held:
            yield from chunk()

    def count(rows: Iterator[tuple]) -> Iterator[tuple]:
        for part, group in groupby(rows, key=lambda row: row[1]):
            if part < 0:
                yield from (row[:5] for row in group)
                continue
            held = list(group)
            counts = [unpack(row[4], row[2], np.uint32) for row in held]
            tags = np.concatenate([
                np.repeat(np.frombuffer(row[5], np.uint8), n[n > 0]) for row, n in zip(held, counts, strict=True)])
            gains = pair_gains(np.frombuffer(b"".join(row[3] for row in held), np.uint32), tags)
            at = 0
            for (number, _, texts, codes, _, _), n in zip(held, counts, strict=True):
                end = at + len(codes) // 4
                sums = np.bincount(np.repeat(np.arange(texts), n), gains[at:end], texts)
                at = end
                if sums.any():
                    yield number, part, texts, pack(np.rint(sums / GAIN_STEP).astype(np.uint32)), b""

    def add(rows: Iterator[tuple]) -> Iterator[tuple]:
        for _, group in groupby(rows, key=lambda row: row[0]):
            # The chunk's own row comes first.
            _, _, texts, keys, own = next(group)
            lengths, costs = np.frombuffer(own, np.float64).reshape(2, texts)
            gains = np.zeros(texts)
            for row in group:
                gains += unpack(row[3], texts, np.uint32) * GAIN_STEP
            scores = zip((gains / lengths).tolist(), ((costs - gains) / lengths).tolist(), strict=True)
            yield from ((keys[16 * i : 16 * i + 16], *score) for i, score in enumerate(scores))

    sent = map_rows(documents.select(utf8("text")), send,
                    "chunk bigint, part int, texts int, codes binary, counts binary, tags binary", 8)
    counted = map_rows(sent.repartition(max(parts, 8), "part").sortWithinPartitions("part"), count,
                       "chunk bigint, part int, texts int, gains binary, own binary", 8)
    scored = map_rows(counted.repartition("chunk").sortWithinPartitions("chunk", "part"), add,
                      "text_key binary, pair_gain double, pair_perplexity double")
    return scored.groupBy("text_key").agg(
        F.max("pair_gain").alias("pair_gain"), F.min("pair_perplexity").alias("pair_perplexity"))
