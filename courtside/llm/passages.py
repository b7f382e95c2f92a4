"""Substring deduplication: long passages that repeat an earlier document, found by super-k-mers.

A window is ``WINDOW`` consecutive words.  Its minimiser is the run of ``MINIMISER`` words in it
with the lowest hash.  Equal windows have equal minimisers, so all copies of a window meet in the
bucket of theirs.  Neighbouring windows mostly share their minimiser and travel as one packed
string, in which the bucket's sorting finds every window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.llm.rows import map_rows, utf8
from courtside.session import cut_lineage

WINDOW = 50
MINIMISER = 24

#: Strings that one bucket sorts, at most; the windows of fuller buckets travel one by one.
BUCKET_STRINGS = 2000

#: Windows that one bucket sorts, at most.  That many strings have no more, unless a minimiser
#: comes back within them, as in a text that repeats one word.
BUCKET_WINDOWS = BUCKET_STRINGS * (WINDOW - MINIMISER + 1)

#: Bits of the filters that tell which minimisers repeat, 16 MB each at any size of corpus.
FILTER_BITS = 1 << 27

#: Odd multipliers, one for each word of a minimiser.
MULTIPLIERS = np.random.default_rng(11).integers(1 << 62, size=MINIMISER, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def super_kmers(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of windows with one minimiser: first window, one past the last, minimiser hash."""
    if len(words) < WINDOW:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    hashes = np.frombuffer(b"".join(map(xxhash.xxh3_64_digest, words)), np.uint64)
    grams = np.zeros(len(words) - MINIMISER + 1, np.uint64)
    for i, multiplier in enumerate(MULTIPLIERS):
        grams += hashes[i : i + len(grams)] * multiplier
    grams ^= grams >> np.uint64(31)
    grams *= np.uint64(0x9E3779B97F4A7C15)
    span, held = WINDOW - MINIMISER + 1, 1
    while held < span:  # the minimum over a growing stretch of positions
        step = min(held, span - held)
        grams = np.minimum(grams[:-step], grams[step:])
        held += step
    first = np.flatnonzero(np.concatenate([[True], grams[1:] != grams[:-1]]))
    return first, np.append(first[1:], len(grams)), grams[first].view(np.int64)


def bit(minimiser: np.ndarray) -> np.ndarray:
    return minimiser & (FILTER_BITS - 1)


def filter_bits(minimisers: DataFrame) -> bytes:
    """A bitmap of ``FILTER_BITS`` bits with those of the given minimisers set."""
    place = (F.col("minimiser").bitwiseAND(FILTER_BITS - 1) + 1).alias("place")
    chunks = (
        minimisers.select(place)
        .groupBy(F.expr("bitmap_bucket_number(place)").alias("chunk"))
        .agg(F.expr("bitmap_construct_agg(bitmap_bit_position(place))").alias("bits"))
    )
    bits = bytearray(FILTER_BITS // 8)
    for chunk, held in chunks.collect():
        bits[(chunk - 1) * 4096 : chunk * 4096] = held
    return bytes(bits)


def is_set(bits: bytes, minimisers: np.ndarray) -> np.ndarray:
    at = bit(minimisers)
    return np.frombuffer(bits, np.uint8)[at >> 3] >> (at & 7).astype(np.uint8) & 1 == 1


def text_key(column: str = "text") -> Column:
    """Tells the texts of one ``doc_id`` apart, should it repeat."""
    return F.xxhash64(column).alias("text_key")


def windows_seen_before(strings: list[tuple]) -> Iterator[tuple]:
    """Sort all windows of a bucket's strings; yield runs of those with an earlier document."""
    windows = []
    for number, (_, doc_id, *_, packed) in enumerate(strings):
        sizes = np.cumsum([len(w) + 1 for w in packed.split(b" ")]).tolist()
        for i, (a, b) in enumerate(zip([0, *sizes], sizes[WINDOW - 1 :], strict=False)):
            windows.append((packed[a : b - 1], doc_id, number, i))
    windows.sort()
    repeated: dict[int, list[int]] = {}
    window, first = None, None
    for text, doc_id, number, i in windows:
        if text != window:
            window, first = text, doc_id
        elif doc_id > first:
            repeated.setdefault(number, []).append(i)
    for number, found in repeated.items():
        _, doc_id, key, start, *_ = strings[number]
        yield from ((doc_id, key, start + a, start + b + WINDOW - 1) for a, b in runs(sorted(found)))


def runs(numbers: list[int]) -> Iterator[tuple[int, int]]:
    """Consecutive numbers as (first, one past the last)."""
    start = None
    for previous, n in zip([None, *numbers], numbers, strict=False):
        if start is None or n != previous + 1:
            if start is not None:
                yield start, previous + 1
            start = n
    if start is not None:
        yield start, numbers[-1] + 1


def single_windows(words: list[bytes], first: int, last: int) -> Iterator[tuple[int, int, bytes]]:
    """Start, end and 128-bit hash of the windows from ``first`` to before ``last``.

    Equal windows that overlap or touch give one row, so a text that repeats a few words has few.
    """
    spans: dict[bytes, tuple[int, int]] = {}
    for i in range(first, last):
        digest = xxhash.xxh128_digest(b" ".join(words[i : i + WINDOW]))
        start, end = spans.get(digest, (i, i))
        if i > end:
            yield start, end, digest
            start = i
        spans[digest] = start, i + WINDOW
    for digest, (start, end) in spans.items():
        yield start, end, digest


def repeated_passages(documents: DataFrame) -> DataFrame:
    """Word spans of windows that also start in a document with a smaller id.

    Returns ``doc_id, text_key, start, end``; spans may overlap.  Rows without an id take no part.

    First all minimisers are counted.  Those of a single document cannot belong to a repeated
    window; two bitmaps of fixed size carry that to the tasks, where a false positive only costs
    some work.  Buckets of up to ``BUCKET_STRINGS`` strings and ``BUCKET_WINDOWS`` windows are
    sorted.  For the few minimisers beyond, such as those of a passage in a third of all documents
    or of long texts that repeat one word, each window goes by its own 128-bit hash, and Spark's
    partial minimum finds its first document without gathering it.
    """
    spark = documents.sparkSession
    texts = documents.filter("doc_id IS NOT NULL").select("doc_id", text_key(), utf8("text"))

    def minimisers(given: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, _, text in given:
            first, last, found = super_kmers(text.split())
            yield from ((m, doc_id, n) for m, n in zip(found.tolist(), (last - first).tolist(), strict=True))

    shared = cut_lineage(
        spark,
        map_rows(texts, minimisers, "minimiser bigint, doc_id bigint, windows bigint", 20_000)
        .groupBy("minimiser")
        .agg(
            F.min("doc_id").alias("low"),
            F.max("doc_id").alias("high"),
            F.count("*").alias("n"),
            F.sum("windows").alias("windows"),
        )
        .filter("low < high")
        .select("minimiser", "n", "windows"),
        "shared_minimisers",
    )
    repeated = spark.sparkContext.broadcast(filter_bits(shared))
    full = (F.col("n") > BUCKET_STRINGS) | (F.col("windows") > BUCKET_WINDOWS)
    crowded = spark.sparkContext.broadcast(filter_bits(shared.filter(full)))

    def strings(given: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, key, text in given:
            words = text.split()
            first, last, found = super_kmers(words)
            kept = np.flatnonzero(is_set(repeated.value, found))
            alone = is_set(crowded.value, found[kept])
            for k, single in zip(kept.tolist(), alone.tolist(), strict=True):
                a, b = int(first[k]), int(last[k])
                if single:
                    for start, end, digest in single_windows(words, a, b):
                        yield None, doc_id, key, start, end, digest, None
                else:
                    end = b + WINDOW - 1
                    yield int(found[k]), doc_id, key, a, end, None, b" ".join(words[a:end])

    packed = cut_lineage(
        spark,
        map_rows(
            texts,
            strings,
            "minimiser bigint, doc_id bigint, text_key bigint, start int, end int, digest binary, words binary",
        ),
        "packed_windows",
    )

    def sort_buckets(given: Iterator[tuple]) -> Iterator[tuple]:
        held: list[tuple] = []
        windows = 0
        for row in given:
            much = len(held) > BUCKET_STRINGS // 4 or windows > BUCKET_WINDOWS // 4
            if much and row[0] != held[-1][0]:
                yield from windows_seen_before(held)
                held, windows = [], 0
            held.append(row)
            windows += row[4] - row[3] - WINDOW + 1
        yield from windows_seen_before(held)

    spans = "doc_id bigint, text_key bigint, start int, end int"
    sorted_out = map_rows(
        packed.filter("digest IS NULL").repartition("minimiser").sortWithinPartitions("minimiser"),
        sort_buckets,
        spans,
    )
    singles = packed.filter("digest IS NOT NULL").select("digest", "doc_id", "text_key", "start", "end")
    first = singles.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    seen = (
        singles.join(first, "digest")
        .filter("doc_id > first_id")
        .select("doc_id", "text_key", "start", "end")
    )
    return sorted_out.union(seen)


def remove_repeats(documents: DataFrame) -> DataFrame:
    """What is left of each document without the passages that an earlier one has.

    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``kept``, the other words joined by single
    spaces.  A word goes if any window over it also starts in a document with a smaller id; all
    windows are judged on the given texts.  A null text has no words.  Each row gives one row,
    and repeated rows of one id do not count as copies of each other.
    """
    spans = cut_lineage(
        documents.sparkSession,
        repeated_passages(documents)
        .groupBy("doc_id", "text_key")
        .agg(F.collect_set(F.struct("start", "end")).alias("spans")),
        "repeated_spans",
    )

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, repeats in given:
            words, removed = text.split(), 0
            if repeats:
                gone = np.zeros(len(words), bool)
                for span in repeats:
                    gone[span["start"] : span["end"]] = True
                removed = int(gone.sum())
                words = [words[i] for i in np.flatnonzero(~gone).tolist()]
            yield doc_id, len(words) + removed, removed, b" ".join(words).decode()

    given = documents.select("doc_id", text_key(), utf8("text")).join(spans, ["doc_id", "text_key"], "left")
    return map_rows(
        given.select("doc_id", "text", "spans"),
        rows,
        "doc_id bigint, n_words bigint, n_removed bigint, kept string",
    )


def repeat_report(documents: DataFrame) -> DataFrame:
    """``remove_repeats`` with the SHA-256 of the kept text in its place."""
    return remove_repeats(documents).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")
    )
