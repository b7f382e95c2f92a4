"""Word order: how much likelier a text's neighbouring words are as pairs than its distant words.

Frequent words are mostly short, so words of up to four bytes are told apart, by hash, and longer
ones by their first and last characters.  That gives few kinds of words, and a model of their
pairs that stays small whatever the corpus, yet knows that a capital follows a full stop and that
"of the" is usual and "the of" is not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.quality_model import CLASSES
from courtside.llm.rows import map_rows, utf8

#: Bytes of a word that is told apart, kinds of such words, and kinds of all words.
SHORT, SHORT_KINDS = 4, 960
KINDS = SHORT_KINDS + 64

#: Texts with more than one in so many rows count once in all; there are fewer than this.
COMMON_TEXTS = 10_000

#: Pairs counted at once.
CHUNK = 1 << 20


def word_kinds(words: list[bytes]) -> np.ndarray:
    """The kind of each word, from 0 to ``KINDS`` - 1."""
    text = np.frombuffer(b" ".join(words) + b" " * SHORT, np.uint8)
    ends = np.flatnonzero(text == ord(" "))[: len(words)]
    starts = np.concatenate([[0], ends[:-1] + 1])
    packed = np.zeros(len(words), np.uint64)
    for i in range(SHORT):
        packed = packed << np.uint64(8) | np.where(starts + i < ends, text[starts + i], 0).astype(np.uint64)
    hashed = (packed * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(33)) % np.uint64(SHORT_KINDS)
    shapes = SHORT_KINDS + CLASSES[text[starts]].astype(np.int64) * 8 + CLASSES[text[ends - 1]]
    return np.where(ends - starts <= SHORT, hashed.astype(np.int64), shapes)


def word_pairs(words: list[bytes]) -> np.ndarray:
    """Neighbouring words' kinds, packed into one number each."""
    if len(words) < 2:
        return np.zeros(0, np.int64)
    kinds = word_kinds(words)
    return kinds[:-1] * KINDS + kinds[1:]


def count_pairs(documents: DataFrame) -> np.ndarray:
    """How often each kind of word follows each other one, as a square table.

    All rows of a common text add up to one text, so a large group of copies does not decide
    what order is usual.
    """
    texts = documents.select(utf8("text"), F.xxhash64("text").alias("text_key"))
    # Fewer than COMMON_TEXTS rows: each has more than that share of all.
    least = documents.count() / COMMON_TEXTS
    common = {
        r.text_key: r.copies
        for r in texts.groupBy("text_key").agg(F.count("*").alias("copies"))
        .filter((F.col("copies") > least) & (F.col("copies") > 1)).collect()
    }

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        counts = np.zeros(KINDS * KINDS)
        held, weights, size = [], [], 0

        def add() -> None:
            shares = np.repeat(weights, [len(pairs) for pairs in held])
            np.add(counts, np.bincount(np.concatenate(held), shares, len(counts)), out=counts)

        for text, key in given:
            held.append(word_pairs(text.split()))
            weights.append(1 / common.get(key, 1))
            size += len(held[-1])
            if size >= CHUNK:
                add()
                held, weights, size = [], [], 0
        if held:
            add()
        found = np.flatnonzero(counts)
        yield from zip(found.tolist(), counts[found].tolist(), strict=True)

    # At most KINDS * KINDS rows, about a million.
    summed = map_rows(texts, rows, "pair int, n double", 20_000).groupBy("pair").agg(F.sum("n").alias("n")).toPandas()
    table = np.zeros(KINDS * KINDS, np.int64)
    table[summed["pair"].to_numpy(np.int64)] = np.ceil(summed["n"].to_numpy(float) - 1e-6)
    return table.reshape(KINDS, KINDS)


def order_gains(counts: np.ndarray, taken: np.ndarray) -> np.ndarray:
    """For each pair, the log of its Kneser-Ney probability over that of its second word alone.

    ``taken`` has the discounts of counts of 0, 1, 2 and 3 or more.
    """
    discounted = taken[np.minimum(counts, 3)]
    follows = (counts > 0).sum(axis=0) + 0.5
    total = counts.sum(axis=1, keepdims=True)
    backoff = np.where(total > 0, discounted.sum(axis=1, keepdims=True) / np.maximum(total, 1), 1.0)
    pairs = (counts - discounted) / np.maximum(total, 1) + backoff * follows / follows.sum()
    alone = counts.sum(axis=0) + 0.5
    return np.log(pairs / (alone / alone.sum())).astype(np.float32).ravel()


def order_gain(gains: np.ndarray, words: list[bytes]) -> float:
    """Mean gain of a text's neighbouring words over that of words a half and a third of it apart.

    Distant words show what the text's words gain in any order, by their language or topic alone;
    where they lose, they count as zero.  Shuffled text gains nothing or less.
    """
    if len(words) < 2:
        return 0.0
    kinds = word_kinds(words)
    firsts = kinds * KINDS
    distant = [gains[firsts + np.roll(kinds, len(kinds) // part)].mean() for part in (2, 3)]
    return float(gains[firsts[:-1] + kinds[1:]].mean() - max(0.0, np.mean(distant)))
