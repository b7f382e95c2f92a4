"""Quality classifier: gated attention over the passages of a document.

Attention-based multiple-instance learning: a document is a bag of passages with one label.
Each passage is encoded, a gated attention weight says how much it counts, and the weighted
mean of the encodings is classified.  Only document labels are needed.  Some good texts are also
learned as bad ones with their words in random order, which labelled text hardly ever shows.
"""

from __future__ import annotations

import random
import zlib
from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.language import held_out
from courtside.llm.rows import map_rows, utf8

#: Words of a passage.
PASSAGE_WORDS = 64

#: Labelled documents that the model is fitted on, those with the lowest hash of their id.
TRAINING_DOCS = 6000

#: Passages that the model is fitted on of each of them, evenly spread over the text.
TRAINING_PASSAGES = 64

#: One of so many good training texts is also learned as a bad one, its words in random order.
SHUFFLED = 4

#: Score from which a document counts as good.
GOOD = 0.3

#: Passages scored at once.
CHUNK = 4096

#: Character classes: lower case, upper case, digits, white space, sentence marks, exclamation
#: marks, other ASCII, non-ASCII bytes.
SPACE = 3
CLASSES = np.full(256, 6, np.uint8)
CLASSES[128:] = 7
for _number, _characters in enumerate(
    (b"abcdefghijklmnopqrstuvwxyz", b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b" \t\n\r\v\f", b".,;:?'\"()-", b"!")
):
    CLASSES[list(_characters)] = _number

#: Buckets for hashed words, and as many for hashed pairs of neighbouring words.
WORD_BUCKETS = 64

FEATURES = 2 * 64 + 2 * WORD_BUCKETS + 2

#: Passages encoded at once.
ENCODED = 256


def encode_words(words: list[bytes]) -> np.ndarray:
    """One row per passage of the given words, one row of zeros without any.

    A row has rates of character-class pairs, of class pairs at the joints of words, of hashed
    words and of hashed word pairs, then the share of distinct words and the length of words.
    """
    rows = np.zeros((max(1, -(-len(words) // PASSAGE_WORDS)), FEATURES), np.float32)
    if not words:
        return rows
    starts = range(0, len(words), PASSAGE_WORDS)
    passage = np.arange(len(words)) // PASSAGE_WORDS
    n_words = np.bincount(passage)
    kinds = CLASSES[np.frombuffer(b" ".join(words) + b" ", np.uint8)]
    spaces = np.flatnonzero(kinds == SPACE)  # one after each word
    edges = np.concatenate([[0], spaces[PASSAGE_WORDS - 1 : -1 : PASSAGE_WORDS] + 1, [len(kinds)]])
    inside = kinds[:-1] * 8 + kinds[1:]
    joints = kinds[spaces[:-1] - 1] * 8 + kinds[spaces[:-1] + 1]
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    pairs = (hashes[:-1] * np.uint64(0x9E3779B97F4A7C15) + hashes[1:]) * np.uint64(0xD6E8FEB86659FD93) >> np.uint64(40)

    def rates(values: np.ndarray, size: int) -> np.ndarray:
        places = passage[: len(values)] * size + values.astype(np.int64)
        return np.bincount(places, minlength=len(rows) * size).reshape(-1, size) / n_words[:, None]

    for row, start, end in zip(rows, edges, edges[1:]):
        row[:64] = np.bincount(inside[start:end], minlength=64) / (end - start)
    rows[:, 64:128] = rates(joints, 64)
    rows[:, 128 : 128 + WORD_BUCKETS] = rates(hashes % WORD_BUCKETS, WORD_BUCKETS)
    rows[:, 128 + WORD_BUCKETS : -2] = rates(pairs % WORD_BUCKETS, WORD_BUCKETS)
    rows[:, -2] = [len(set(words[at : at + PASSAGE_WORDS])) for at in starts] / n_words
    rows[:, -1] = np.minimum(4.0, np.diff(edges) / n_words / 10)
    return rows


def passage_features(text: bytes) -> Iterator[np.ndarray]:
    """The encoding of each passage of a text."""
    words = text.split()
    for start in range(0, max(1, len(words)), ENCODED * PASSAGE_WORDS):
        yield from encode_words(words[start : start + ENCODED * PASSAGE_WORDS])


def training_bags(text: bytes, quality: int) -> Iterator[tuple[int, np.ndarray]]:
    """A labelled text's passages, and for some good texts those of their words in random order.

    Texts of less than a passage are not shuffled: too little of their order shows.
    """

    def bag(words: list[bytes]) -> np.ndarray:
        passages = max(1, -(-len(words) // PASSAGE_WORDS))
        chosen = np.unique(np.linspace(0, passages - 1, min(passages, TRAINING_PASSAGES)).astype(int))
        return np.concatenate([encode_words(words[i * PASSAGE_WORDS : (i + 1) * PASSAGE_WORDS]) for i in chosen])

    words = text.split()
    yield quality, bag(words)
    number = zlib.crc32(text)
    if quality == 1 and len(words) >= PASSAGE_WORDS and number % SHUFFLED == 0:
        random.Random(number).shuffle(words)
        yield 0, bag(words)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class GatedAttention:
    """Encoder tanh(xE), attention logits (tanh(hV) * sigmoid(hU))w, classifier zc + b."""

    def __init__(self, features: int, hidden: int = 16, gates: int = 8, seed: int = 7):
        draw = np.random.default_rng(seed).normal
        self.mean, self.scale = np.zeros(features), np.ones(features)
        self.p = {
            "E": draw(0, features**-0.5, (features + 1, hidden)),
            "V": draw(0, hidden**-0.5, (hidden, gates)),
            "U": draw(0, hidden**-0.5, (hidden, gates)),
            "w": draw(0, gates**-0.5, gates),
            "c": draw(0, hidden**-0.5, hidden),
            "b": np.zeros(1),
        }

    def encode(self, x: np.ndarray) -> tuple[np.ndarray, ...]:
        x = np.clip((x - self.mean) / self.scale, -8, 8)
        x = np.concatenate([x, np.ones((len(x), 1))], axis=1)
        h = np.tanh(x @ self.p["E"])
        v, u = np.tanh(h @ self.p["V"]), sigmoid(h @ self.p["U"])
        return x, h, v, u, (v * u) @ self.p["w"]

    def score(self, passages: Iterator[np.ndarray]) -> float:
        """Probability of label 1, with a running softmax so that any length fits in memory."""
        top, weight, total = -np.inf, 0.0, 0.0
        held: list[np.ndarray] = []

        def add() -> None:
            nonlocal top, weight, total
            _, h, _, _, logits = self.encode(np.stack(held))
            new = max(top, logits.max())
            shares, old = np.exp(logits - new), np.exp(top - new)
            top, weight, total = new, weight * old + shares.sum(), total * old + shares @ h
            held.clear()

        for row in passages:
            held.append(row)
            if len(held) == CHUNK:
                add()
        if held:
            add()
        return float(sigmoid(total / weight @ self.p["c"] + self.p["b"])[0])

    def fit(self, bags: list[np.ndarray], labels: np.ndarray, epochs: int = 40, size: int = 256) -> None:
        """Adam on the cross-entropy of document labels, in mini-batches of whole documents."""
        every = np.concatenate(bags)
        self.mean, self.scale = every.mean(axis=0), every.std(axis=0) + 1e-2
        rng, step = np.random.default_rng(1), 0
        first = {k: np.zeros_like(v) for k, v in self.p.items()}
        second = {k: np.zeros_like(v) for k, v in self.p.items()}
        for epoch in range(epochs):
            rate = 0.01 * (1 - epoch / epochs)
            order = rng.permutation(len(bags))
            for at in range(0, len(order), size):
                chosen = order[at : at + size]
                step += 1
                for k, g in self.gradients([bags[i] for i in chosen], labels[chosen]).items():
                    first[k] = 0.9 * first[k] + 0.1 * g
                    second[k] = 0.999 * second[k] + 0.001 * g * g
                    m, s = first[k] / (1 - 0.9**step), second[k] / (1 - 0.999**step)
                    self.p[k] -= rate * m / (np.sqrt(s) + 1e-8)

    def gradients(self, bags: list[np.ndarray], labels: np.ndarray) -> dict[str, np.ndarray]:
        p = self.p
        starts = np.cumsum([0, *map(len, bags)])[:-1]
        bag = np.repeat(np.arange(len(bags)), [len(b) for b in bags])
        x, h, v, u, logits = self.encode(np.concatenate(bags))
        shares = np.exp(logits - np.maximum.reduceat(logits, starts)[bag])
        a = shares / np.add.reduceat(shares, starts)[bag]
        z = np.add.reduceat(a[:, None] * h, starts)
        error = (sigmoid(z @ p["c"] + p["b"]) - labels) / len(bags)

        dz = error[:, None] * p["c"]
        da = (dz[bag] * h).sum(axis=1)
        de = a * (da - np.add.reduceat(a * da, starts)[bag])
        dv, du = de[:, None] * p["w"] * u * (1 - v * v), de[:, None] * p["w"] * v * u * (1 - u)
        dh = a[:, None] * dz[bag] + dv @ p["V"].T + du @ p["U"].T
        return {
            "E": x.T @ (dh * (1 - h * h)) + 1e-5 * p["E"],
            "V": h.T @ dv,
            "U": h.T @ du,
            "w": (v * u).T @ de,
            "c": z.T @ error + 1e-5 * p["c"],
            "b": np.array([error.sum()]),
        }


def fit_quality(documents: DataFrame, labels: DataFrame, training_docs: int = TRAINING_DOCS) -> GatedAttention:
    """Fit on at most ``training_docs`` labelled documents, ``TRAINING_PASSAGES`` of each.

    Rows of ``labels`` without id or quality are left out.  Without any labelled text the model
    stays untrained.
    """
    chosen = (
        labels.select("doc_id", "quality")
        .na.drop()
        .orderBy(F.xxhash64("doc_id"), "doc_id", "quality")
        .limit(training_docs)
    )

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text, quality in given:
            for label, bag in training_bags(text, quality):
                yield doc_id, label, bag.tobytes()

    # At most training_docs labels are broadcast.
    labelled = documents.select("doc_id", utf8("text")).join(F.broadcast(chosen), "doc_id")
    bags = sorted(map_rows(labelled, rows, "doc_id bigint, quality int, bag binary").collect())
    model = GatedAttention(FEATURES)
    if bags:
        model.fit(
            [np.frombuffer(bag, np.float32).reshape(-1, FEATURES) for _, _, bag in bags],
            np.array([float(quality) for _, quality, _ in bags]),
        )
    return model


def score_quality(documents: DataFrame, model: GatedAttention) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every row of ``documents``.

    A null or empty text counts as one empty passage.  Repeated rows give repeated rows.
    """
    given = documents.sparkSession.sparkContext.broadcast(model)

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        fitted = given.value
        for doc_id, text in texts:
            yield doc_id, fitted.score(passage_features(text))

    return map_rows(documents.select("doc_id", utf8("text")), rows, "doc_id bigint, score double")


def quality_report(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Quality of all documents, learned from the labels of four fifths of them.

    ``held_out`` marks the fifth (CRC-32 of the id divisible by 5) whose labels are not read.
    """
    model = fit_quality(documents, labels.filter(~held_out(5, 0)))
    return score_quality(documents, model).select(
        "doc_id",
        held_out(5, 0).alias("held_out"),
        "score",
        (F.col("score") >= GOOD).cast("int").alias("predicted"),
    )
