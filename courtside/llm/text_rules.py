"""Quality rules: word statistics, and perplexity under word and letter n-gram models of the corpus itself."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.rows import map_rows, utf8
from courtside.llm.word_order import count_pairs, order_gain, order_gains
from courtside.llm.word_pairs import score_pairs
from courtside.session import cut_lineage

#: Words of a window that counts as repeated when a text has it twice.
REPEAT_WORDS = 8

#: Texts with fewer words fail, and texts with a larger percentage of repeated words.
LEAST_WORDS, MOST_REPEATED = 20, 30

SYMBOLS = b"#*$%&|<>"

#: Bytes counted or scored at once.
CHUNK = 2_000_000

#: The bands reach from the middle half of a language's log perplexities by so many times its
#: width, and by so much more over the root of the words, as short texts vary more.
BAND_WIDTHS, SHORT_TEXTS = 3.0, 20.0

#: The order of a text's words must gain half of what the lower quartile of its language does, or
#: so much a word where that is more; and less by so much over the root of the words.
ENOUGH_ORDER, ORDER_SLACK = 0.2, 1.0

#: Neighbouring words must gain so much of what the lower quartile of their language gains for being
#: neighbours in other texts too.
ENOUGH_PAIRS = 0.5

#: Odd multipliers of a window's word numbers.
MULTIPLIERS = np.random.default_rng(5).integers(1 << 62, size=REPEAT_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def trigrams(text: bytes) -> Iterator[np.ndarray]:
    """Packed byte trigrams of a text's words, joined by spaces, from one space before to one after.

    Valid UTF-8 has under six million different ones, which bounds every table of them.
    """
    spaced = np.frombuffer(b"  " + b" ".join(text.split()) + b" ", np.uint8)
    for at in range(0, len(spaced) - 2, CHUNK):
        b = spaced[at : at + CHUNK + 2].astype(np.uint32)
        yield b[:-2] << 16 | b[1:-1] << 8 | b[2:]


def count_trigrams(documents: DataFrame) -> DataFrame:
    """``trigram, n`` over all texts: tasks count their share, Spark adds the counts up."""

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        held, size = [], 0

        def counts() -> Iterator[tuple]:
            codes, n = np.unique(np.concatenate(held), return_counts=True)
            return zip(codes.tolist(), n.tolist(), strict=True)

        for (text,) in given:
            for codes in trigrams(text):
                held.append(codes)
                size += len(codes)
                if size >= CHUNK:
                    yield from counts()
                    held, size = [], 0
        if held:
            yield from counts()

    counted = map_rows(documents.select(utf8("text")), rows, "trigram int, n bigint", 20_000)
    return counted.groupBy("trigram").agg(F.sum("n").alias("n"))


def discounts(counts: np.ndarray) -> np.ndarray:
    """Modified Kneser-Ney discounts for counts of 0, 1, 2 and 3 or more."""
    n = np.bincount(np.minimum(counts, 5), minlength=6)[1:5].astype(float)
    if not n.all():  # too few n-grams to estimate from
        return np.array([0.0, 0.5, 0.75, 0.9])
    share = n[0] / (n[0] + 2 * n[1])
    found = [k - (k + 1) * share * n[k] / n[k - 1] for k in (1, 2, 3)]
    return np.array([0.0, *np.clip(found, 0.05, [0.95, 1.9, 2.8])])


def interpolated(codes: np.ndarray, counts: np.ndarray, lower: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Discounted probabilities of seen n-grams and the back-off weight of each context.

    ``codes`` packs context and last byte; ``lower`` has the next lower order's probability of
    each n-gram.  Contexts that were never seen leave all to the lower order.
    """
    contexts = (codes >> 8).astype(np.int64)
    taken = discounts(counts)[np.minimum(counts, 3)]
    total = np.bincount(contexts, counts, 1 << 16)
    backoff = np.where(total > 0, np.bincount(contexts, taken, 1 << 16) / np.maximum(total, 1), 1.0)
    return (counts - taken) / total[contexts] + backoff[contexts] * lower, backoff


class TrigramModel:
    """Modified Kneser-Ney probabilities of bytes after two others, in sorted arrays.

    A packed trigram is its own perfect hash: ``codes`` is sorted and ``logs`` has the log
    probability of each.  Other trigrams back off to a table of all byte pairs.
    """

    def __init__(self, codes: np.ndarray, counts: np.ndarray):
        order = np.argsort(codes)
        codes, counts = codes[order].astype(np.uint32), counts[order]
        pairs, follows = np.unique(codes & 0xFFFF, return_counts=True)
        singles, ends = np.unique(pairs & 0xFF, return_counts=True)
        one, rest = interpolated(singles, ends, np.full(len(singles), 1 / 256))
        low = np.full(256, rest[0] / 256)
        low[singles] = one
        seen, backoff = interpolated(pairs, follows, low[pairs & 0xFF])
        every = np.arange(1 << 16)
        self.pairs = backoff[every >> 8] * low[every & 0xFF]
        self.pairs[pairs] = seen
        probabilities, self.backoff = interpolated(codes, counts, self.pairs[codes & 0xFFFF])
        self.codes, self.logs = codes, np.log(probabilities)

    def log_perplexity(self, text: bytes) -> float:
        """Negative log probability of the text for each of its words, or of an empty text."""
        total = 0.0
        for codes in trigrams(text):
            at = np.minimum(np.searchsorted(self.codes, codes), len(self.codes) - 1)
            found = self.codes[at] == codes
            other = codes[~found]
            total -= self.logs[at[found]].sum()
            total -= np.log(self.backoff[other >> 8] * self.pairs[other & 0xFFFF]).sum()
        return float(total / max(1, len(text.split())))


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of ``REPEAT_WORDS`` words that the text has twice or more."""
    if len(words) <= REPEAT_WORDS:
        return 0
    known: dict[bytes, int] = {}
    numbers = np.array([known.setdefault(w, len(known)) for w in words], np.uint64)
    windows = np.zeros(len(words) - REPEAT_WORDS + 1, np.uint64)
    for i, multiplier in enumerate(MULTIPLIERS):
        windows += (numbers[i : i + len(windows)] + np.uint64(1)) * multiplier
    _, which, times = np.unique(windows, return_inverse=True, return_counts=True)
    again = np.flatnonzero(times[which] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    edges[again] += 1
    edges[again + REPEAT_WORDS] -= 1
    return int((edges.cumsum() > 0).sum())


def repeated_lines(text: bytes) -> int:
    """Lines with a word that equal an earlier line."""
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))


def measure(documents: DataFrame) -> DataFrame:
    """Word statistics and log perplexity per word of every text, under a model counted from all of them."""
    spark = documents.sparkSession
    # Under six million rows, whatever the corpus: see ``trigrams``.
    counts = count_trigrams(documents).toPandas()
    model = spark.sparkContext.broadcast(
        TrigramModel(counts["trigram"].to_numpy(), counts["n"].to_numpy()) if len(counts) else None
    )
    pairs = count_pairs(documents)
    order = spark.sparkContext.broadcast(order_gains(pairs, discounts(pairs[pairs > 0])))

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, lang, text in given:
            words = text.split()
            joined = b"".join(words)
            yield (
                doc_id,
                lang,
                len(words),
                len(joined.decode()),
                len(text) - len(text.translate(None, SYMBOLS)),
                repeated_lines(text),
                repeated_words(words),
                model.value.log_perplexity(text),
                order_gain(order.value, words),
                xxhash.xxh3_128_digest(text),
            )

    return map_rows(
        documents.select("doc_id", "lang", utf8("text")),
        rows,
        "doc_id bigint, lang string, n_words bigint, word_chars bigint, n_symbols bigint, "
        "n_dup_lines bigint, n_repeat_words bigint, log_perplexity double, order_gain double, text_key binary",
    )


def judge_texts(documents: DataFrame) -> DataFrame:
    """Decide for each document (``doc_id, text, lang``) whether its text is worth keeping.

    ``base_failed`` marks texts of fewer than 20 words, or with over 30 % of their words in
    repeated windows.  Of the others, those outside their language's perplexity band are not
    ``kept``: too high is noise, too low is boilerplate.  A band lies around the quartiles of the
    distinct texts that did not fail, so a language may be of any difficulty and many copies of
    one text do not narrow its band; documents without a language have a band of their own.  Nor are
    texts kept whose words stand in no usual order, as in shuffled text: by the kinds of neighbouring
    words, and by how likely each word is after the one before it in the other texts.  A null text has
    no words and fails.  Every row gives one row.
    """
    spark = documents.sparkSession
    pairs = cut_lineage(spark, score_pairs(documents), "pair_scores")
    measured = cut_lineage(spark, measure(documents).join(pairs, "text_key", "left"), "text_measures").withColumn(
        "base_failed",
        (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > MOST_REPEATED * F.col("n_words")),
    )
    low, high = F.col("quartiles")[0], F.col("quartiles")[1]
    width = BAND_WIDTHS * (high - low)
    pair_low, pair_high = F.col("pair_quartiles")[0], F.col("pair_quartiles")[1]
    bands = (
        measured.filter(~F.col("base_failed"))
        .select("lang", "text_key", "log_perplexity", "order_gain", "pair_gain", "pair_perplexity")
        .distinct()
        .groupBy("lang")
        .agg(
            F.percentile_approx("log_perplexity", [0.25, 0.75], 10_000).alias("quartiles"),
            F.percentile_approx("order_gain", 0.25, 10_000).alias("usual_gain"),
            F.percentile_approx("pair_gain", 0.25, 10_000).alias("usual_pair_gain"),
            F.percentile_approx("pair_perplexity", [0.25, 0.75], 10_000).alias("pair_quartiles"),
        )
        .select(
            F.col("lang").alias("band_lang"),
            (low - width).alias("lower"),
            (high + width).alias("upper"),
            F.least(F.col("usual_gain") / 2, F.lit(ENOUGH_ORDER)).alias("least_gain"),
            (F.col("usual_pair_gain") * ENOUGH_PAIRS).alias("least_pair_gain"),
            (pair_high + BAND_WIDTHS * (pair_high - pair_low)).alias("pair_upper"),
        )
    )
    root = F.sqrt(F.greatest("n_words", F.lit(1)))
    slack = SHORT_TEXTS / root
    return measured.join(bands, F.col("lang").eqNullSafe(F.col("band_lang")), "left").select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        (
            ~F.col("base_failed")
            & F.col("log_perplexity").between(F.col("lower") - slack, F.col("upper") + slack)
            & (F.col("order_gain") >= F.col("least_gain") - ORDER_SLACK / root)
            & (F.col("pair_gain") >= F.col("least_pair_gain") - ORDER_SLACK / root)
            & (F.col("pair_perplexity") <= F.col("pair_upper") + slack)
        ).alias("kept"),
        "log_perplexity",
        "lower",
        "upper",
        "order_gain",
        "least_gain",
        "pair_gain",
        "least_pair_gain",
        "pair_perplexity",
        "pair_upper",
    )
