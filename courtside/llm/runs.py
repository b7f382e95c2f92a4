"""Periodic runs: stretches of a text that repeat a few words over and over.

Texts are joined into one sequence of word numbers, each text with numbers of its own, so that
nothing matches across texts.  From its suffix array come the LCP intervals; each stands for words
that occur more than once and go on differently.  A square (a stretch followed by itself) whose
half is exactly the interval's depth ends where its run ends, and is found by looking up, for
each suffix outside the interval's largest child, the suffixes one depth before and after it.
Rotating the squares to the left merges them into runs.  No tree is built.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.rows import map_rows, utf8

#: A run repeats its period so many times at least, and has so many words at least.
LEAST_REPEATS = 4
LEAST_WORDS = 6

#: Words that are searched in one go; a longer text is searched alone.
BATCH_WORDS = 200_000

RUNS = "doc_id bigint, runs array<struct<start: bigint, length: bigint, period: bigint>>, collapsed string"


def starts_of(changes: np.ndarray) -> np.ndarray:
    """For each place the last place at or before it that is marked."""
    return np.maximum.accumulate(np.where(changes, np.arange(len(changes)), 0))


def changed(values: np.ndarray) -> np.ndarray:
    return np.concatenate([[True], values[1:] != values[:-1]])


def block_ranks(symbols: np.ndarray) -> list[np.ndarray]:
    """Ranks of all suffixes by their first 1, 2, 4, ... symbols, until all differ.

    Two places have the same rank in level k exactly if 2**k equal symbols start there.  Each level
    sorts only suffixes that are not told apart yet.  A last rank of -1 stands for the end.
    """
    n, step = len(symbols), 1
    active = np.argsort(symbols, kind="stable")
    key = symbols[active]
    rank = np.full(n + 1, -1, np.int32)
    groups = starts_of(changed(key))
    rank[active] = groups
    levels = [rank]
    while True:
        again = np.concatenate([groups[1:] == groups[:-1], [False]])
        again[1:] |= groups[1:] == groups[:-1]
        active = active[again]
        if not len(active):
            return levels
        first = rank[active].astype(np.int64)
        key = first * (n + 1) + rank[np.minimum(active + step, n)] + 1
        order = np.argsort(key, kind="stable")
        active, key, first = active[order], key[order], first[order]
        groups = first + starts_of(changed(key)) - starts_of(changed(first))
        rank = rank.copy()
        rank[active] = groups
        levels.append(rank)
        step *= 2


def common(levels: list[np.ndarray], a: np.ndarray, b: np.ndarray, back: bool = False) -> np.ndarray:
    """How many symbols from places ``a`` and ``b`` on (or ``back`` from before them) are equal."""
    n, found = len(levels[0]) - 1, np.zeros(len(a), np.int64)
    for k in reversed(range(len(levels))):
        if back:
            x, y = a - found - (1 << k), b - found - (1 << k)
            same = (np.minimum(x, y) >= 0) & (levels[k][np.maximum(x, 0)] == levels[k][np.maximum(y, 0)])
        else:
            same = levels[k][np.minimum(a + found, n)] == levels[k][np.minimum(b + found, n)]
        found += same.astype(np.int64) << k
    return found


def smaller_around(lcp: list[int]) -> tuple[np.ndarray, np.ndarray]:
    """For each place the nearest places before and after it with a smaller value."""
    before, after, open_places = [0] * len(lcp), [len(lcp)] * len(lcp), []
    for at, value in enumerate(lcp):
        while open_places and lcp[open_places[-1]] > value:
            after[open_places.pop()] = at
        if open_places:
            top = open_places[-1]
            before[at] = before[top] if lcp[top] == value else top
        open_places.append(at)
    return np.array(before), np.array(after)


def branching_squares(levels: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    """Places and half lengths of all squares that the next word does not continue."""
    place = levels[-1][:-1].astype(np.int64)
    order = np.empty(len(place), np.int64)
    order[place] = np.arange(len(place))
    near = np.flatnonzero(levels[0][order[1:]] == levels[0][order[:-1]]) + 1
    lcp = np.zeros(len(place), np.int64)
    lcp[near] = common(levels, order[near - 1], order[near])
    low, high = smaller_around(lcp.tolist())

    # Bounds between children, interval by interval; a child reaches from one bound to the next.
    bounds = np.flatnonzero(lcp)
    bounds = bounds[np.lexsort([bounds, lcp[bounds], low[bounds]])]
    if not len(bounds):
        return bounds, bounds
    new = changed(low[bounds]) | changed(lcp[bounds])
    last = np.concatenate([new[1:], [True]])
    starts = np.concatenate([low[bounds[new]], bounds])
    interval = np.concatenate([np.arange(new.sum()), np.cumsum(new) - 1])
    by_interval = np.lexsort([starts, interval])
    starts, interval = starts[by_interval], interval[by_interval]
    first, end = low[bounds[new]], high[bounds[last]]
    ends = np.where(np.concatenate([interval[1:] != interval[:-1], [True]]), end[interval], np.concatenate([starts[1:], [0]]))
    sizes, depth = ends - starts, lcp[bounds[new]]

    # All children but the largest one of each interval, suffix by suffix.
    largest = np.lexsort([sizes, interval])[np.flatnonzero(np.concatenate([interval[1:] != interval[:-1], [True]]))]
    small = np.ones(len(starts), bool)
    small[largest] = False
    starts, sizes, interval = starts[small], sizes[small], interval[small]
    child = np.repeat(np.arange(len(starts)), sizes)
    suffix = order[np.arange(len(child)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + starts[child]]
    half, squares = depth[interval[child]], []
    for other, square in ((suffix + half, suffix), (suffix - half, suffix - half)):
        inside = (other >= 0) & (other < len(place))
        at = place[np.where(inside, other, 0)]
        inside &= (at >= first[interval[child]]) & (at < end[interval[child]])
        inside &= (at < starts[child]) | (at >= (starts + sizes)[child])
        squares.append((square[inside], half[inside]))
    return tuple(np.concatenate(parts) for parts in zip(*squares, strict=True))


def find_runs(symbols: np.ndarray) -> np.ndarray:
    """Rows (start, length, period) of all runs of a sequence, by start and period."""
    levels = block_ranks(symbols)
    start, period = branching_squares(levels)
    rotated = common(levels, start, start + period, back=True)
    runs = np.stack([start - rotated, 2 * period + rotated, period], axis=1)
    runs = runs[runs[:, 1] >= np.maximum(LEAST_WORDS, LEAST_REPEATS * period)]
    runs = runs[np.lexsort([runs[:, 2], runs[:, 1], runs[:, 0]])]
    # A multiple of the smallest period gives the same stretch.
    if len(runs):
        runs = runs[changed(runs[:, 0]) | changed(runs[:, 1])]
    return runs[np.lexsort([runs[:, 2], runs[:, 0]])]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The text without the repetitions: of every run only the first period stays."""
    if not len(runs):
        return b" ".join(words)
    steps = np.zeros(len(words) + 1, np.int64)
    np.add.at(steps, runs[:, 0] + runs[:, 2], 1)
    np.add.at(steps, runs[:, 0] + runs[:, 1], -1)
    return b" ".join([words[i] for i in np.flatnonzero(np.cumsum(steps[:-1]) == 0)])


def periodic_runs(documents: DataFrame, batch_words: int = BATCH_WORDS) -> DataFrame:
    """The periodic runs of every document (``doc_id, text``), and its text without them.

    A run is a stretch of words, split at ASCII white space, in which words one smallest period
    apart are equal and that no neighbouring word extends; it has at least ``LEAST_REPEATS``
    periods and ``LEAST_WORDS`` words.  ``runs`` are sorted by start and period; ``collapsed`` has
    the words that are no repetition, joined by single spaces.  Every row gives one row, also
    repeated ones and those without an id; a null text has no words.
    """

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        held, symbols, size = [], [], 0

        def search() -> Iterator[tuple]:
            found = find_runs(np.concatenate(symbols)) if size else np.zeros((0, 3), np.int64)
            ends = np.cumsum([len(words) for _, words in held])
            cuts = np.searchsorted(found[:, 0], np.concatenate([[0], ends]))
            for (doc_id, words), end, low, high in zip(held, ends, cuts, cuts[1:]):
                own = found[low:high] - np.array([end - len(words), 0, 0])
                runs = [{"start": s, "length": n, "period": p} for s, n, p in own.tolist()]
                yield doc_id, runs, collapse(words, own).decode()

        for doc_id, text in given:
            words, seen = text.split(), {}
            if held and size + len(words) > batch_words:
                yield from search()
                held, symbols, size = [], [], 0
            # Every text has numbers of its own, from the place where it starts.
            symbols.append(np.array([seen.setdefault(w, len(seen)) for w in words], np.int64) + size)
            held.append((doc_id, words))
            size += len(words)
        if held:
            yield from search()

    return map_rows(documents.select("doc_id", utf8("text")), rows, RUNS, batch_rows=500)


def run_report(documents: DataFrame) -> DataFrame:
    """One row per document about its runs and its text without repetitions.

    Returns ``doc_id``, ``n_runs``, and ``start, length, period, exponent_milli`` of the run that
    repeats its period most often (of equals the first, then the shortest period; nulls without
    runs), ``runs_sha256`` over a line ``start,length,period`` for each run, and
    ``collapsed_sha256`` of the text that is left.
    """
    longest = F.expr("""
        aggregate(runs, cast(null AS struct<start: bigint, length: bigint, period: bigint>), (best, run) ->
          if(best IS NULL OR run.length * best.period > best.length * run.period, run, best))""")
    lines = F.transform("runs", lambda run: F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n")))
    return periodic_runs(documents).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("bigint").alias("n_runs"), "longest.*",
        F.expr("1000 * longest.length div longest.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))
