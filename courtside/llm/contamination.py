"""Benchmark decontamination: a positional inverted index of the corpus, searched for test items.

The index is cut by documents into segments.  A segment is one row with the sorted hashes of its
words and the ascending positions of each, so phrases are found inside a segment alone and the
corpus is never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import xxhash
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.rows import map_rows, utf8
from courtside.session import cut_lineage

#: Words of an item that must occur in a row; a shorter item must occur as a whole.
WINDOW = 13

#: A near match has all words of a window, in any order, within so many document words.
NEAR_WORDS = 20

#: Words after which a segment is closed at the next document.
SEGMENT_WORDS = 450_000

#: Words of test items that are searched in one pass over the index.
BLOCK_WORDS = 2_000_000

#: A-Z to lower case, and every ASCII character but letters and digits to a space.
NORMAL = bytes(
    b + 32 if 65 <= b <= 90 else b if b > 127 or 97 <= b <= 122 or 48 <= b <= 57 else 32
    for b in range(256)
)

INDEX = (
    "segment bigint, docs array<struct<row: int, doc_id: bigint, start: int, n_words: int>>, "
    "terms binary, ends binary, positions binary"
)

MATCHES = (
    "segment bigint, row int, doc_id bigint, item_id bigint, kind string, "
    "spans array<struct<start: int, end: int>>"
)


def normal_words(text: bytes) -> list[bytes]:
    return text.translate(NORMAL).split()


def build_index(documents: DataFrame) -> DataFrame:
    """Index all words of ``documents`` (``doc_id, text``); one row per segment.

    ``docs`` says where in the segment each document starts.  Between two documents one
    position stays free, so no phrase runs across.  Null texts have no words; every row is a
    document of its own, also when ids repeat or are null.
    """

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        segment = TaskContext.get().partitionId() << 32
        words: dict[bytes, int] = {}
        docs, numbers, size = [], [], 0

        def close() -> tuple:
            hashes = np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), np.uint64)
            order = np.argsort(hashes)
            rank = np.empty(len(order), np.uint64)
            rank[order] = np.arange(len(order), dtype=np.uint64)
            where = np.concatenate(
                [d["start"] + np.arange(d["n_words"], dtype=np.uint64) for d in docs]
            )
            terms = rank[np.concatenate(numbers)] if words else np.zeros(0, np.uint64)
            posted = np.sort(terms << np.uint64(32) | where.astype(np.uint64))
            ends = np.cumsum(np.bincount(terms.astype(np.int64), minlength=len(order)))
            return (
                segment,
                docs,
                hashes[order].tobytes(),
                ends.astype(np.uint32).tobytes(),
                posted.astype(np.uint32).tobytes(),
            )

        for doc_id, text in given:
            found = normal_words(text)
            numbers.append(np.array([words.setdefault(w, len(words)) for w in found], np.uint32))
            docs.append({"row": len(docs), "doc_id": doc_id, "start": size, "n_words": len(found)})
            size += len(found) + 1
            if size >= SEGMENT_WORDS:
                yield close()
                segment += 1
                words, docs, numbers, size = {}, [], [], 0
        if docs:
            yield close()

    return map_rows(documents.select("doc_id", utf8("text")), rows, INDEX, batch_rows=1)


@dataclass
class Segment:
    """One row of the index, opened for searching."""

    terms: np.ndarray
    ends: np.ndarray
    positions: np.ndarray

    def postings(self, term: int) -> np.ndarray:
        return self.positions[self.ends[term - 1] if term else 0 : self.ends[term]]

    def numbers(self, hashes: np.ndarray) -> np.ndarray:
        """The segment's number of each hashed word, -1 if it does not occur."""
        if not len(self.terms):
            return np.full(len(hashes), -1)
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        return np.where(self.terms[at] == hashes, at, -1)

    def count(self, term: int) -> int:
        return int(self.ends[term]) - (int(self.ends[term - 1]) if term else 0)

    def phrase(self, window: list[int]) -> np.ndarray:
        """Where the window's words stand in a row: offset-adjusted lists, rarest first."""
        rarest = sorted(range(len(window)), key=lambda i: self.count(window[i]))
        starts = self.postings(window[rarest[0]]).astype(np.int64) - rarest[0]
        for offset in rarest[1:]:
            if not len(starts):
                break
            posted = self.postings(window[offset])
            at = np.minimum(np.searchsorted(posted, starts + offset), len(posted) - 1)
            starts = starts[posted[at] == starts + offset]
        return starts

    def near(self, window: list[int], stretch: int) -> list[tuple[int, int]]:
        """Stretches of at most ``stretch`` positions that hold all of the window's words."""
        terms = sorted(set(window), key=self.count)
        anchors = self.postings(terms[0]).astype(np.int64)
        for term in terms[1:]:
            if not len(anchors):
                return []
            posted = self.postings(term).astype(np.int64)
            at = np.searchsorted(posted, anchors)
            after = posted[np.minimum(at, len(posted) - 1)]
            before = posted[np.maximum(at - 1, 0)]
            anchors = anchors[np.minimum(abs(after - anchors), abs(before - anchors)) < stretch]
        found = []
        for anchor in anchors.tolist():
            around = []
            for term in terms:
                posted = self.postings(term)
                low, high = np.searchsorted(posted, [max(0, anchor - stretch + 1), anchor + stretch])
                around += [(int(p), term) for p in posted[low:high]]
            around.sort()
            for i, (start, _) in enumerate(around):
                held = [(p, t) for p, t in around[i:] if p < start + stretch]
                if start <= anchor and len({t for _, t in held}) == len(terms):
                    found.append((start, held[-1][0] + 1))
                    break
        return found


def merged(spans: list[tuple[int, int]]) -> list[dict[str, int]]:
    """Sorted spans without overlaps."""
    out: list[dict[str, int]] = []
    for start, end in sorted(spans):
        if out and start <= out[-1]["end"]:
            out[-1]["end"] = max(out[-1]["end"], end)
        else:
            out.append({"start": start, "end": end})
    return out


def item_blocks(items: DataFrame) -> Iterator[list[tuple[int | None, np.ndarray]]]:
    """The test items as hashed words, in blocks of bounded size; items without words drop out."""
    block, size = [], 0
    for item_id, text in items.select("item_id", utf8("text")).toLocalIterator():
        words = normal_words(bytes(text))
        if words:
            block.append((item_id, np.frombuffer(b"".join(map(xxhash.xxh64_digest, words)), np.uint64)))
            size += len(words)
        if size >= BLOCK_WORDS:
            yield block
            block, size = [], 0
    if block:
        yield block


def search_index(
    index: DataFrame, items: DataFrame, window: int = WINDOW, near_words: int = NEAR_WORDS
) -> DataFrame | None:
    """Where the items (``item_id, text``) occur in an index.

    One row per document, item and kind of match, with the merged word spans: ``phrase`` for
    ``window`` words of the item in a row, ``near`` for all words of such a window in any order
    within ``near_words`` document words.  The items are the query set: they go to all segments
    in blocks of bounded size.  Returns None if no item has a word.
    """
    found = None
    for block in item_blocks(items):
        given = index.sparkSession.sparkContext.broadcast(block)

        def rows(segments: Iterator[tuple], given=given) -> Iterator[tuple]:
            for number, docs, terms, ends, positions in segments:
                segment = Segment(
                    np.frombuffer(terms, np.uint64), np.frombuffer(ends, np.uint32), np.frombuffer(positions, np.uint32)
                )
                starts = np.array([d["start"] for d in docs])
                matches: dict[tuple, list[tuple[int, int]]] = {}

                def add(item: int, kind: str, start: int, end: int) -> None:
                    at = int(np.searchsorted(starts, start, "right")) - 1
                    doc = docs[at]
                    if end - doc["start"] <= doc["n_words"]:
                        span = (start - doc["start"], end - doc["start"])
                        matches.setdefault((at, item, kind), []).append(span)

                for item, (_, hashes) in enumerate(given.value):
                    numbers = segment.numbers(hashes)
                    n = min(window, len(numbers))
                    missing = np.concatenate([[0], np.cumsum(numbers < 0)])
                    for at in np.flatnonzero(missing[n:] == missing[:-n]):
                        words = numbers[at : at + n].tolist()
                        for start in segment.phrase(words).tolist():
                            add(item, "phrase", start, start + n)
                        for start, end in segment.near(words, near_words) if n == window else ():
                            add(item, "near", start, end)
                for (at, item, kind), spans in matches.items():
                    yield number, at, docs[at]["doc_id"], given.value[item][0], kind, merged(spans)

        part = map_rows(index, rows, MATCHES)
        found = part if found is None else found.union(part)
    return found


#: Words covered by sorted spans that may overlap.
COVERED = """
aggregate(
  array_sort(flatten(collect_list(spans) FILTER (WHERE kind = 'phrase'))),
  named_struct('n', 0L, 'upto', 0),
  (a, s) -> named_struct(
    'n', a.n + greatest(0, s.end - greatest(s.start, a.upto)), 'upto', greatest(a.upto, s.end)),
  a -> a.n)
"""


def contamination_report(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """How much of each document repeats benchmark items.

    Returns ``doc_id``, ``n_words``, ``n_hit`` (words inside phrase matches), ``n_items`` and
    ``items_sha256`` (the matching item ids, sorted as text, comma-joined, hashed),
    ``contaminated`` (at least one word in twenty is hit) and ``n_near_items``.  Every row of
    ``documents`` gives one row.  Items without an id count for hits but are not listed.
    """
    spark = documents.sparkSession
    index = cut_lineage(spark, build_index(documents), "word_index")
    docs = index.select("segment", F.inline("docs"))
    found = search_index(index, benchmark)
    if found is None:
        found = spark.createDataFrame([], MATCHES)
    hits = cut_lineage(
        spark,
        found.groupBy("segment", "row").agg(
            F.expr(COVERED).alias("n_hit"),
            F.expr(
                "array_sort(collect_set(cast(item_id AS string)) FILTER (WHERE kind = 'phrase'))"
            ).alias("items"),
            F.expr("count(DISTINCT item_id) FILTER (WHERE kind = 'near')").alias("n_near_items"),
        ),
        "benchmark_hits",
    )
    n_hit, items = F.coalesce("n_hit", F.lit(0)), F.coalesce("items", F.array().cast("array<string>"))
    return docs.join(hits, ["segment", "row"], "left").select(
        "doc_id",
        F.col("n_words").cast("bigint").alias("n_words"),
        n_hit.cast("bigint").alias("n_hit"),
        F.size(items).cast("bigint").alias("n_items"),
        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"),
        ((n_hit > 0) & (20 * n_hit >= F.col("n_words"))).alias("contaminated"),
        F.coalesce("n_near_items", F.lit(0)).alias("n_near_items"),
    )
