"""Best-fit packing of tokenised documents into sequences of a fixed length.

The number of documents of each length is all that the plan needs.  Patterns of few lengths
that fill a sequence are enumerated, non-negative least squares fits how often each is used,
the counts are rounded down, and what remains is packed best-fit, longest first.
"""

from __future__ import annotations

import os
import sys
import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter, defaultdict
from collections.abc import Iterator
from types import ModuleType

import numpy as np
import regex
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer, normalizers, pre_tokenizers

from courtside.llm.rows import map_rows
from courtside.session import cut_lineage

#: Lengths are rounded up to one of so many steps for the least-squares fit.
STEPS = 64

#: Documents of a pattern, at most.
PATTERN_DOCS = 3

#: Entries of a worker's word cache, about 150 MB; it is emptied when full.  Corpora have many rare
#: words, and a smaller cache spends most of the time on learning them again.
CACHE_WORDS = 800_000

#: Words whose normal form is known to be their lower case: ASCII and precomposed Latin.
PLAIN = regex.compile(r"[!-~À-įı-ſ]+")

#: How the word-end vocabulary splits text before it merges pairs.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+")


class WordTokenizer:
    """Token ids, as little-endian 32-bit bytes, for a vocabulary that drops white space.

    No token of such a vocabulary spans white space, so a text is the concatenation of its
    words.  Words repeat far more often than texts do: each is encoded once and then looked up.
    Texts that spell out one of the vocabulary's special tokens are encoded as a whole.
    """

    def __init__(self, path: str):
        self.encoder = Tokenizer.from_file(path)
        self.encoder.encode_special_tokens = True
        special = [t.content for t in self.encoder.get_added_tokens_decoder().values()]
        self.special = regex.compile("|".join(map(regex.escape, special)) or "(?!)", regex.IGNORECASE)
        # Most texts lack even the openers, which a plain search tells much sooner.
        self.openers = {"" if any(map(str.isalpha, t[:2])) else t[:2] for t in special}
        # Pieces come lower-cased and split, so their encoder only has to merge.
        self.merger = Tokenizer.from_file(path)
        self.merger.encode_special_tokens = True
        self.merger.normalizer = normalizers.Sequence([])
        self.merger.pre_tokenizer = pre_tokenizers.Sequence(
            [pre_tokenizers.WhitespaceSplit(), pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)]
        )
        vocabulary = self.encoder.get_vocab()
        self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
        self.ends[[i for token, i in vocabulary.items() if token.endswith("</w>")]] = True
        self.words: dict[bytes, bytes] = {}
        self.pieces: dict[str, bytes] = {}

    @staticmethod
    def ids(encoder: Tokenizer, text: str) -> np.ndarray:
        return np.array(encoder.encode_batch_fast([text], add_special_tokens=False)[0].ids, "<u4")

    @staticmethod
    def split(word: bytes) -> list[str] | None:
        """The lower-case pieces of a plain word, whose ASCII letters are lower-case already.

        Most words are letters with at most one mark after them, which needs no pattern.
        """
        if word.isalpha():  # ASCII letters only
            return [word.decode()]
        if word[:-1].isalpha() and 33 <= word[-1] <= 126:
            return [word[:-1].decode(), chr(word[-1])]
        text = word.decode()
        if not PLAIN.fullmatch(text):
            return None
        return [text.lower()] if text.isalpha() else PIECES.findall(text.lower())

    def learn(self, words: set[bytes]) -> None:
        """Encode new words: plain ones by their pieces, all new pieces in one call."""
        known, split, new = self.pieces, [], {}
        for word in words:
            pieces = self.split(word)
            if pieces is None:
                self.words[word] = self.ids(self.encoder, word.decode()).tobytes()
                continue
            split.append((word, pieces))
            for piece in pieces:
                if piece not in known:
                    new[piece] = None
        ids = self.ids(self.merger, " ".join(new))
        last = np.flatnonzero(self.ends[ids]) + 1
        if len(last) != len(new):
            raise ValueError("the tokenizer does not end every word with a word-end token")
        data, start = ids.tobytes(), 0
        for piece, end in zip(new, (last * 4).tolist(), strict=True):
            known[piece] = data[start:end]
            start = end
        for word, pieces in split:
            self.words[word] = known[pieces[0]] if len(pieces) == 1 else b"".join([known[p] for p in pieces])

    def encode(self, text: str) -> bytes:
        if any(opener in text for opener in self.openers) and self.special.search(text):
            self.encoder.encode_special_tokens = False
            ids = self.ids(self.encoder, text)
            self.encoder.encode_special_tokens = True
            return ids.tobytes()
        if len(self.words) > CACHE_WORDS:
            self.words.clear()
        if len(self.pieces) > CACHE_WORDS:
            self.pieces.clear()
        words = text.encode().lower().split()  # ASCII case never changes the ids
        if new := set(words).difference(self.words):
            self.learn(new)
        return b"".join(map(self.words.__getitem__, words))


def kept_encoder(path: str) -> WordTokenizer:
    """The worker's encoder for a vocabulary, with the words that it knows from earlier tasks.

    A Python worker outlives its tasks, but the code that is shipped to it by value does not, so
    the encoder is kept in a module of its own.
    """
    held = sys.modules.setdefault("kept_encoders", ModuleType("kept_encoders")).__dict__
    if path not in held:
        held[path] = WordTokenizer(path)
    return held[path]


def tokenize(documents: DataFrame, tokenizer: str, length: int, end_id: int) -> DataFrame:
    """Pieces of every document's tokens: at most ``length`` long, only longer documents cut.

    ``task`` and ``place`` number the pieces of one length within the task that made them.
    """

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        encoder, task = kept_encoder(tokenizer), TaskContext.get().partitionId()
        places: Counter[int] = Counter()
        end = np.array([end_id], "<u4").tobytes()
        for doc_id, text in given:
            ids = encoder.encode(text or "") + end
            for piece, at in enumerate(range(0, len(ids), 4 * length)):
                part = ids[at : at + 4 * length]
                size = len(part) // 4
                yield doc_id, piece, at // 4, size, zlib.crc32(part), task, places[size]
                places[size] += 1

    return map_rows(
        documents.select("doc_id", "text"),
        rows,
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, task int, place bigint",
    )


def patterns(steps: int, docs: int) -> np.ndarray:
    """Every way to fill ``steps`` with up to ``docs`` sizes, as counts of each size (columns)."""

    def fill(left: int, most: int, docs: int) -> Iterator[list[int]]:
        if left <= most:
            yield [left]
        if docs > 1:
            for size in range(min(most, left - 1), (left - 1) // docs, -1):
                for rest in fill(left - size, size, docs - 1):
                    yield [size, *rest]

    found = list(fill(steps, steps, docs))
    table = np.zeros((steps, len(found)))
    for column, sizes in enumerate(found):
        for size in sizes:
            table[size - 1, column] += 1
    return table


def nonnegative_least_squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Minimise |ax - b| over x >= 0 by active sets: add the steepest column, drop negatives."""
    x, used = np.zeros(a.shape[1]), np.zeros(a.shape[1], bool)
    small = 1e-9 * max(1.0, float(np.abs(b).max(initial=0)))
    for _ in range(3 * a.shape[0]):
        gradient = a.T @ (b - a @ x)
        gradient[used] = 0
        if gradient.max(initial=0) <= small:
            break
        used[gradient.argmax()] = True
        while True:
            best = np.zeros_like(x)
            best[used] = np.linalg.lstsq(a[:, used], b, rcond=None)[0]
            if best[used].min(initial=0) >= -small:
                x = np.maximum(best, 0)
                break
            falling = used & (best < 0)
            ratio = x[falling] / np.maximum(x[falling] - best[falling], 1e-30)
            x = x + ratio.min(initial=1) * (best - x)
            used &= x > small
            x[~used] = 0
    return x


def plan_sequences(histogram: dict[int, int], length: int) -> list[tuple[int, tuple[int, ...]]]:
    """(repeats, lengths) that place every document of a length histogram.

    The work depends on the number of different lengths, not on the number of documents.
    """
    left = Counter({size: n for size, n in histogram.items() if n > 0})
    step = -(-length // STEPS)
    room: defaultdict[int, Counter[tuple[int, ...]]] = defaultdict(Counter)
    by_step: defaultdict[int, list[int]] = defaultdict(list)
    for size in sorted(left):
        by_step[-(-size // step)].append(size)  # the longest of a step is taken first
    every = sorted(left)
    table = patterns(STEPS, PATTERN_DOCS)
    wanted = np.array([sum(left[s] for s in by_step[i + 1]) for i in range(STEPS)], float)
    repeats = np.floor(nonnegative_least_squares(table, wanted) + 1e-6).astype(np.int64)
    for column in np.flatnonzero(repeats):
        slots = [i + 1 for i in range(STEPS) for _ in range(int(table[i, column]))][::-1]
        todo = int(repeats[column])
        while todo:
            sizes: list[int] = []
            for slot in slots[:-1]:
                sizes += [s for s in reversed(by_step[slot]) if left[s] > sizes.count(s)][:1]
            # The last one fills what rounding has left: the longest that still fits.
            at = bisect_right(every, length - sum(sizes))
            sizes += [s for s in reversed(every[:at]) if left[s] > sizes.count(s)][:1]
            if len(sizes) < len(slots) or sizes[-1] <= (slots[-1] - 1) * step:  # the fit asks for more documents than there are
                break
            n = min(todo, *(left[s] // c for s, c in Counter(sizes).items()))
            for size in sizes:
                left[size] -= n
            room[length - sum(sizes)][tuple(sizes)] += n
            todo -= n

    spaces = sorted(room)
    for size in sorted(left, reverse=True):
        todo = left[size]
        while todo:
            at = bisect_left(spaces, size)
            if at == len(spaces):
                each = min(length // size, todo)
                held, n, space = (size,) * each, todo // each, length
            else:
                space = spaces[at]
                held, n = next(iter(room[space].items()))
                each = min(space // size, todo)
                n = min(n, todo // each)
                room[space][held] -= n
                if not room[space][held]:
                    del room[space][held]
                if not room[space]:
                    spaces.pop(at)
                held += (size,) * each
            todo -= n * each
            space -= size * each
            if not room[space]:
                insort(spaces, space)
            room[space][held] += n
    return [(n, held) for space in sorted(room) for held, n in room[space].items() if n]


def pack_documents(
    documents: DataFrame, length: int = 4096, tokenizer: str | None = None, end_id: int = 1
) -> DataFrame:
    """Tokenise all documents and give every piece its place in a sequence.

    Returns ``doc_id, piece, start, length, ids_crc32, sequence_id, offset``.  ``tokenizer`` is
    the path of a vocabulary file with word-end tokens, by default ``word_bpe_49k.json`` in the
    folder that ``TOKENIZER_DIR`` names.  Each document ends with ``end_id``.  A null text is
    empty; every row is a document of its own, repeated rows too.

    The driver gets the length histogram, ``length`` rows at most, and sends back the patterns,
    whose number depends on it alone.  Pieces find their pattern by their length and their
    number among all pieces of that length, which is the sum of two counts: of the pieces in
    earlier tasks, from one small aggregated table, and of those before it in its own task.
    """
    spark = documents.sparkSession
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = cut_lineage(spark, tokenize(documents, tokenizer, length, end_id), "pieces")
    counts = cut_lineage(
        spark, pieces.groupBy("length", "task").agg(F.count("*").alias("n")), "piece_counts"
    )
    histogram = {r["length"]: r["n"] for r in counts.groupBy("length").agg(F.sum("n").alias("n")).collect()}

    # For each length, in order of the plan: number of the first piece, sequence, offset, stride.
    slots: defaultdict[int, list[tuple[int, int, int, int]]] = defaultdict(list)
    taken: Counter[int] = Counter()
    sequence = 0
    for repeats, sizes in plan_sequences(histogram, length):
        offset = 0
        for size in sizes:
            slots[size].append((taken[size], sequence, offset))
            taken[size] += repeats
            offset += size
        sequence += repeats
    plan = {size: np.array(found, np.int64).T for size, found in slots.items()}
    given = spark.sparkContext.broadcast(plan)

    earlier = Window.partitionBy("length").orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select(
        "length", "task", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")
    )

    def place(rows: Iterator[tuple]) -> Iterator[tuple]:
        for *row, number in rows:
            first, sequences, offsets = given.value[row[3]]
            k = int(np.searchsorted(first, number, "right")) - 1
            yield *row, int(sequences[k] + number - first[k]), int(offsets[k])

    return map_rows(
        pieces.join(before, ["length", "task"]).select(
            "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("place")).alias("number")
        ),
        place,
        "doc_id bigint, piece int, start bigint, length bigint, ids_crc32 bigint, "
        "sequence_id bigint, offset bigint",
    )
