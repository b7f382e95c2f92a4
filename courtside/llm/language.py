"""Language identification: cosine to clustered centroids of TF-IDF character n-grams."""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.llm.rows import map_rows

UNKNOWN = "und"

#: Hashed dimensions of the trigram vectors.
DIMENSIONS = 4096

#: Labelled documents per language that the centroids are clustered from.
DOCS_PER_LANGUAGE = 1000

#: Centroids per language.
CENTROIDS = 4

#: A text is rejected when its similarity is under this share of the least similarity that
#: training texts of its length or more have.
REJECT_SHARE = 0.5

#: Bytes of ASCII characters that are no letters count as one separator.
FOLD = np.array([b if b > 127 or chr(b).isalpha() else 32 for b in range(256)], np.uint32)


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the lower-cased text's byte trigrams, hashed to ``DIMENSIONS`` buckets."""
    b = FOLD[np.frombuffer(f"  {text.lower()} ".encode(), np.uint8)]
    codes = (b[:-2] << 16 | b[1:-1] << 8 | b[2:]) * np.uint32(2654435761)
    return np.bincount(codes >> np.uint32(20), minlength=DIMENSIONS)


@dataclass
class Centroids:
    """A fitted model: unit centroids with the language of each, and the rejection floors."""

    idf: np.ndarray
    vectors: np.ndarray
    languages: list[str] = field(default_factory=list)
    floors: np.ndarray = field(default_factory=lambda: np.zeros(64))

    def vector(self, text: str) -> np.ndarray:
        weighted = np.log1p(trigram_counts(text)) * self.idf
        return (weighted / (np.linalg.norm(weighted) or 1)).astype(np.float32)

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """(language, cosine to its nearest centroid, whether that is too far away)."""
        if not text or not self.languages or not any(map(str.isalpha, text)):
            return UNKNOWN, 0.0, True
        cosines = self.vectors @ self.vector(text)
        best = int(cosines.argmax())
        cosine = min(1.0, max(0.0, float(cosines[best])))
        return self.languages[best], cosine, bool(cosine < self.floors[length_class(text)])


def length_class(text: str) -> int:
    """Texts of one class differ in length by less than a factor of two."""
    return min(63, len(text).bit_length())


def cluster(vectors: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Spherical k-means from evenly spaced starting rows; returns unit centroids."""
    centroids = vectors[np.linspace(0, len(vectors) - 1, min(k, len(vectors)), dtype=int)]
    for _ in range(rounds):
        nearest = (vectors @ centroids.T).argmax(axis=1)
        sums = np.stack([vectors[nearest == i].sum(axis=0) for i in range(len(centroids))])
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        centroids = np.where(norms > 0, sums / np.maximum(norms, 1e-9), centroids)
    return centroids.astype(np.float32)


def document_frequencies(texts: DataFrame) -> tuple[np.ndarray, int]:
    """In how many texts each hashed trigram occurs, and the number of texts, over all rows."""

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        found, texts_read = np.zeros(DIMENSIONS, np.int64), 0
        for (text,) in given:
            found += trigram_counts(text) > 0
            texts_read += 1
        yield from ((i, int(n)) for i, n in enumerate([*found, texts_read]))

    counted = map_rows(texts, rows, "bucket int, n bigint").groupBy("bucket").agg(F.sum("n"))
    table = np.zeros(DIMENSIONS + 1, np.int64)
    for bucket, n in counted.collect():
        table[bucket] = n
    return table[:-1], int(table[-1])


def fit_centroids(
    labelled: DataFrame, docs_per_language: int = DOCS_PER_LANGUAGE, k: int = CENTROIDS
) -> Centroids:
    """Fit on ``doc_id, text, lang``; rows with a null in any of them are left out.

    Document frequencies cover all rows.  Centroids are clustered from at most
    ``docs_per_language`` documents of each language, those with the lowest hash of
    ``doc_id``.  Without labelled rows the model knows no language.
    """
    labelled = labelled.select("doc_id", "text", "lang").na.drop()
    frequencies, total = document_frequencies(labelled.select("text"))
    model = Centroids(np.log((1 + total) / (1 + frequencies)) + 1, np.zeros((0, DIMENSIONS)))

    # Of large languages only hashes low enough for four times the wanted documents are ranked,
    # so no task ranks more than that.
    ids = labelled.select("doc_id", "lang", F.expr("pmod(xxhash64(doc_id), 1L << 40)").alias("hash"))
    sizes = ids.groupBy("lang").agg(F.count("*").alias("size"))
    by_hash = Window.partitionBy("lang").orderBy("hash", "doc_id")
    chosen = (
        # One row for each language; so the filter runs before anything is shuffled by language.
        ids.join(F.broadcast(sizes), "lang")
        .filter(F.col("hash") * F.col("size").cast("double") <= float(1 << 40) * 4 * docs_per_language)
        .withColumn("place", F.row_number().over(by_hash))
        .filter(F.col("place") <= docs_per_language)
        .select("doc_id")
        .distinct()
    )
    texts: dict[str, list[str]] = {}
    # At most docs_per_language ids of each language are broadcast.
    for lang, text in labelled.join(F.broadcast(chosen), "doc_id").select("lang", "text").collect():
        texts.setdefault(lang, []).append(text)

    vectors, least = [], np.full(64, math.inf)
    for lang in sorted(texts):
        own = np.stack([model.vector(t) for t in sorted(texts[lang])])
        centroids = cluster(own, k)
        vectors.append(centroids)
        model.languages += [lang] * len(centroids)
        for text, cosine in zip(sorted(texts[lang]), (own @ centroids.T).max(axis=1), strict=True):
            least[length_class(text)] = min(least[length_class(text)], float(cosine))
    if vectors:
        model.vectors = np.concatenate(vectors)
        # A class without training texts takes the floor of the longer texts; shorter texts are
        # never held to more than longer ones, and texts shorter than any seen are not rejected.
        seen = np.isfinite(least)
        floors = np.minimum.accumulate(least[::-1])[::-1] * REJECT_SHARE
        floors[~np.isfinite(floors)] = floors[seen].max()
        floors[: int(seen.argmax())] = 0
        model.floors = floors
    return model


def identify_languages(documents: DataFrame, model: Centroids) -> DataFrame:
    """``doc_id, lang_pred, score, rejected`` of every row of ``documents``.

    ``lang_pred`` is the nearest centroid's language and ``score`` its cosine, from 0 to 1.
    ``rejected`` marks texts too far from every centroid for their length.  A null text, or one
    without a letter, is ``und`` with score 0 and rejected.  Repeated rows give repeated rows.
    """
    given = documents.sparkSession.sparkContext.broadcast(model)

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        fitted = given.value
        for doc_id, text in texts:
            yield doc_id, *fitted.predict(text)

    return map_rows(
        documents.select("doc_id", "text"),
        rows,
        "doc_id bigint, lang_pred string, score double, rejected boolean",
    )


def label_languages(documents: DataFrame, model: Centroids) -> DataFrame:
    """``documents`` without the rejected ones, and with the predicted language in ``lang``."""
    at_text, at_lang = documents.columns.index("text"), documents.columns.index("lang")
    given = documents.sparkSession.sparkContext.broadcast(model)

    def rows(texts: Iterator[tuple]) -> Iterator[tuple]:
        fitted = given.value
        for row in texts:
            lang, _, rejected = fitted.predict(row[at_text])
            if not rejected:
                yield *row[:at_lang], lang, *row[at_lang + 1 :]

    return map_rows(documents, rows, documents.schema.toDDL())


def held_out(parts: int, part: int):
    """Whether a document belongs to the held-out part, by the CRC-32 of its id as text."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % parts == part, F.lit(False))


def language_report(documents: DataFrame) -> DataFrame:
    """Languages of all documents, learned from three quarters of them.

    ``held_out`` marks the quarter (CRC-32 of the id, modulo 4, is 2) whose labels are not read.
    """
    model = fit_centroids(documents.filter(~held_out(4, 2)))
    return identify_languages(documents, model).select(
        "doc_id", held_out(4, 2).alias("held_out"), "lang_pred", "score", "rejected"
    )
