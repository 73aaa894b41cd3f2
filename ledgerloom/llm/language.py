"""Language identification: the nearest of several centroids per language.

A text is the vector of its hashed letter trigrams, weighted by TF-IDF and
scaled to length one. The texts of each language are clustered by k-means, so
that a language may have several kinds of text. A text gets the language of the
centroid with the highest cosine. It is rejected if it lies hardly nearer to it
than a text of as many trigrams drawn at random would, and no text that the
centroids were learned from lies so far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.llm.worker_memory import forget

DIMENSIONS = 4096
BLOCK = 1 << 20  # characters taken at a time
UNKNOWN = "und"


@cache
def _letters() -> np.ndarray:
    """For every code point: is it a letter?"""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def trigram_counts(text: str | None) -> np.ndarray:
    """How often each hashed trigram occurs. All but letters counts as a space; empty without letters."""
    counts = np.zeros(DIMENSIONS)
    for at in range(0, len(text or ""), BLOCK):
        block = f" {text[at : at + BLOCK + 2].lower()} "
        codes = np.frombuffer(block.encode("utf-32-le"), "<u4")
        letter = _letters()[codes]
        codes = np.where(letter, codes, 32).astype(np.uint32)
        mixed = codes[:-2] * np.uint32(2654435761) ^ codes[1:-1] * np.uint32(2246822519) ^ codes[2:] * np.uint32(3266489917)
        mixed = mixed[letter[1:-1]]
        counts += np.bincount((mixed ^ mixed >> np.uint32(15)) % DIMENSIONS, minlength=DIMENSIONS)
    return counts


def _vectors(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-12)


def _by_chance(vectors: np.ndarray, centers: np.ndarray) -> np.ndarray:
    """The cosine to expect if the trigrams of a vector were others, drawn at random."""
    return vectors.sum(axis=-1) * centers.mean(axis=-1)


def _clusters(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means that starts with texts far from one another."""
    centers = vectors.mean(axis=0, keepdims=True)
    while len(centers) < min(k, len(vectors)):
        centers = np.vstack([centers, vectors[(vectors @ centers.T).max(axis=1).argmin()]])
    for _ in range(rounds):
        nearest = (vectors @ centers.T).argmax(axis=1)
        sums = np.vstack([vectors[nearest == i].sum(axis=0) for i in range(len(centers))])
        sums = sums[np.linalg.norm(sums, axis=1) > 0]
        centers = sums / np.linalg.norm(sums, axis=1, keepdims=True)
    return centers


@dataclass
class Centroids:
    idf: np.ndarray
    languages: list[str]  # of each centroid
    vectors: np.ndarray
    least: np.ndarray  # how many times the cosine of a random text a text must reach, by centroid

    def predict(self, text: str | None) -> tuple[str, float, bool]:
        """Language, cosine and whether the text is rejected; `und` without letters or languages."""
        counts = trigram_counts(text)
        if not counts.any() or not self.languages:
            return UNKNOWN, 0.0, True
        vector = _vectors(counts[None, :], self.idf)[0]
        cosines = self.vectors @ vector
        best = int(cosines.argmax())
        score = min(max(float(cosines[best]), 0.0), 1.0)
        return self.languages[best], score, bool(score < self.least[best] * _by_chance(vector, self.vectors[best]))


def learn(
    labelled: DataFrame, text: str = "text", lang: str = "lang", clusters: int = 4, sample: int = 800
) -> Centroids:
    """Centroids of each language in labelled.

    Document frequencies cover all rows that have a language and a text. The
    centroids of a language come from about `sample` different texts of it,
    chosen by a hash of the text; copies count once. The limit for rejection lies half-way
    between a random text and the farthest of these texts.
    """
    rows = labelled.where(F.col(text).isNotNull() & F.col(lang).isNotNull()).select(F.col(text).alias("text"), F.col(lang).alias("lang"))

    def frequencies(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        seen, texts = np.zeros(DIMENSIONS, dtype=np.int64), 0
        for batch in source:
            for words in batch.column(0):
                seen += trigram_counts(words.as_py()) > 0
                texts += 1
        yield pa.RecordBatch.from_arrays([pa.array(range(-1, DIMENSIONS)), pa.array([texts, *seen.tolist()])], ["gram", "n"])

    found = rows.select("text").mapInArrow(frequencies, "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))
    frequency = {row["gram"]: row["n"] for row in found.collect()}  # one row per dimension
    seen = np.array([frequency.get(g, 0) for g in range(DIMENSIONS)])
    idf = np.log((1 + frequency.get(-1, 0)) / (1 + seen)) + 1

    hashed = rows.withColumn("hash", F.xxhash64("text"))
    sizes = hashed.groupBy("lang").agg(F.count_distinct("hash").alias("texts"))
    draw = F.pmod("hash", F.lit(1_000_000)) / 1_000_000
    drawn = hashed.join(F.broadcast(sizes), "lang").where(draw < F.lit(float(sample)) / F.col("texts"))  # a row per language
    chosen = drawn.dropDuplicates(["lang", "hash"]).select("lang", "text")

    def cluster(texts: pd.DataFrame) -> pd.DataFrame:
        counts = np.vstack([trigram_counts(t) for t in texts["text"]])
        vectors = _vectors(counts[counts.any(axis=1)], idf)
        if not len(vectors):
            return pd.DataFrame({"lang": [], "vector": [], "least": []})
        centers = _clusters(vectors, clusters)
        cosines = vectors @ centers.T
        own = cosines.argmax(axis=1)
        farthest = (cosines.max(axis=1) / _by_chance(vectors, centers[own])).min()
        least = float(1 + max(farthest, 1)) / 2
        return pd.DataFrame({"lang": texts["lang"].iloc[0], "vector": list(centers), "least": least})

    learned = chosen.groupBy("lang").applyInPandas(cluster, "lang string, vector array<double>, least double")
    centers = sorted(learned.collect(), key=lambda row: row["lang"])  # `clusters` rows per language
    vectors = np.array([row["vector"] for row in centers]).reshape(len(centers), DIMENSIONS)
    return Centroids(idf, [row["lang"] for row in centers], vectors, np.array([row["least"] for row in centers]))


def identify(
    docs: DataFrame, centroids: Centroids, key: str | Column = "doc_id", text: str = "text", with_text: bool = False
) -> DataFrame:
    """(key, lang_pred, score, rejected) for every row; with_text adds the text after the key.

    Null texts and texts without a letter are `und` with score 0 and rejected.
    Repeated rows and null keys stay; other columns are ignored.
    """
    rows = docs.select(key, text)

    def predicted(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        forget()
        for batch in source:
            found = [centroids.predict(words.as_py()) for words in batch.column(1)]
            columns = [pa.array(c, t) for c, t in zip(zip(*found, strict=True), (pa.string(), pa.float64(), pa.bool_()), strict=True)]
            yield pa.RecordBatch.from_arrays([*batch.columns[: len(given)], *columns], names)

    given = rows.schema.fields[: 1 + with_text]
    names = [*[field.name for field in given], "lang_pred", "score", "rejected"]
    schema = StructType([*given]).add("lang_pred", "string").add("score", "double").add("rejected", "boolean")
    return rows.mapInArrow(predicted, schema)
