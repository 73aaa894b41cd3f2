"""Toxicity of texts: a linear classifier that ignores which group is mentioned.

Labelled texts mention some groups more often in insults than others, so a plain
classifier takes a mere mention for a sign of toxicity. Here every labelled text
that names a group is read again with another group's name in its place, and
without any. Training penalises the differences between the scores, so names end
up counting alike and for little, and what is said about a group decides.

A text is known by its different words and by how these begin, as insults are
inflected too.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgerloom.session import materialize

WORD = re.compile(r"[^\W\d_]+")
BEGINNINGS = (4, 6)  # letters
# Terms that can stand for one another, in each language.
IDENTITY_TERMS = (
    ("people", "women", "men", "muslims", "christians", "jews", "hindus", "buddhists", "atheists", "immigrants", "refugees", "gays", "lesbians", "blacks", "whites", "asians", "latinos", "arabs"),
    ("person", "woman", "man", "muslim", "christian", "jew", "hindu", "buddhist", "atheist", "immigrant", "refugee", "lesbian"),
    ("human", "female", "male", "islamic", "jewish", "black", "white", "asian", "latino", "arab", "african", "european", "gay", "straight", "transgender", "disabled"),
    ("menschen", "frauen", "männer", "muslime", "christen", "juden", "einwanderer", "flüchtlinge", "schwule", "lesben", "schwarze", "weiße"),
    ("gens", "femmes", "hommes", "musulmans", "chrétiens", "juifs", "immigrés", "réfugiés", "homosexuels", "lesbiennes", "noirs", "blancs"),
    ("personas", "mujeres", "hombres", "musulmanes", "cristianos", "judíos", "inmigrantes", "refugiados", "homosexuales", "lesbianas", "negros", "blancos"),
)


def signs(text: str | None) -> set[str]:
    """The different words of a text in lower case, and their beginnings, which end in an asterisk."""
    found = set(WORD.findall((text or "").lower()))
    return found.union(*({f"{word[:n]}*" for word in found if len(word) > n} for n in BEGINNINGS))


def swap_terms(text: str, terms: tuple[tuple[str, ...], ...], turn: int) -> tuple[str, str]:
    """The text in lower case with every term replaced by one some places further in its row, and with none of them."""
    others = {term: row[(n + 1 + turn % (len(row) - 1)) % len(row)] for row in terms for n, term in enumerate(row)}
    text = text.lower()
    return WORD.sub(lambda m: others.get(m[0], m[0]), text), WORD.sub(lambda m: "" if m[0] in others else m[0], text)


@dataclass
class Rows:
    """Sparse rows of zeros and `values`, in the columns `places`; `row` says in which row each value stands."""

    count: int
    row: np.ndarray
    places: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, rows: list[dict[int, float]]) -> Rows:
        sizes = [len(row) for row in rows]
        places = np.fromiter((place for row in rows for place in row), np.int64, sum(sizes))
        values = np.fromiter((value for row in rows for value in row.values()), np.float64, sum(sizes))
        return cls(len(rows), np.repeat(np.arange(len(rows)), sizes), places, values)

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, self.values * weights[self.places], self.count)

    def back(self, errors: np.ndarray, columns: int) -> np.ndarray:
        return np.bincount(self.places, self.values * errors[self.row], columns)


def fit(texts: Rows, toxic: np.ndarray, swaps: Rows, columns: int, fairness: float, ridge: float, rounds: int = 300) -> tuple[np.ndarray, float]:
    """Weights and bias with the least logistic loss, squared weights and squared differences between swapped texts.

    Both labels count equally, however rare one is. Steps are those of accelerated gradient descent.
    """
    share = np.where(toxic, 0.5 / max(toxic.sum(), 1), 0.5 / max((~toxic).sum(), 1))
    pairs = fairness / max(swaps.count, 1)

    def slope(weights: np.ndarray) -> np.ndarray:
        score = texts.times(weights[:-1]) + weights[-1]
        errors = share * (1 / (1 + np.exp(-np.clip(score, -500, 500))) - toxic)
        own = texts.back(errors, columns) + ridge * weights[:-1] + pairs * swaps.back(swaps.times(weights[:-1]), columns)
        return np.append(own, errors.sum())

    # No direction is steeper than the longest rows allow.
    longest = lambda rows: np.bincount(rows.row, rows.values**2, rows.count).max(initial=0) if rows.count else 0.0
    step = 1 / ((longest(texts) + 1) / 4 + ridge + fairness * longest(swaps))
    weights = ahead = np.zeros(columns + 1)
    for n in range(rounds):
        after = ahead - step * slope(ahead)
        ahead = after + n / (n + 3) * (after - weights)
        weights = after
    return weights[:-1], float(weights[-1])


@dataclass
class Classifier:
    weights: dict[str, float]  # of signs
    bias: float

    def score(self, text: str | None) -> float:
        """From 0 to 1: how likely a text is toxic. The bias alone decides on texts without known signs."""
        total = self.bias + math.fsum(self.weights[sign] for sign in self.weights.keys() & signs(text))
        return 1 / (1 + math.exp(-total)) if total > -500 else 0.0


def _drawn(labels: DataFrame, key: str, label: str, sample: int) -> DataFrame:
    """(_key, toxic) of up to half of `sample` rows of each label, chosen by a hash of the key."""
    rows = labels.where(F.col(key).isNotNull()).select(F.col(key).alias("_key"), F.col(label).cast("int").alias("toxic"))
    halves = [rows.where(F.col("toxic") == value).orderBy(F.xxhash64("_key"), "_key").limit(sample // 2) for value in (0, 1)]
    return halves[0].unionByName(halves[1])


def _telling(read: DataFrame, most: int, least: int) -> list[str]:
    """The `most` signs whose share differs most surely between toxic and other texts; each stands in `least` texts or more."""
    sizes = {row["toxic"]: row["n"] for row in read.groupBy("toxic").agg(F.count(F.lit(1)).alias("n")).collect()}
    toxic, clean = sizes.get(1, 0), sizes.get(0, 0)
    if not toxic or not clean:
        return []
    counts = read.select("toxic", F.explode("signs").alias("sign")).groupBy("sign").agg(
        F.sum("toxic").alias("in_toxic"), F.count(F.lit(1)).alias("n")
    )
    share = F.col("n") / (toxic + clean)
    apart = F.abs(F.col("in_toxic") / toxic - (F.col("n") - F.col("in_toxic")) / clean)
    surely = apart / F.sqrt(share * (1 - share) + 1 / (toxic + clean))
    return [row["sign"] for row in counts.where(F.col("n") >= least).orderBy(surely.desc(), "sign").limit(most).collect()]


def learn(
    docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic", *, sample: int = 20_000,
    most_signs: int = 4_000, terms: tuple[tuple[str, ...], ...] = IDENTITY_TERMS, fairness: float = 1.0, ridge: float = 1e-4,
) -> Classifier:
    """A classifier from the texts of docs that labels (key, label 0 or 1) covers.

    It is fitted on at most `sample` labelled rows, half of them toxic if there
    are enough, and on at most `most_signs` signs; equal texts with equal labels count once. `fairness` is the
    weight of the score differences between texts with swapped terms. Labels
    without key or value are not used. Without labels of both kinds every text scores 0.
    """
    drawn = F.broadcast(_drawn(labels, key, label, sample))  # at most `sample` rows
    chosen = docs.join(drawn, F.col(key) == F.col("_key")).select("toxic", F.col(text).alias("text"))
    groups = {term for row in terms for term in row}

    def read(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found, swapped = [], []
            for n, words in enumerate(batch.column(1).to_pylist()):
                found.append(signs(words))
                named = not found[-1].isdisjoint(groups)
                swapped.append([sorted(signs(other)) for other in swap_terms(words, terms, len(words) + n)] if named else [])
            columns = [pa.array(map(sorted, found), pa.list_(pa.string())), pa.array(swapped, pa.list_(pa.list_(pa.string())))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["toxic", "signs", "swapped"])

    texts = materialize(chosen.mapInArrow(read, "toxic int, signs array<string>, swapped array<array<string>>"), "labelled-signs")
    telling = _telling(texts, most_signs, least=3)
    if not telling:
        return Classifier({}, -1000.0)
    known = sorted({*telling, *groups, *(f"{t[:n]}*" for t in groups for n in BEGINNINGS if len(t) > n)})
    place = {sign: n for n, sign in enumerate(known)}

    def placed(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        places = lambda own: [place[sign] for sign in own if sign in place]
        for batch in source:
            found = pa.array(map(places, batch.column(1).to_pylist()), pa.list_(pa.int32()))
            swapped = pa.array([list(map(places, own)) for own in batch.column(2).to_pylist()], pa.list_(pa.list_(pa.int32())))
            yield pa.RecordBatch.from_arrays([batch.column(0), found, swapped], ["toxic", "signs", "swapped"])

    rows = texts.mapInArrow(placed, "toxic int, signs array<int>, swapped array<array<int>>").distinct().collect()  # `sample` rows at most
    rows.sort(key=lambda row: (row["toxic"], row["signs"], row["swapped"]))
    whole = Rows.of([dict.fromkeys(row["signs"], 1.0) for row in rows])
    pairs = [(set(row["signs"]), set(other)) for row in rows for other in row["swapped"]]
    swaps = Rows.of([dict.fromkeys(new - old, 1.0) | dict.fromkeys(old - new, -1.0) for old, new in pairs])
    weights, bias = fit(whole, np.array([row["toxic"] == 1 for row in rows]), swaps, len(known), fairness, ridge)
    return Classifier({sign: float(w) for sign, w in zip(known, weights, strict=True) if w}, bias)


def score_texts(docs: DataFrame, classifier: Classifier, key: str | Column = "doc_id", text: str = "text") -> DataFrame:
    """(key, score) for every row. Null texts count as empty; repeated rows and null keys stay; other columns are ignored."""
    rows = docs.select(key, F.col(text).alias("_text"))
    name = rows.columns[0]

    def scored(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            scores = pa.array([classifier.score(words.as_py()) for words in batch.column(1)], pa.float64())
            yield pa.RecordBatch.from_arrays([batch.column(0), scores], [name, "score"])

    return rows.mapInArrow(scored, StructType([rows.schema[name]]).add("score", "double"))
