"""Quality rules: plain rules first, then an isolation forest over the rules' statistics.

Trees split the statistics of a few documents labelled good at random places of
the whole range that a statistic can have. Documents unlike them soon come to
parts that hold none, so short paths mean anomalies. All documents labelled good
set the path length from which on a document is dropped.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize

SPACES = " \t\n\v\f\r"
SYMBOLS = "#*$%&|<>"
# n_marks: exclamation and question marks.
STATISTICS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_marks", "n_lines")
BINS = 1000


def repeated_words(ids: np.ndarray, size: int = 5) -> int:
    """Words in windows of `size` words that occur twice or more; ids number the distinct words from 0."""
    if len(ids) <= size:
        return 0
    windows = ids[: len(ids) - size + 1]
    for n in range(1, size):  # number the distinct windows of n + 1 words
        pairs = windows * (int(ids.max()) + 1) + ids[n : n + len(windows)]
        _, windows, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        if len(counts) == len(windows):
            return 0
    starts = np.flatnonzero(counts[windows] > 1)
    change = np.zeros(len(ids) + 1, dtype=np.int64)
    np.add.at(change, starts, 1)
    np.add.at(change, starts + size, -1)
    return int((change.cumsum() > 0).sum())


def statistics(text: str | None) -> tuple[int, ...]:
    """The values of STATISTICS for one text; all 0 for null or empty ones."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    known: dict[bytes, int] = {}
    ids = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
    lines = [line for line in raw.split(b"\n") if line and not line.isspace()]
    return (
        len(words), len(text) - sum(map(text.count, SPACES)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
        repeated_words(ids), sum(map(text.count, "!?")), len(lines),
    )


def rule_statistics(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, the STATISTICS as bigint) for every row."""

    def measured(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            found = np.array([statistics(words.as_py()) for words in batch.column(1)], dtype=np.int64)
            columns = [pa.array(c) for c in found.reshape(len(batch), len(STATISTICS)).T]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], [key, *STATISTICS])

    rows = docs.select(key, text)
    return rows.mapInArrow(measured, ", ".join([f"`{key}` {rows.dtypes[0][1]}", *(f"{s} bigint" for s in STATISTICS)]))


def features(values: np.ndarray) -> np.ndarray:
    """All rule statistics per word or, for repeated lines, per line: these do not depend on length."""
    of = dict(zip(STATISTICS, values.T.astype(float), strict=True))
    per = {"word_chars": "n_words", "n_symbols": "n_words", "n_marks": "n_words", "n_repeat_words": "n_words", "n_dup_lines": "n_lines"}
    return np.column_stack([of[s] / np.maximum(of[whole], 1) for s, whole in per.items()])


@dataclass
class IsolationForest:
    """Trees as arrays: feature (-1: a leaf), threshold, left and right child, path length at a leaf."""

    trees: list[tuple[np.ndarray, ...]]
    usual: float

    @classmethod
    def grow(cls, rows: np.ndarray, trees: int = 100, size: int = 256, seed: int = 7) -> IsolationForest:
        random, size = np.random.default_rng(seed), min(size, len(rows))
        deepest = max(1, int(np.ceil(np.log2(max(size, 2)))))
        grown = [cls._tree(rows[random.choice(len(rows), size, replace=False)], deepest, random) for _ in range(trees if size else 0)]
        return cls(grown, max(cls._average(size), 1.0))

    @staticmethod
    def _average(n: int) -> float:
        """The mean path length of an unsuccessful search among n rows."""
        return 2 * (np.log(n - 1) + 0.5772156649) - 2 * (n - 1) / n if n > 2 else float(n == 2)

    @classmethod
    def _tree(cls, rows: np.ndarray, deepest: int, random: np.random.Generator) -> tuple[np.ndarray, ...]:
        nodes: list[list[float]] = []

        def add(own: np.ndarray, low: np.ndarray, high: np.ndarray, depth: int) -> int:
            at = len(nodes)
            nodes.append([-1, 0, 0, 0, depth + cls._average(len(own))])
            if depth < deepest and len(own) > 1:
                feature = int(random.integers(rows.shape[1]))
                value = random.uniform(low[feature], high[feature])
                below, lower, upper = own[:, feature] <= value, low.copy(), high.copy()
                lower[feature] = upper[feature] = value
                nodes[at][:4] = [feature, value, add(own[below], low, upper, depth + 1), add(own[~below], lower, high, depth + 1)]
            return at

        # Ranges go beyond the rows, so that a rate that is 0 in all of them counts too.
        add(rows, np.zeros(rows.shape[1]), np.maximum(2 * rows.max(axis=0), 1), 0)
        feature, value, left, right, length = np.array(nodes).T
        return feature.astype(int), value, left.astype(int), right.astype(int), length

    def score(self, rows: np.ndarray) -> np.ndarray:
        """From near 0 for usual rows to 1 for those that are apart at once."""
        total = np.zeros(len(rows))
        for feature, value, left, right, length in self.trees:
            at = np.zeros(len(rows), dtype=int)
            while (inner := feature[at] >= 0).any():
                go = at[inner]
                at[inner] = np.where(rows[inner, feature[go]] <= value[go], left[go], right[go])
            total += length[at]
        return 2.0 ** (-total / max(len(self.trees), 1) / self.usual)


def anomaly_scores(measured: DataFrame, forest: IsolationForest) -> DataFrame:
    """Adds `anomaly` to rows of STATISTICS."""
    names = measured.columns

    def scored(source: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in source:
            values = np.column_stack([batch.column(names.index(s)).to_numpy() for s in STATISTICS])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(forest.score(features(values)))], [*names, "anomaly"])

    return measured.mapInArrow(scored, ", ".join([*(f"`{n}` {t}" for n, t in measured.dtypes), "anomaly double"]))


def calibrate(good: DataFrame, lost: float = 0.002) -> float:
    """The lowest anomaly score above which at most the share `lost` of good rows lies.

    Counts all rows in BINS bins. Without good rows nothing is an anomaly.
    """
    bins = good.groupBy(F.floor(F.col("anomaly") * BINS).alias("bin")).count().collect()
    counts = np.zeros(BINS + 1)
    for row in bins:
        counts[row["bin"]] = row["count"]
    if not counts.any():
        return float("inf")
    above = counts[::-1].cumsum()[::-1]
    return (int(np.flatnonzero(above > lost * counts.sum())[-1]) + 1) / BINS


def judge(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", sample: int = 20_000) -> DataFrame:
    """(key, STATISTICS, base_failed, anomaly, kept) for every row of docs.

    base_failed: fewer than 10 words, or over a fifth of the words in repeated
    windows. Others are kept unless the forest finds them less usual than nearly
    all documents of quality 1 in labels (key, quality). The forest is grown on
    about `sample` of these that pass the plain rules; the threshold covers all
    of them. Null and empty texts have no words, so they fail. Repeated
    rows and null keys stay; labels with a null key or quality are not used.
    """
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    measured = materialize(rule_statistics(docs, key, text).withColumn("base_failed", failed), "rule-statistics")
    known = labels.where((F.col("quality") == 1) & F.col(key).isNotNull()).select(F.col(key).alias("_key"))
    usable = measured.where(~F.col("base_failed"))
    good = materialize(usable.join(known, F.col(key) == F.col("_key")).select(key, *STATISTICS), "good-statistics")
    share = min(1.0, sample / max(good.count(), 1))
    drawn = good.where(F.pmod(F.xxhash64(key, *STATISTICS), F.lit(1_000_000)) < share * 1_000_000).select(*STATISTICS)
    forest = IsolationForest.grow(features(np.array(drawn.collect(), dtype=np.int64).reshape(-1, len(STATISTICS))))
    most = calibrate(anomaly_scores(good, forest))
    return anomaly_scores(measured, forest).withColumn("kept", ~F.col("base_failed") & (F.col("anomaly") < most))
