"""Hard negatives against a plain search through all rows, over made-up vectors."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from ledgerloom.llm import hard_negatives as mining

SCHEMA = "vec_id bigint, embedding array<float>, label int, block string, rank int"  # with names that the operator uses


def plain(rows, is_anchor, positives=5, negatives=10, low=30, high=90):
    whole = {}
    for i, vector, label in rows:
        if None not in (i, label, vector) and all(x is not None and math.isfinite(x) for x in vector):
            whole[i] = (label, [math.floor(256 * float(np.float32(x))) for x in vector])
    found = set()
    for anchor in filter(is_anchor, whole):
        label, vector = whole[anchor]
        score = {i: sum(a * b for a, b in zip(v, vector, strict=False)) for i, (_, v) in whole.items()}
        order = sorted(whole, key=lambda i: (-score[i], i))
        for positive in [i for i in order if whole[i][0] == label and i != anchor][:positives]:
            fits = [i for i in order if whole[i][0] != label and low * score[positive] <= 100 * score[i] <= high * score[positive]]
            found |= {(anchor, positive, n, i, score[positive], score[i]) for n, i in enumerate(fits[:negatives], 1)}
    return found


def clustered(count, seed, dimensions=6):
    """Vectors around a few centers, many of them equal, so that scores tie; some rows are odd."""
    rng = random.Random(seed)
    centers = [[rng.gauss(0, 1) for _ in range(dimensions)] for _ in range(5)]
    rows = [(i, [round(x + rng.gauss(0, 0.3), 1) for x in rng.choice(centers)], rng.randrange(4)) for i in range(count)]
    nan, wide = float("nan"), [1.0] * (dimensions - 2)
    odd = [(None, wide, 1), (-5, None, 1), (-6, [nan, *wide], 1), (-7, [None, *wide], 1), (-8, wide, None), (-9, wide, 2), (-10, [], 3), (-11, [math.inf], 1)]
    return rows + odd + [(-20 - n, rows[0][1], n % 4) for n in range(40)]


@pytest.mark.parametrize("block_rows", [(8192, 500_000), (37, 64)])
def test_mining_equals_a_plain_search(spark, monkeypatch, block_rows):
    monkeypatch.setattr(mining, "BLOCK_ROWS", block_rows)
    monkeypatch.setattr(mining, "CHUNK_ROWS", 30)
    monkeypatch.setattr(mining, "WAVE_ROWS", 20)
    rows = clustered(400, 3)
    table = spark.createDataFrame([(*row, "x", 1) for row in [*rows, *rows[:50]]], SCHEMA).repartition(3)
    got = mining.mine_hard_negatives(table, F.col("id") % 10 == 0)
    assert got.columns == ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
    assert set(map(tuple, got.collect())) == plain(rows, lambda i: i % 10 == 0)


def test_small_tables(spark):
    few = spark.createDataFrame([(0, [1.0, 0.0], 1, "x", 1), (1, [0.9, 0.1], 1, "x", 1), (2, [0.5, 0.5], 2, "x", 1)], SCHEMA)
    assert [tuple(r) for r in mining.mine_hard_negatives(few, F.col("id") == 0).collect()] == [(0, 1, 1, 2, 230 * 256, 128 * 256)]
    assert mining.mine_hard_negatives(few, F.col("id") > 5).count() == 0
    assert mining.mine_hard_negatives(few.limit(0), F.lit(True)).count() == 0


def test_cells_come_in_the_order_of_their_bounds():
    first, second = np.array([9.0, 4.0, 4.0, -2.0]), np.array([5.0, 1.0, 0.5])
    found = list(mining.cells_by_bound(first, second))
    assert len({(i, j) for _, i, j in found}) == 12
    assert [bound for bound, *_ in found] == sorted((a + b for a in first for b in second), reverse=True)


def test_walk_stops_early(monkeypatch):
    """Among well separated clusters a search looks at few cells."""
    rng = np.random.default_rng(2)
    centers = rng.normal(0, 60, (8, 16))
    vectors = (centers[rng.integers(0, 8, 4000)] + rng.normal(0, 2, (4000, 16))).astype(int).astype(float)
    index = mining.MultiIndex.of(np.arange(4000), np.zeros(4000, int), vectors, [mining.codebook(half, 8) for half in np.split(vectors, 2, axis=1)])
    looked, walks = [], index._walks
    monkeypatch.setattr(mining, "WAVE_ROWS", 100)
    monkeypatch.setattr(index, "_walks", lambda asked: [(looked.append(cell) or cell for cell in walk) for walk in walks(asked)])
    queries = {"vector": vectors[:50], "anchor_id": np.arange(50), "label": np.zeros(50, int), "same": np.full(50, True), "least": np.full(50, -1e18), "most": np.full(50, 1e18)}
    query, row, score = index.search(queries, 5)
    exact = np.sort(np.where(np.eye(50, 4000, dtype=bool), -np.inf, vectors[:50] @ vectors.T), axis=1)[:, -5:]
    assert (np.sort(score.reshape(50, 5), axis=1) == exact).all()
    assert len(looked) < 50 * np.count_nonzero(np.diff(index.starts)) / 2
