"""Consecutive ids and ranks within groups, against plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.ids import consecutive_index, number_rows, rank_within


def test_consecutive_index_is_position(spark):
    keys = list(range(5000))
    random.Random(7).shuffle(keys)
    df = spark.createDataFrame([(k, k % 3) for k in keys], "k bigint, v bigint").repartition(7)
    got = consecutive_index(df, ["k"], totals=["v"]).collect()
    assert sorted((r.k, r._idx) for r in got) == [(k, k) for k in range(5000)]
    assert {r._total_v for r in got} == {sum(k % 3 for k in keys)}
    assert {r._total_rows for r in got} == {5000}


def test_number_rows_does_not_depend_on_partitioning(spark):
    rows = [(f"f{i % 13}", i) for i in range(3000)]
    base = spark.createDataFrame(rows, "f string, r bigint")
    results = []
    for parts in (1, 5, 16):
        out = number_rows(base.repartition(parts), ["f", "r"], 100, parts=parts)
        results.append(sorted((r.f, r.r, r.id) for r in out.collect()))
    assert results[0] == results[1] == results[2]
    ids = [x[2] for x in results[0]]
    assert sorted(ids) == list(range(101, 3101))


def test_rank_within_hot_group(spark):
    rows = [("hot" if i % 3 else f"g{i % 7}", i) for i in range(4000)]
    df = spark.createDataFrame(rows, "g string, i bigint")
    got = rank_within(df, ["g"], ["i"], "rk", size_col="n").collect()
    expect = {}
    for g, i in sorted(rows, key=lambda x: (x[0], x[1])):
        expect.setdefault(g, []).append(i)
    for r in got:
        assert expect[r.g][r.rk - 1] == r.i
        assert r.n == len(expect[r.g])
    assert df.select(F.count("*")).first()[0] == len(got)


def test_running_sums(spark):
    rows = [(i, (i * 7) % 5) for i in range(2000)]
    df = spark.createDataFrame(rows, "k bigint, v bigint").repartition(5)
    got = {r.k: r._run_v for r in consecutive_index(df, ["k"], running=["v"]).collect()}
    acc = 0
    for k, v in rows:
        assert got[k] == acc
        acc += v


def test_short_tables_are_numbered_in_one_file(spark):
    numbered = number_rows(spark.range(25).withColumnRenamed("id", "row"), ["row"], 0)
    assert len(set(numbered.inputFiles())) == 1
    assert sorted(map(tuple, numbered.select("row", "id").collect())) == [(i, i + 1) for i in range(25)]
