"""Estimates within their stated bounds, exact sample sizes, and held-out
accuracy of the coding suggestions."""

from __future__ import annotations

import bisect

from ledger_rows import data_dir
from pyspark.sql import functions as F

from ledgerloom.jobs import LedgerInputs, analytics


def test_distinct_estimate_within_five_percent(spark):
    root = data_dir("sf0.01")
    got = {r.talos_name: (r.distinct_descriptions, r.rows) for r in analytics.approx_distinct_descriptions(spark, root).collect()}
    exact = LedgerInputs(spark, root).clientraw.groupBy("talos_name").agg(
        F.countDistinct("description").alias("d"), F.count("*").alias("n")).collect()
    assert len(got) == len(exact)
    for r in exact:
        est, n = got[r.talos_name]
        assert n == r.n and abs(est - r.d) <= 0.05 * r.d


def test_quantiles_are_members_with_rank_in_bounds(spark):
    root = data_dir("sf0.01")
    inputs = LedgerInputs(spark, root)
    values = {}
    for name in ("bankraw", "clientraw"):
        for r in inputs.table(name).where("amount is not null").select(
                F.date_format("date", "yyyy-MM").alias("m"), "amount").collect():
            values.setdefault((name, r.m), []).append(r.amount)
    for r in analytics.approx_amount_quantiles(spark, root).collect():
        vals = sorted(values.get((r.ledger, r.month), []))
        assert r.rows == len(vals)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in vals
            lo, hi = bisect.bisect_left(vals, v) + 1, bisect.bisect_right(vals, v)
            target = q * len(vals)
            assert lo - 0.01 * len(vals) - 1 <= target <= hi + 0.01 * len(vals)


def test_sample_sizes_are_exact(spark):
    root = data_dir("sf0.01")
    sample = analytics.sample_entries_for_review(spark, root).cache()
    assert sample.select("id").distinct().count() == sample.count()
    counts = {r.talos_name: r.n for r in sample.groupBy("talos_name").agg(F.count("*").alias("n")).collect()}
    sizes = LedgerInputs(spark, root).clientraw.where("talos_name is not null").groupBy("talos_name").count().collect()
    assert counts == {r.talos_name: min(50, r["count"]) for r in sizes}
    again = analytics.sample_entries_for_review(spark, root)
    assert sorted(r.id for r in again.collect()) == sorted(r.id for r in sample.collect())


def test_coding_suggestions_beat_majority(spark):
    root = data_dir("sf0.01")
    out = analytics.suggest_counterpart_coding(spark, root)
    raw = LedgerInputs(spark, root).clientraw
    coded = raw.where("counterpart_coding is not null and counterpart_coding <> 'nan'")
    train = coded.where("id % 5 <> 0")
    majority = train.groupBy("counterpart_coding").count().orderBy(F.desc("count")).first()["count"] / train.count()
    held = out.where("held_out").join(coded.select("id", "counterpart_coding"), "id")
    accuracy = held.where(F.col("suggested_coding") == F.col("counterpart_coding")).count() / held.count()
    assert accuracy >= majority + 0.2
    uncoded = raw.where("counterpart_coding is null or counterpart_coding = 'nan'").count()
    assert out.where("not held_out").count() == uncoded
    seen = {r.counterpart_coding for r in train.select("counterpart_coding").distinct().collect()}
    assert {r.suggested_coding for r in out.select("suggested_coding").distinct().collect()} <= seen
