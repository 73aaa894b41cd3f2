"""The single-plan loads equal a literal file-by-file run of the load rules."""

from __future__ import annotations

import random
from datetime import date

import pytest
from ledger_rows import data_dir
from simulate import simulate_loads

from ledgerloom.jobs import LedgerInputs
from ledgerloom.plans.feeds import bank_feed, client_csv_feed, client_sheet_feed
from ledgerloom.plans.loads import (
    KEEP_FIRST,
    KEEP_NEWEST,
    KEEP_NEWEST_NULLS_EQUAL,
    apply_files,
    load_deliveries,
)
from ledgerloom.sources.tables import BANK_SCHEMA

RULES = [KEEP_NEWEST, KEEP_FIRST, KEEP_NEWEST_NULLS_EQUAL]


def _brute_force(result, feed, manifest, ledger, rules):
    cols = [c for c in ledger.columns if c != "id"]
    by_file = {}
    for r in feed.typed.collect():
        by_file.setdefault((r["source_file"], r["sheet"]), []).append(r)
    sheets = {(r["load_no"], r["source_file"]): (r["sheet"] or "") for r in manifest.collect()}
    files = []
    for d in result.report.where("status = 'loaded'").orderBy("load_no", "source_file").collect():
        rows = sorted(by_file.get((d["source_file"], sheets[(d["load_no"], d["source_file"])]), []),
                      key=lambda x: x["row_no"])
        files.append([{c: x[c] for c in cols} for x in rows])
    return simulate_loads([x.asDict() for x in ledger.collect()], files, keep=rules.keep,
                          nulls_equal=rules.nulls_equal, collapse_start=rules.collapse_start)


@pytest.mark.parametrize("root_name", ["sf0.001", "odd"])
@pytest.mark.parametrize("feed_name", ["bank", "client", "client_csv"])
def test_loads_equal_file_by_file_run(spark, root_name, feed_name):
    inputs = LedgerInputs(spark, data_dir(root_name))
    make, table, grid = {
        "bank": (bank_feed, "bankraw", "statement_rows"),
        "client": (client_sheet_feed, "clientraw", "ledger_rows"),
        "client_csv": (client_csv_feed, "clientraw", "ledger_lines"),
    }[feed_name]
    feed = make(inputs.table(grid))
    manifest = inputs.file_manifest.where(f"feed = '{feed_name}'")
    ledger = inputs.table(table)
    for rules in RULES:
        result = load_deliveries(ledger, manifest, {feed_name: feed}, rules)
        got = sorted((r.asDict() for r in result.ledger.collect()), key=lambda r: r["id"])
        assert got == _brute_force(result, feed, manifest, ledger, rules), rules


def test_statement_loaded_twice(spark):
    """A four-line bank statement (one line superseded, one without amount), loaded into an empty ledger twice."""
    rows = [
        (date(2024, 1, 5), "Rent", -1200.0), (date(2024, 1, 6), "Invoice 17", 350.5),
        (date(2024, 1, 5), "Rent", -1200.0), (date(2024, 1, 8), "Fee", None),
    ]
    empty = spark.createDataFrame([], BANK_SCHEMA)
    batch = spark.createDataFrame(
        [(seq, pos + 4, *r) for seq in (1, 2) for pos, r in enumerate(rows)],
        "seq bigint, pos bigint, date date, description string, amount double",
    )
    once = apply_files(empty, batch.where("seq = 1"), 1).orderBy("id").collect()
    assert [(r.id, r.description) for r in once] == [(1, "Invoice 17"), (2, "Rent"), (3, "Fee")]
    twice = apply_files(empty, batch, 2).orderBy("id").collect()
    assert [(r.id, r.description, r.amount) for r in twice] == [
        (4, "Fee", None), (5, "Invoice 17", 350.5), (6, "Rent", -1200.0), (7, "Fee", None)]


@pytest.mark.parametrize("seed", [1, 2, 3])
def test_random_sequences(spark, seed):
    """Random small ledgers and files with many repeated keys and NULL amounts."""
    rng = random.Random(seed)
    keys = [(date(2024, 1, rng.randint(1, 3)), rng.choice(["a", "A", "b"]), rng.choice([1.0, 2.0, None]))
            for _ in range(40)]
    ledger = [dict(id=i * 3 + 5, date=k[0], description=k[1], amount=k[2]) for i, k in enumerate(keys[:8])]
    files = [[dict(zip(("date", "description", "amount"), rng.choice(keys))) for _ in range(rng.randint(0, 6))]
             for _ in range(6)]
    files = [f for f in files if f]
    ldf = spark.createDataFrame(ledger, BANK_SCHEMA)
    rdf = spark.createDataFrame(
        [(s + 1, p + 1, r["date"], r["description"], r["amount"]) for s, f in enumerate(files) for p, r in enumerate(f)],
        "seq bigint, pos bigint, date date, description string, amount double",
    )
    for rules in RULES:
        final = apply_files(ldf, rdf, len(files), rules)
        got = sorted((r.asDict() for r in final.collect()), key=lambda r: r["id"])
        exp = simulate_loads(ledger, files, keep=rules.keep, nulls_equal=rules.nulls_equal,
                             collapse_start=rules.collapse_start)
        assert [(r["id"], r["date"], r["description"], r["amount"]) for r in got] == \
               [(r["id"], r["date"], r["description"], r["amount"]) for r in exp], rules


def test_real_bank_load_on_range_partitioned_numbering(spark):
    from ledgerloom.plans.loads import delivered_rows, delivery_report, sequence_deliveries

    inputs = LedgerInputs(spark, data_dir("sf0.001"))
    feed = bank_feed(inputs.statement_rows)
    manifest = inputs.file_manifest.where("feed = 'bank'")
    ledger = inputs.bankraw
    seqs = sequence_deliveries(delivery_report(manifest, {"bank": feed}))
    rows = delivered_rows(seqs, {"bank": feed}, ["date", "description", "amount"])
    final = apply_files(ledger, rows, seqs.count(), KEEP_NEWEST)
    expect = load_deliveries(ledger, manifest, {"bank": feed}, KEEP_NEWEST).ledger
    assert sorted(tuple(r) for r in final.collect()) == sorted(tuple(r) for r in expect.collect())
