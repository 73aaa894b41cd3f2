"""Restated months and withdrawn files against loads that are run again without the deliveries in question.

All files are made up: few payments that recur often, so that files replace each other's rows."""

from __future__ import annotations

import random
from collections import Counter
from datetime import date, datetime, timezone

import pytest
from simulate import simulate_loads

from ledgerloom.plans.comparisons import month_restatements, withdrawal_effects
from ledgerloom.plans.loads import Feed
from ledgerloom.sources.tables import CLIENT_SCHEMA

FIELDS = ["date", "description", "amount", "counterpart_coding", "talos_name"]
MONTHS = [date(2024, 1, 31), date(2024, 2, 1), date(2024, 3, 15)]


def payments(rng, count):
    return [
        dict(zip(FIELDS, (rng.choice(MONTHS), rng.choice("ab"), rng.choice([5.0, 7.25, None, float("inf")]), rng.choice(["4000", "5000", None]), None), strict=True))
        for _ in range(count)
    ]


def made_up(spark, seed, n_files):
    """(stored rows, files, deliveries in order) and the same as arguments of the plans."""
    rng = random.Random(seed)
    stored = [{"id": 2 * i + 1, **row} for i, row in enumerate(payments(rng, 9))]
    files = {f"f{n}": payments(rng, rng.randint(1, 6)) for n in range(n_files)} | {"empty": []}
    sent = [datetime(2024, month, day, hour, tzinfo=timezone.utc) for month, day, hour in ((1, 20, 3), (1, 31, 23), (2, 1, 0), (2, 20, 5), (4, 2, 1))]
    order = sorted((load, name, rng.choice(sent)) for name in files for load in rng.sample(range(1, 6), 2))
    typed = [(name, "S", n, *(row[c] for c in FIELDS)) for name, rows in files.items() for n, row in enumerate(rows, 1)]
    status = [(name, "S", None, len(rows)) for name, rows in files.items()] + [("bad", "S", "date", 3)]
    manifest = [(load, name, "client", "S", at) for load, name, at in order] + [(1, "bad", "client", "S", sent[0])]
    feed = Feed(
        spark.createDataFrame(typed, "source_file string, sheet string, row_no bigint, date date, description string, amount double, counterpart_coding string, talos_name string"),
        spark.createDataFrame(status, "source_file string, sheet string, error string, rows bigint"), "columns",
    )
    ledger = spark.createDataFrame([tuple(r[c] for c in ("id", *FIELDS)) for r in stored], CLIENT_SCHEMA)
    deliveries = spark.createDataFrame(manifest, "load_no bigint, source_file string, feed string, sheet string, delivered_at timestamp")
    return stored, files, order, (ledger, deliveries, {"client": feed})


def state(stored, files, order):
    return Counter(tuple(r[c] for c in FIELDS) for r in simulate_loads(stored, [files[name] for _, name, _ in order]))


@pytest.mark.parametrize(("seed", "n_files"), [(1, 5), (2, 1), (3, 0)])
def test_months_equal_loads_up_to_their_end(spark, seed, n_files):
    stored, files, order, given = made_up(spark, seed, n_files)
    now, expected = state(stored, files, order), set()
    for month, end in (("2024-01", 2), ("2024-02", 3), ("2024-03", 4)):
        of_month = lambda rows: Counter({r: n for r, n in rows.items() if r[0].strftime("%Y-%m") == month})
        closed = of_month(state(stored, files, [d for d in order if d[2] < datetime(2024, end, 1, tzinfo=timezone.utc)]))
        added, dropped = of_month(now) - closed, closed - of_month(now)
        total = lambda rows: sum(n * r[2] for r, n in rows.items() if r[2] is not None and r[2] != float("inf"))
        if closed or of_month(now):
            expected.add((month, closed.total(), of_month(now).total(), added.total(), dropped.total(), total(added) - total(dropped)))
    got = month_restatements(*given)
    assert got.columns == ["month", "rows_at_close", "rows_now", "rows_added", "rows_dropped", "amount_change"]
    assert set(map(tuple, got.collect())) == expected
    assert n_files < 5 or any(row[3] for row in expected)


@pytest.mark.parametrize(("seed", "n_files"), [(4, 6), (5, 1), (6, 0)])
def test_withdrawals_equal_loads_without_the_file(spark, seed, n_files):
    stored, files, order, given = made_up(spark, seed, n_files)
    now, expected = state(stored, files, order), set()
    for name in files:
        without = state(stored, files, [d for d in order if d[1] != name])
        expected.add(("client", name, "S", 2, (now - without).total(), (without - now).total()))
    got = withdrawal_effects(*given)
    assert got.columns == ["feed", "source_file", "sheet", "deliveries", "rows_lost", "rows_back"]
    assert set(map(tuple, got.collect())) == expected
    assert n_files < 2 or any(row[5] for row in expected)


def test_withdrawals_move_each_payment_twice(spark):
    """Once to find its last row from each file, once to compare the last two."""
    effects = withdrawal_effects(*made_up(spark, 4, 6)[-1])
    moved = [line for line in effects._jdf.queryExecution().optimizedPlan().toString().splitlines() if "Aggregate" in line or "Window [" in line]
    assert sum("Aggregate [date#" in line for line in moved) == 1
    assert sum("Window [" in line for line in moved) == 2
