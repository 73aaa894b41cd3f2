"""Proposed amounts and balance gaps against a comparison of all rows in plain Python; the ledgers are made up."""

from __future__ import annotations

import random
from datetime import date, timedelta
from decimal import ROUND_HALF_UP, Decimal

from test_reconcile import LEDGER, greedy

from ledgerloom.operators.balance_gap import balance_gap

START = date(2024, 2, 20)


def pieces(text):
    return {text[i:i + 3] for i in range(max(len(text) - 2, 1))}


def similarity(a, b):
    return len(pieces(a) & pieces(b)) / len(pieces(a) | pieces(b))


def ledgers(seed, size, amounts):
    rng = random.Random(seed)
    names = ["Payment Harbour Supplies", "payment harbour supplies", "Payment Harbour Supplies.", "Card Orchard Cafe", "Card Orchard Cafes", ""]
    text = lambda: rng.choice(names) + rng.choice(["", "", " ref 7a", " REF 7b"])
    return [[(base + i, START + timedelta(days=rng.randint(0, 60)), text(), rng.choice(amounts)) for i in range(size)] for base in (1, 1000)]


def test_gap_is_explained_to_the_cent(spark):
    bank, client = ledgers(3, 50, [None, 5.0, -6.005, 7.125, 2e15, float("inf")])
    pairs = greedy(bank, client, 3)
    cents = lambda a: Decimal(0) if a is None or abs(a) >= 1e15 else Decimal(repr(a)).quantize(Decimal("0.01"), ROUND_HALF_UP)
    got = balance_gap(spark.createDataFrame(bank, LEDGER), spark.createDataFrame(client, LEDGER)).orderBy("date").collect()
    dates = [r[1] for r in bank + client]
    assert [r.date for r in got] == [min(dates) + timedelta(days=i) for i in range((max(dates) - min(dates)).days + 1)]
    for row in got:
        until = lambda rows: sum((cents(r[3]) for r in rows if r[1] <= row.date), Decimal(0))
        open_rows = [[r for r in side if r[0] not in {p[i] for p in pairs}] for i, side in enumerate((bank, client))]
        transit = sum((cents(p[4]) * ((p[2] <= row.date) - (p[3] <= row.date)) for p in pairs), Decimal(0))
        assert tuple(row)[1:] == (until(bank), until(client), until(bank) - until(client), until(open_rows[0]), until(open_rows[1]), transit)
        assert row.gap == row.bank_open - row.client_open + row.in_transit
    assert any(r.in_transit for r in got)
    assert balance_gap(spark.createDataFrame([], LEDGER), spark.createDataFrame([], LEDGER)).collect() == []
