"""Recurring payments, balances by date and the comparison of both loaders, over made-up rows, against plain Python."""

from __future__ import annotations

import random
from datetime import date, timedelta
from statistics import median

from test_sheets import PLUS, STATEMENT, TOTAL, grid

from ledgerloom.jobs import extraction, reports
from ledgerloom.operators.recurring import recurring_series
from ledgerloom.plans.feeds import bank_feed, client_sheet_feed
from ledgerloom.sources.tables import BANK_SCHEMA


def plain_series(rows):
    dates = {}
    for _, day, text, amount in rows:
        if amount is not None and abs(amount) < float("inf"):
            dates.setdefault((text.lower(), amount), set()).add(day)
    latest = max(day for _, day, *_ in rows)
    for (text, amount), days in dates.items():
        days = sorted(days)
        if len(days) >= 4:
            gaps = [(b - a).days for a, b in zip(days, days[1:], strict=False)]
            usual = median(gaps)
            slack = max(usual / 10, 1)
            share = sum(abs(gap - usual) <= slack for gap in gaps) / len(gaps)
            regular = usual >= 7 and share >= 0.8
            due = days[-1] + timedelta(int(usual)) if regular else None
            yield text, amount, len(days), days[0], days[-1], float(usual), share, regular, due, regular and (latest - due).days > slack


def test_recurring_payments(spark):
    rng, start, rows = random.Random(6), date(2023, 1, 1), []
    add = lambda day, text, amount: rows.append((len(rows), day, text, amount))
    for n in range(24):
        add(date(2023 + n // 12, n % 12 + 1, 1), rng.choice(["Rent", "RENT"]), -900.0)
        add(start + timedelta(7 * n), "gym", -20.0)
        add(start + timedelta(7 * n), "Gym", -20.0)
        add(start + timedelta(30 * n + rng.randint(-2, 2)), "about monthly", -5.0)
    for _ in range(300):
        add(start + timedelta(rng.randrange(700)), rng.choice(["a", "b", "c"]), rng.choice([1.0, 2.0, None, float("nan"), float("inf")]))
    got = {tuple(r) for r in recurring_series(spark.createDataFrame(rows, BANK_SCHEMA)).collect()}
    assert got == set(plain_series(rows))
    by_name = {r[0]: r[7:] for r in got}
    assert by_name["rent"] == (True, date(2024, 12, 1) + timedelta(31), False)
    assert by_name["gym"] == (True, start + timedelta(7 * 24), True) and by_name["a"][0] is False
    assert recurring_series(spark.createDataFrame([], BANK_SCHEMA)).count() == 0


def test_balances_by_date(spark):
    jumbled = [["Opening balance", None, None, "10.10"], ["Opening balance", None, None, "1"], [PLUS, None, None, None], ["2024-03-02", None, "a", "1.05"],
               ["2024-02-28", None, "b", "-2"], ["2024-03-02", None, "c", "pending"], [TOTAL, None, None, None]]
    no_opening = [["x", None, None, None], [PLUS, None, None, None], ["2024-01-01", None, "a", "1"], [TOTAL, None, None, None]]
    undated = [["x", None, None, None], [PLUS, None, None, None], ["soon", None, "a", "1"], [TOTAL, None, None, None]]
    rows = grid(spark, {"ok": STATEMENT, "jumbled": [["t", None, None, None], *jumbled], "none": no_opening, "undated": undated, "empty": [r for r in STATEMENT if not r[2]]})
    got = {}
    for r in extraction.balances_by_date(rows.union(rows)).collect():
        got.setdefault(r.source_file, {})[r.date] = (r.lines, r.balance)
    assert got.pop("jumbled") == {
        date(2024, 2, 28): (1, 8.1), date(2024, 2, 29): (0, 8.1), date(2024, 3, 1): (0, 8.1), date(2024, 3, 2): (2, 9.15)
    }
    assert got.pop("none") == {date(2024, 1, 1): (1, None)}
    assert got == {"ok": {date(2024, 1, 5): (2, -1500.0), date(2024, 1, 6): (1, -1149.5), date(2024, 1, 7): (0, -1149.5), date(2024, 1, 8): (1, -1149.5)}}


def test_loaders_are_compared_row_by_row(spark):
    same = [STATEMENT[0], STATEMENT[1], [PLUS, None, None, None], ["2024-01-05", None, "a", "1"], ["2024-01-06", None, "b", "1,000"], [TOTAL, None, None, None]]
    banks = grid(spark, {"same": same, "mixed": STATEMENT, "open": STATEMENT[:5]})
    found = reports.loader_differences(bank_feed(banks), bank_feed(banks, strict=True)).collect()
    assert {r.source_file: tuple(r)[2:] for r in found} == {"same": (None, None, 1), "mixed": (None, "date", None), "open": ("markers", "markers", None)}
    head = ["Date", "Description", "Amount", "Counterpart Coding", "Talos Name"]
    sheets = grid(spark, {"full": [head, ["2024-01-01", "a", "1", " x ", "y"]], "short": [head[:3], ["2024-01-01", "a", "1"]]})
    found = reports.loader_differences(client_sheet_feed(sheets), client_sheet_feed(sheets, strict=True)).collect()
    assert {r.source_file: tuple(r)[2:] for r in found} == {"full": (None, None, 1), "short": (None, "columns", None)}
    lacking = extraction.files_missing_fields(sheets, extraction.H.CLIENT_FIELDS)
    assert [(r.source_file, r.missing) for r in lacking.collect()] == [("short", ["counterpart_coding", "talos_name"])]
