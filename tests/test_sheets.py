"""Statement and client sheets built here as grids, with their malformed variants, through
extraction, checks and the per-file statuses."""

from __future__ import annotations

from datetime import date

from pyspark.sql import functions as F

from ledgerloom.jobs.extraction import balance_check
from ledgerloom.operators.sections import sheet_layout
from ledgerloom.plans import extract as X
from ledgerloom.plans.feeds import bank_feed, client_sheet_feed
from ledgerloom.sources.tables import GRID_SCHEMA

PLUS, TOTAL = "Plus Unreconciled Statement Lines", "Total Unreconciled Statement Lines"

STATEMENT = [
    ["Statement report", None, None, None],
    ["Opening balance", None, None, "900"],
    [PLUS, None, None, None],
    ["2024-01-05", None, "  Rent ", "-1,200.00"],
    ["01/06/2024", None, "Invoice 17", "350.5"],
    ["5 Jan 2024", None, "Rent", "-1200"],
    ["2024-01-08", None, "Fee", "(15)"],
    [TOTAL, None, None, "-2064.5"],
    ["Closing balance", None, None, "-1164.5"],
]


def kinds_of(cells):
    return ["blank" if c is None else "text" for c in cells]


def grid(spark, sheets):
    rows = []
    for name, cells_list in sheets.items():
        for i, cells in enumerate(cells_list):
            rows.append((name, "S", i + 1, cells, kinds_of(cells)))
    return spark.createDataFrame(rows, GRID_SCHEMA)


def test_statement_variants(spark):
    no_close = [r for r in STATEMENT if r[0] != TOTAL]
    padded = [[(TOTAL + " ") if r[0] == TOTAL else r[0]] + r[1:] for r in STATEMENT]
    swapped = [[{PLUS: TOTAL, TOTAL: PLUS}.get(r[0], r[0])] + r[1:] for r in STATEMENT]
    third = STATEMENT[:8] + [[PLUS, None, None, None]] + STATEMENT[8:]
    wide = [r + [None] for r in STATEMENT]
    wide[3][4] = "x"
    bad_date = [list(r) for r in STATEMENT]
    bad_date[4][0] = "junk"
    blank_row = STATEMENT[:5] + [[None, None, None, None]] + STATEMENT[5:]
    adjacent = STATEMENT[:3] + [[TOTAL, None, None, "0"]] + STATEMENT[8:]
    sheets = {"ok": STATEMENT, "no_close": no_close, "padded": padded, "swapped": swapped, "third": third,
              "wide": wide, "bad_date": bad_date, "blank_row": blank_row, "adjacent": adjacent}
    feed = bank_feed(grid(spark, sheets))
    status = {r.source_file: (r.error, r.rows) for r in feed.status.collect()}
    assert status == {
        "ok": (None, 4), "no_close": ("markers", 0), "padded": ("markers", 0), "swapped": (None, 4),
        "third": (None, 4), "wide": ("width", 0), "bad_date": ("date", 4), "blank_row": ("date", 5),
        "adjacent": (None, 0),
    }
    typed = feed.typed.where(F.col("source_file") == "ok").orderBy("row_no").collect()
    assert [(r.date, r.description, r.amount) for r in typed] == [
        (date(2024, 1, 5), "Rent", -1200.0), (date(2024, 1, 6), "Invoice 17", 350.5),
        (date(2024, 1, 5), "Rent", -1200.0), (date(2024, 1, 8), "Fee", None)]


CLIENT = [
    ["Date", " Description", "Amount", "Counterpart - Coding", "Talos Name", "Notes"],
    ["2024-01-05", "Rent", "-1,200.00", "OPEX", "North", "x"],
    ["2024-01-06", "Invoice 17", "350.5", None, "  ", None],
    ["2024-01-05", "Rent", "-1200", " LEASE ", "North", None],
    ["2024-01-05", "rent", "-1200", "OPEX", "South", None],
]


def test_client_sheet_in_either_column_order(spark):
    reversed_cols = [list(reversed(r)) for r in CLIENT]
    missing = [["Date", "Transaction", "Amount"], ["2024-01-05", "Rent", "1"]]
    twice = [["Amount", "Date", "Description", "amount "], ["1", "2024-01-05", "A", "2"]]
    feed = client_sheet_feed(grid(spark, {"c": CLIENT, "r": reversed_cols, "m": missing, "t": twice}))
    status = {r.source_file: (r.error, r.rows) for r in feed.status.collect()}
    assert status == {"c": (None, 4), "r": (None, 4), "m": ("columns", 0), "t": (None, 1)}
    for f in ("c", "r"):
        rows = feed.typed.where(F.col("source_file") == f).orderBy("row_no").collect()
        assert [(r.description, r.amount, r.counterpart_coding, r.talos_name) for r in rows] == [
            ("Rent", -1200.0, "OPEX", "North"), ("Invoice 17", 350.5, None, None),
            ("Rent", -1200.0, "LEASE", "North"), ("rent", -1200.0, "OPEX", "South")]
    t = feed.typed.where(F.col("source_file") == "t").first()
    assert t.amount == 2.0


def test_strict_typing_uses_first_format(spark):
    sheet = [["Date", "Description", "Amount", "Counterpart_Coding", "Talos Name"],
             ["2024-01-05", "A", "1,234.50", " X ", "N"], ["01/06/2024", "B", "12", None, "N"]]
    fields, _ = X.conform_client(X.grid_as_client(grid(spark, {"s": sheet})), ("date", "description", "amount",
                                                                             "counterpart_coding", "talos_name"))
    rows = X.type_client_entries_strict(fields).orderBy("row_no").collect()
    assert [(r.date, r.amount, r.counterpart_coding) for r in rows] == [
        (date(2024, 1, 5), None, " X "), (None, 12.0, None)]


def test_statement_totals_and_quarantine(spark, tmp_path):
    import os

    from ledgerloom.jobs import extraction

    wrong_total = [list(r) for r in STATEMENT]
    wrong_total[7][3] = "-2000"
    no_close = [r for r in STATEMENT if r[0] != TOTAL]
    bad_date = [list(r) for r in STATEMENT]
    bad_date[4][0] = "junk"
    sheets = {"ok": STATEMENT, "wrong": wrong_total, "no_close": no_close, "bad_date": bad_date}
    root = str(tmp_path)
    g = grid(spark, sheets)
    g.write.parquet(os.path.join(root, "statement_rows.parquet"))
    client = grid(spark, {"c": CLIENT, "m": [["Date", "Amount"], ["2024-01-05", "1"]]})
    client.write.parquet(os.path.join(root, "ledger_rows.parquet"))
    totals = {r.source_file: r for r in extraction.check_statement_totals(spark, root).collect()}
    assert set(totals) == {"ok", "wrong", "bad_date"}
    ok = totals["ok"]
    assert (ok.lines, ok.null_amounts, ok.section_total, ok.printed_total, ok.ok) == (4, 1, -2049.5, -2064.5, False)
    assert totals["wrong"].difference == -2000 + 2049.5
    quarantine = {(r.feed, r.source_file, r.row_no): (r.reason, r.cells)
                  for r in extraction.quarantine_invalid_rows(spark, root).collect()}
    assert quarantine == {
        ("bank", "no_close", 0): ("markers", STATEMENT[0]),
        ("bank", "bad_date", 5): ("date", bad_date[4]),
        ("client", "m", 0): ("columns", ["Date", "Amount"]),
    }


def test_balances_of_statements(spark):
    late = STATEMENT[:1] + STATEMENT[2:] + [["Closing balance", None, None, "7"]]  # no opening, two closing balances
    even = [[*r[:3], "-15"] if r[3] == "(15)" else r for r in STATEMENT]
    off = [[*r[:3], "899.5"] if r[0] == "Opening balance" else r for r in STATEMENT]
    unread = [[*r[:3], "n/a"] if r[0] == "Closing balance" else r for r in STATEMENT]
    sheets = grid(spark, {"fee": STATEMENT, "even": even, "late": late, "off": off, "unread": unread, "cut": STATEMENT[:5]})
    got = {r.source_file: tuple(r)[2:] for r in balance_check(sheets.unionByName(sheets)).collect()}
    total = -1200 + 350.5 - 1200  # the fee of (15) is unreadable
    assert got == {
        "fee": (900.0, total, 1, -1164.5, -15.0, False),
        "even": (900.0, total - 15, 0, -1164.5, 0.0, True),
        "late": (None, total, 1, 7.0, None, False),
        "off": (899.5, total, 1, -1164.5, -14.5, False),
        "unread": (900.0, total, 1, None, None, False),
    }


def test_layout_shuffles_no_cells(spark):
    sheets = grid(spark, {"a": STATEMENT, "b": STATEMENT[:4]})
    layout = sheet_layout(sheets.unionByName(sheets))
    assert {tuple(r) for r in layout.collect()} == {("a", "S", 2, 3, 8, 4, True), ("b", "S", 1, 3, None, 4, False)}
    plan = layout._jdf.queryExecution().executedPlan().toString()
    assert not [line for line in plan.splitlines() if "Exchange" in line and "cells" in line]
