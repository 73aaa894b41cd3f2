"""Row origins, coding history, rejected rows and the reconciliation run against a plain file-by-file replay.

All deliveries are made up: few payments that recur in many files, so that rows
replace each other often."""

from __future__ import annotations

import random
from datetime import date, datetime

import pytest
from simulate import simulate_loads

from ledgerloom.jobs import extraction, loads
from ledgerloom.sources.tables import BANK_SCHEMA, CLIENT_SCHEMA, GRID_SCHEMA

FIRST, LAST = "Plus Unreconciled Statement Lines", "Total Unreconciled Statement Lines"
FIELDS = ["date", "description", "amount", "counterpart_coding", "talos_name"]
DATES = ["2024-01-01", "2024-01-02", "2024-01-09"]


def payments(rng, count):
    texts = ["rent", "fee", "Invoice 7", "invoice 8 paid"]
    return [[rng.choice(DATES), rng.choice(texts), rng.choice(["5", "7.5", None]), rng.choice(["4000", "nan", None]), rng.choice(["Acme", None])] for _ in range(count)]


def typed(row):
    return {"date": date.fromisoformat(row[0]), "description": row[1], "amount": None if row[2] is None else float(row[2]),
            "counterpart_coding": row[3], "talos_name": row[4]}


@pytest.fixture(scope="module")
def delivered(spark, tmp_path_factory):
    """(folder, files, manifest): files maps (feed, name) to (row numbers, payments), or to the cells that get it rejected."""
    rng, base = random.Random(11), str(tmp_path_factory.mktemp("ledgers"))
    kinds = lambda cells: ["text" if c is not None else "blank" for c in cells]
    sheets, entries, lines, files = [], [], [], {}
    for n in range(4):
        rows = payments(rng, rng.randint(1, 6))
        files["bank", f"b{n}"] = ([i + 3 for i in range(len(rows))], rows)
        grid = [["Bank", None, None, None], [FIRST, None, None, None], *[[r[0], None, r[1], r[2]] for r in rows], [LAST, None, None, None]]
        sheets += [(f"b{n}", "S", i, c, kinds(c)) for i, c in enumerate(grid, 1)]
        rows = payments(rng, rng.randint(1, 6))
        files["client", f"c{n}"] = ([i + 2 for i in range(len(rows))], rows)
        entries += [(f"c{n}", "L", i, c, kinds(c)) for i, c in enumerate([["Date", "Description", "Amount", "Counterpart Coding", "Talos Name"], *rows], 1)]
        rows = payments(rng, rng.randint(1, 6))
        files["client_csv", f"v{n}"] = ([i + 2 for i in range(len(rows))], rows)
        lines += [(f"v{n}", i, ",".join(c or "" for c in r)) for i, r in enumerate([FIELDS, *rows], 1)]
    cells = [["Bank", None, None, None], [FIRST, None, None, None], ["soon", None, "x", "1"], [DATES[0], None, "x", "1"], [None, None, "y", "2"], [LAST, None, None, None]]
    sheets += [("bad", "S", i, c, kinds(c)) for i, c in enumerate(cells, 1)] + [("open", "S", 1, ["x"], ["text"])]
    lines += [("late", 1, "date,description,amount"), ("late", 2, " ?? ,x,1"), ("late", 3, ",x,1"), ("late", 4, "2024-01-01,x,1"), ("short", 1, "date,amount")]
    manifest = [(name, feed, None if feed == "client_csv" else {"bank": "S", "client": "L"}[feed], rng.randint(1, 5)) for feed, name in files for _ in range(2)]
    manifest += [("bad", "bank", "S", 2), ("bad", "bank", "S", 2), ("bad", "bank", "S", 4), ("open", "bank", "S", 3), ("late", "client_csv", None, 1), ("short", "client_csv", None, 1)]
    save = lambda name, rows, schema: spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    save("statement_rows", sheets, GRID_SCHEMA)
    save("ledger_rows", entries, GRID_SCHEMA)
    save("ledger_lines", lines, "source_file string, line_no bigint, line string")
    stored = [{"id": 3 * i + 2, **typed(r)} for i, r in enumerate(payments(rng, 8))]
    save("bankraw", [tuple(r[c] for c in ("id", *FIELDS[:3])) for r in stored], BANK_SCHEMA)
    save("clientraw", [tuple(r[c] for c in ("id", *FIELDS)) for r in stored], CLIENT_SCHEMA)
    save("file_manifest", [(*m, datetime(2024, 2, 1), 1, "x") for m in manifest],
         "source_file string, feed string, sheet string, load_no bigint, delivered_at timestamp, size_bytes bigint, checksum string")
    return base, files, manifest, stored


def replay(delivered, feeds):
    """The final ledger, row by row with its origin, and the accepted deliveries in order."""
    _, files, manifest, stored = delivered
    order = sorted(((load, name, feed, sheet) for name, feed, sheet, load in manifest if feed in feeds and (feed, name) in files), key=lambda d: d[:2])
    batches = [
        [{**typed(row), "origin": (load, name, sheet, n, None)} for n, row in zip(*files[feed, name], strict=True)] for load, name, feed, sheet in order
    ]
    return simulate_loads([{**r, "origin": (None, None, None, None, r["id"])} for r in stored], batches), order, batches


def test_batches_and_checks(spark, delivered):
    """What the loads read of each file, before anything is merged."""
    base, files, manifest, _ = delivered
    counted = {(r.feed, r.source_file): r.rows_loaded for r in extraction.count_loaded_rows(spark, base).collect()}
    assert counted == {key: len(rows) for key, (_, rows) in files.items() if key[0] != "client_csv"}
    broken = sorted(tuple(r) for r in extraction.check_ledger_constraints(spark, base).collect())
    assert broken == [("bank", "bad", "S", 3, ["date"]), ("bank", "bad", "S", 5, ["date"])]
    order = sorted((load, name) for name, feed, _, load in manifest if feed == "client")
    arrived = [(load, name, row_no) for load, name in order for row_no in files["client", name][0]]
    ids = sorted(loads.assign_ids(spark, base).collect(), key=lambda r: r.id)
    assert [r.id for r in ids] == list(range(24, 24 + len(arrived)))  # 23 is the highest stored id
    assert sorted((r.load_no, r.source_file, r.row_no) for r in ids) == sorted(arrived)
    assert [(r.load_no, r.source_file) for r in ids] == [a[:2] for a in arrived]
    entries = {(r.source_file, r.row_no): r.fields for r in extraction.extract_client_entries(spark, base).collect()}
    assert entries == {(name, n): dict(zip(FIELDS, row, strict=True)) for (feed, name), own in files.items() if feed == "client" for n, row in zip(*own, strict=True)}
