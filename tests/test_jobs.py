"""Ledger jobs over small made-up deliveries, with results written out by hand."""

from __future__ import annotations

from datetime import date, datetime

import pytest

from ledgerloom.jobs import loads, tables
from ledgerloom.sources.tables import BANK_SCHEMA, CLIENT_SCHEMA, GRID_SCHEMA

FIRST, LAST = "Plus Unreconciled Statement Lines", "Total Unreconciled Statement Lines"


def statement(name, lines):
    cells = [["Bank", None, None, None], [FIRST, None, None, None], *[[d, None, t, a] for d, t, a in lines], [LAST, None, None, "0"]]
    return [(name, "S", i + 1, c, ["text" if v is not None else "blank" for v in c]) for i, c in enumerate(cells)]


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Two statements, the second with an unreadable date, and one client sheet without amounts."""
    base = str(tmp_path_factory.mktemp("ledgers"))
    rent, fee = (date(2024, 1, 1), "rent", -900.0), (date(2024, 1, 2), "fee", -5.0)
    save = lambda name, data, schema: spark.createDataFrame(data, schema).coalesce(1).write.parquet(f"{base}/{name}.parquet")
    save("bankraw", [(3, *rent), (7, *fee), (9, *rent)], BANK_SCHEMA)
    save("clientraw", [(1, *rent, "4000", "Acme Holding"), (2, *fee, "nan", None)], CLIENT_SCHEMA)
    good = statement("good", [("2024-01-02", "fee", "-5"), ("2024-01-03", " sale ", "1,000.50")])
    bad = statement("bad", [("2024-01-04", "x", "1"), ("soon", "y", "2")])
    save("statement_rows", good + bad, GRID_SCHEMA)
    save("ledger_rows", [("client", "L", 1, ["Date", "Description"], ["text", "text"])], GRID_SCHEMA)
    save("ledger_lines", [], "source_file string, line_no bigint, line string")
    at = datetime(2024, 2, 1)
    save(
        "file_manifest",
        [("bad", "bank", "S", 1, at, 1, "a"), ("good", "bank", "S", 2, at, 1, "b"), ("client", "client", "L", 3, at, 1, "c")],
        "source_file string, feed string, sheet string, load_no bigint, delivered_at timestamp, size_bytes bigint, checksum string",
    )
    return base


def listed(df, *columns):
    return sorted(tuple(row) for row in df.select(*columns).collect())


def test_append_and_deduplicate(spark, root):
    assert listed(loads.append_batch(spark, root), "id", "description") == [(3, "rent"), (7, "fee"), (9, "rent"), (10, "fee"), (11, "sale")]
    assert listed(loads.dedup_keep_latest(spark, root), "id") == [(9,), (10,), (11,)]
    assert listed(loads.renumber_ids(spark, root), "id", "old_id") == [(10, 9), (11, 10), (12, 11)]
    assert listed(loads.insert_if_absent(spark, root), "id", "description") == [(3, "rent"), (7, "fee"), (9, "rent"), (10, "sale")]


def test_loads_number_above_what_was_issued(spark, root):
    assert listed(loads.load_bank_statements(spark, root), "id", "description") == [(10, "rent"), (11, "fee"), (12, "sale")]
    assert listed(loads.truncate_ledger_table(spark, root), "id") == [(10,), (11,)]
    assert listed(loads.reset_ledger_table(spark, root), "id", "description") == [(1, "fee"), (2, "sale")]


def test_first_row_wins_from_the_collapsed_ledger(spark, root):
    """The last stored row repeats an earlier one, so 7 is the highest id left before the load."""
    assert listed(loads.load_bank_first_wins(spark, root), "id", "description") == [(8, "rent"), (9, "fee"), (10, "sale")]


def test_processed_rows_keep_whole_names(spark, root):
    got = tables.fill_client_processed(spark, root).orderBy("id").select("coding", "entity", "name").collect()
    assert [tuple(r) for r in got] == [("4000", "ACMEHOLDING", "Acme Holding"), (None, None, None)]


def test_a_run_that_ends_early_reads_only_the_files_sent_until_then(spark, root):
    inputs = loads.run_inputs(spark, root)
    sent = inputs.delivered_in(inputs.file_manifest.where("load_no = 2"))
    assert {row.source_file for row in sent.statement_rows.collect()} == {"good"}
    assert sent.ledger_rows.isEmpty() and listed(sent.file_manifest, "source_file") == [("good",)]
