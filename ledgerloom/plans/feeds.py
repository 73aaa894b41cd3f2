"""The three delivered feeds as typed rows plus per-file status.

bank: statement sheets; client: ledger sheets; client_csv: ledger CSV exports.

A feed is built in two passes over the delivered rows: the per-file layout
(markers and width, or header names) is computed and written first, then
the typed rows, which need it, are computed and written. Loads,
checks and reports then read these compact tables instead of parsing the
grid again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from ledgerloom.operators.headers import CLIENT_FIELDS, CLIENT_REQUIRED
from ledgerloom.plans import extract as X
from ledgerloom.plans.loads import Feed
from ledgerloom.session import materialize
from ledgerloom.sources.csv_lines import csv_as_grid, read_csv_exports


def bank_feed(statement_rows: DataFrame, strict: bool = False) -> Feed:
    lines, layout = X.bank_lines(statement_rows, materialize)
    typed = materialize(X.type_bank_lines_strict(lines) if strict else X.type_bank_lines(lines))
    return Feed(typed, X.bank_file_status(layout, typed), "markers")


def client_grid_feed(client_grid: DataFrame, strict: bool = False) -> Feed:
    required = CLIENT_FIELDS if strict else CLIENT_REQUIRED
    fields, checks = X.conform_client(client_grid, required, materialize)
    typed = materialize(X.type_client_entries_strict(fields) if strict else X.type_client_entries(fields))
    return Feed(typed, X.client_file_status(checks, typed), "columns")


def client_sheet_feed(ledger_rows: DataFrame, strict: bool = False) -> Feed:
    return client_grid_feed(X.grid_as_client(ledger_rows), strict)


def client_csv_feed(ledger_lines: DataFrame, strict: bool = False) -> Feed:
    return client_grid_feed(csv_as_grid(read_csv_exports(ledger_lines)), strict)
