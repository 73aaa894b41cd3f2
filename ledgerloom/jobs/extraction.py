"""Jobs over the delivered sheets and CSV exports: slicing, naming, header
normalisation, field projection and cell coercion, with per-file checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerloom.functions import (
    clean_text,
    optional_value,
    optional_value_compat,
    parse_amount,
    parse_amount_strict,
    parse_date,
    profile_format,
    strip,
    with_date_text,
)
from ledgerloom.functions import clean_optional_text as clean_optional
from ledgerloom.jobs import LedgerInputs
from ledgerloom.operators import headers as H
from ledgerloom.operators import sections as S
from ledgerloom.plans import extract as X
from ledgerloom.plans.feeds import bank_feed, client_sheet_feed
from ledgerloom.sources.csv_lines import csv_as_grid, read_csv_exports as parse_csv_lines
from ledgerloom.session import materialize, scratch_path
from ledgerloom.sources.tables import distinct_grid

SHEET = ["source_file", "sheet"]


# ------------------------------------------------------------ bank sheets

def slice_statement_sections(spark: SparkSession, root: str) -> DataFrame:
    """Rows strictly between the first two marker rows of every statement sheet."""
    grid = LedgerInputs(spark, root).statement_rows
    return S.slice_sections(grid, materialize(S.sheet_layout(grid))).select(*SHEET, "row_no", "cells")


def check_statement_markers(spark: SparkSession, root: str) -> DataFrame:
    """Marker count, first and second marker rows, and whether each sheet can be sliced."""
    return S.sheet_layout(LedgerInputs(spark, root).statement_rows).select(
        *SHEET, F.col("marker_rows").cast("bigint"), "first_marker", "second_marker", "ok"
    )


def statement_sheet_errors(spark: SparkSession, root: str) -> DataFrame:
    """Sheets that fail the marker or width check, with the failing check."""
    return S.sheet_errors(S.sheet_layout(LedgerInputs(spark, root).statement_rows)).where(
        F.col("error").isNotNull()
    ).select(*SHEET, "error", "marker_rows", "width")


def name_statement_columns(spark: SparkSession, root: str) -> DataFrame:
    """Section rows of 4-wide sheets with cells named date, unnamed1, transaction, amount."""
    grid = LedgerInputs(spark, root).statement_rows
    layout = materialize(S.sheet_layout(grid))
    named = S.name_columns(S.slice_sections(grid, layout), layout)
    return named.select(*SHEET, "row_no", *S.BANK_COLUMNS)


def drop_spacer_column(spark: SparkSession, root: str) -> DataFrame:
    """Named section rows without the spacer column."""
    return S.drop_column(name_statement_columns(spark, root))


def trim_text_cells(spark: SparkSession, root: str) -> DataFrame:
    """The transaction column stripped of outer white space."""
    return drop_spacer_column(spark, root).select(
        *SHEET, "row_no", strip("transaction").alias("transaction")
    )


def extract_bank_lines(spark: SparkSession, root: str) -> DataFrame:
    """Unreconciled lines of every acceptable statement sheet, cells raw except
    the stripped transaction."""
    lines, _ = X.bank_lines(LedgerInputs(spark, root).statement_rows, materialize)
    return lines


def validate_bank_lines(spark: SparkSession, root: str) -> DataFrame:
    """Bank lines typed to date, description and amount; failing rows kept."""
    return bank_feed(LedgerInputs(spark, root).statement_rows).typed


def normalize_bank_strict(spark: SparkSession, root: str) -> DataFrame:
    """Bank lines typed the older way: one date format per file, strict amounts."""
    return bank_feed(LedgerInputs(spark, root).statement_rows, strict=True).typed


def _section_sums(lines: DataFrame) -> DataFrame:
    """Per sheet with section rows: lines, null_amounts and section_total."""
    return lines.select(*SHEET, parse_amount("amount", "amount_kind").alias("a")).groupBy(*SHEET).agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(F.col("a").isNull()).alias("null_amounts"),
        F.coalesce(F.sum("a"), F.lit(0.0)).alias("section_total"),
    )


def check_statement_totals(spark: SparkSession, root: str) -> DataFrame:
    """Printed total of each statement against the sum of its section amounts."""
    grid = LedgerInputs(spark, root).statement_rows
    lines, layout = X.bank_lines(grid, materialize)
    good = layout.where(F.col("ok") & (F.col("width") == len(S.BANK_COLUMNS)))
    sums = _section_sums(lines)
    bounds = good.select(*SHEET, "first_marker", "second_marker")
    marker_rows = (
        grid.join(F.broadcast(bounds), SHEET)
        .where((F.col("row_no") == F.col("first_marker")) | (F.col("row_no") == F.col("second_marker")))
        .where(F.get(F.col("cells"), 0) == S.TOTAL_MARKER)
        .groupBy(*SHEET)
        .agg(F.max_by(parse_amount(F.get(F.col("cells"), 3), F.get(F.col("kinds"), 3)), F.col("row_no"))
             .alias("printed_total"))
    )
    out = (
        good.select(*SHEET)
        .join(sums, SHEET, "left")
        .join(marker_rows, SHEET, "left")
        .select(
            *SHEET,
            F.coalesce(F.col("lines"), F.lit(0)).cast("bigint").alias("lines"),
            F.coalesce(F.col("null_amounts"), F.lit(0)).cast("bigint").alias("null_amounts"),
            F.coalesce(F.col("section_total"), F.lit(0.0)).alias("section_total"),
            "printed_total",
        )
        .withColumn("difference", F.col("printed_total") - F.col("section_total"))
        .withColumn("ok", F.coalesce(F.abs(F.col("difference")) <= 0.005, F.lit(False)))
    )
    return out


def _printed_balances(statement_rows: DataFrame, good: DataFrame) -> DataFrame:
    """Opening and closing balance of each sheet in good (its layout): the first row
    so named above the first marker, and the last one below the second."""
    name, row = F.get(F.col("cells"), 0), F.col("row_no")
    opening = (name == S.OPENING_BALANCE) & (row > 1) & (row < F.col("first_marker"))
    closing = (name == S.CLOSING_BALANCE) & (row > F.col("second_marker"))
    printed = statement_rows.where(name.isin(S.OPENING_BALANCE, S.CLOSING_BALANCE)).join(
        good.select(*SHEET, "first_marker", "second_marker"), SHEET
    ).withColumn("balance", parse_amount(F.get(F.col("cells"), 3), F.get(F.col("kinds"), 3)))
    return printed.groupBy(*SHEET).agg(
        F.min_by("balance", F.when(opening, row)).alias("opening_balance"),
        F.max_by("balance", F.when(closing, row)).alias("closing_balance"),
    )


def balances_by_date(statement_rows: DataFrame) -> DataFrame:
    """lines and balance of every acceptable statement on each day from its earliest to its latest line.

    Lines count from their own date, wherever they stand in the sheet. Amounts
    that are missing or not finite add nothing; without a finite opening balance
    the balance is NULL. Lines are summed by day before days are put in order.
    """
    lines, layout = X.bank_lines(statement_rows, materialize)
    typed = materialize(X.type_bank_lines(lines), "typed-lines")
    accepted = X.bank_file_status(layout, typed).where(F.col("error").isNull() & (F.col("rows") > 0)).select(*SHEET)
    amount = F.when(F.abs("amount") < float("inf"), F.col("amount")).otherwise(0.0)
    days = typed.join(accepted, SHEET).groupBy(*SHEET, "date").agg(F.count(F.lit(1)).alias("lines"), F.sum(amount).alias("total"))
    in_order = Window.partitionBy(*SHEET).orderBy("date")
    until = F.coalesce(F.date_sub(F.lead("date").over(in_order), 1), F.col("date"))  # the balance stands until the next day with lines
    balance = F.round(F.when(F.abs("opening_balance") < float("inf"), F.col("opening_balance")) + F.col("sum"), 2)
    runs = days.withColumns({"sum": F.sum("total").over(in_order), "until": until}).join(_printed_balances(statement_rows, layout), SHEET, "left")
    every = runs.select(*SHEET, F.col("date").alias("start"), F.explode(F.sequence("date", "until")).alias("date"), "lines", balance.alias("balance"))
    return every.select(*SHEET, "date", F.when(F.col("date") == F.col("start"), F.col("lines")).otherwise(0).cast("bigint").alias("lines"), "balance")


def statement_balance_by_date(spark: SparkSession, root: str) -> DataFrame:
    """The balance of every bank statement on any date it covers."""
    return balances_by_date(LedgerInputs(spark, root).statement_rows)


def balance_check(statement_rows: DataFrame) -> DataFrame:
    """Per sliceable statement: does its opening balance plus the amounts of its
    section give its closing balance?

    The opening balance is the first row so named above the first marker, the
    closing balance the last one below the second. `difference` is in whole
    cents, NULL if a balance is missing or a figure is not finite; `ok` is
    false then.
    """
    lines, layout = X.bank_lines(statement_rows, materialize)
    good = layout.where(F.col("ok") & (F.col("width") == len(S.BANK_COLUMNS)))
    balances = _printed_balances(statement_rows, good)
    figures = good.select(*SHEET).join(_section_sums(lines), SHEET, "left").join(balances, SHEET, "left").select(
        *SHEET, "opening_balance",
        F.coalesce("section_total", F.lit(0.0)).alias("section_total"),
        F.coalesce("null_amounts", F.lit(0)).cast("bigint").alias("null_amounts"),
        "closing_balance",
    )
    gap = F.col("closing_balance") - F.col("opening_balance") - F.col("section_total")
    finite = F.abs(gap) < float("inf")  # Spark orders NaN above infinity
    return figures.withColumn("difference", F.when(finite, F.round(gap, 2))).withColumn(
        "ok", F.coalesce(F.col("difference") == 0, F.lit(False))
    )


def statement_balance_check(spark: SparkSession, root: str) -> DataFrame:
    """Opening balance plus section total of each statement against its closing balance."""
    return balance_check(LedgerInputs(spark, root).statement_rows)


# ----------------------------------------------------------- client files

def _client_headers(spark: SparkSession, root: str) -> DataFrame:
    """Header cells of ledger sheets and CSV exports: source_file, sheet,
    header_cells, names."""
    inputs = LedgerInputs(spark, root)
    sheets = X.client_headers(X.grid_as_client(inputs.ledger_rows))
    csv = X.client_headers(csv_as_grid(parse_csv_lines(inputs.ledger_lines)))
    return sheets.unionByName(csv)


def normalize_ledger_headers(spark: SparkSession, root: str) -> DataFrame:
    """Every client header cell with its field name, by file and position."""
    return H.header_cells_long(_client_headers(spark, root)).select(
        "source_file", "position", "raw_header", "name"
    )


def header_variants_report(spark: SparkSession, root: str) -> DataFrame:
    """Each raw header spelling, its field name, and how many files use it."""
    cells = H.header_cells_long(_client_headers(spark, root)).where(F.col("raw_header").isNotNull())
    return cells.groupBy("raw_header").agg(
        F.first("name").alias("name"), F.countDistinct("source_file").alias("files")
    )


def resolve_description_alias(spark: SparkSession, root: str) -> DataFrame:
    """Per client file: `description` if a header has that name, else `transaction`."""
    heads = _client_headers(spark, root)
    desc = H.rightmost(F.col("names"), "description")
    trans = H.rightmost(F.col("names"), "transaction")
    return heads.select(
        "source_file",
        F.when(desc > 0, F.lit("description")).when(trans > 0, F.lit("transaction")).alias("chosen"),
        F.when(desc > 0, desc).when(trans > 0, trans).cast("int").alias("position"),
    )


def extract_client_entries(spark: SparkSession, root: str) -> DataFrame:
    """Body rows of every client ledger sheet as a map from header name to cell."""
    grid = X.grid_as_client(LedgerInputs(spark, root).ledger_rows)
    body = X.client_body(grid, X.client_headers(grid))
    return body.select(*SHEET, "row_no", H.fields_map(F.col("names"), F.col("cells")).alias("fields"))


def _conformed(spark: SparkSession, root: str) -> DataFrame:
    fields, _ = X.conform_client(X.grid_as_client(LedgerInputs(spark, root).ledger_rows), keep=materialize)
    return fields


def conform_ledger_schema(spark: SparkSession, root: str) -> DataFrame:
    """Client body rows projected onto the five target fields, raw text."""
    return _conformed(spark, root).select(*SHEET, "row_no", *H.CLIENT_FIELDS)


def files_missing_fields(ledger_rows: DataFrame, required=H.CLIENT_REQUIRED) -> DataFrame:
    """Client ledger sheets whose header lacks a required field, with the missing names."""
    grid = X.grid_as_client(ledger_rows)
    return X.client_file_checks(grid, X.client_headers(grid), required).where(F.size("missing") > 0)


def client_files_missing_fields(spark: SparkSession, root: str) -> DataFrame:
    """Client ledger sheets that lack a required field, with the missing names."""
    return files_missing_fields(LedgerInputs(spark, root).ledger_rows)


def validate_client_entries(spark: SparkSession, root: str) -> DataFrame:
    """Client entries typed to date, description, amount and the optional texts."""
    return client_sheet_feed(LedgerInputs(spark, root).ledger_rows).typed


def normalize_client_strict(spark: SparkSession, root: str) -> DataFrame:
    """Client entries typed the older way: one date format per file, strict
    amounts, optional fields required and untrimmed.

    Files that lack one of the five fields give no rows. They are listed, with the
    missing names, in the table `refused` beside `entries` in a new folder
    `strict-client` below the session's shared folder."""
    rows = LedgerInputs(spark, root).ledger_rows
    base = scratch_path(spark, "strict-client")
    client_sheet_feed(rows, strict=True).typed.write.parquet(f"{base}/entries")
    files_missing_fields(rows, H.CLIENT_FIELDS).write.parquet(f"{base}/refused")
    return spark.read.parquet(f"{base}/entries")


def read_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """CSV export lines split into header and record cells."""
    return parse_csv_lines(LedgerInputs(spark, root).ledger_lines)


# ------------------------------------------------------------ cell values

def _date_cells(spark: SparkSession, root: str) -> DataFrame:
    """source_file, sheet, row_no, raw, kind for bank and client date cells."""
    bank = extract_bank_lines(spark, root).select(
        *SHEET, "row_no", F.col("date").alias("raw"), F.col("date_kind").alias("kind")
    )
    client = _conformed(spark, root).select(
        *SHEET, "row_no", F.col("date").alias("raw"), F.col("date_kind").alias("kind")
    )
    return bank.unionByName(client)


def _amount_cells(spark: SparkSession, root: str) -> DataFrame:
    bank = extract_bank_lines(spark, root).select(
        F.col("amount").alias("raw"), F.col("amount_kind").alias("kind")
    )
    client = _conformed(spark, root).select(
        F.col("amount").alias("raw"), F.col("amount_kind").alias("kind")
    )
    return bank.unionByName(client)


def parse_dates(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (raw, kind) date cell read on its own."""
    cells = _date_cells(spark, root).select("raw", "kind").distinct()
    return with_date_text(cells, "raw").select("raw", "kind", parse_date("_date_text", "kind").alias("date"))


def parse_dates_uniform(spark: SparkSession, root: str) -> DataFrame:
    """Each date cell read with its file's one format (that of its first date)."""
    cells = _date_cells(spark, root)
    return X.with_uniform_dates(cells, "raw", "date").select(*SHEET, "row_no", "raw", "date")


def date_format_profile(spark: SparkSession, root: str) -> DataFrame:
    """Per file, how many date cells each format reads."""
    cells = with_date_text(_date_cells(spark, root), "raw")
    return (
        cells.select(*SHEET, profile_format("raw", "kind", "_date_text").alias("format"))
        .groupBy(*SHEET, "format")
        .agg(F.count(F.lit(1)).alias("cells"))
    )


def parse_amounts(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct (raw, kind) amount cell as a number."""
    cells = _amount_cells(spark, root).distinct()
    return cells.select("raw", "kind", parse_amount("raw", "kind").alias("amount"))


def parse_amounts_strict(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct raw amount text read as a plain number, commas not removed."""
    cells = _amount_cells(spark, root).where(F.col("raw").isNotNull()).select("raw").distinct()
    return cells.select("raw", parse_amount_strict("raw").alias("amount"))


def clean_required_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct description cell stripped; never NULL."""
    bank = extract_bank_lines(spark, root).select(F.col("transaction").alias("raw"))
    client = _conformed(spark, root).select(F.col("description").alias("raw"))
    return bank.unionByName(client).distinct().select("raw", clean_text("raw").alias("text"))


def _optional_cells(spark: SparkSession, root: str) -> DataFrame:
    fields = _conformed(spark, root)
    return fields.select(F.col("counterpart_coding").alias("raw"), F.col("counterpart_coding_kind").alias("kind")) \
        .unionByName(fields.select(F.col("talos_name").alias("raw"), F.col("talos_name_kind").alias("kind")))


def clean_optional_text(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct optional-field cell stripped; empty or missing gives NULL."""
    cells = _optional_cells(spark, root).select("raw").distinct()
    return cells.select("raw", clean_optional("raw").alias("text"))


def missing_to_null(spark: SparkSession, root: str) -> DataFrame:
    """Optional-field cells with their stored value, and the older value that
    wrote the text nan for every missing cell."""
    cells = _optional_cells(spark, root).where(F.col("kind").isNotNull()).distinct()  # files may lack an optional column
    return cells.select(
        "raw", "kind",
        optional_value("raw", "kind").alias("value"),
        optional_value_compat("raw", "kind").alias("value_compat"),
    )


# ----------------------------------------------------------------- checks

def _typed_both(spark: SparkSession, root: str):
    inputs = LedgerInputs(spark, root)
    return bank_feed(inputs.statement_rows), client_sheet_feed(inputs.ledger_rows)


def check_ledger_constraints(spark: SparkSession, root: str) -> DataFrame:
    """Every typed row that breaks a ledger constraint, with the broken rules."""
    bank, client = _typed_both(spark, root)
    rows = bank.typed.select(F.lit("bank").alias("feed"), *SHEET, "row_no", "date", "description") \
        .unionByName(client.typed.select(F.lit("client").alias("feed"), *SHEET, "row_no", "date", "description"))
    violations = F.array_compact(F.array(
        F.when(F.col("date").isNull(), F.lit("date")),
        F.when(F.col("description").isNull(), F.lit("description")),
    ))
    return rows.select("feed", *SHEET, "row_no", violations.alias("violations")).where(
        F.size("violations") > 0
    )


def count_loaded_rows(spark: SparkSession, root: str) -> DataFrame:
    """Batch size of every acceptable file, before duplicates are removed."""
    bank, client = _typed_both(spark, root)
    out = []
    for name, feed in (("bank", bank), ("client", client)):
        out.append(feed.status.where(F.col("error").isNull()).select(
            F.lit(name).alias("feed"), *SHEET, F.col("rows").alias("rows_loaded")
        ))
    return out[0].unionByName(out[1])


def quarantine_rows(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """(clean, quarantine): typed rows of files and rows that pass, and every bad
    file (row_no 0) or row with its reason and raw cells."""
    inputs = LedgerInputs(spark, root)
    bank, client = _typed_both(spark, root)
    layout = materialize(S.sheet_layout(inputs.statement_rows))
    sgrid, cgrid = distinct_grid(inputs.statement_rows), X.grid_as_client(inputs.ledger_rows)
    lines = S.name_columns(S.slice_sections(inputs.statement_rows, layout), layout, keep=["cells"])
    headers = materialize(X.client_headers(cgrid).where(F.size(H.missing_fields(F.col("names"), H.CLIENT_REQUIRED)) == 0))
    entries = H.project_fields(X.client_body(cgrid, headers), ["date"], keep=["cells"])
    bad_files = []
    bad_rows = []
    clean = []
    for name, feed, grid, rows in (("bank", bank, sgrid, lines), ("client", client, cgrid, entries)):
        file_err = feed.status.where(F.col("error").isin("markers", "width", "columns"))
        first_row = grid.where(F.col("row_no") == 1).select(*SHEET, "cells")
        bad_files.append(file_err.join(first_row, SHEET, "left").select(
            F.lit(name).alias("feed"), *SHEET, F.lit(0).cast("bigint").alias("row_no"),
            F.col("error").alias("reason"), "cells",
        ))
        ok_files = feed.status.where(~F.col("error").isin("markers", "width", "columns") | F.col("error").isNull())
        typed = feed.typed.join(F.broadcast(ok_files.select(*SHEET)), SHEET)
        # The cells are read once more, which costs less than looking up those of the bad rows.
        bad_rows.append(X.undated(rows).select(F.lit(name).alias("feed"), *SHEET, "row_no", F.lit("date").alias("reason"), "cells"))
        clean.append(typed.where(F.col("date").isNotNull()).withColumn("feed", F.lit(name)))
    quarantine = bad_files[0].unionByName(bad_files[1]).unionByName(bad_rows[0]).unionByName(bad_rows[1])
    clean_rows = clean[0].unionByName(clean[1], allowMissingColumns=True)
    return clean_rows, quarantine


def quarantine_invalid_rows(spark: SparkSession, root: str) -> DataFrame:
    """Write valid typed rows and quarantined files and rows to their own tables
    under the session's shared folder; return the quarantined rows."""
    clean, quarantine = quarantine_rows(spark, root)
    base = scratch_path(spark, "quarantine")
    clean.write.mode("errorifexists").parquet(f"{base}/clean")
    quarantine.write.mode("errorifexists").parquet(f"{base}/quarantine")
    return spark.read.parquet(f"{base}/quarantine")

