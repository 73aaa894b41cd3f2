"""Extraction and typing of the two feeds, many files at once.

Bank: grid -> sheet layout -> section -> named columns -> spacer dropped ->
transaction stripped -> typed (date, description, amount).

Client: grid or parsed CSV -> header names -> body rows -> target fields ->
typed (date, description, amount, counterpart_coding, talos_name).

Every function returns DataFrames keyed by (source_file, sheet, row_no); file
level problems come back as per-file status rows, never as exceptions, so one
job can tell good files from bad ones.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions import (
    clean_optional_text,
    clean_text,
    parse_amount,
    parse_amount_strict,
    parse_date,
    parse_date_in,
    strip,
    with_date_text,
)
from ledgerloom.functions.dates import format_of
from ledgerloom.operators import headers as H
from ledgerloom.operators import sections as S
from ledgerloom.sources.tables import distinct_grid

SHEET = ["source_file", "sheet"]


# ---------------------------------------------------------------- bank feed

def _as_is(df: DataFrame) -> DataFrame:
    return df


def undated(cells: DataFrame) -> DataFrame:
    """The rows of `cells` whose date cell (date, date_kind) cannot be read."""
    return with_date_text(cells, "date").where(parse_date("_date_text", "date_kind").isNull()).drop("_date_text")


def bank_lines(statement_rows: DataFrame, keep=_as_is) -> tuple[DataFrame, DataFrame]:
    """(lines, status) for all statement sheets.

    lines: source_file, sheet, row_no, date, date_kind, transaction (stripped),
    amount, amount_kind, for sheets with two markers and width 4.
    status: the sheet layout plus `error` (`markers`, `width` or NULL).
    keep is applied to the per-sheet layout (for instance to checkpoint it).
    """
    layout = keep(S.sheet_layout(statement_rows))
    section = S.slice_sections(statement_rows, layout)
    named = S.drop_column(S.name_columns(section, layout))
    lines = named.select(
        *SHEET, "row_no", "date", "date_kind",
        strip("transaction").alias("transaction"),
        "amount", "amount_kind",
    )
    return lines, S.sheet_errors(layout)


def type_bank_lines(lines: DataFrame) -> DataFrame:
    """Typed bank lines: date, description and amount coerced cell by cell."""
    return with_date_text(lines, "date").select(
        *SHEET, "row_no",
        parse_date("_date_text", "date_kind").alias("date"),
        clean_text("transaction").alias("description"),
        parse_amount("amount", "amount_kind").alias("amount"),
    )


def uniform_formats(cells: DataFrame, raw: str = "date") -> DataFrame:
    """Per file the format of its first non-NULL date cell in row order (NULL if it
    fits no format).

    The first rows are found by their numbers alone, and only their texts are grouped."""
    dated = cells.where(F.col(raw).isNotNull()).select(*SHEET, "row_no", raw)
    first = F.broadcast(dated.groupBy(*SHEET).agg(F.min("row_no").alias("row_no")))
    return (
        with_date_text(dated.join(first, [*SHEET, "row_no"]), raw, "_first_text")
        .groupBy(*SHEET)
        .agg(F.min("_first_text").alias("_first_text"))
        .select(*SHEET, format_of(F.col("_first_text")).alias("_format"))
    )


def with_uniform_dates(cells: DataFrame, raw: str = "date", out: str = "date") -> DataFrame:
    """Adds `out`: each date cell read with its file's one format only."""
    fmts = uniform_formats(cells, raw)
    return (
        with_date_text(cells.join(F.broadcast(fmts), SHEET, "left"), raw, "_uniform_text")
        .withColumn(out, parse_date_in(F.col("_uniform_text"), F.col("_format")))
        .drop("_format", "_uniform_text")
    )


def type_bank_lines_strict(lines: DataFrame) -> DataFrame:
    """The older column-wise typing: one date format per file, strict amounts."""
    dated = with_uniform_dates(lines.withColumnRenamed("date", "_raw_date"), "_raw_date", "date")
    return dated.select(
        *SHEET, "row_no", "date",
        clean_text("transaction").alias("description"),
        parse_amount_strict("amount").alias("amount"),
    )


def bank_file_status(status: DataFrame, typed: DataFrame) -> DataFrame:
    """Per sheet: error (markers, width, date or NULL) and rows (section rows)."""
    counts = typed.groupBy(*SHEET).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("null_dates"),
    )
    return status.join(counts, SHEET, "left").select(
        *SHEET,
        F.coalesce(F.col("error"), F.when(F.col("null_dates") > 0, F.lit("date"))).alias("error"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )


# -------------------------------------------------------------- client feed

def grid_as_client(ledger_rows: DataFrame) -> DataFrame:
    """Sheet grid in the client layout: row 1 is the header."""
    return distinct_grid(ledger_rows).withColumn("header", F.col("row_no") == 1)


def client_headers(client_grid: DataFrame) -> DataFrame:
    """One row per file: source_file, sheet, header_cells, names."""
    return H.header_names(
        client_grid.where("header").select(*SHEET, F.col("cells").alias("header_cells"))
    )


def client_body(client_grid: DataFrame, headers: DataFrame) -> DataFrame:
    """Body rows (after the header) joined to their file's header names."""
    positions = [c for c in headers.columns if c.startswith("_pos_")]
    return (
        client_grid.where(~F.col("header"))
        .join(F.broadcast(headers.select(*SHEET, "names", *positions)), SHEET)
        .select(*SHEET, "row_no", "cells", "kinds", "names", *positions)
    )


def client_file_checks(client_grid: DataFrame, headers: DataFrame,
                       required=H.CLIENT_REQUIRED) -> DataFrame:
    """Per file: missing, the required names its header lacks (all of them when
    the file has no header)."""
    files = client_grid.select(*SHEET).distinct()
    return files.join(headers.select(*SHEET, "names"), SHEET, "left").select(
        *SHEET,
        F.when(F.col("names").isNull(), F.array(*[F.lit(n) for n in required]))
        .otherwise(H.missing_fields(F.col("names"), required)).alias("missing"),
    )


def conform_client(client_grid: DataFrame, required=H.CLIENT_REQUIRED,
                   keep=_as_is) -> tuple[DataFrame, DataFrame]:
    """(fields, checks): raw target cells and kinds per body row of the files that
    have every required field, and the per-file `missing` lists. keep is applied
    to the per-file header table."""
    headers = keep(client_headers(client_grid))
    checks = keep(client_file_checks(client_grid, headers, required))
    complete = checks.where(F.size("missing") == 0).select(*SHEET)
    body = client_body(client_grid, headers.join(complete, SHEET))
    return H.project_fields(body), checks


def type_client_entries(fields: DataFrame) -> DataFrame:
    """Typed client entries."""
    return with_date_text(fields, "date").select(
        *SHEET, "row_no",
        parse_date("_date_text", "date_kind").alias("date"),
        clean_text("description").alias("description"),
        parse_amount("amount", "amount_kind").alias("amount"),
        clean_optional_text("counterpart_coding").alias("counterpart_coding"),
        clean_optional_text("talos_name").alias("talos_name"),
    )


def type_client_entries_strict(fields: DataFrame) -> DataFrame:
    """The older column-wise client typing: one date format per file, strict
    amounts, optional fields as raw untrimmed text."""
    dated = with_uniform_dates(fields.withColumnRenamed("date", "_raw_date"), "_raw_date", "date")
    return dated.select(
        *SHEET, "row_no", "date",
        clean_text("description").alias("description"),
        parse_amount_strict("amount").alias("amount"),
        F.col("counterpart_coding"),
        F.col("talos_name"),
    )


def client_file_status(checks: DataFrame, typed: DataFrame) -> DataFrame:
    """Per file: error (columns, date or NULL) and rows (entries)."""
    counts = typed.groupBy(*SHEET).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("date").isNull()).alias("null_dates"),
    )
    return checks.join(counts, SHEET, "left").select(
        *SHEET,
        F.when(F.size("missing") > 0, F.lit("columns"))
        .when(F.col("null_dates") > 0, F.lit("date")).alias("error"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
    )
