"""Bank statement sheets: find the marker rows, cut the section between them,
and name the columns by position.

All operators take the grid of many sheets at once and work per
(source_file, sheet), so a malformed sheet is reported, not raised.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.sources.tables import distinct_grid

# The two rows that bound the unreconciled lines of a statement, matched
# exactly against the first cell.
MARKERS = ("Plus Unreconciled Statement Lines", "Total Unreconciled Statement Lines")
TOTAL_MARKER = "Total Unreconciled Statement Lines"
OPENING_BALANCE, CLOSING_BALANCE = "Opening balance", "Closing balance"

# Statement columns, by position.
BANK_COLUMNS = ("date", "unnamed1", "transaction", "amount")
SPACER_COLUMN = "unnamed1"

SHEET = ["source_file", "sheet"]


def is_marker(markers: Sequence[str] = MARKERS) -> Column:
    """Row 1 is the sheet's header and never counts as a marker."""
    return (F.col("row_no") > 1) & F.get(F.col("cells"), 0).isin(*markers)


def sheet_layout(grid: DataFrame, markers: Sequence[str] = MARKERS) -> DataFrame:
    """Per sheet: marker_rows, first_marker, second_marker, width and ok.

    Sheets without any marker still appear, and repeated copies of a row count
    once. Rows are first reduced to one per sheet and marker (other rows to one
    per sheet) and their width, so cells are never shuffled.
    """
    marked = grid.groupBy(*SHEET, F.when(is_marker(markers), F.col("row_no")).alias("marker")).agg(
        F.max(F.size("cells")).alias("width")
    )
    following = F.lead("marker").over(Window.partitionBy(*SHEET).orderBy(F.col("marker").asc_nulls_last()))
    return marked.withColumn("following", following).groupBy(*SHEET).agg(
        F.count("marker").alias("marker_rows"),
        F.min("marker").alias("first_marker"),
        F.min_by("following", "marker").alias("second_marker"),
        F.max("width").alias("width"),
        (F.count("marker") >= 2).alias("ok"),
    )


def slice_sections(grid: DataFrame, layout: DataFrame) -> DataFrame:
    """Rows strictly between the first two markers of every sheet that has two,
    repeated copies once. The layout, one row per sheet, goes to every executor,
    so the rows stay where they are."""
    bounds = F.broadcast(layout.where("ok").select(*SHEET, "first_marker", "second_marker"))
    inside = (F.col("row_no") > F.col("first_marker")) & (F.col("row_no") < F.col("second_marker"))
    return distinct_grid(grid).join(bounds, SHEET).where(inside).drop("first_marker", "second_marker")


def sheet_errors(layout: DataFrame, names: Sequence[str] = BANK_COLUMNS) -> DataFrame:
    """Per sheet the first failing check, `markers` or `width`, NULL when none fails."""
    return layout.withColumn(
        "error",
        F.when(~F.col("ok"), F.lit("markers")).when(F.col("width") != len(names), F.lit("width")),
    )


def name_columns(section: DataFrame, layout: DataFrame, names: Sequence[str] = BANK_COLUMNS, keep: Sequence[str] = ()) -> DataFrame:
    """Cells 1..n as the given names, for sheets whose width is exactly n; columns in keep stay."""
    fitting = layout.where(F.col("ok") & (F.col("width") == len(names))).select(*SHEET)
    cols = [F.get(F.col("cells"), i).alias(n) for i, n in enumerate(names)]
    kinds = [F.get(F.col("kinds"), i).alias(f"{n}_kind") for i, n in enumerate(names)]
    return section.join(F.broadcast(fitting), SHEET).select(*SHEET, "row_no", *cols, *kinds, *keep)


def drop_column(df: DataFrame, name: str = SPACER_COLUMN) -> DataFrame:
    """Drop a column that must be present; Spark's drop would ignore an absent name."""
    if name not in df.columns:
        raise ValueError(f"column {name!r} is absent; columns are {df.columns}")
    return df.drop(name, *([f"{name}_kind"] if f"{name}_kind" in df.columns else []))
