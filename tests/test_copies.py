"""Repeated copies of delivered rows: removed exactly, without shuffling the other files."""

from __future__ import annotations

from ledgerloom.operators import sections as S
from ledgerloom.plans import extract as X
from ledgerloom.sources.tables import GRID_SCHEMA, distinct_grid, with_repeats


def _grid(spark, rows):
    return spark.createDataFrame([(f, "s", n, [c], ["text"]) for f, n, c in rows], GRID_SCHEMA)


def test_only_files_with_a_repeated_row_are_named(spark):
    rows = [("once", n, "x") for n in range(1, 200)] + [("twice", n, "x") for n in (1, 64, 65, 129, 129)] + [("gap", n, "x") for n in (1, 64, 128, 4000)]
    assert [r[0] for r in with_repeats(_grid(spark, rows), ["source_file", "sheet"], "row_no").collect()] == ["twice"]


def test_copies_go_and_different_rows_stay(spark):
    rows = [("a", 1, "x"), ("a", 1, "x"), ("a", 2, "x"), ("b", 1, "x"), ("b", 1, "y")]
    assert sorted((r.source_file, r.row_no, r.cells[0]) for r in distinct_grid(_grid(spark, rows)).collect()) == [
        ("a", 1, "x"), ("a", 2, "x"), ("b", 1, "x"), ("b", 1, "y")
    ]


def _shuffles(df):
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning"), plan.count("SortMergeJoin")


def test_rows_stay_where_they_are(spark):
    """One shuffle, that of files with copies, however many sheets there are."""
    grid = _grid(spark, [("a", n, c) for n, c in enumerate(["Title", S.MARKERS[0], "line", S.MARKERS[1]], 1)])
    headers = _grid(spark, [("a", 1, "Date"), ("a", 2, "2024-01-01")])
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        layout = spark.createDataFrame(S.sheet_layout(grid).collect(), S.sheet_layout(grid).schema)
        assert _shuffles(S.slice_sections(grid, layout)) == (1, 0)
        client = X.grid_as_client(headers)
        names = spark.createDataFrame(X.client_headers(client).collect(), X.client_headers(client).schema)
        assert _shuffles(X.client_body(client, names)) == (1, 0)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
