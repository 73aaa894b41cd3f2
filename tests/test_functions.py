"""Cell coercions on hand-built cells, including odd ones."""

from __future__ import annotations

from datetime import date

import pytest
from pyspark.sql import functions as F

from ledgerloom.functions import (
    clean_optional_text,
    clean_text,
    normalize_header,
    optional_value,
    optional_value_compat,
    parse_amount,
    parse_amount_strict,
    parse_date,
    profile_format,
    strip,
    with_date_text,
)


def one_col(spark, values, kind="text"):
    return spark.createDataFrame([(v, kind) for v in values], "raw string, kind string")


DATES = [
    ("03/04/2024", "text", date(2024, 3, 4)),
    ("13/04/2024", "text", date(2024, 4, 13)),
    ("2024-01-05T23:30:00-05:00", "text", date(2024, 1, 5)),
    ("05-jan-2024", "text", date(2024, 1, 5)),
    ("20240105", "text", date(2024, 1, 5)),
    ("  5 Jan 2024\t", "text", date(2024, 1, 5)),
    ("Jan 6, 2023", "text", date(2023, 1, 6)),
    ("January 6, 2023", "text", date(2023, 1, 6)),
    ("2024/1/5", "text", date(2024, 1, 5)),
    ("2024-01-05 10:00:00", "text", date(2024, 1, 5)),
    ("2024-12-02T00:00:00", "datetime", date(2024, 12, 2)),
    ("2024-02-30", "text", None),
    ("junk", "text", None),
    ("00/00/0000", "text", None),
    ("20240105", "number", None),
    (None, "blank", None),
    (None, "error", None),
]


def test_parse_date(spark):
    df = spark.createDataFrame([(r, k) for r, k, _ in DATES], "raw string, kind string")
    got = with_date_text(df, "raw").select("raw", "kind", parse_date("_date_text", "kind").alias("d")).collect()
    assert [(r.raw, r.kind, r.d) for r in got] == DATES


def test_profile_format(spark):
    rows = [("2024-01-05", "text"), ("01/06/2024", "text"), ("x", "text"), (None, "blank"),
            ("2024-01-05T00:00:00", "datetime"), ("45000", "number"), ("Jan 6, 2023", "text")]
    df = with_date_text(spark.createDataFrame(rows, "raw string, kind string"), "raw")
    got = [r.f for r in df.select(profile_format("raw", "kind", "_date_text").alias("f")).collect()]
    assert got == ["yyyy-M-d", "M/d/yyyy", "unreadable", "blank", "datetime", "number", "MMM d, yyyy"]


AMOUNTS = [
    ("1,234.50", 1234.5), (" 12 ", 12.0), ("1e3", 1000.0), ("1_000", 1000.0), ("1.234,56", 1.23456),
    ("(100)", None), ("$5", None), ("1d", None), ("0x1p3", None), ("nan", None), ("N/A", None),
    ("pending", None), ("-1,200.00", -1200.0), ("+.5", 0.5), ("5.", 5.0), ("1__0", None),
    ("Infinity", float("inf")), ("-inf", float("-inf")), ("", None), ("١٢", None),
]


def test_parse_amount(spark):
    df = one_col(spark, [a for a, _ in AMOUNTS])
    got = [r.a for r in df.select(parse_amount("raw", "kind").alias("a")).collect()]
    assert got == [e for _, e in AMOUNTS]


def test_parse_amount_kinds(spark):
    df = spark.createDataFrame([("12", "blank"), ("12", "error"), ("True", "bool"), ("12", "number")],
                               "raw string, kind string")
    assert [r.a for r in df.select(parse_amount("raw", "kind").alias("a")).collect()] == [None, None, None, 12.0]


def test_parse_amount_strict(spark):
    cases = [("1234.50", 1234.5), ("-1200", -1200.0), ("1e3", 1000.0), (" 7 ", 7.0),
             ("1,234.50", None), ("1_000", None), ("(15.00)", None), ("N/A", None), ("inf", None)]
    df = one_col(spark, [c for c, _ in cases])
    assert [r.a for r in df.select(parse_amount_strict("raw").alias("a")).collect()] == [e for _, e in cases]


def test_text_cleaning(spark):
    raw = [" a  b ", "\ta ", "  ", None, " x\u001c", "x\u200by"]
    df = one_col(spark, raw)
    got = df.select(strip("raw").alias("s"), clean_text("raw").alias("t"),
                    clean_optional_text("raw").alias("o")).collect()
    assert [r.s for r in got] == ["a  b", "a", "", None, "x", "x\u200by"]
    assert [r.t for r in got] == ["a  b", "a", "", "", "x", "x\u200by"]
    assert [r.o for r in got] == ["a  b", "a", None, None, "x", "x\u200by"]


def test_strip_matches_python(spark):
    chars = [chr(c) for c in range(0x3100) if chr(c).isspace()]
    samples = [w + "a b" + w for w in chars] + ["".join(chars)]
    df = one_col(spark, samples)
    got = [r.s for r in df.select(strip("raw").alias("s")).collect()]
    assert got == [s.strip() for s in samples]


def test_missing_values(spark):
    rows = [(None, "blank"), (None, "error"), ("N/A", "text"), ("nan", "text"), (" LEASE ", "text"),
            ("4000", "number"), ("  ", "text"), (None, None)]
    df = spark.createDataFrame(rows, "raw string, kind string")
    got = df.select(optional_value("raw", "kind").alias("v"), optional_value_compat("raw", "kind").alias("c")).collect()
    assert [r.v for r in got] == [None, None, "N/A", "nan", "LEASE", "4000", None, None]
    assert [r.c for r in got] == ["nan", "nan", "nan", "nan", "LEASE", "4000", None, None]


@pytest.mark.parametrize("raw,name", [
    ("Counterpart - Coding", "counterpart_coding"), ("COUNTERPART / CODING", "counterpart_coding"),
    (" Description", "description"), ("Description:", "description"), ("Amount (EUR)", "amount_eur"),
    ("Débit (€)", "débit"), ("%", ""), ("__A__b_", "a_b"), ("Counterpart – Coding", "counterpart_coding"),
    ("Talos Name", "talos_name"), ("Ref No.", "ref_no"),
])
def test_normalize_header(spark, raw, name):
    df = one_col(spark, [raw])
    assert df.select(normalize_header("raw").alias("n")).first().n == name


def test_normalize_header_null(spark):
    assert one_col(spark, [None]).select(normalize_header(F.col("raw")).alias("n")).first().n is None
