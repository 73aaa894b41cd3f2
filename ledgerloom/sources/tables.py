"""Input tables, their declared schemas, and de-duplication of delivered copies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.session import materialize

GRID_KEY = ["source_file", "sheet", "row_no"]
LINE_KEY = ["source_file", "line_no"]

GRID_SCHEMA = T.StructType([
    T.StructField("source_file", T.StringType()),
    T.StructField("sheet", T.StringType()),
    T.StructField("row_no", T.LongType()),
    T.StructField("cells", T.ArrayType(T.StringType())),
    T.StructField("kinds", T.ArrayType(T.StringType())),
])

BANK_SCHEMA = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("description", T.StringType()),
    T.StructField("amount", T.DoubleType()),
])

CLIENT_SCHEMA = T.StructType(BANK_SCHEMA.fields + [
    T.StructField("counterpart_coding", T.StringType()),
    T.StructField("talos_name", T.StringType()),
])

PROCESSED_SCHEMA = T.StructType(BANK_SCHEMA.fields + [
    T.StructField("coding", T.StringType()),
    T.StructField("entity", T.StringType()),
    T.StructField("name", T.StringType()),
])

# The six ledger tables: each stored table has a staging twin with its schema.
LEDGER_TABLES = {
    "bankraw": BANK_SCHEMA,
    "bankrawstg": BANK_SCHEMA,
    "clientraw": CLIENT_SCHEMA,
    "clientrawstg": CLIENT_SCHEMA,
    "clientprocessed": PROCESSED_SCHEMA,
    "clientprocessedstg": PROCESSED_SCHEMA,
}

LEDGER_KEY = ("date", "description", "amount")


def read_input(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One input table stored as <root>/<name>.parquet."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def with_repeats(rows: DataFrame, file: list[str], position: str) -> DataFrame:
    """The columns `file` of each file that holds a position more than once.

    Positions are gathered as bits, 64 to a row, before anything is shuffled. A
    file has a repeated position exactly if it has more rows than bits.
    """
    bit = F.call_function("shiftleft", F.lit(1).cast("bigint"), F.col(position).bitwiseAND(63).cast("int"))
    blocks = rows.groupBy(*file, F.shiftright(position, 6).alias("_block")).agg(
        F.count(F.lit(1)).alias("_rows"), F.coalesce(F.bit_count(F.bit_or(bit)), F.lit(0)).alias("_bits")
    )
    return blocks.where(F.col("_rows") > F.col("_bits")).select(*file).distinct()


def _distinct_rows(rows: DataFrame, file: list[str], position: str) -> DataFrame:
    """rows.distinct(), shuffling only the files in which a position is repeated."""
    repeated = F.broadcast(materialize(with_repeats(rows, file, position).toDF(*[f"_{c}" for c in file]), "repeated"))
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in file]
    return rows.join(repeated, same, "left_anti").unionByName(rows.join(repeated, same, "left_semi").distinct())


def distinct_grid(grid: DataFrame) -> DataFrame:
    """One row per (source_file, sheet, row_no).

    Rows sharing those keys are identical copies of a repeated delivery, so a
    whole-row distinct gives the same rows. Few files are delivered twice, and
    only their rows are shuffled.
    """
    return _distinct_rows(grid.select(*GRID_SCHEMA.fieldNames()), GRID_KEY[:-1], GRID_KEY[-1])


def distinct_lines(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no); repeated lines are identical copies."""
    return _distinct_rows(lines.select(*LINE_KEY, "line"), LINE_KEY[:-1], LINE_KEY[-1])
