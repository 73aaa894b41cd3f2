"""Stored-table operations: copy with an id check, key uniqueness, monthly export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.dedup import any_null
from ledgerloom.sources.store import SnapshotStore
from ledgerloom.sources.tables import LEDGER_KEY


class IdCollision(ValueError):
    """Raised when rows copied with their ids would repeat an id of the target."""


def copy_rows(store: SnapshotStore, source: DataFrame, target: str) -> int:
    """Append source to the target table with ids included, all or nothing.

    The ids are checked with a semi join before anything is written; on a
    collision the target keeps its current version.
    """
    current = store.read(target)
    clash = current.select("id").join(source.select("id"), "id", "left_semi").limit(1).count()
    if clash:
        raise IdCollision(f"copying into {target!r} would repeat existing ids")
    return store.publish(target, current.unionByName(source.select(*current.columns)))


def duplicate_keys(df: DataFrame, key: Sequence[str] = LEDGER_KEY, id_col: str = "id") -> DataFrame:
    """Keys without a NULL part held by two or more rows: key, copies, ids (ascending)."""
    key = list(key)
    whole = df.where(~any_null(key)).select(*key, id_col)
    repeated = whole.groupBy(*key).count().where("count > 1").drop("count")
    return whole.join(repeated, key, "left_semi").groupBy(*key).agg(
        F.count(F.lit(1)).alias("copies"), F.array_sort(F.collect_list(id_col)).alias("ids")
    )


def write_by_month(df: DataFrame, path: str, date_col: str = "date") -> None:
    """Write df under path split into month=yyyy-MM folders; rewriting replaces
    only the months that occur in df. Months are cut by date and then by a hash
    of the row, so that several tasks write a large one."""
    (
        df.withColumn("month", F.date_format(date_col, "yyyy-MM"))
        .repartitionByRange("month", F.xxhash64(*df.columns))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("month")
        .parquet(path)
    )


def read_month(spark, path: str, month: str) -> DataFrame:
    """The rows of one month, read from its folder alone (partition pruning)."""
    return spark.read.parquet(path).where(F.col("month") == month)
