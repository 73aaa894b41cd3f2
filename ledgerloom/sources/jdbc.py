"""Ledgers to and from a relational database given by JDBC URL.

Writes replace the table of the same name; reads split the table into id
ranges so that many tasks read in parallel, each with its own connection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_table(df: DataFrame, url: str, table: str, properties: dict[str, str] | None = None,
                batchsize: int = 10000) -> None:
    (
        df.write.mode("overwrite")
        .option("batchsize", batchsize)
        .option("truncate", "false")
        .jdbc(url, table, properties=properties or {})
    )


def read_table(spark: SparkSession, url: str, table: str, partitions: int,
               properties: dict[str, str] | None = None, id_col: str = "id") -> DataFrame:
    """Read table split on id into `partitions` ranges covering [min, max]."""
    bounds = (
        spark.read.jdbc(url, f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) b",
                        properties=properties or {})
        .first()
    )
    lo, hi = bounds["lo"] if bounds else None, bounds["hi"] if bounds else None
    if lo is None:
        return spark.read.jdbc(url, table, properties=properties or {})
    return spark.read.jdbc(
        url, table, column=id_col, lowerBound=int(lo), upperBound=int(hi) + 1,
        numPartitions=max(1, partitions), properties=properties or {},
    )


def sync_ledgers(spark: SparkSession, url: str, ledgers: dict[str, DataFrame], partitions: int,
                 properties: dict[str, str] | None = None) -> DataFrame:
    """Write each ledger to the database, read all back: ledger, id, date,
    description, amount, counterpart_coding, talos_name."""
    out = None
    for name, df in ledgers.items():
        write_table(df, url, name, properties)
        back = read_table(spark, url, name, partitions, properties)
        for c in ("counterpart_coding", "talos_name"):
            if c not in back.columns:
                back = back.withColumn(c, F.lit(None).cast("string"))
        back = back.select(F.lit(name).alias("ledger"), "id", "date", "description", "amount",
                           "counterpart_coding", "talos_name")
        out = back if out is None else out.unionByName(back)
    return out
