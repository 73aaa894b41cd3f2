"""Jobs that maintain and inspect the stored ledger tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.jobs import LedgerInputs
from ledgerloom.operators.dedup import survivors
from ledgerloom.operators.tables import IdCollision, copy_rows, duplicate_keys, write_by_month
from ledgerloom.plans.pipeline import ensure_tables
from ledgerloom.session import scratch_path
from ledgerloom.sources.store import SnapshotStore
from ledgerloom.sources.tables import CLIENT_SCHEMA, LEDGER_KEY, LEDGER_TABLES

_ENSURE_SCHEMA = T.StructType([
    T.StructField("table_name", T.StringType()),
    T.StructField("column_names", T.ArrayType(T.StringType())),
    T.StructField("row_count", T.LongType()),
])

# What older loads left in optional text fields for a missing value.
_LEFTOVER = "nan"


def _seeded_store(spark: SparkSession, root: str) -> SnapshotStore:
    inputs = LedgerInputs(spark, root)
    return SnapshotStore(spark, scratch_path(spark, "ledgers"),
                         seeds={"bankraw": inputs.path("bankraw"), "clientraw": inputs.path("clientraw")})


def ensure_ledger_tables(spark: SparkSession, root: str) -> DataFrame:
    """Create the six tables where absent, twice; report columns and row counts."""
    store = _seeded_store(spark, root)
    ensure_tables(store)
    ensure_tables(store)
    rows = []
    for name in LEDGER_TABLES:
        df = store.read(name)
        rows.append((name, list(df.columns), df.count()))
    return spark.createDataFrame(rows, _ENSURE_SCHEMA)


def read_ledger_table(spark: SparkSession, root: str) -> DataFrame:
    """All rows and columns of the stored client ledger, read without side effects."""
    return LedgerInputs(spark, root).clientraw.select(*CLIENT_SCHEMA.fieldNames())


def copy_ledger_table(spark: SparkSession, root: str) -> DataFrame:
    """Copy clientraw into an empty staging table with ids, then try again: the
    second copy must fail on the ids and leave staging unchanged."""
    store = _seeded_store(spark, root)
    store.ensure("clientrawstg", CLIENT_SCHEMA)
    source = store.read("clientraw")
    copy_rows(store, source, "clientrawstg")
    before = store.latest("clientrawstg")
    try:
        copy_rows(store, source, "clientrawstg")
    except IdCollision:
        pass
    else:
        raise AssertionError("a copy with repeated ids was accepted")
    if store.latest("clientrawstg") != before:
        raise AssertionError("a refused copy changed the staging table")
    return store.read("clientrawstg")


def count_table_rows(spark: SparkSession, root: str) -> DataFrame:
    """Rows stored in each ledger table."""
    inputs = LedgerInputs(spark, root)
    parts = [
        inputs.table(t).agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(t).alias("table_name"), "row_count"
        )
        for t in ("bankraw", "clientraw")
    ]
    return parts[0].unionByName(parts[1]).withColumn("is_empty", F.col("row_count") == 0)


def check_unique_keys(spark: SparkSession, root: str) -> DataFrame:
    """Business keys held by more than one stored row, per table."""
    inputs = LedgerInputs(spark, root)
    parts = [
        duplicate_keys(inputs.table(t)).select(F.lit(t).alias("table_name"), *LEDGER_KEY, "copies", "ids")
        for t in ("bankraw", "clientraw")
    ]
    return parts[0].unionByName(parts[1])


def dedup_ranked(spark: SparkSession, root: str) -> DataFrame:
    """The highest-id client row per key, NULL amounts counted equal."""
    return survivors(LedgerInputs(spark, root).clientraw, ["id"], LEDGER_KEY, keep="last", nulls_equal=True)


def export_ledger_by_month(spark: SparkSession, root: str) -> DataFrame:
    """Write the client ledger into month folders and read it back with month."""
    path = scratch_path(spark, "clientraw-by-month")
    write_by_month(LedgerInputs(spark, root).clientraw, path)
    return spark.read.parquet(path).select(*CLIENT_SCHEMA.fieldNames(), "month")


def processed_rows(clientraw: DataFrame) -> DataFrame:
    """clientprocessed rows from the stored client ledger.

    coding is the counterpart coding, name the entity's name, and entity its
    letters in upper case, whole, so that different names keep different codes.
    The text older loads left for missing values reads as NULL.
    """
    def real(c):
        return F.when(F.col(c) != _LEFTOVER, F.col(c))

    name = real("talos_name")
    return clientraw.select(
        "id", "date", "description", "amount",
        real("counterpart_coding").alias("coding"),
        F.nullif(F.upper(F.regexp_replace(name, "[^\\p{L}\\p{N}]", "")), F.lit("")).alias("entity"),
        name.alias("name"),
    )


def fill_client_processed(spark: SparkSession, root: str) -> DataFrame:
    """Fill the processed client table from clientraw and publish it."""
    store = _seeded_store(spark, root)
    ensure_tables(store)
    store.publish("clientprocessed", processed_rows(store.read("clientraw")))
    return store.read("clientprocessed")
