"""Versioned tables: complete versions only, truncation keeps the id counter,
copies check ids first."""

from __future__ import annotations

import tempfile
from urllib.parse import urlparse

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from ledgerloom.operators.tables import IdCollision, copy_rows
from ledgerloom.session import materialize
from ledgerloom.sources.store import SnapshotStore
from ledgerloom.sources.tables import BANK_SCHEMA


def rows(spark, ids):
    return spark.createDataFrame([(i, None, f"d{i}", float(i)) for i in ids], BANK_SCHEMA)


def test_failed_write_stays_invisible(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish("t", rows(spark, [1, 2]))
    failing = rows(spark, [3, 4, 5, 6]).repartition(3).withColumn(
        "id", F.coalesce(F.when(F.spark_partition_id() == 2, F.raise_error(F.lit("stop"))).cast("bigint"), F.col("id")))
    with pytest.raises(Exception):
        store.publish("t", failing)
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2]
    store.publish("t", rows(spark, [7]))
    assert [r.id for r in store.read("t").collect()] == [7]


def test_truncate_keeps_counter(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish("t", rows(spark, [5, 9]))
    store.truncate("t")
    assert store.read("t").count() == 0
    assert store.max_issued_id("t") == 9


def test_copy_refuses_repeated_ids(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.ensure("t", BANK_SCHEMA)
    copy_rows(store, rows(spark, [1, 2]), "t")
    version = store.latest("t")
    with pytest.raises(IdCollision):
        copy_rows(store, rows(spark, [2, 3]), "t")
    assert store.latest("t") == version
    assert sorted(r.id for r in store.read("t").collect()) == [1, 2]


def test_monthly_export_replaces_only_written_months(spark):
    from datetime import date

    from ledgerloom.operators.tables import read_month, write_by_month

    path = tempfile.mkdtemp(prefix="months-") + "/ledger"
    first = spark.createDataFrame(
        [(1, date(2024, 1, 5), "a", 1.0), (2, date(2024, 2, 5), "b", 2.0), (3, date(2024, 2, 9), "c", 3.0)], BANK_SCHEMA)
    write_by_month(first, path)
    assert sorted(r.id for r in read_month(spark, path, "2024-02").collect()) == [2, 3]
    write_by_month(spark.createDataFrame([(9, date(2024, 2, 1), "z", 9.0)], BANK_SCHEMA), path)
    assert sorted(r.id for r in read_month(spark, path, "2024-02").collect()) == [9]
    assert sorted(r.id for r in read_month(spark, path, "2024-01").collect()) == [1]


def test_stop_after_side_files_does_not_block(spark):
    """A run ended after writing what lies beside a version, before its data."""
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish("t", rows(spark, [1]))
    rows(spark, [2]).write.parquet(f"{store.root}/t/v=00000002.deliveries")
    store.publish("t", rows(spark, [1, 2]), deliveries=rows(spark, [2]))
    assert store.read("t").count() == 2 and store.deliveries("t").count() == 1


def test_recreated_table_starts_its_ids_again(spark):
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    store.publish("t", rows(spark, [5, 9]))
    store.truncate("t")
    store.publish("t", rows(spark, [10]))
    assert store.max_issued_id("t") == 10
    store.recreate("t", BANK_SCHEMA)
    assert store.max_issued_id("t") == 0 and store.read("t").count() == 0


def test_written_tables_are_read_without_another_job(spark):
    spark.sparkContext.setJobGroup("written-once", "one write")
    try:
        written = materialize(spark.range(5))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("written-once")) == 1
    assert written.count() == 5


def test_intermediate_tables_are_written_with_zstd(spark):
    files = materialize(rows(spark, [1, 2, 3]).coalesce(1)).inputFiles()
    codecs = {pq.read_metadata(urlparse(f).path).row_group(0).column(0).compression for f in files}
    assert codecs == {"ZSTD"}
