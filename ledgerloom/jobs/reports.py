"""Delivery reports over the file manifest."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs import LedgerInputs
from ledgerloom.jobs.extraction import files_missing_fields
from ledgerloom.operators.headers import CLIENT_FIELDS
from ledgerloom.plans.feeds import bank_feed, client_sheet_feed
from ledgerloom.plans.loads import Feed


def duplicate_deliveries_report(spark: SparkSession, root: str) -> DataFrame:
    """Checksums delivered more than once, with their paths, times and loads."""
    m = LedgerInputs(spark, root).file_manifest
    return (
        m.groupBy("checksum")
        .agg(
            F.count(F.lit(1)).alias("deliveries"),
            F.array_sort(F.collect_set("source_file")).alias("source_files"),
            F.min("delivered_at").alias("first_delivered_at"),
            F.max("delivered_at").alias("last_delivered_at"),
            F.array_sort(F.collect_set("load_no")).alias("load_nos"),
        )
        .where(F.col("deliveries") > 1)
    )


def late_deliveries_report(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries that arrived more than 24 hours after their load's first delivery."""
    m = LedgerInputs(spark, root).file_manifest
    starts = m.groupBy("load_no").agg(F.min("delivered_at").alias("_start"))
    hours = (F.unix_micros(F.col("delivered_at")) - F.unix_micros(F.col("_start"))) / F.lit(3_600_000_000.0)
    return (
        m.join(starts, "load_no")
        .withColumn("hours_late", hours)
        .where(F.col("hours_late") > 24)
        .select("load_no", "source_file", "feed", "delivered_at", "hours_late")
    )


def loader_differences(current: Feed, older: Feed) -> DataFrame:
    """Per sheet: the error that makes each loader refuse it (NULL: accepted), and
    the rows that they read differently, NULL unless both accept the sheet."""
    sheet = ["source_file", "sheet"]
    columns = [c for c in current.typed.columns if c not in (*sheet, "row_no")]
    now, before = (feed.typed.select(*sheet, "row_no", F.struct(*columns).alias(name)) for feed, name in ((current, "now"), (older, "before")))
    changed = now.join(before, [*sheet, "row_no"]).where(~F.col("now").eqNullSafe(F.col("before"))).groupBy(*sheet).agg(F.count(F.lit(1)).alias("changed"))
    errors = [feed.status.select(*sheet, F.col("error").alias(name)) for feed, name in ((current, "current_error"), (older, "older_error"))]
    both = F.col("current_error").isNull() & F.col("older_error").isNull()
    return errors[0].join(errors[1], sheet).join(changed, sheet, "left").select(
        *sheet, "current_error", "older_error", F.when(both, F.coalesce("changed", F.lit(0))).cast("bigint").alias("changed_rows")
    )


def compare_loader_versions(spark: SparkSession, root: str) -> DataFrame:
    """Per sheet, which of the two loaders refuses it and why, and how many rows they read differently."""
    inputs = LedgerInputs(spark, root)
    bank = loader_differences(*(bank_feed(inputs.statement_rows, strict) for strict in (False, True)))
    client = loader_differences(*(client_sheet_feed(inputs.ledger_rows, strict) for strict in (False, True)))
    lacking = files_missing_fields(inputs.ledger_rows, CLIENT_FIELDS)
    none = F.array().cast("array<string>")
    client = client.join(lacking, ["source_file", "sheet"], "left").withColumn("missing_fields", F.coalesce("missing", none))
    bank = bank.withColumn("missing_fields", F.lit(None).cast("array<string>"))
    columns = ["source_file", "sheet", "current_error", "older_error", "missing_fields", "changed_rows"]
    return bank.select(F.lit("bank").alias("feed"), *columns).unionByName(client.select(F.lit("client").alias("feed"), *columns))
