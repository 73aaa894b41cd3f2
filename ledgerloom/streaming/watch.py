"""Continuous delivery counts and an unmatched-payments watch.

Delivery counts are a stateful streaming aggregation over one-day event-time
windows of delivered_at, at the grain (window, feed, file); every update is
appended to a table with its batch id, and the report takes the latest value
of each key and rolls files up per window and feed. No watermark drops data,
so a row counts in its window however late it arrives.

The unmatched watch reads both ledgers as one stream. Bank rows wait until the
client stream has passed their date plus the window; those that a client row of
the same amount matches are settled, the others reported. Client rows are kept
until the bank stream has passed them, so the state holds the window and what
one stream is ahead of the other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.store import SnapshotStore

_PROGRESS = "batch bigint, bank date, client date"

_ROWS = T.StructType([
    T.StructField("side", T.StringType()),
    T.StructField("id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("description", T.StringType()),
    T.StructField("amount", T.DoubleType()),
])


def stream_delivery_counts(spark: SparkSession, manifest_stream: DataFrame, checkpoint: str,
                           updates_path: str) -> DataFrame:
    """window_start, window_end, feed, deliveries, files, bytes over the stream."""
    per_file = manifest_stream.groupBy(
        F.window("delivered_at", "1 day").alias("w"), "feed", "source_file"
    ).agg(F.count(F.lit(1)).alias("deliveries"), F.sum("size_bytes").alias("bytes"))

    def append(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("_batch", F.lit(batch_id).cast("bigint")).write.mode("append").parquet(updates_path)

    query = (
        per_file.writeStream.outputMode("update").foreachBatch(append)
        .option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    )
    query.awaitTermination()
    updates = spark.read.parquet(updates_path)
    latest = updates.groupBy("w", "feed", "source_file").agg(
        F.max_by(F.struct("deliveries", "bytes"), "_batch").alias("v")
    )
    return latest.groupBy("w", "feed").agg(
        F.sum("v.deliveries").alias("deliveries"),
        F.count(F.lit(1)).alias("files"),
        F.sum("v.bytes").alias("bytes"),
    ).select(
        F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
        "feed", "deliveries", "files", "bytes",
    )


def _without_match(bank: DataFrame, clients: DataFrame, days: int) -> DataFrame:
    """Bank rows for which no client row has the same amount within `days` days."""
    near = (F.col("b.amount") == F.col("c.amount")) & (F.abs(F.datediff("b.date", "c.date")) <= days)
    return bank.alias("b").join(clients.alias("c"), near, "left_anti")


def watch_unmatched(spark: SparkSession, bank_stream: DataFrame, client_stream: DataFrame,
                    checkpoint: str, days: int = 3) -> DataFrame:
    """Bank rows with an amount for which no client row has that amount within
    `days` days, once both streams have been read.

    Later files of a stream must not hold earlier dates. The state lies beside
    the checkpoint and is published once per batch with the batch's number, so a
    restarted watch goes on where it stopped and skips a batch it has applied.
    """
    store = SnapshotStore(spark, f"{checkpoint.rstrip('/')}-state")
    store.ensure("rows", _ROWS)
    both = bank_stream.select(F.lit("bank").alias("side"), "id", "date", "description", "amount").unionByName(
        client_stream.select(F.lit("client").alias("side"), "id", "date", "description", "amount")
    ).where(F.col("amount").isNotNull())

    def apply(batch: DataFrame, batch_id: int) -> None:
        seen = store.beside("rows", "progress")
        last = seen.first() if seen is not None else None
        if last is not None and last["batch"] >= batch_id:
            return
        now = batch.groupBy("side").agg(F.max("date").alias("date")).collect()  # two rows
        reached = {r["side"]: r["date"] for r in now}
        for side in ("bank", "client"):
            known = [d for d in (reached.get(side), last[side] if last else None) if d is not None]
            reached[side] = max(known, default=None)
        rows = store.read("rows").unionByName(batch)
        clients = rows.where("side = 'client'")
        waiting = _without_match(rows.where("side = 'bank'"), clients, days)
        # A bank row is settled when the clients have passed its window; before any client has come, all wait.
        passed = F.lit(False) if reached["client"] is None else F.date_add("date", days) < F.lit(reached["client"])
        waiting = waiting.withColumn("side", F.when(passed, F.lit("unmatched")).otherwise(F.col("side")))
        if reached["bank"] is not None:  # older client rows can match no later bank row
            clients = clients.where(F.col("date") >= F.date_sub(F.lit(reached["bank"]), days))
        kept = rows.where("side = 'unmatched'").unionByName(waiting).unionByName(clients)
        progress = spark.createDataFrame([(batch_id, reached["bank"], reached["client"])], _PROGRESS)
        store.publish("rows", kept, progress=progress)

    query = (
        both.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint)
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()
    return store.read("rows").where("side != 'client'").select("id", "date", "description", "amount")
