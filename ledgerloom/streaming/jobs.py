"""Streaming jobs over the input folder: each reads its tables as streams and
returns the final result once the available input has been processed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.jobs import LedgerInputs
from ledgerloom.session import scratch_path
from ledgerloom.streaming.watch import stream_delivery_counts as _delivery_counts
from ledgerloom.streaming.watch import watch_unmatched

# DuckDB SQL for the watch's final result: bank rows with an amount and no
# client row of that amount within three days.
UNMATCHED_WITHIN_THREE_DAYS = """
SELECT b.id, b.date, b.description, b.amount FROM bankraw b
WHERE b.amount IS NOT NULL AND NOT EXISTS (
  SELECT 1 FROM clientraw c
  WHERE c.amount = b.amount AND abs(date_diff('day', b.date, c.date)) <= 3)
"""

# DuckDB SQL for the delivery counts: per UTC day of arrival and feed
# (the session time zone of the statement must be UTC).
DAILY_DELIVERY_COUNTS = """
SELECT time_bucket(INTERVAL 1 DAY, delivered_at) AS window_start,
       time_bucket(INTERVAL 1 DAY, delivered_at) + INTERVAL 1 DAY AS window_end,
       feed, count(*) AS deliveries, count(DISTINCT source_file) AS files, sum(size_bytes) AS bytes
FROM file_manifest GROUP BY 1, 2, 3
"""

ORACLE_SQL = {
    "stream_unmatched_watch": UNMATCHED_WITHIN_THREE_DAYS,
    "stream_delivery_counts": DAILY_DELIVERY_COUNTS,
}


def table_stream(spark: SparkSession, root: str, name: str) -> DataFrame:
    """A stored table read as a file stream, whether it is one file or a folder of them.

    What is there at the start comes as one batch, so the order of its files does not matter."""
    inputs = LedgerInputs(spark, root)
    stream = spark.readStream.schema(inputs.table(name).schema)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(inputs.path(name))
    files = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(path).isDirectory():
        return stream.parquet(inputs.path(name))
    return stream.option("pathGlobFilter", f"{name}.parquet").parquet(inputs.root)


def stream_delivery_counts(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, files and bytes per feed and UTC day of arrival, from the manifest stream."""
    base = scratch_path(spark, "delivery-counts")
    return _delivery_counts(spark, table_stream(spark, root, "file_manifest"),
                            f"{base}/checkpoint", f"{base}/updates")


def stream_unmatched_watch(spark: SparkSession, root: str, days: int = 3) -> DataFrame:
    """Bank rows with no client row of the same amount within `days` days,
    watching both stored ledgers as streams."""
    base = scratch_path(spark, "unmatched-watch")
    return watch_unmatched(spark, table_stream(spark, root, "bankraw"),
                           table_stream(spark, root, "clientraw"), f"{base}/checkpoint", days)
