"""Versioned ledger tables with all-or-nothing publication.

A table lives at <root>/<table>/ as numbered versions v=00000001, ... Each
version is written to a new folder; Spark writes the folder's _SUCCESS file
only after every task has committed, so a version is complete exactly when
_SUCCESS exists. Readers take the newest complete version, so they see the
previous ledger or the new one, never a mix. A failed write leaves an
incomplete folder that readers skip and the next publish numbers past.

Beside each version the store keeps its metadata (the highest id ever issued,
so truncation keeps the id counter) and, for loads, the deliveries the
version includes, so a restarted run can skip them. One writer per table is
assumed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.tables import LEDGER_TABLES

_META_SCHEMA = T.StructType([T.StructField("max_issued_id", T.LongType())])


class SnapshotStore:
    def __init__(self, spark: SparkSession, root: str, seeds: dict[str, str] | None = None):
        """seeds maps a table name to an existing Parquet path that serves as its
        version 0 (read only, never rewritten)."""
        self.spark = spark
        self.root = root.rstrip("/")
        self.seeds = dict(seeds or {})
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())

    # ------------------------------------------------------------- layout
    def _table_dir(self, table: str) -> str:
        return f"{self.root}/{table}"

    def _version_dir(self, table: str, n: int) -> str:
        return f"{self._table_dir(table)}/v={n:08d}"

    def _all_versions(self, table: str) -> list[int]:
        """Every number in use, also those of which only a side folder was written."""
        path = self._Path(self._table_dir(table))
        if not self._fs.exists(path):
            return []
        out = []
        for st in self._fs.listStatus(path):
            name = st.getPath().getName()
            number = name.removeprefix("v=").split(".")[0]
            if name.startswith("v=") and number.isdigit():
                out.append(int(number))
        return sorted(set(out))

    def complete_versions(self, table: str) -> list[int]:
        return [
            n for n in self._all_versions(table)
            if self._fs.exists(self._Path(self._version_dir(table, n) + "/_SUCCESS"))
        ]

    def latest(self, table: str) -> int | None:
        done = self.complete_versions(table)
        return done[-1] if done else None

    def exists(self, table: str) -> bool:
        return self.latest(table) is not None or table in self.seeds

    # -------------------------------------------------------------- reads
    def read(self, table: str) -> DataFrame:
        n = self.latest(table)
        if n is not None:
            return self.spark.read.parquet(self._version_dir(table, n))
        if table in self.seeds:
            return self.spark.read.parquet(self.seeds[table])
        raise FileNotFoundError(f"table {table!r} has no complete version under {self.root}")

    def max_issued_id(self, table: str) -> int | None:
        """Highest id the table has issued since it was created, whether or not
        its row is still there; None for a table without ids."""
        if not self.exists(table) or "id" not in self.read(table).columns:
            return None
        meta = self.beside(table, "meta")
        kept = meta.first()["max_issued_id"] if meta is not None else 0
        return max(kept, self.read(table).agg(F.max("id")).first()[0] or 0)

    def beside(self, table: str, name: str) -> DataFrame | None:
        """What was recorded under `name` with the newest complete version."""
        n = self.latest(table)
        path = f"{self._version_dir(table, n)}.{name}" if n is not None else None
        if path is None or not self._fs.exists(self._Path(path + "/_SUCCESS")):
            return None
        return self.spark.read.parquet(path)

    def deliveries(self, table: str) -> DataFrame | None:
        """Deliveries included in the newest complete version, if recorded."""
        return self.beside(table, "deliveries")

    # ------------------------------------------------------------- writes
    def publish(self, table: str, df: DataFrame, *, max_issued_id: int | None = None,
                deliveries: DataFrame | None = None, **records: DataFrame) -> int:
        """Write df as the next version; it becomes visible only when complete.

        The id counter moves on from the current version unless given; deliveries
        and other records are kept beside the version, for `beside` to read."""
        if max_issued_id is None:
            max_issued_id = self.max_issued_id(table)
        versions = self._all_versions(table)
        n = (versions[-1] if versions else 0) + 1
        target = self._version_dir(table, n)
        if max_issued_id is not None:
            self.spark.createDataFrame([(int(max_issued_id),)], _META_SCHEMA) \
                .coalesce(1).write.mode("errorifexists").parquet(target + ".meta")
        if deliveries is not None:
            records["deliveries"] = deliveries
        for name, record in records.items():
            record.write.mode("errorifexists").parquet(f"{target}.{name}")
        df.write.mode("errorifexists").parquet(target)
        return n

    def ensure(self, table: str, schema: T.StructType | None = None) -> bool:
        """Create the table empty with its declared schema if absent; True if created."""
        if self.exists(table):
            return False
        schema = schema or LEDGER_TABLES[table]
        self.publish(table, self.spark.createDataFrame([], schema).coalesce(1))
        return True

    def truncate(self, table: str) -> int:
        """Publish an empty version; the id counter stays."""
        return self.publish(table, self.spark.createDataFrame([], self.read(table).schema).coalesce(1))

    def recreate(self, table: str, schema: T.StructType | None = None) -> int:
        """Drop the table with its id counter and create it empty, in one step:
        readers see either the old table or the new one."""
        empty = self.spark.createDataFrame([], schema or LEDGER_TABLES[table])
        return self.publish(table, empty.coalesce(1), max_issued_id=0)
