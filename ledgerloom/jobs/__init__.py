"""Ready-to-run jobs: each takes a SparkSession and the folder holding the input
tables (<root>/<table>.parquet) and returns a DataFrame.

Modules: extraction (sheets, CSV, cells), loads (ledger updates), tables
(stored-table maintenance), reports (delivery and ledger reports), reconcile
(bank to client matching) and analytics (estimates, samples, suggestions).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ledgerloom.sources.tables import read_input


class LedgerInputs:
    """The delivered inputs and stored ledgers under one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def table(self, name: str) -> DataFrame:
        return read_input(self.spark, self.root, name)

    def path(self, name: str) -> str:
        return f"{self.root}/{name}.parquet"

    @property
    def statement_rows(self) -> DataFrame:
        return self.table("statement_rows")

    @property
    def ledger_rows(self) -> DataFrame:
        return self.table("ledger_rows")

    @property
    def ledger_lines(self) -> DataFrame:
        return self.table("ledger_lines")

    @property
    def bankraw(self) -> DataFrame:
        return self.table("bankraw")

    @property
    def clientraw(self) -> DataFrame:
        return self.table("clientraw")

    @property
    def file_manifest(self) -> DataFrame:
        return self.table("file_manifest")
