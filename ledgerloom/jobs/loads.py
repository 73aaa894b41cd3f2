"""Jobs that update the stored ledgers from the deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerloom.jobs import LedgerInputs
from ledgerloom.operators.dedup import any_null, superseded, survivors
from ledgerloom.operators.ids import max_id, number_rows
from ledgerloom.plans.feeds import bank_feed, client_csv_feed, client_sheet_feed
from ledgerloom.plans.loads import (
    KEEP_FIRST,
    KEEP_NEWEST,
    KEEP_NEWEST_NULLS_EQUAL,
    Feed,
    delivery_report,
    load_deliveries,
    rejected_rows,
)
from ledgerloom.plans.pipeline import RunInputs, run_loads
from ledgerloom.session import scratch_path
from ledgerloom.sources.store import SnapshotStore
from ledgerloom.sources.tables import BANK_SCHEMA, LEDGER_KEY

BANK_COLUMNS = ["id", "date", "description", "amount"]
CLIENT_COLUMNS = BANK_COLUMNS + ["counterpart_coding", "talos_name"]


def _manifest(inputs: LedgerInputs, *feeds: str) -> DataFrame:
    return inputs.file_manifest.where(F.col("feed").isin(*feeds))


def accepted_batch(inputs: LedgerInputs, feeds: dict[str, Feed]) -> DataFrame:
    """Typed rows of every accepted delivery of the feeds, one copy per delivery,
    with load_no: load_no, source_file, row_no and the ledger columns."""
    report = delivery_report(_manifest(inputs, *feeds), feeds).where(F.col("status") == "loaded")
    parts = []
    for name, feed in feeds.items():
        d = report.where(F.col("feed") == name).select(
            "load_no", "source_file", F.coalesce(F.col("sheet"), F.lit("")).alias("_sheet")
        )
        parts.append(feed.typed.withColumnRenamed("sheet", "_sheet").join(F.broadcast(d), ["source_file", "_sheet"]).drop("_sheet"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def bank_batch(spark: SparkSession, root: str) -> tuple[DataFrame, int]:
    """(batch, M): the accepted bank rows numbered M+1.. in order
    (load_no, source_file, row_no), M the highest stored bank id."""
    inputs = LedgerInputs(spark, root)
    batch = accepted_batch(inputs, {"bank": bank_feed(inputs.statement_rows)})
    m = max_id(inputs.bankraw)
    numbered = number_rows(batch, ["load_no", "source_file", "row_no"], m)
    return numbered, m


def append_batch(spark: SparkSession, root: str) -> DataFrame:
    """The stored bank ledger followed by every accepted bank row, new ids above
    all earlier ids; nothing removed."""
    batch, _ = bank_batch(spark, root)
    return LedgerInputs(spark, root).bankraw.select(*BANK_COLUMNS).unionByName(batch.select(*BANK_COLUMNS))


def assign_ids(spark: SparkSession, root: str) -> DataFrame:
    """Ids for new client entries, consecutive in arrival order above the stored ids."""
    inputs = LedgerInputs(spark, root)
    batch = accepted_batch(inputs, {"client": client_sheet_feed(inputs.ledger_rows)})
    numbered = number_rows(batch, ["load_no", "source_file", "row_no"], max_id(inputs.clientraw))
    return numbered.select("load_no", "source_file", "row_no", "id")


def dedup_keep_latest(spark: SparkSession, root: str) -> DataFrame:
    """append_batch with every row removed that has a later row of the same key."""
    return survivors(append_batch(spark, root), ["id"], LEDGER_KEY, keep="last")


def superseded_rows_audit(spark: SparkSession, root: str) -> DataFrame:
    """Each row keep-newest removes, with the id of the row that replaced it."""
    return superseded(append_batch(spark, root))


def renumber_ids(spark: SparkSession, root: str) -> DataFrame:
    """Survivors of dedup_keep_latest renumbered M+1.. in their old order."""
    m = max_id(LedgerInputs(spark, root).bankraw)
    kept = dedup_keep_latest(spark, root).withColumnRenamed("id", "old_id")
    return number_rows(kept, ["old_id"], m).select("id", "old_id", "date", "description", "amount")


def insert_if_absent(spark: SparkSession, root: str) -> DataFrame:
    """Only batch rows whose key is not yet stored are inserted, the first per key
    winning; rows with a NULL key part always insert."""
    inputs = LedgerInputs(spark, root)
    stored = inputs.bankraw
    batch = accepted_batch(inputs, {"bank": bank_feed(inputs.statement_rows)})
    order = ["load_no", "source_file", "row_no"]
    first = survivors(batch.select(*order, *LEDGER_KEY), order, LEDGER_KEY, keep="first")
    keys = stored.where(~any_null(LEDGER_KEY)).select(*LEDGER_KEY)
    fresh = first.where(~any_null(LEDGER_KEY)).join(keys, list(LEDGER_KEY), "left_anti") \
        .unionByName(first.where(any_null(LEDGER_KEY)))
    numbered = number_rows(fresh, order, max_id(stored))
    return stored.select(*BANK_COLUMNS).unionByName(numbered.select(*BANK_COLUMNS))


def truncate_ledger_table(spark: SparkSession, root: str) -> DataFrame:
    """Empty the stored bank ledger keeping its id counter, then append the batch:
    the new rows continue above the old ids."""
    inputs = LedgerInputs(spark, root)
    store = ledger_store(spark, root)
    store.truncate("bankraw")
    batch = accepted_batch(inputs, {"bank": bank_feed(inputs.statement_rows)})
    numbered = number_rows(batch, ["load_no", "source_file", "row_no"], store.max_issued_id("bankraw"))
    store.publish("bankraw", store.read("bankraw").unionByName(numbered.select(*BANK_COLUMNS)))
    return store.read("bankraw")


# ----------------------------------------------------------- full loads

def _load(spark: SparkSession, root: str, table: str, feeds: dict[str, Feed], rules=KEEP_NEWEST,
          store: SnapshotStore | None = None) -> DataFrame:
    """Load the feeds' deliveries into a table of the store and read it back.

    The result is published all or nothing, with the delivery report and the
    rows that made files fail beside it."""
    store = store or ledger_store(spark, root)
    # Rules that collapse the ledger first number from what is left of it.
    counter = None if rules.collapse_start else store.max_issued_id(table)
    result = load_deliveries(store.read(table), _manifest(LedgerInputs(spark, root), *feeds), feeds, rules, counter)
    store.publish(table, result.ledger, report=result.report, rejected_rows=rejected_rows(result.report, feeds))
    return store.read(table)


def load_bank_statements(spark: SparkSession, root: str) -> DataFrame:
    """Every bank delivery loaded in arrival order, keeping the newest row per key."""
    inputs = LedgerInputs(spark, root)
    return _load(spark, root, "bankraw", {"bank": bank_feed(inputs.statement_rows)})


def load_bank_statements_strict(spark: SparkSession, root: str) -> DataFrame:
    """The bank load with the older typing (one date format per file, strict amounts)."""
    inputs = LedgerInputs(spark, root)
    return _load(spark, root, "bankraw", {"bank": bank_feed(inputs.statement_rows, strict=True)})


def load_bank_first_wins(spark: SparkSession, root: str) -> DataFrame:
    """The bank load where a stored key is never overwritten: first row per key wins."""
    inputs = LedgerInputs(spark, root)
    return _load(spark, root, "bankraw", {"bank": bank_feed(inputs.statement_rows)}, KEEP_FIRST)


def load_bank_ranked(spark: SparkSession, root: str) -> DataFrame:
    """The bank load keeping the newest row per key, NULL amounts counted equal."""
    inputs = LedgerInputs(spark, root)
    return _load(spark, root, "bankraw", {"bank": bank_feed(inputs.statement_rows)},
                 KEEP_NEWEST_NULLS_EQUAL)


def load_client_ledgers(spark: SparkSession, root: str) -> DataFrame:
    """Every client sheet delivery loaded in arrival order, newest row per key winning."""
    inputs = LedgerInputs(spark, root)
    return _load(spark, root, "clientraw", {"client": client_sheet_feed(inputs.ledger_rows)})


def load_client_ledgers_strict(spark: SparkSession, root: str) -> DataFrame:
    """The client sheet load with the older typing; all five fields required."""
    inputs = LedgerInputs(spark, root)
    return _load(spark, root, "clientraw", {"client": client_sheet_feed(inputs.ledger_rows, strict=True)})


def load_client_csv_exports(spark: SparkSession, root: str) -> DataFrame:
    """Every client CSV delivery loaded with the client sheet rules."""
    inputs = LedgerInputs(spark, root)
    return _load(spark, root, "clientraw", {"client_csv": client_csv_feed(inputs.ledger_lines)})


def reset_ledger_table(spark: SparkSession, root: str) -> DataFrame:
    """Drop the stored bank ledger, create it empty, reload every bank delivery:
    ids restart at 1."""
    inputs, store = LedgerInputs(spark, root), ledger_store(spark, root)
    store.recreate("bankraw", BANK_SCHEMA)
    return _load(spark, root, "bankraw", {"bank": bank_feed(inputs.statement_rows)}, store=store)


def ledger_snapshot_diff(spark: SparkSession, root: str) -> DataFrame:
    """Keys whose row count the full bank load changed, ignoring ids."""
    before = LedgerInputs(spark, root).bankraw.groupBy(*LEDGER_KEY).agg(F.count(F.lit(1)).alias("before_rows"))
    after = load_bank_statements(spark, root).groupBy(*LEDGER_KEY).agg(F.count(F.lit(1)).alias("after_rows"))
    joined = before.join(after, [before[c].eqNullSafe(after[c]) for c in LEDGER_KEY], "full_outer")
    return joined.select(
        *[F.coalesce(before[c], after[c]).alias(c) for c in LEDGER_KEY],
        F.coalesce(F.col("before_rows"), F.lit(0)).alias("before_rows"),
        F.coalesce(F.col("after_rows"), F.lit(0)).alias("after_rows"),
    ).where(F.col("before_rows") != F.col("after_rows"))


def run_inputs(spark: SparkSession, root: str) -> RunInputs:
    inputs = LedgerInputs(spark, root)
    return RunInputs(inputs.statement_rows, inputs.ledger_rows, inputs.ledger_lines, inputs.file_manifest)


def ledger_store(spark: SparkSession, root: str) -> SnapshotStore:
    """A new store seeded with the stored bank and client ledgers of root."""
    inputs = LedgerInputs(spark, root)
    return SnapshotStore(spark, scratch_path(spark, "ledgers"),
                         seeds={"bankraw": inputs.path("bankraw"), "clientraw": inputs.path("clientraw")})


def run_all_loads(spark: SparkSession, root: str) -> DataFrame:
    """The daily run into a new store; returns the report of every delivery."""
    return run_loads(run_inputs(spark, root), ledger_store(spark, root))

