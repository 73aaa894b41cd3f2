"""Loading deliveries into a stored ledger, file by file, as one Spark plan.

The rule being reproduced: take the deliveries in arrival order; each accepted
non-empty file appends its rows after the current rows, then a row goes if a
later row has the same key (keep newest; or the earlier row wins under
keep-first), and the survivors get ids m+1 .. m+n in order, m being the
highest id before that file.

Running that loop per file would put one job per delivery on the driver.
Instead the whole sequence is solved at once:

* Arrival order is (seq, pos): seq 0 for the starting ledger (pos = id) and
  1..K for the accepted non-empty deliveries (pos = row_no).
* After file j the ledger holds exactly one row per distinct mergeable key
  seen in files 0..j plus every row with a NULL key part, so the final rows
  are the last (or first) row per key over the whole sequence: one grouped
  aggregation with partial pre-aggregation.
* The size after file j is the number of those rows whose key first appeared
  in files 0..j, so the highest id before the last file is
  m_K = m_1 + sum over final rows of (K - max(first_seq, 1)).
  That sum is gathered from the same per-partition table that numbers the
  survivors, so ids need no further pass.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.dedup import survivors
from ledgerloom.operators.ids import consecutive_index, max_id, number_rows
from ledgerloom.sources.tables import LEDGER_KEY

DELIVERY = ["load_no", "source_file"]
# Where a row came from: the number of its delivery (0: stored before) and its row there (or its old id). A ledger
# with these columns keeps them through a load.
ORIGIN = ("origin_seq", "origin_pos")


@dataclass(frozen=True)
class LoadRules:
    """keep: 'last' (newest wins) or 'first' (stored key never overwritten).
    nulls_equal: NULL amounts count as one key value.
    collapse_start: reduce the starting ledger to its survivors even when no
    file is loaded (the keep-first path starts from a collapsed ledger)."""

    keep: str = "last"
    nulls_equal: bool = False
    collapse_start: bool = False


KEEP_NEWEST = LoadRules()
KEEP_FIRST = LoadRules(keep="first", collapse_start=True)
KEEP_NEWEST_NULLS_EQUAL = LoadRules(nulls_equal=True)


@dataclass
class Feed:
    """Typed rows of many files plus one status row per file.

    typed: source_file, sheet, row_no and the ledger columns.
    status: source_file, sheet, error (NULL when the file is acceptable), rows.
    """

    typed: DataFrame
    status: DataFrame
    missing_error: str  # the error of a delivered file that has no rows at all


def delivery_report(deliveries: DataFrame, feeds: dict[str, Feed]) -> DataFrame:
    """One row per delivery: load_no, source_file, feed, delivered_at, status,
    rows_loaded (NULL when rejected) and error."""
    parts = []
    for feed_name, feed in feeds.items():
        d = deliveries.where(F.col("feed") == feed_name).withColumn(
            "_sheet", F.coalesce(F.col("sheet"), F.lit(""))
        )
        st = feed.status.select(
            "source_file", F.col("sheet").alias("_sheet"), F.col("error").alias("_error"),
            F.col("rows").alias("_rows"), F.lit(True).alias("_seen"),
        )
        j = d.join(st, ["source_file", "_sheet"], "left")
        error = F.when(F.col("_seen").isNull(), F.lit(feed.missing_error)).otherwise(F.col("_error"))
        parts.append(j.select(
            "load_no", "source_file", "feed", F.col("sheet"), "delivered_at",
            F.when(error.isNull(), F.lit("loaded")).otherwise(F.lit("rejected")).alias("status"),
            F.when(error.isNull(), F.col("_rows")).cast("bigint").alias("rows_loaded"),
            error.alias("error"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def rejected_rows(report: DataFrame, feeds: dict[str, Feed]) -> DataFrame:
    """The rows that made deliveries fail: load_no, source_file, feed, sheet, row_no, error.

    A file that fails as a whole (markers, width, columns) has one row with row_no 0."""
    failed = report.where(F.col("status") == "rejected").select(*DELIVERY, "feed", "error").distinct()
    out = failed.where(F.col("error") != "date").select(
        *DELIVERY, "feed", F.lit(None).cast("string").alias("sheet"), F.lit(0).cast("bigint").alias("row_no"), "error"
    )
    for name, feed in feeds.items():
        undated = feed.typed.where(F.col("date").isNull()).select("source_file", "sheet", F.col("row_no").cast("bigint"))
        rows = failed.where((F.col("error") == "date") & (F.col("feed") == name)).join(undated, "source_file")
        out = out.unionByName(rows.select(*out.columns))
    return out


def sequence_deliveries(report: DataFrame) -> DataFrame:
    """Accepted non-empty deliveries numbered 1..K in order (load_no, source_file)."""
    accepted = report.where((F.col("status") == "loaded") & (F.col("rows_loaded") > 0)).select(
        *DELIVERY, "feed", F.coalesce(F.col("sheet"), F.lit("")).alias("_sheet"), "delivered_at"
    )
    return number_rows(accepted, DELIVERY, 0, "seq")


def delivered_rows(seqs: DataFrame, feeds: dict[str, Feed], columns: list[str]) -> DataFrame:
    """Every accepted delivery's typed rows tagged with (seq, pos = row_no); a file
    delivered twice contributes twice."""
    parts = []
    for feed_name, feed in feeds.items():
        s = seqs.where(F.col("feed") == feed_name).select("source_file", "_sheet", "seq")
        t = feed.typed.withColumnRenamed("sheet", "_sheet")
        rows = t.join(F.broadcast(s), ["source_file", "_sheet"]).withColumns(dict(zip(ORIGIN, (F.col("seq"), F.col("row_no")), strict=True)))
        parts.append(
            rows.select(
                "seq", F.col("row_no").alias("pos"), *columns
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def apply_files(ledger: DataFrame, rows: DataFrame, files: int, rules: LoadRules = KEEP_NEWEST,
                start_max: int | None = None, key=LEDGER_KEY) -> DataFrame:
    """The ledger after applying files 1..`files` of rows (seq, pos, columns).

    start_max is the highest id issued so far, by default that of the ledger
    (of its survivors if the rules collapse it first).
    """
    columns = [c for c in ledger.columns if c != "id"]
    opening = ledger
    if rules.collapse_start:
        opening = survivors(ledger, ["id"], key, keep=rules.keep, nulls_equal=rules.nulls_equal)
    if files == 0:
        return opening
    m1 = max_id(opening) if start_max is None else start_max
    start = ledger.select(F.lit(0).cast("bigint").alias("seq"), F.col("id").alias("pos"), *columns)
    sequence = start.unionByName(rows.select("seq", "pos", *columns))
    final = survivors(sequence, ["seq", "pos"], key, keep=rules.keep,
                      nulls_equal=rules.nulls_equal, first_seen="_first_seq")
    final = final.withColumn("_enter", F.greatest(F.col("_first_seq"), F.lit(1))).drop("_first_seq")
    indexed = consecutive_index(final, ["seq", "pos"], totals=["_enter"], stored=True)
    m_last = F.lit(m1) + F.lit(files) * F.col("_total_rows") - F.col("_total__enter")
    return indexed.select(
        (m_last + F.col("_idx") + 1).cast("bigint").alias("id"), *columns
    )


@dataclass
class LoadResult:
    ledger: DataFrame      # the final ledger
    report: DataFrame      # one row per delivery
    files: int             # accepted non-empty deliveries applied
    sequence: DataFrame    # the accepted deliveries with their seq


def load_deliveries(ledger: DataFrame, deliveries: DataFrame, feeds: dict[str, Feed],
                    rules: LoadRules = KEEP_NEWEST, start_max: int | None = None) -> LoadResult:
    """Apply every delivery of the given feeds, in order (load_no, source_file).

    One small action numbers the accepted deliveries (the numbering reads
    from a checkpoint, so later stages do not recompute the statuses).
    """
    report = delivery_report(deliveries, feeds)
    seqs = sequence_deliveries(report)
    files = seqs.count()
    columns = [c for c in ledger.columns if c != "id"]
    rows = delivered_rows(seqs, feeds, columns)
    final = apply_files(ledger, rows, files, rules, start_max)
    return LoadResult(final, report.drop("sheet"), files, seqs)
