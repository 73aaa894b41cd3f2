"""The ledgers as they are, compared with what they were or would be after other deliveries.

Nothing is loaded twice. After any set of deliveries a ledger holds, for each
key, the last row that the set delivered, and every row with a NULL key part.
So the rows of all deliveries, tagged with where they came from, give every
such state by one aggregation.

One case is special: a ledger that no file was loaded into keeps the repeated
keys it was stored with, since only a load removes them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.dedup import any_null, survivors
from ledgerloom.plans.loads import Feed, delivered_rows, delivery_report, sequence_deliveries
from ledgerloom.session import materialize
from ledgerloom.sources.tables import LEDGER_KEY

FILE = ["feed", "source_file", "_sheet"]
DAY_MICROS = 86_400_000_000


def count_in_both(before: DataFrame, after: DataFrame, columns: list[str]) -> DataFrame:
    """columns, n_before, n_after: how often each row occurs in either table; NULL equals NULL."""
    sides = [
        rows.select(*columns, F.lit(1 - is_after).alias("n_before"), F.lit(is_after).alias("n_after"))
        for is_after, rows in enumerate((before, after))
    ]
    return sides[0].unionByName(sides[1]).groupBy(*columns).agg(F.sum("n_before").alias("n_before"), F.sum("n_after").alias("n_after"))


def _all_rows(ledger: DataFrame, sequence: DataFrame, feeds: dict[str, Feed], tag: str) -> DataFrame:
    """seq, pos, the columns but id, and the column `tag` of the delivery, of stored (seq 0) and delivered rows."""
    columns = [c for c in ledger.columns if c != "id"]
    stored = ledger.select(F.lit(0).cast("bigint").alias("seq"), F.col("id").alias("pos"), *columns)
    rows = stored.unionByName(delivered_rows(sequence, feeds, columns))
    return materialize(rows.join(F.broadcast(sequence.select("seq", tag)), "seq", "left"), "all-rows")


def month_restatements(ledger: DataFrame, deliveries: DataFrame, feeds: dict[str, Feed]) -> DataFrame:
    """month, rows_at_close, rows_now, rows_added, rows_dropped, amount_change.

    A month closes at 00:00 UTC on the first of the next. Its state then is that
    of the deliveries made before, and only its own rows are compared, so each
    row is held against the one moment that its date gives.
    """
    sequence = sequence_deliveries(delivery_report(deliveries, feeds))
    sequence = sequence.withColumn("sent", F.unix_micros("delivered_at"))
    first = sequence.agg(F.min("sent")).first()[0]
    columns = [c for c in ledger.columns if c != "id"]
    rows = _all_rows(ledger, sequence, feeds, "sent")
    close = F.unix_date(F.add_months(F.trunc("date", "month"), 1)).cast("bigint") * DAY_MICROS
    loaded = F.lit(False) if first is None else F.coalesce(close > first, F.lit(False))
    in_time = rows.where((F.col("seq") == 0) | (F.col("sent") < close))
    order = ["seq", "pos"]
    before = survivors(in_time.where(loaded), order).unionByName(in_time.where(~loaded))
    now = rows if sequence.isEmpty() else survivors(rows, order)
    added = F.col("n_after") - F.col("n_before")
    finite = F.coalesce(F.when(F.abs("amount") < float("inf"), F.col("amount")), F.lit(0.0))
    return count_in_both(before, now, columns).groupBy(F.date_format("date", "yyyy-MM").alias("month")).agg(
        F.sum("n_before").alias("rows_at_close"), F.sum("n_after").alias("rows_now"),
        F.sum(F.greatest(added, F.lit(0))).alias("rows_added"), F.sum(F.greatest(-added, F.lit(0))).alias("rows_dropped"),
        F.round(F.sum(added * finite), 2).alias("amount_change"),
    )


def withdrawal_effects(ledger: DataFrame, deliveries: DataFrame, feeds: dict[str, Feed]) -> DataFrame:
    """feed, source_file, sheet, deliveries, rows_lost, rows_back of every accepted file.

    Without a file, each key falls back to its last row from any other file. So
    the last rows of the last two files of a key tell what its withdrawal
    changes. All deliveries of a file are withdrawn together.
    """
    report = delivery_report(deliveries, feeds)
    accepted = report.where(F.col("status") == "loaded").groupBy("feed", "source_file", "sheet").agg(F.count(F.lit(1)).alias("deliveries"))
    sequence = materialize(
        sequence_deliveries(report).withColumn("file", F.min("seq").over(Window.partitionBy(*FILE))), "deliveries-by-file"
    )
    columns = [c for c in ledger.columns if c != "id"]
    rows = _all_rows(ledger, sequence, feeds, "file").withColumn("file", F.coalesce("file", F.lit(0)))
    some = sequence.select("file").distinct().take(2)
    if len(some) == 1:  # without it nothing is loaded
        changed = count_in_both(survivors(rows, ["seq", "pos"]), ledger, columns).withColumn("more", F.col("n_after") - F.col("n_before"))
        effects = changed.agg(
            F.sum(F.greatest(-F.col("more"), F.lit(0))).alias("rows_lost"), F.sum(F.greatest("more", F.lit(0))).alias("rows_back")
        ).withColumn("file", F.lit(some[0]["file"]))
    else:
        others = [c for c in columns if c not in LEDGER_KEY]
        last = rows.where(~any_null(LEDGER_KEY)).groupBy(*LEDGER_KEY, "file").agg(F.max(F.struct("seq", "pos", *others)).alias("row"))
        newest = Window.partitionBy(*LEDGER_KEY).orderBy(F.desc("row"))
        top = last.withColumn("place", F.row_number().over(newest)).where(F.col("place") <= 2)
        keys = top.withColumn("other", F.lead("row").over(newest)).where(F.col("place") == 1)
        changes = F.col("other").isNull()  # rows of one key can differ only in their other columns
        for c in others:
            changes = changes | ~F.col(f"row.{c}").eqNullSafe(F.col(f"other.{c}"))
        differs = keys.where(changes)
        loose = rows.where(any_null(LEDGER_KEY)).select("file", F.lit(0).alias("back"))
        effects = differs.select("file", F.col("other").isNotNull().cast("int").alias("back")).unionByName(loose).groupBy("file").agg(
            F.count(F.lit(1)).alias("rows_lost"), F.sum("back").alias("rows_back")
        )
    files = sequence.select(*FILE, "file").distinct().join(effects, "file")
    none = F.lit(0).cast("bigint")
    return accepted.withColumn("_sheet", F.coalesce("sheet", F.lit(""))).join(files, FILE, "left").select(
        "feed", "source_file", "sheet", "deliveries", F.coalesce("rows_lost", none).alias("rows_lost"), F.coalesce("rows_back", none).alias("rows_back")
    )
