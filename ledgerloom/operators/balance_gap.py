"""Why the balances of the bank and the client ledger differ on a given day.

Each row changes one or more balances on its own date: an open row its side's
open total, a paired row the payments in transit, which grow by its amount on the
bank's date and shrink by it on the client's. So every column is a running total
of sums per day. Only these sums, at most one row per calendar day, are put in
order in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.operators.within_days import pair_within_days
from ledgerloom.session import materialize

BALANCES = ["bank_balance", "client_balance", "gap", "bank_open", "client_open", "in_transit"]
TOO_LARGE = 1e15


def balance_gap(bank: DataFrame, client: DataFrame, days: int = 3) -> DataFrame:
    """date and BALANCES, in cents, for every day from the first to the last date of both ledgers.

    Rows count as paired if their amounts are equal and they lie at most `days`
    apart. Amounts that are NULL, not finite or of 10^15 and more count as 0.
    """
    pairs = materialize(pair_within_days(bank, client, days).select("bank_id", "client_id"), "pairs")
    sides = []
    for side, rows, sign in (("bank", bank, 1), ("client", client, -1)):
        paired = pairs.select(F.col(f"{side}_id").alias("id"), F.lit(True).alias("paired"))
        cents = F.coalesce(F.when(F.abs("amount") < TOO_LARGE, F.col("amount").cast("decimal(18,2)")), F.lit(0).cast("decimal(18,2)"))
        sides.append(rows.select("id", "date", cents.alias("cents")).join(paired, "id", "left").select(
            "date", F.lit(side).alias("side"), F.lit(sign).alias("sign"), "cents", F.col("paired").isNotNull().alias("paired")
        ))
    rows = sides[0].unionByName(sides[1]).where(F.col("date").isNotNull())
    total = lambda condition, value="cents": F.sum(F.when(condition, F.col(value)))
    is_bank, paired = F.col("side") == "bank", F.col("paired")
    changes = materialize(rows.withColumn("signed", F.col("cents") * F.col("sign")).groupBy("date").agg(
        total(is_bank).alias("bank_balance"), total(~is_bank).alias("client_balance"), F.sum("signed").alias("gap"),
        total(is_bank & ~paired).alias("bank_open"), total(~is_bank & ~paired).alias("client_open"), total(paired, "signed").alias("in_transit"),
    ), "changes-by-day")
    ends = changes.agg(F.min("date").alias("first"), F.max("date").alias("last")).where(F.col("first").isNotNull())
    calendar = ends.select(F.explode(F.sequence("first", "last", F.expr("interval 1 day"))).alias("date"))
    until = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    return calendar.join(changes, "date", "left").select(
        "date", *[F.coalesce(F.sum(name).over(until), F.lit(0)).cast("decimal(38,2)").alias(name) for name in BALANCES]
    )
