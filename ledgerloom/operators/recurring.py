"""Payments that recur at regular intervals, such as rent or subscriptions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

LEAST_DATES, LEAST_GAP, REGULAR_SHARE = 4, 7, 0.8


def median(numbers: Column) -> Column:
    """The middle of a sorted array, or the mean of the two in the middle."""
    size = F.size(numbers)
    return (F.get(numbers, F.floor((size - 1) / 2).cast("int")) + F.get(numbers, F.floor(size / 2).cast("int"))) / 2


def recurring_series(payments: DataFrame) -> DataFrame:
    """One row for each description and amount paid on LEAST_DATES dates or more.

    Case does not matter in descriptions; rows on one date count once. A series is
    regular if its median gap is LEAST_GAP days or more and REGULAR_SHARE of its
    gaps differ from it by no more than the slack, a tenth of it but at least a
    day. It is overdue if the latest date of all payments lies more than the slack
    after the day it was next due. A series holds at most one date a day, so its
    dates fit in one row however often it was paid.
    """
    usable = F.abs("amount") < float("inf")  # Spark orders NaN above infinity
    series = payments.where(usable & F.col("date").isNotNull()).groupBy(F.lower("description").alias("description"), "amount").agg(
        F.sort_array(F.collect_set("date")).alias("dates")
    ).where(F.size("dates") >= LEAST_DATES)
    gaps = F.transform(F.sequence(F.lit(1), F.size("dates") - 1), lambda i: F.datediff(F.get("dates", i), F.get("dates", i - 1)))
    found = series.withColumn("gaps", F.sort_array(gaps)).withColumn("median_gap", median(F.col("gaps")))
    found = found.withColumn("slack", F.greatest(F.col("median_gap") / 10, F.lit(1.0)))
    near = F.filter("gaps", lambda gap: F.abs(gap - F.col("median_gap")) <= F.col("slack"))
    found = found.withColumn("regular_share", F.size(near) / F.size("gaps")).withColumn("last_date", F.element_at("dates", -1))
    regular = (F.col("median_gap") >= LEAST_GAP) & (F.col("regular_share") >= REGULAR_SHARE)
    next_due = F.when(regular, F.date_add("last_date", F.floor("median_gap").cast("int")))
    latest = F.lit(payments.agg(F.max("date")).first()[0]).cast("date")
    return found.withColumns({"regular": regular, "next_due": next_due}).select(
        "description", "amount", F.size("dates").cast("bigint").alias("payments"), F.element_at("dates", 1).alias("first_date"), "last_date",
        "median_gap", "regular_share", "regular", "next_due",
        F.coalesce(F.datediff(latest, "next_due") > F.col("slack"), F.lit(False)).alias("overdue"),
    )
