"""Keep-newest and keep-first de-duplication on a business key.

The survivor of every key is found with a grouped max (or min) of a struct
whose first fields are the ordering columns. Spark aggregates partially
before the shuffle, so a key held by a third of all rows costs one partial
row per map task, never one task holding the whole group. Rows with a NULL
key part are never merged unless nulls_equal is set.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.sources.tables import LEDGER_KEY


def any_null(cols: Sequence[str]) -> Column:
    cond = F.lit(False)
    for c in cols:
        cond = cond | F.col(c).isNull()
    return cond


def survivors(
    df: DataFrame,
    order: Sequence[str],
    key: Sequence[str] = LEDGER_KEY,
    keep: str = "last",
    nulls_equal: bool = False,
    first_seen: str | None = None,
) -> DataFrame:
    """One row per key: the last (or first) in `order`; NULL-key rows all kept
    unless nulls_equal.

    Columns are those of df. With first_seen, also adds that column: the
    smallest value of order[0] among the rows of the key (the row's own value
    for unmerged NULL-key rows).
    """
    key = list(key)
    order = list(order)
    payload = [c for c in df.columns if c not in key and c not in order]
    pick = F.max if keep == "last" else F.min
    packed = F.struct(*[F.col(c) for c in order + payload]).alias("_s")
    aggs = [pick(packed).alias("_s")]
    if first_seen:
        aggs.append(F.min(order[0]).alias(first_seen))
    mergeable = df if nulls_equal else df.where(~any_null(key))
    merged = mergeable.groupBy(*key).agg(*aggs).select(
        *key, *[F.col(f"_s.{c}").alias(c) for c in order + payload],
        *([first_seen] if first_seen else []),
    )
    if nulls_equal:
        return merged.select(*df.columns, *([first_seen] if first_seen else []))
    loose = df.where(any_null(key))
    if first_seen:
        loose = loose.withColumn(first_seen, F.col(order[0]))
    return merged.select(*df.columns, *([first_seen] if first_seen else [])).unionByName(loose)


def superseded(df: DataFrame, key: Sequence[str] = LEDGER_KEY, id_col: str = "id") -> DataFrame:
    """Rows that keep-newest removes, with kept_id, the highest id of their key."""
    key = list(key)
    kept = df.where(~any_null(key)).groupBy(*key).agg(F.max(id_col).alias("kept_id"))
    return (
        df.where(~any_null(key))
        .join(kept, key)
        .where(F.col(id_col) < F.col("kept_id"))
        .select(F.col(id_col).alias("removed_id"), "kept_id", *key)
    )
