"""Consecutive ids at scale.

A global row_number() runs in one task. Instead the rows are range
partitioned on the ordering key (so a hot file or key is split across
tasks), sorted inside each partition, and numbered by position within the
partition plus the number of rows in all earlier partitions. The table of
per-partition counts has one row per partition, so broadcasting it is safe
whatever the data size.

The range-partitioned rows, tagged with partition and position, are written
to the shared checkpoint folder before they are counted: range
bounds come from a sample that Spark may redraw with a different seed on a
second evaluation, so counts and positions must read the same written
partitions. The ordering key must be unique, so the order inside every
partition is the same when a task is recomputed.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerloom.session import materialize

_POS_BITS = 33  # monotonically_increasing_id keeps the row position in the low 33 bits


def _ranged(df: DataFrame, order: Sequence[str | Column], parts: int | None, stored: bool = False) -> DataFrame:
    """df range partitioned in `order` and written, with `_part` and `_pos` of each row.

    Finding the ranges reads df once more, so it is written first unless it is `stored` already.
    Unless `parts` is given, Spark joins neighbouring small ranges, so a short table is one file.
    """
    ordered = (df if stored else materialize(df, "numbering")).repartitionByRange(*[parts] * bool(parts), *order).sortWithinPartitions(*order)
    tagged = ordered.withColumn("_mid", F.monotonically_increasing_id()).withColumns({
        "_part": F.shiftright(F.col("_mid"), _POS_BITS), "_pos": F.col("_mid").bitwiseAND(F.lit((1 << _POS_BITS) - 1)),
    })
    return materialize(tagged.drop("_mid"), "numbered")


def consecutive_index(
    df: DataFrame,
    order: Sequence[str | Column],
    index_col: str = "_idx",
    *,
    totals: Sequence[str] = (),
    running: Sequence[str] = (),
    parts: int | None = None,
    stored: bool = False,
) -> DataFrame:
    """Adds index_col, the 0-based position of each row in `order`.

    For each column name c in totals, also adds `_total_<c>`, the sum of c
    over the whole frame, and `_total_rows`, the row count. For each c in
    running, adds `_run_<c>`, the sum of c over the rows before it in order.
    `stored` says that reading df twice costs less than a copy: it selects from
    stored tables, or ends in a grouping whose shuffle both reads share.
    """
    tagged = _ranged(df, order, parts, stored)
    sums = sorted(set(totals) | set(running))
    counts = tagged.groupBy("_part").agg(
        F.count(F.lit(1)).alias("_n"), *[F.sum(c).alias(f"_s_{c}") for c in sums]
    )
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy()
    offsets = counts.select(
        "_part",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"),
        F.sum("_n").over(whole).alias("_total_rows"),
        *[F.sum(f"_s_{c}").over(whole).alias(f"_total_{c}") for c in totals],
        *[F.coalesce(F.sum(f"_s_{c}").over(before), F.lit(0)).alias(f"_offset_{c}") for c in running],
    )
    out = tagged.join(F.broadcast(offsets), "_part").withColumn(index_col, F.col("_offset") + F.col("_pos"))
    if running:
        # within a range partition (a bounded slice of the order) the running
        # sums are a window over that partition alone
        inside = Window.partitionBy("_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
        out = out.select(
            "*", *[(F.col(f"_offset_{c}") + F.coalesce(F.sum(c).over(inside), F.lit(0))).alias(f"_run_{c}")
                   for c in running]
        ).drop(*[f"_offset_{c}" for c in running])
    return out.drop("_part", "_pos", "_offset")


def number_rows(
    df: DataFrame,
    order: Sequence[str | Column],
    start: int | Column,
    id_col: str = "id",
    parts: int | None = None,
) -> DataFrame:
    """Replaces or adds id_col with start+1, start+2, ... in `order`."""
    start_col = start if isinstance(start, Column) else F.lit(int(start))
    indexed = consecutive_index(df, order, "_idx", parts=parts)
    return indexed.withColumn(id_col, (start_col + F.col("_idx") + 1).cast("bigint")).drop(
        "_idx", "_total_rows"
    )


def max_id(df: DataFrame, col: str = "id") -> int:
    """Highest id in df, 0 when it is empty (one scalar to the driver)."""
    row = df.agg(F.max(col).alias("m")).first()
    return int(row["m"]) if row and row["m"] is not None else 0


def rank_within(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[str],
    rank_col: str = "_rank",
    parts: int | None = None,
    size_col: str | None = None,
    stored: bool = False,
) -> DataFrame:
    """Adds rank_col, the 1-based position of each row in `order` within its group.

    Unlike row_number() over a window partitioned by the group, a group held
    by a third of all rows is spread over many tasks: rows are ranked inside
    their range partition, and a group that continues from earlier partitions
    adds the rows it had there. Only the first and last group of a partition
    can do so, which makes at most two small rows per partition to look up.
    (group, order) must be unique and the group columns non-NULL. With
    size_col, also adds the number of rows of the group. `stored` says that df
    only selects from stored tables, so reading it twice costs less than a copy.
    """
    group, order = list(group), list(order)
    tagged = _ranged(df, group + order, parts, stored)
    key = F.struct(*group)
    ends = tagged.groupBy("_part").agg(F.min(key).alias("_low"), F.max(key).alias("_high"))
    crossing = (
        tagged.join(F.broadcast(ends), "_part").where((key == F.col("_low")) | (key == F.col("_high")))
        .groupBy("_part", *group).agg(F.count(F.lit(1)).alias("_n"))
    )
    earlier = Window.partitionBy(*group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    crossing = crossing.select(
        "_part", *group, F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"),
        F.sum("_n").over(Window.partitionBy(*group)).alias("_whole"),
    )
    here = Window.partitionBy("_part", *group)
    ranked = tagged.withColumn("_here", F.row_number().over(here.orderBy("_pos")))
    if size_col:
        ranked = ranked.withColumn("_size", F.count(F.lit(1)).over(here))
    ranked = ranked.join(F.broadcast(crossing), ["_part", *group], "left")
    ranked = ranked.withColumn(rank_col, F.col("_here") + F.coalesce("_before", F.lit(0)))
    if size_col:
        ranked = ranked.withColumn(size_col, F.coalesce("_whole", "_size"))
    return ranked.select(*df.columns, rank_col, *[size_col] * bool(size_col))
