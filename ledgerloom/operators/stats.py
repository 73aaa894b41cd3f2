"""Exact per-group medians without gathering a group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.operators.ids import rank_within


def group_median(df: DataFrame, group: Sequence[str], value: str, id_col: str = "id",
                 out: str = "median") -> DataFrame:
    """Per group the median of value (mean of the two middle values for an even
    count). Rows are ranked by (value, id) with rank_within, and only the one or
    two middle rows of each group are kept before the final grouped mean."""
    group = list(group)
    ranked = rank_within(df.select(*group, value, id_col), group, [value, id_col], "_r", size_col="_n")
    middle = (F.col("_r") == F.floor((F.col("_n") + 1) / 2)) | (F.col("_r") == F.floor(F.col("_n") / 2) + 1)
    return ranked.where(middle).groupBy(*group).agg(F.avg(value).alias(out))
