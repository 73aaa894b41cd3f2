"""Which rows of a table to keep, told by their numbers.

Decisions about texts are made on small tables. To carry them back without
moving the texts, the numbers of the kept rows are packed as bits, 64 to a word.
That makes a table of at most a few bits a row, which Spark can hand to every
task long after a list of numbers has become too big.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import materialize


def free_name(df: DataFrame, name: str) -> str:
    """name, with underscores added until no column of df is called so."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """df written with a number for each row, and the name of that column."""
    name = free_name(df, "row_number")
    return materialize(df.withColumn(name, F.monotonically_increasing_id()), "numbered-rows"), name


def keep_rows(rows: DataFrame, number: str, kept: DataFrame) -> DataFrame:
    """The rows whose `number` is in the one column of kept; repeats in kept do no harm."""
    word, bits = free_name(rows, "word"), free_name(rows, "bits")
    words = kept.toDF("n").groupBy(F.shiftright("n", 6).alias(word)).agg(F.expr("bit_or(shiftleft(1L, cast(n & 63 as int)))").alias(bits))
    tagged = rows.withColumn(word, F.shiftright(number, 6)).join(materialize(words, "kept-rows"), word)
    return tagged.where(F.getbit(bits, F.col(number).bitwiseAND(F.lit(63))) == 1).select(rows.columns)
