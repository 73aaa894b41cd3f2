"""Client ledger files: header names, field lookup by name, and projection onto
the target fields.

A client file is any grid whose first row (or first CSV line) is a header;
the body rows are keyed by the normalised header names.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.functions.text import normalize_header

FILE = ["source_file", "sheet"]

CLIENT_REQUIRED = ("date", "description", "amount")
CLIENT_OPTIONAL = ("counterpart_coding", "talos_name")
CLIENT_FIELDS = CLIENT_REQUIRED + CLIENT_OPTIONAL


def header_names(headers: DataFrame, fields=CLIENT_FIELDS) -> DataFrame:
    """Adds `names`, the normalised header cells, to rows holding `header_cells`,
    and for each target field f `_pos_f`, the 1-based position of its rightmost
    header (0 when absent). Positions are worked out once per file here, so
    body rows only index into their cells."""
    named = headers.withColumn("names", F.transform("header_cells", normalize_header))
    return named.select("*", *[rightmost(F.col("names"), f).alias(f"_pos_{f}") for f in fields])


def rightmost(names: Column, name: str) -> Column:
    """1-based position of the rightmost header called name, 0 when absent."""
    pos = F.array_position(F.reverse(names), F.lit(name))
    return F.when(pos > 0, F.size(names) - pos + 1).otherwise(F.lit(0))


def header_cells_long(headers: DataFrame) -> DataFrame:
    """One row per header cell: source_file, sheet, position (1-based), raw_header, name."""
    return headers.select(
        *FILE,
        F.posexplode(F.arrays_zip(F.col("header_cells").alias("raw"), F.col("names").alias("name"))),
    ).select(
        *FILE,
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("col.raw").alias("raw_header"),
        F.col("col.name").alias("name"),
    )


def fields_map(names: Column, cells: Column) -> Column:
    """Map from header name to cell; the rightmost column wins a repeated name."""
    keep = F.filter(
        F.sequence(F.lit(1), F.size(names)),
        lambda i: F.get(names, i - 1).isNotNull()
        & (F.size(names) - F.array_position(F.reverse(names), F.get(names, i - 1)) + 1 == i),
    )
    return F.map_from_arrays(
        F.transform(keep, lambda i: F.get(names, i - 1)),
        F.transform(keep, lambda i: F.get(cells, i - 1)),
    )


def missing_fields(names: Column, required: Sequence[str]) -> Column:
    """The required names absent from the header, in the given order."""
    return F.filter(
        F.array(*[F.lit(n) for n in required]), lambda n: ~F.array_contains(names, n)
    )


def project_fields(body: DataFrame, fields: Sequence[str] = CLIENT_FIELDS, keep: Sequence[str] = ()) -> DataFrame:
    """For each target field, the cell and kind under the rightmost header of that
    name (body rows carry the per-file `_pos_f` positions); columns in keep stay."""
    out = []
    for f in fields:
        idx = F.col(f"_pos_{f}")
        out.append(F.when(idx > 0, F.get(F.col("cells"), idx - 1)).alias(f))
        out.append(F.when(idx > 0, F.get(F.col("kinds"), idx - 1)).alias(f"{f}_kind"))
    return body.select(*FILE, "row_no", *out, *keep)
