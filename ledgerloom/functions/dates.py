"""Date coercions as Column expressions.

Each cell is read on its own against an ordered list of formats, so one file
may mix formats. Every format is guarded by a cheap shape test, so a parser
only runs on text that could match it and failed parses stay rare.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import strip

# Accepted date formats, tried in this order (Spark datetime patterns).
# Ambiguous numeric dates read month first, then day first.
DATE_FORMATS = (
    "yyyy-M-d",
    "yyyy/M/d",
    "M/d/yyyy",
    "d/M/yyyy",
    "d MMM yyyy",
    "d-MMM-yyyy",
    "MMM d, yyyy",
    "MMMM d, yyyy",
    "yyyyMMdd",
)

# The lexical shape of each format, so parsing runs only where it can succeed.
_SHAPES = {
    "yyyy-M-d": r"^\d{4}-\d{1,2}-\d{1,2}$",
    "yyyy/M/d": r"^\d{4}/\d{1,2}/\d{1,2}$",
    "M/d/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "d/M/yyyy": r"^\d{1,2}/\d{1,2}/\d{4}$",
    "d MMM yyyy": r"^\d{1,2} [A-Za-z]{3} \d{4}$",
    "d-MMM-yyyy": r"^\d{1,2}-[A-Za-z]{3}-\d{4}$",
    "MMM d, yyyy": r"^[A-Za-z]{3} \d{1,2}, \d{4}$",
    "MMMM d, yyyy": r"^[A-Za-z]+ \d{1,2}, \d{4}$",
    "yyyyMMdd": r"^\d{8}$",
}

_LEADING_ISO_DATE = r"^(\d{4}-\d{1,2}-\d{1,2})[T ]"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_text(raw: Column | str) -> Column:
    """Stripped text with any time of day after a leading yyyy-M-d date cut off.

    The time and a zone offset are dropped, not converted, so
    2024-01-05T23:30:00-05:00 stays on 5 January.
    """
    s = strip(raw)
    head = F.regexp_extract(s, _LEADING_ISO_DATE, 1)
    return F.when(head != "", head).otherwise(s)


def parse_with(text: Column, fmt: str) -> Column:
    """text as a date in one format, NULL when it does not read as a real date."""
    return F.when(text.rlike(_SHAPES[fmt]), F.call_function("try_to_date", text, F.lit(fmt)))


def parse_text_date(text: Column) -> Column:
    """The first format of DATE_FORMATS that reads text as a real date."""
    return F.coalesce(*[parse_with(text, f) for f in DATE_FORMATS])


def format_of(text: Column) -> Column:
    """Name of the first format in DATE_FORMATS that reads text, NULL if none."""
    expr = None
    for f in DATE_FORMATS:
        hit = parse_with(text, f).isNotNull()
        expr = F.when(hit, F.lit(f)) if expr is None else expr.when(hit, F.lit(f))
    return expr


def parse_date(text: Column | str, kind: Column | str) -> Column:
    """A cell as a calendar date, given its date_text and its kind.

    Datetime cells give the date of their text; number, bool, blank and error
    cells give NULL; text cells are read with the first matching format.
    Pass date_text(raw) as a column of its own (see with_date_text) so the
    nine format tests share one stripped value.
    """
    return F.when(_col(kind).isin("text", "datetime"), parse_text_date(_col(text)))


def with_date_text(df, raw: str, out: str = "_date_text"):
    """Adds out = date_text(raw), computed once per row."""
    return df.withColumn(out, date_text(raw))


def parse_date_in(text: Column, fmt: Column) -> Column:
    """text read with the one format named by fmt (a column of format names)."""
    expr = None
    for f in DATE_FORMATS:
        cond = fmt == F.lit(f)
        val = parse_with(text, f)
        expr = F.when(cond, val) if expr is None else expr.when(cond, val)
    return expr


def profile_format(raw: Column | str, kind: Column | str, text: Column | str) -> Column:
    """How a date cell reads: blank, datetime, number, a format name or unreadable.

    text is date_text(raw) as a column of its own.
    """
    raw, kind = _col(raw), _col(kind)
    return (
        F.when(raw.isNull(), F.lit("blank"))
        .when(kind == "datetime", F.lit("datetime"))
        .when(kind == "number", F.lit("number"))
        .otherwise(F.coalesce(format_of(_col(text)), F.lit("unreadable")))
    )
