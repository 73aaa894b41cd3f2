"""Text coercions as Column expressions.

Everything here stays inside Spark's generated code: no Python runs per row.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.strip() removes: ASCII white space, the
# separators U+001C..U+001F, NEL, no-break space and the Unicode space
# separators, line and paragraph separators.
WHITESPACE_CLASS = (
    "[\\t\\n\\x0B\\f\\r\\x1C-\\x20\\x85\\xA0\\u1680\\u2000-\\u200A"
    "\\u2028\\u2029\\u202F\\u205F\\u3000]"
)
_OUTER_WS = f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$"

# Missing-value tokens a spreadsheet reader treats as "no value"
# (the pandas 2.x defaults for read_excel / read_csv).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan",
    "1.#IND", "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a",
    "nan", "null",
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def strip(c: Column | str) -> Column:
    """Remove leading and trailing white space as Python's str.strip() does."""
    return F.regexp_replace(_col(c), _OUTER_WS, "")


def clean_text(c: Column | str) -> Column:
    """Required text: stripped; NULL and white space only become ''."""
    return F.coalesce(strip(c), F.lit(""))


def clean_optional_text(c: Column | str) -> Column:
    """Optional text: stripped; NULL and an empty result become NULL."""
    return F.nullif(strip(c), F.lit(""))


def is_missing_cell(raw: Column | str, kind: Column | str) -> Column:
    """True for blank and error cells and for the missing-value tokens.

    A field whose column is absent (no kind at all) is not a missing cell:
    it is simply NULL.
    """
    raw, kind = _col(raw), _col(kind)
    return F.coalesce(kind.isin("blank", "error") | raw.isin(*MISSING_TOKENS), F.lit(False))


def optional_value(raw: Column | str, kind: Column | str) -> Column:
    """An optional field's value: blank and error cells NULL, tokens kept as text."""
    raw, kind = _col(raw), _col(kind)
    return F.when(~kind.isin("blank", "error"), clean_optional_text(raw))


def optional_value_compat(raw: Column | str, kind: Column | str) -> Column:
    """The older storage of optional fields: the text 'nan' for any missing cell."""
    return F.when(is_missing_cell(raw, kind), F.lit("nan")).otherwise(optional_value(raw, kind))


def normalize_header(c: Column | str) -> Column:
    """Header text to field name: every run of characters other than Unicode
    letters and digits becomes one '_', outer ones go, and letters are
    lower-cased. NULL stays NULL."""
    return F.lower(F.btrim(F.regexp_replace(_col(c), "[^\\p{L}\\p{N}]+", "_"), F.lit("_")))
