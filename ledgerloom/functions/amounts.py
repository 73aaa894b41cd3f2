"""Amount coercions as Column expressions.

Spark's own string-to-double cast is more lenient than a plain decimal reading
(it takes `1d`, `0x1p3`) and stricter in one place (it rejects `1_000`), so
every value is checked against an explicit grammar before the cast.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from ledgerloom.functions.text import strip

# Decimal number in ASCII digits: sign, digits with single underscores between
# digits, optional fraction, optional exponent.
_DIGITS = r"\d(?:_?\d)*"
LENIENT_NUMBER = rf"^[+-]?(?:{_DIGITS}(?:\.(?:{_DIGITS})?)?|\.{_DIGITS})(?:[eE][+-]?{_DIGITS})?$"
INFINITY = r"^(?i)[+-]?(?:inf|infinity)$"

# Plain decimal number: sign, digits, optional fraction, optional exponent.
STRICT_NUMBER = r"^[+-]?(?:\d+(?:\.\d*)?|\.\d+)(?:[eE][+-]?\d+)?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_amount_text(raw: Column | str) -> Column:
    """Text to double after stripping and removing every comma, NULL otherwise."""
    s = F.replace(strip(raw), F.lit(","), F.lit(""))
    number = F.when(s.rlike(LENIENT_NUMBER), F.regexp_replace(s, "_", "").try_cast("double"))
    inf = F.when(s.rlike(INFINITY),
                 F.when(s.startswith("-"), F.lit(float("-inf"))).otherwise(F.lit(float("inf"))))
    return F.coalesce(number, inf)


def parse_amount(raw: Column | str, kind: Column | str) -> Column:
    """A cell as an amount; blank, error and bool cells are NULL."""
    kind = _col(kind)
    return F.when(~kind.isin("blank", "error", "bool"), parse_amount_text(raw))


def parse_amount_strict(raw: Column | str) -> Column:
    """Text to double as a plain number, commas not removed, NULL otherwise."""
    s = strip(raw)
    return F.when(s.rlike(STRICT_NUMBER), s.try_cast("double"))
