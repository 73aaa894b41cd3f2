"""Column -> Column coercions for ledger cells: text, dates and amounts."""

from ledgerloom.functions.amounts import parse_amount, parse_amount_strict, parse_amount_text
from ledgerloom.functions.dates import (
    DATE_FORMATS,
    date_text,
    format_of,
    parse_date,
    parse_date_in,
    parse_text_date,
    profile_format,
    with_date_text,
)
from ledgerloom.functions.text import (
    MISSING_TOKENS,
    clean_optional_text,
    clean_text,
    is_missing_cell,
    normalize_header,
    optional_value,
    optional_value_compat,
    strip,
)

__all__ = [
    "DATE_FORMATS", "MISSING_TOKENS", "clean_optional_text", "clean_text", "date_text",
    "format_of", "is_missing_cell", "normalize_header", "optional_value",
    "optional_value_compat", "parse_amount", "parse_amount_strict", "parse_amount_text",
    "parse_date", "parse_date_in", "with_date_text", "parse_text_date", "profile_format", "strip",
]
