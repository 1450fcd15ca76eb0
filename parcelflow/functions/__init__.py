"""Column expressions: text cleanup, number and date parsing, month keys and labels."""

from parcelflow.functions.text import (
    MISSING_TOKENS,
    UNICODE_SPACE,
    fill_category,
    full_name,
    is_missing_text,
    null_if_missing,
    strip_text,
)
from parcelflow.functions.numbers import parse_money, parse_number
from parcelflow.functions.dates import (
    file_month,
    parse_iso_date,
    month_bounds,
    months_between_keys,
    parse_date,
    year_month,
)
from parcelflow.functions.flags import parse_yes_no

__all__ = [
    "MISSING_TOKENS",
    "UNICODE_SPACE",
    "fill_category",
    "full_name",
    "is_missing_text",
    "null_if_missing",
    "strip_text",
    "parse_money",
    "parse_number",
    "file_month",
    "parse_iso_date",
    "month_bounds",
    "months_between_keys",
    "parse_date",
    "year_month",
    "parse_yes_no",
]
