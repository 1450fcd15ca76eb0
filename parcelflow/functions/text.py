"""Text cleanup expressions.

Raw extracts carry padding (tabs, non-breaking spaces), empty strings and spreadsheet
style missing-value tokens. Plain ``trim`` only removes ASCII spaces, so stripping passes
the full set of Unicode white-space characters to ``trim(BOTH ... FROM ...)``: a single
native string operation, far cheaper than a regular expression in every column.

Each ``*_sql`` function takes SQL expression text and returns SQL expression text; the
plain functions take a column name and return a ``Column``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelflow.functions.sql import ident, in_list, literal

# Unicode white space: ASCII space and controls \t\n\v\f\r, the information separators
# 0x1c-0x1f, NEL, NO-BREAK SPACE, OGHAM SPACE MARK, the U+2000 block of spaces, line and
# paragraph separators, NARROW NO-BREAK SPACE, MEDIUM MATHEMATICAL SPACE and IDEOGRAPHIC SPACE.
UNICODE_SPACE = (
    r"[\s\x{0b}\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}"
    r"\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"
)

# Values that mean "no value" in the extracts, compared after stripping white space.
MISSING_TOKENS = ("NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A", "<NA>")

# The same characters one by one, as stripped from both ends of a value.
SPACE_CHARS = ("\t\n\x0b\x0c\r\x1c\x1d\x1e\x1f \x85\xa0\u1680"
               + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000")
_SPACE_LITERAL = "'" + "".join(f"\\u{ord(c):04x}" for c in SPACE_CHARS) + "'"

EDGE_SPACE = f"^{UNICODE_SPACE}+|{UNICODE_SPACE}+$"
INNER_SPACE = f"{UNICODE_SPACE}+"


def strip_sql(e: str) -> str:
    """Strip Unicode white space from both ends; ``e`` is evaluated once."""
    return f"trim(BOTH {_SPACE_LITERAL} FROM CAST({e} AS STRING))"


def is_missing_sql(e: str, stripped: bool = False) -> str:
    """Null, empty or a missing-value token after stripping. ``stripped``: ``e`` is already
    stripped (parsers below take the same flag)."""
    s = e if stripped else strip_sql(e)
    return f"coalesce({s} IN ('', {in_list(MISSING_TOKENS)}), true)"


def null_if_missing_sql(e: str, stripped_value: str | None = None) -> str:
    """``e`` unchanged unless missing; ``stripped_value`` may give its stripped form."""
    missing = is_missing_sql(stripped_value, True) if stripped_value else is_missing_sql(e)
    return f"CASE WHEN NOT {missing} THEN CAST({e} AS STRING) END"


def fill_category_sql(e: str, label: str = "Unknown", stripped: bool = False) -> str:
    s = e if stripped else strip_sql(e)
    return f"CASE WHEN coalesce({s}, '') = '' THEN {literal(label)} ELSE {s} END"


def fill_missing_sql(s: str, label: str = "Unknown") -> str:
    """A stripped raw value with missing values (tokens included) replaced by ``label``."""
    return f"CASE WHEN {is_missing_sql(s, True)} THEN {literal(label)} ELSE {s} END"


def full_name_sql(first: str, last: str, label: str = "Unknown") -> str:
    return f"concat_ws(' ', {fill_category_sql(first, label)}, {fill_category_sql(last, label)})"


def strip_text(name: str) -> Column:
    """Remove Unicode white space from both ends of a string; null stays null."""
    return F.expr(strip_sql(ident(name)))


def is_missing_text(name: str) -> Column:
    """True when a raw value is null, blank, or a missing-value token after stripping."""
    return F.expr(is_missing_sql(ident(name)))


def null_if_missing(name: str) -> Column:
    """Keep a raw text value unchanged unless it is missing, in which case return null."""
    return F.expr(null_if_missing_sql(ident(name)))


def fill_category(name: str, label: str = "Unknown") -> Column:
    """Strip a category value; null or empty becomes ``label``. Case is kept."""
    return F.expr(fill_category_sql(ident(name), label))


def full_name(first: str, last: str, label: str = "Unknown") -> Column:
    """Join filled first and last names with one space, e.g. ``Unknown Lee``."""
    return F.expr(full_name_sql(ident(first), ident(last), label))


def in_set_ignore_case(name: str, values) -> Column:
    """True when the stripped, lower-cased value is one of ``values`` (given in lower case)."""
    return F.expr(f"lower({strip_sql(ident(name))}) IN ({in_list(values)})")
