"""DuckDB spellings of the typing rules, for the reference SQL that tests compare with.

These build plain DuckDB SQL text with the same meaning as the Spark parsers: Unicode
white-space stripping, missing-value tokens, plain decimals with ``$`` and ``,``
removed, the three date shapes, and yes/no fields.
"""

from __future__ import annotations

from parcelflow.functions.dates import ISO_DATE, ISO_DATETIME, US_DATE
from parcelflow.functions.numbers import PLAIN_DECIMAL
from parcelflow.functions.text import EDGE_SPACE, MISSING_TOKENS

_TOKENS = ", ".join(f"'{t}'" for t in MISSING_TOKENS)


def _anchored(pattern: str) -> str:
    return pattern[1:-1] if pattern.startswith("^") and pattern.endswith("$") else pattern


def strip(x: str) -> str:
    return f"regexp_replace(CAST({x} AS VARCHAR), '{EDGE_SPACE}', '', 'g')"


def missing(x: str) -> str:
    s = strip(x)
    return f"coalesce({s} = '' OR {s} IN ({_TOKENS}), true)"


def text(x: str) -> str:
    return f"(CASE WHEN NOT {missing(x)} THEN CAST({x} AS VARCHAR) END)"


def number(x: str) -> str:
    s = strip(x)
    v = f"(CASE WHEN regexp_full_match({s}, '{_anchored(PLAIN_DECIMAL)}') THEN TRY_CAST({s} AS DOUBLE) END)"
    return f"(CASE WHEN isfinite({v}) THEN {v} END)"


def money(x: str) -> str:
    return number(f"replace(replace(CAST({x} AS VARCHAR), '$', ''), ',', '')")


def date(x: str) -> str:
    s = strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '{_anchored(ISO_DATE)}') "
            f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) "
            f"WHEN regexp_full_match({s}, '{_anchored(US_DATE)}') "
            f"THEN CAST(try_strptime({s}, '%m/%d/%Y') AS DATE) "
            f"WHEN regexp_full_match({s}, '{_anchored(ISO_DATETIME)}') "
            f"THEN CAST(try_strptime(substr({s}, 1, 10), '%Y-%m-%d') AS DATE) END)")


def iso_date(x: str) -> str:
    s = strip(x)
    return (f"(CASE WHEN regexp_full_match({s}, '{_anchored(ISO_DATE)}') "
            f"THEN CAST(try_strptime({s}, '%Y-%m-%d') AS DATE) END)")


def yes_no(x: str) -> str:
    s = f"lower({strip(x)})"
    return f"(CASE WHEN {s} = 'true' THEN true WHEN {s} = 'false' THEN false END)"


def fill(x: str) -> str:
    s = strip(text(x))
    return f"(CASE WHEN coalesce({s}, '') = '' THEN 'Unknown' ELSE {s} END)"
