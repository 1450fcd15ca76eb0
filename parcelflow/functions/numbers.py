"""Number parsing.

``try_cast`` alone accepts Java literals such as ``1d``, ``0x1p3``, ``NaN`` and
``Infinity``. Values are first checked against a plain decimal pattern, and results that
are not finite (``1e999`` overflows) become null, so every numeric column holds only
finite doubles or SQL NULL.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelflow.functions.sql import ident, literal
from parcelflow.functions.text import strip_sql

# Optional sign, digits with an optional fraction or a leading-dot fraction, optional exponent.
PLAIN_DECIMAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"


def parse_number_sql(e: str, stripped: bool = False) -> str:
    """The input is referenced once: the whole-value match of the decimal pattern (empty
    when it does not match) is cast, and the two infinities are turned into null."""
    s = e if stripped else strip_sql(e)
    v = f"try_cast(regexp_extract({s}, {literal(PLAIN_DECIMAL)}, 0) AS DOUBLE)"
    return f"nullif(nullif({v}, double('Infinity')), double('-Infinity'))"


def parse_money_sql(e: str, stripped: bool = False) -> str:
    return parse_number_sql(f"translate(CAST({e} AS STRING), '$,', '')")


def parse_number(name: str) -> Column:
    """Stripped text read as a plain decimal; anything else, or a non-finite result, is null."""
    return F.expr(parse_number_sql(ident(name)))


def parse_money(name: str) -> Column:
    """Remove every ``$`` and ``,`` then parse as :func:`parse_number` (``$1,200`` -> 1200)."""
    return F.expr(parse_money_sql(ident(name)))
