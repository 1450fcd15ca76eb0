"""Apply a declared schema to raw text columns."""

from __future__ import annotations

from collections.abc import Callable, Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.dates import parse_date_sql
from parcelflow.functions.flags import parse_yes_no_sql
from parcelflow.functions.numbers import parse_money_sql, parse_number_sql
from parcelflow.functions.sql import ident
from parcelflow.functions.text import null_if_missing_sql, strip_sql


def typed_sql(name: str, sql_type: str) -> str:
    """SQL text parsing raw column ``name`` into ``sql_type``.

    Doubles accept ``$`` and thousands separators, dates accept the extract formats,
    booleans read ``true``/``false``, and text keeps its value unless it is missing.
    """
    raw = ident(name)
    if sql_type == "double":
        return parse_money_sql(raw)
    if sql_type == "date":
        return parse_date_sql(raw)
    if sql_type == "boolean":
        return parse_yes_no_sql(raw)
    if sql_type == "bigint":
        return f"CAST({raw} AS BIGINT)"
    return null_if_missing_sql(raw)


def stripped_name(name: str) -> str:
    return f"__stripped_{name}"


def strip_input_sql(name: str, sql_type: str) -> str:
    """The text a parser of ``sql_type`` starts from: stripped, and for numbers with every
    ``$`` and ``,`` removed first."""
    raw = ident(name)
    if sql_type == "double":
        return strip_sql(f"translate({raw}, '$,', '')")
    return strip_sql(raw)


def with_stripped(df: DataFrame, types: dict[str, str]) -> DataFrame:
    """Add the stripped parser input of each column in ``types`` once, for parsers to share.

    Parsers refer to their input several times; computing it in its own projection keeps
    it at one evaluation per cell (Catalyst does not merge a projection whose non-trivial
    outputs are used more than once).
    """
    return df.selectExpr("*", *[f"{strip_input_sql(c, t)} AS {ident(stripped_name(c))}"
                                for c, t in types.items()])


def typed_from_stripped_sql(name: str, sql_type: str) -> str:
    """Like :func:`typed_sql`, reading the parser input added by :func:`with_stripped`."""
    s = ident(stripped_name(name))
    if sql_type == "double":
        return parse_number_sql(s, stripped=True)
    if sql_type == "date":
        return parse_date_sql(s, stripped=True)
    if sql_type == "boolean":
        return parse_yes_no_sql(s, stripped=True)
    if sql_type == "bigint":
        return f"CAST({ident(name)} AS BIGINT)"
    return null_if_missing_sql(ident(name), s)


def typed_column(name: str, sql_type: str) -> Column:
    """Parse one raw column into ``sql_type`` (double, date, boolean, bigint or string)."""
    return F.expr(typed_sql(name, sql_type)).alias(name)


def apply_declared_types(df: DataFrame, type_of: Callable[[str], str],
                         keep: Iterable[str] = ()) -> DataFrame:
    """One projection that parses every column to its declared type, in table order.

    Columns in ``keep`` pass through unchanged. The projection is narrow, so it fuses with
    the scan and whatever follows into one whole-stage-codegen stage.
    """
    keep = set(keep)
    staged = with_stripped(df, {c: type_of(c) for c in df.columns if c not in keep})
    return staged.selectExpr(*[ident(c) if c in keep else f"{typed_from_stripped_sql(c, type_of(c))} AS {ident(c)}"
                               for c in df.columns])
