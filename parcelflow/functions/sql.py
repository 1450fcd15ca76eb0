"""Helpers for writing column expressions as Spark SQL text.

The parsers of this package are written as SQL expression text and turned into a
``Column`` with one ``F.expr`` call: a typed projection of a hundred columns then costs a
hundred calls into the JVM instead of thousands, and Spark parses, analyses and
code-generates it exactly like the equivalent ``Column`` composition.
"""

from __future__ import annotations


def ident(name: str) -> str:
    """Quote a column name for use inside SQL expression text."""
    return "`" + name.replace("`", "``") + "`"


def literal(value: str) -> str:
    """A SQL string literal (raw, so backslashes stay as written)."""
    if "'" in value:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"
    return f"r'{value}'"


def in_list(values) -> str:
    return ", ".join(literal(v) for v in values)
