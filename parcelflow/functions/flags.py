"""Boolean parsing for yes/no fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelflow.functions.sql import ident
from parcelflow.functions.text import strip_sql


def parse_yes_no_sql(e: str, stripped: bool = False) -> str:
    s = f"lower({e if stripped else strip_sql(e)})"
    return f"CASE WHEN {s} = 'true' THEN true WHEN {s} = 'false' THEN false END"


def parse_yes_no(name: str) -> Column:
    """``true``/``false`` in any case after stripping; anything else is null."""
    return F.expr(parse_yes_no_sql(ident(name)))
