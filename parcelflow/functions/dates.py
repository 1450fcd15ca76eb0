"""Date parsing and month keys.

Extracts mix ``yyyy-MM-dd``, ``M/d/yyyy`` and ISO timestamps, plus junk such as ``TBD``
or impossible dates like ``2025-02-30``. Each accepted shape is matched by a pattern and
parsed with a strict formatter, so one bad value never decides the format of others.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from parcelflow.functions.sql import ident, literal
from parcelflow.functions.text import strip_sql

ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"
US_DATE = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
ISO_DATETIME = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
# An ISO date, optionally followed by T and a time; group 1 is the date part. There is no year 0.
ISO_DATE_OR_DATETIME = (
    r"^((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})(T[0-9]{2}:[0-9]{2}(:[0-9]{2}(\.[0-9]{1,9})?)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?)?$"
)


def parse_date_sql(e: str, stripped: bool = False) -> str:
    """The ISO shapes share one pattern whose date part is parsed; ``M/d/yyyy`` is the
    other, put in ISO order first. A value that matches neither extracts as empty text, which casts
    to null; a cast is many times faster than a parser that fails."""
    s = e if stripped else strip_sql(e)
    iso_order = (f"regexp_replace(regexp_extract({s}, {literal(US_DATE)}, 0), "
                 f"{literal('^([0-9]+)/([0-9]+)/(?!0000)([0-9]+)$')}, '$3-$1-$2')")
    return (f"coalesce(try_cast(regexp_extract({s}, {literal(ISO_DATE_OR_DATETIME)}, 1) AS DATE), "
            f"try_cast({iso_order} AS DATE))")


def parse_iso_date_sql(e: str) -> str:
    return f"try_cast(regexp_extract({strip_sql(e)}, {literal(ISO_DATE)}, 0) AS DATE)"


def parse_date(name: str) -> Column:
    """Text to date: ``yyyy-MM-dd``, ``M/d/yyyy`` or ``yyyy-MM-ddT<time>`` (date part kept).

    Anything else, including impossible calendar dates, is null.
    """
    return F.expr(parse_date_sql(ident(name)))


def parse_iso_date(name: str) -> Column:
    """Text in ``yyyy-MM-dd`` only to date; anything else is null."""
    return F.expr(parse_iso_date_sql(ident(name)))


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_month(c: Column | str) -> Column:
    """Calendar-month key ``yyyy-MM`` of a date column."""
    return F.date_format(_col(c), "yyyy-MM")


def file_month(source_file: Column | str) -> Column:
    """The ``yyyyMM`` month embedded in an extract file name such as ``sold202403.csv``."""
    return F.regexp_extract(_col(source_file), r"([0-9]{6})", 1)


def month_bounds(month_start: Column | str) -> tuple[Column, Column]:
    """First day of the month of a date and first day of the following month."""
    start = F.trunc(_col(month_start), "month")
    return start, F.add_months(start, 1)


def months_between_keys(first: Column | str, second: Column | str) -> Column:
    """Whole calendar months between two dates, counting month boundaries only."""
    a, b = _col(first), _col(second)
    return ((F.year(b) - F.year(a)) * 12 + F.month(b) - F.month(a)).cast("int")
