"""Declarative quality rules and the reports built from them.

A rule is data: an output flag name, the columns it needs, a function that builds its
predicate as a Spark ``Column``, and the constant it takes when a needed column is
absent. Flags are never null: a comparison with a null counts as false.

A predicate is SQL expression text built by a function of a resolver ``ref(name)``,
which returns the quoted column or, for a flag of an earlier rule, that flag's
expression. All flags are added in one projection, so the plan is analysed once however
many rules there are.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from parcelflow.functions.sql import ident, in_list


@dataclass(frozen=True)
class Rule:
    flag: str
    needs: tuple[str, ...]
    predicate: Callable[[Callable[[str], str]], str]
    absent: bool = False
    removes_row: bool = False


def rule_sql(rules: Sequence[Rule], columns: Sequence[str]) -> dict[str, str]:
    """The never-null flag expression (SQL text) of each rule, in rule order.

    A rule whose input column is absent takes its constant. Rules may refer to flags of
    earlier rules; those references resolve to the earlier expressions.
    """
    built: dict[str, str] = {}

    def ref(name: str) -> str:
        return f"({built[name]})" if name in built else ident(name)

    for rule in rules:
        if any(c not in columns and c not in built for c in rule.needs):
            built[rule.flag] = "true" if rule.absent else "false"
        else:
            built[rule.flag] = f"coalesce({rule.predicate(ref)}, false)"
    return built


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add one boolean column per rule, all in a single projection."""
    flags = rule_sql(rules, df.columns)
    return df.selectExpr("*", *[f"{sql} AS {ident(name)}" for name, sql in flags.items()])


def any_flag_sql(flags: Sequence[str], ref: Callable[[str], str] = ident) -> str:
    """SQL text: true when any of the named flags is true."""
    return "(" + " OR ".join(ref(f) for f in flags) + ")" if flags else "false"


def any_flag(flags: Sequence[str]) -> Column:
    """True when any of the named boolean columns is true."""
    return F.expr(any_flag_sql(flags))


def flag_counts(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """One aggregate row: ``rows`` and one count per flag, in a single pass."""
    return df.selectExpr("count(1) AS rows", *[f"count_if({ident(f)}) AS {ident(f)}" for f in flags])


def unpivot_counts(counts: DataFrame, names: Sequence[str], name_col: str,
                   count_col: str, pct_col: str) -> DataFrame:
    """Turn a one-row count aggregate into one row per name with a share of ``rows``.

    ``position`` is the name's index in ``names``, for reports with a fixed order.
    """
    long = counts.unpivot(["rows"], list(names), name_col, count_col)
    position = F.expr(f"array_position(array({in_list(names)}), {ident(name_col)}) - 1")
    return long.select(position.alias("position"), name_col,
                       F.col(count_col).cast("bigint").alias(count_col),
                       F.try_divide(F.col(count_col), F.col("rows").cast("double")).alias(pct_col))


def counted(df: DataFrame, names: Sequence[str], condition_sql: Callable[[str], str],
            name_col: str, count_col: str, pct_col: str) -> DataFrame:
    """Rows per name where ``condition_sql(name)`` holds, with its share of all rows.
    One aggregate counts all names in one scan.
    """
    counts = df.selectExpr("count(1) AS rows", *[f"count_if({condition_sql(n)}) AS {ident(f'_c{i}')}"
                                                 for i, n in enumerate(names)])
    return unpivot_counts(counts.toDF("rows", *names), names, name_col, count_col, pct_col)


def flag_report(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """``flag, true_count, true_pct`` over all rows, largest count first, then by name."""
    report = unpivot_counts(flag_counts(df, flags), flags, "flag", "true_count", "true_pct")
    return report.select("flag", "true_count", "true_pct").orderBy(
        F.desc("true_count"), F.asc("flag"))


def geo_report(df: DataFrame, flags: Sequence[str]) -> DataFrame:
    """``geo_check, issue_count, issue_pct`` for the coordinate flags, in the given order."""
    report = unpivot_counts(flag_counts(df, flags), flags, "geo_check", "issue_count", "issue_pct")
    return report.orderBy("position").select("geo_check", "issue_count", "issue_pct")
