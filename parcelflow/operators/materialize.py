"""Intermediate tables written to the shared checkpoint folder.

Writing cuts the lineage, so later steps read typed columns with pruning and pushdown instead of
repeating the typing, and a lost executor does not repeat it either. Every call writes its own
copy: results follow the current rules and input, and jobs that run together do not meet.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from parcelflow.session import run_folder


def materialized(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a folder of its own and read it back."""
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
