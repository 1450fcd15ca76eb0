"""Rules between columns of the sold history, such as a postal code that lies in one city."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.functions.text import strip_text
from parcelflow.operators.dependencies import dependencies, exceptions_of
from parcelflow.plans.sold import sold_typed
from parcelflow.session import run_folder


def column_dependencies(spark: SparkSession, root: str) -> DataFrame:
    """Which text columns of the sold history determine others, and how many rows break each rule."""
    return column_dependencies_job(spark, root, run_folder(spark, "column_dependencies"))


def column_dependencies_job(spark: SparkSession, root: str, out_dir: str) -> DataFrame:
    """Write the ``dependencies`` and their ``exceptions``, the values to look into; return the former."""
    texts = comparable_texts(sold_typed(spark, root))
    found = dependencies(texts, texts.columns)
    found.write.mode("overwrite").parquet(f"{out_dir}/dependencies")
    found = spark.read.schema(found.schema).parquet(f"{out_dir}/dependencies")
    exceptions_of(texts, found).write.mode("overwrite").parquet(f"{out_dir}/exceptions")
    return found


def comparable_texts(sold: DataFrame) -> DataFrame:
    """The text columns but the file name, trimmed and in lower case."""
    names = [c for c, kind in sold.dtypes if kind == "string" and c != "source_file"]
    return sold.select(*[F.lower(strip_text(c)).alias(c) for c in names])
