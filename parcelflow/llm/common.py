"""What the corpus operators share: word rules, table access and written intermediates."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from parcelflow.session import run_folder

#: A word is a run of characters other than space, tab, line feed, VT, FF and CR.
WORD = r"[^\x20\x09-\x0D]+"
GAP = r"[\x20\x09-\x0D]+"


def documents(spark: SparkSession, root: str) -> DataFrame:
    return spark.read.parquet(f"{root.rstrip('/')}/documents.parquet")


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared checkpoint folder and read it back.

    This cuts the lineage: a lost executor costs at most the stage that reads the files.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def ascii_lower(text: Column) -> Column:
    """Lower-case A-Z only, leaving every other character as it is."""
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def words(text: Column) -> Column:
    """The words of a text as an array; null and blank texts have none."""
    parts = F.split(F.coalesce(text, F.lit("")), GAP)
    return F.array_remove(parts, "")


def text_slices(batches: Iterator[pa.RecordBatch], column: str = "text",
                max_bytes: int = 4 << 20) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    """Cut Arrow batches into slices of about ``max_bytes`` of text, each with its texts as
    UTF-8 bytes (null becomes empty). A slice holds one text at least, however long."""
    for batch in batches:
        texts = batch.column(column).cast(pa.large_binary())
        start, held = 0, 0
        for i, size in enumerate(pc.binary_length(texts).to_pylist()):
            size = size or 0
            if i > start and held + size > max_bytes:
                yield batch.slice(start, i - start), [x or b"" for x in texts.slice(start, i - start).to_pylist()]
                start, held = i, 0
            held += size
        if batch.num_rows > start:
            yield batch.slice(start), [x or b"" for x in texts.slice(start).to_pylist()]
