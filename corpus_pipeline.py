"""The corpus pipeline: from raw documents to shuffled training shards.

Each stage takes the session, the documents that the stage before it kept, and the folder of the
tables; it returns documents with the same columns. The last one adds the shard and the slot.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from parcelflow.llm import decontamination, mixing, quality, sharding, simhash
from parcelflow.llm.common import documents, written

N_SHARDS = 40


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop texts that are too short, repetitive or mostly boilerplate."""
    return quality.good_documents(docs, quality.line_labeller(spark, sf_dir, docs))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group of near duplicates."""
    return simhash.first_of_each_group(docs, shingle_words=simhash.SHINGLE_WORDS, max_bits=simhash.MAX_BITS)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain passages of the benchmark."""
    return decontamination.without_contaminated(docs, decontamination.read_benchmark(spark, sf_dir))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source as often as its target weight asks for, repeating documents where needed."""
    return mixing.mixed_documents(docs, preference=mixing.fuller_texts(docs["text"]))


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Put the mix into shards in random order."""
    return sharding.shard_documents(docs, N_SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality rules", keep_good_texts),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_passages),
    ("source mix", mix_sources),
    ("shards", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents, each result written before the next stage reads it."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = written(stage(spark, docs, sf_dir), f"pipeline/{name.replace(' ', '-')}")
    return docs
