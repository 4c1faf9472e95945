"""From raw documents to token files.

Five stages, each over all documents that the one before it kept: drop junk, keep
one document of each near-duplicate group, drop documents with benchmark
passages, mix the sources to their target weights, and write token shards.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fieldtrials.llm import decontamination, mixing, quality, queries, simhash, token_shards
from fieldtrials.session import ship_package, stored
from fieldtrials.sources.tables import read_table


def good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    ship_package(spark)
    return quality.good_documents(docs)


def without_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The document with the smallest id of each near-duplicate group."""
    return simhash.one_per_group(docs, width=3, max_bits=2)


def without_benchmark_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without any item of the benchmark."""
    return decontamination.without_benchmark(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix takes them."""
    mixed = mixing.mix(docs, queries.mix_levels(), queries.MIX_WEIGHTS, max_epochs=queries.MIX_EPOCHS)
    return mixed.select(docs.columns)


def token_files(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in the token shards written from them."""
    return token_shards.read_token_shards(
        token_shards.write_token_shards(docs, queries.tokenizer_path(), queries.END_OF_DOCUMENT))


STAGES = [
    ("quality rules", good_quality),
    ("near duplicates", without_near_duplicates),
    ("benchmark decontamination", without_benchmark_passages),
    ("source mix", mixed_sources),
    ("token files", token_files),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the ``documents`` of a folder, each stored for the next."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
