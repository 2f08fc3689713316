"""A corpus cleaned and packed for training, stage by stage.

Each stage takes what the one before kept. Its result is written as Parquet
and read again, so that a stage never repeats earlier ones."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pagetrail.llm import host_rules, importance, packing, simhash
from pagetrail.llm.token_files import tokenizer_json
from pagetrail.sources.stored import keep
from pagetrail.sources.tables import read_table


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that importance resampling does not draw."""
    return importance.keep_drawn(docs, read_table(spark, sf_dir, "labels"))


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, or whose host does."""
    return host_rules.keep_good(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies."""
    return simhash.keep_first(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the remaining documents into training sequences. Workers are shared
    with the other stages, so they remember fewer words."""
    return packing.pack_documents(docs, tokenizer_json(name="word_bpe_49k.json"), cached_words=200_000)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", quality_rules),
    ("near-duplicate removal", near_dedup),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
