"""Prepare a training corpus: five stages, each reading what the one before it wrote.

1. Language: drop documents whose language cannot be told.
2. Near duplicates: keep one document of each SimHash group.
3. Benchmark passages: drop documents that hold text of evaluation items.
4. Mix: repeat or leave out documents so that sources reach their target shares of words.
5. Shards: give every document its shard.

All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm import decontaminate, language_id, mixing, rendezvous, simhash
from listenlake.llm.stage import stage
from listenlake.sources.tables import table_path

SHARDS = 16


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with letters in a language that the labelled documents teach."""
    marked = language_id.label_languages(docs, language_id.train_language_model(docs), prefix="__found_")
    return marked.where(F.col("__found_lang_pred") != language_id.UNKNOWN).select(*[F.col(f"`{c}`") for c in docs.columns])


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document, that with the smallest id, of each group of SimHash near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_bits=3)


def remove_benchmark_text(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without ten consecutive words of any benchmark item."""
    return decontaminate.remove_contaminated(docs, spark.read.parquet(table_path(sf_dir, "benchmark")))


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Each document as often as the weighted mix of sources takes it."""
    return mixing.repeat_documents(docs)


def assign_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents with their shard."""
    return rendezvous.assign_shards(docs, [1.0] * SHARDS)


STAGES = [
    ("language", keep_known_languages),
    ("near duplicates", keep_one_of_each_group),
    ("benchmark passages", remove_benchmark_text),
    ("mix", mix_to_weights),
    ("shards", assign_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each stage's result is written before the next reads it."""
    docs = spark.read.parquet(table_path(sf_dir, "documents"))
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, sf_dir), f"corpus-{name.replace(' ', '-')}")
    return docs
