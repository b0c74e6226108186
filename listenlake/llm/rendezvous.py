"""Assign records to weighted shards by rendezvous hashing.

Every shard draws a number for a record's key, and the highest draw wins. Adding a shard
only adds one draw, so records either stay where they are or move to the new shard.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.llm.numbering import number_rows
from listenlake.llm.stage import stage
from listenlake.sources.tables import table_path


def shard_of(key: str | Column, weights: list[float]) -> Column:
    """The shard (from 0) of a key; shares of keys are in proportion to the weights.

    Equal keys, nulls among them, go to one shard. A shard of weight 0 gets nothing.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must not be negative, and one at least must be positive")
    key = F.col(key) if isinstance(key, str) else key
    draws = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            # 52 bits of the hash as a number strictly between 0 and 1.
            unit = (F.shiftrightunsigned(F.xxhash64(key, F.lit(shard)), 12).cast("double") + 0.5) / float(2**52)
            draws.append(F.struct((F.lit(-float(weight)) / F.log(unit)).alias("draw"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def assign_shards(docs: DataFrame, weights: list[float], key_col: str = "doc_id") -> DataFrame:
    """``docs`` with the ``shard`` of each record; no rows move. An existing column ``shard`` is replaced."""
    return docs.withColumn("shard", shard_of(F.col(f"`{key_col}`"), weights))


def document_shards_job(spark: SparkSession, tables_dir: str, shards: int = 16) -> DataFrame:
    """The shard and place of every document, and where it goes if a shard is added."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    placed = stage(docs.select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce("text", F.lit("")).cast("binary")).alias("text_crc32"), F.lit("key").alias("law"),
        shard_of("doc_id", [1.0] * shards).alias("shard"),
        shard_of("doc_id", [1.0] * (shards + 1)).alias("grown_shard")), "document-shards")
    return number_rows(placed, ["shard"], ["doc_id", "text_crc32"], "slot").select(
        "doc_id", "size", "text_crc32", "law", "shard", F.col("slot").cast("long"), "grown_shard")
