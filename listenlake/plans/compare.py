"""Reconcile the tables the two load profiles derive and report where they differ.

The line-loader rules run on raw lines, the bulk-loader rules on staged events. For
each of artists, releases, tracks and listens the two candidate tables are full-outer
joined on the key; a key found on one side only, or with different attribute values
(compared NULL-safely), is reported with the attributes that differ.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators.build import BUILDERS
from listenlake.operators.parse import parse_listen_lines
from listenlake.plans.ingest import bulk_candidates
from listenlake.schema import PRIMARY_KEYS, TABLES
from listenlake.session import configure_session
from listenlake.sources.tables import read_raw_lines, read_staged

COMPARED = ["artists", "releases", "tracks", "listens"]


def compare_tables(name: str, line_side: DataFrame, bulk_side: DataFrame) -> DataFrame:
    key = PRIMARY_KEYS[name]
    attrs = [f.name for f in TABLES[name].fields if f.name not in key and f.name != "created_at"]
    a = line_side.select(*key, *[F.col(c).alias(f"a_{c}") for c in attrs]).withColumn("_a", F.lit(True))
    b = bulk_side.select(*key, *[F.col(c).alias(f"b_{c}") for c in attrs]).withColumn("_b", F.lit(True))
    j = a.join(b, key, "full_outer")
    diffs = F.filter(F.array(*[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c)) for c in attrs]
                             or [F.lit(None).cast("string")]), lambda x: x.isNotNull())
    status = (F.when(F.col("_b").isNull(), F.lit("only_line_loader"))
              .when(F.col("_a").isNull(), F.lit("only_bulk_loader"))
              .when(F.size(diffs) > 0, F.lit("attributes_differ")))
    key_text = F.to_json(F.array(*[F.col(k).cast("string") for k in key]))
    return (j.select(F.lit(name).alias("table_name"), key_text.alias("key"), status.alias("status"),
                     F.when(F.col("_a").isNotNull() & F.col("_b").isNotNull(), diffs)
                     .otherwise(F.array().cast("array<string>")).alias("differing_columns"))
            .where(F.col("status").isNotNull()))


def compare_loader_profiles(lines: DataFrame, staged: DataFrame) -> DataFrame:
    """``table_name, key, status, differing_columns`` for every key the profiles disagree on."""
    accepted = parse_listen_lines(lines)
    bulk = bulk_candidates(staged)
    known = bulk["tracks"].select("recording_msid")
    bulk["listens"] = bulk["listens"].join(known, "recording_msid", "left_semi")
    parts = [compare_tables(n, BUILDERS[n](accepted), bulk[n]) for n in COMPARED]
    return reduce(lambda x, y: x.unionByName(y), parts)


def compare_loader_profiles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark = configure_session(spark)
    return compare_loader_profiles(read_raw_lines(spark, tables_dir), read_staged(spark, tables_dir))
