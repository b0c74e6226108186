"""Pairs of users who played much the same recordings.

Two sets can only be as similar as asked if they share one of their rarest members: all but
the most common ones, as many as the smallest allowed overlap. So users meet at the rare
recordings only, and one that everybody played brings nobody together. How many rare ones a
pair shares bounds its overlap, which drops most pairs before any whole set is compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlake.operators.keys import spread
from listenlake.session import configure_session, stage
from listenlake.sources.tables import read_listens

_SLACK = 1e-9  # keeps rounding from losing a pair just at the limit


def _at_least(x: Column) -> Column:
    return F.ceil(x - F.lit(_SLACK))


def similar_users_by_tracks(listens: DataFrame, similarity: float = 0.6, least_tracks: int = 20) -> DataFrame:
    """(user_a, user_b, est_jaccard) of all users with ``least_tracks`` recordings or more whose
    Jaccard similarity reaches ``similarity``. The similarity returned is exact."""
    played = stage(listens.select(F.col("user_name").alias("user"), "recording_msid").distinct(), "played")
    sizes = played.groupBy("user").agg(F.count(F.lit(1)).alias("size")).where(F.col("size") >= least_tracks)
    sets = stage(played.join(spread(sizes), "user"), "track-sets")
    heard = sets.groupBy("recording_msid").agg(F.count(F.lit(1)).alias("users"))
    rarest = Window.partitionBy("user").orderBy("users", "recording_msid")
    rest = _at_least(F.col("size") * similarity) - 1  # the common ones, at which no pair has to meet
    rare = stage(sets.join(spread(heard), "recording_msid").withColumn("place", F.row_number().over(rarest)).where(
        F.col("place") <= F.col("size") - rest).select("recording_msid", "user", "size", rest.alias("rest")), "rare-tracks")

    a, b = (rare.select("recording_msid", *[F.col(c).alias(f"{c}_{side}") for c in ("user", "size", "rest")]) for side in "ab")
    close = F.least("size_a", "size_b") >= similarity * F.greatest("size_a", "size_b") - _SLACK
    meeting = a.join(b, "recording_msid").where((F.col("user_a") < F.col("user_b")) & close)
    needed = _at_least((F.col("size_a") + F.col("size_b")) * (similarity / (1 + similarity)))
    pairs = stage(meeting.groupBy("user_a", "user_b", "size_a", "size_b", "rest_a", "rest_b").agg(F.count(F.lit(1)).alias("shared")).where(
        F.col("shared") + F.greatest("rest_a", "rest_b") >= needed).select("user_a", "user_b", "size_a", "size_b"), "user-pairs")

    asked = pairs.select(F.col("user_a").alias("user")).union(pairs.select("user_b")).distinct()
    whole = stage(sets.join(spread(asked), "user", "left_semi").groupBy("user").agg(
        F.collect_list(F.xxhash64("recording_msid")).alias("tracks")), "compared-sets")
    first, second = (whole.select(F.col("user").alias(f"user_{side}"), F.col("tracks").alias(f"tracks_{side}")) for side in "ab")
    overlap = F.size(F.array_intersect("tracks_a", "tracks_b"))
    jaccard = overlap / (F.col("size_a") + F.col("size_b") - overlap)
    return pairs.join(first, "user_a").join(second, "user_b").select("user_a", "user_b", jaccard.alias("est_jaccard")).where(
        F.col("est_jaccard") >= similarity - _SLACK)


def similar_users_by_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Similar users over all stored listens."""
    return similar_users_by_tracks(read_listens(configure_session(spark), tables_dir))
