"""Keyed deduplication: one whole row per key, chosen deterministically.

Both helpers keep a whole row, never mixing columns of different rows. They rank inside a
window filtered to rank 1, which Spark plans as a ``WindowGroupLimit`` that drops losing
rows on the map side before the shuffle, so a hot key costs little more than a cold one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

LISTEN_KEY = ["user_name", "recording_msid", "listened_at"]


def first_per_key(df: DataFrame, key: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """The row with the smallest ``order`` per ``key`` (ties broken by the remaining columns)."""
    order_cols = [F.col(c) if isinstance(c, str) else c for c in order]
    named = {c for c in order if isinstance(c, str)}
    rest = [F.col(c).asc_nulls_first() for c in df.columns if c not in set(key) | named]
    w = Window.partitionBy(*key).orderBy(*order_cols, *rest)
    return df.withColumn("_rank", F.row_number().over(w)).where(F.col("_rank") == 1).drop("_rank")


def spread(deduplicated: DataFrame) -> DataFrame:
    """The same rows, spread evenly, for a join whose other side has hot keys.

    Spark splits a hot key only where both sides are shuffled for the join itself. A table
    deduplicated by the join key is already in place and would keep the hot key in one task.
    """
    return deduplicated.hint("rebalance")


def distinct_listens(listens: DataFrame) -> DataFrame:
    """Distinct ``(user_name, recording_msid, listened_at)``: a key stored twice counts once."""
    return listens.select(*LISTEN_KEY).dropDuplicates()


def listens_by_recording(listens: DataFrame) -> DataFrame:
    """Distinct listens, dealt out by user and recording: counts for each of these pairs need no other shuffle."""
    return listens.select(*LISTEN_KEY).repartition("user_name", "recording_msid").dropDuplicates()


def canonical_tracks(tracks: DataFrame) -> DataFrame:
    """One track row per ``recording_msid``: the earliest ``created_at``, then the smallest name."""
    return first_per_key(tracks, ["recording_msid"], [F.col("created_at").asc_nulls_last(),
                                                       F.col("track_name").asc_nulls_last()])
