"""Relational building blocks of the reports, usable on their own.

Each is one step the reports are made of: a global distinct count, the date bounds and
day spine of the history, the listen-to-track join, the trailing-window day join, the
anti-join of a load's candidates against stored keys, and the first row per group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators.build import build_listens
from listenlake.operators.calendar import day_spine, trailing_window_days
from listenlake.operators.keys import canonical_tracks, spread
from listenlake.operators.parse import parse_listen_lines
from listenlake.plans.warehouse import Warehouse
from listenlake.session import configure_session, fresh_dir
from listenlake.sources.tables import read_listens, read_raw_lines, read_tracks


def distinct_users(listens: DataFrame) -> DataFrame:
    """One row, ``user_count``: exact distinct users (0 for no rows)."""
    return listens.agg(F.count_distinct("user_name").alias("user_count"))


def date_bounds(listens: DataFrame) -> DataFrame:
    """One row, ``first_date, last_date``: the UTC dates of the first and last listen."""
    d = F.col("listened_at").cast("date")
    return listens.agg(F.min(d).alias("first_date"), F.max(d).alias("last_date"))


def date_spine(listens: DataFrame) -> DataFrame:
    """``date``: every day from the first to the last listen date."""
    return day_spine(listens.select(F.col("listened_at").cast("date").alias("date")), "date").orderBy("date")


def join_listens_tracks(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Stored listens with a track row, each with its title: an inner many-to-one join."""
    titles = spread(canonical_tracks(tracks).select("recording_msid", "track_name"))
    return listens.join(titles, "recording_msid").select("user_name", "recording_msid", "listened_at", "track_name")


def range_join_days(listens: DataFrame, window_days: int = 7) -> DataFrame:
    """``date, user_name``: each day with every user active in its trailing window.

    A day with no activity in its window keeps one row with a NULL user. Each (user, day) is
    expanded to the days whose window holds it. Only the distinct days meet the calendar, so
    no task holds all users of a day.
    """
    pairs = listens.select("user_name", F.col("listened_at").cast("date").alias("d")).distinct()
    active = pairs.select("user_name", trailing_window_days(F.col("d"), window_days).alias("date")).distinct()
    spine = day_spine(pairs.withColumnRenamed("d", "date"), "date")
    last = listens.agg(F.max(F.col("listened_at").cast("date"))).scalar()
    inside = active.where(F.col("date") <= last).select("date", "user_name")
    idle = spine.join(active.select("date").distinct(), "date", "left_anti")
    return inside.unionByName(idle.select("date", F.lit(None).cast("string").alias("user_name")))


def first_per_group(listens: DataFrame) -> DataFrame:
    """Each user's earliest listen: ``user_name, recording_msid, listened_at`` (ties by recording)."""
    best = listens.groupBy("user_name").agg(F.min(F.struct("listened_at", "recording_msid")).alias("b"))
    return best.select("user_name", "b.recording_msid", "b.listened_at")


def anti_join_existing(spark: SparkSession, lines: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Listens derived from ``lines`` whose key is not stored yet (what a load would append)."""
    return warehouse.new_rows("listens", build_listens(parse_listen_lines(lines)))


def distinct_users_job(spark, tables_dir):
    return distinct_users(read_listens(configure_session(spark), tables_dir))


def date_bounds_job(spark, tables_dir):
    return date_bounds(read_listens(configure_session(spark), tables_dir))


def date_spine_job(spark, tables_dir):
    return date_spine(read_listens(configure_session(spark), tables_dir))


def join_listens_tracks_job(spark, tables_dir):
    spark = configure_session(spark)
    return join_listens_tracks(read_listens(spark, tables_dir), read_tracks(spark, tables_dir))


def range_join_days_job(spark, tables_dir):
    return range_join_days(read_listens(configure_session(spark), tables_dir))


def first_per_group_job(spark, tables_dir):
    return first_per_group(read_listens(configure_session(spark), tables_dir))


def anti_join_existing_job(spark, tables_dir):
    spark = configure_session(spark)
    wh = Warehouse(spark, fresh_dir(spark, "warehouse"), base_dir=tables_dir)
    return anti_join_existing(spark, read_raw_lines(spark, tables_dir), wh)
