"""Tracks, artists and tags seen through listening: top lists, summaries, the wide
enriched listen table and per-artist daily listeners.

A recording's track row is its earliest-stored ``tracks`` row (``canonical_tracks``).
Listens are aggregated to one row per recording (or per recording and user) before they
meet the track table, so the join sees distinct recordings, not every listen, and the
hot recordings are already collapsed by map-side partial aggregation. Only
``listens_enriched``, which returns every listen, joins at listen grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlake.operators.keys import canonical_tracks, distinct_listens, spread
from listenlake.session import configure_session
from listenlake.sources.tables import read_table


def _track_artist(tracks: DataFrame) -> DataFrame:
    return spread(canonical_tracks(tracks).select("recording_msid", "artist_msid"))


def top_tracks(listens: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """``recording_msid, track_name, listens, listeners``: the ``k`` most played recordings."""
    counted = distinct_listens(listens).groupBy("recording_msid").agg(
        F.count(F.lit(1)).alias("listens"), F.count_distinct("user_name").alias("listeners"))
    top = counted.orderBy(F.desc("listens"), "recording_msid").limit(k)
    names = canonical_tracks(tracks.join(top, "recording_msid", "left_semi")).select("recording_msid", "track_name")
    return (top.join(names, "recording_msid", "left")
            .select("recording_msid", "track_name", "listens", "listeners")
            .orderBy(F.desc("listens"), "recording_msid"))


def _per_artist_user(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    per_rec_user = distinct_listens(listens).groupBy("recording_msid", "user_name").agg(
        F.count(F.lit(1)).alias("n"))
    return per_rec_user.join(_track_artist(tracks), "recording_msid").groupBy("artist_msid", "user_name").agg(
        F.sum("n").alias("n"))


def top_artists(listens: DataFrame, tracks: DataFrame, artists: DataFrame, k: int = 10) -> DataFrame:
    """``artist_msid, artist_name, listens, listeners``: the ``k`` most played artists."""
    per_artist = _per_artist_user(listens, tracks).groupBy("artist_msid").agg(
        F.sum("n").cast("long").alias("listens"), F.count(F.lit(1)).alias("listeners"))
    top = per_artist.orderBy(F.desc("listens"), "artist_msid").limit(k)
    names = artists.groupBy("artist_msid").agg(F.min("artist_name").alias("artist_name"))
    return (top.join(names, "artist_msid", "left")
            .select("artist_msid", "artist_name", "listens", "listeners")
            .orderBy(F.desc("listens"), "artist_msid"))


def user_top_artists(listens: DataFrame, tracks: DataFrame, k: int = 3) -> DataFrame:
    """``user_name, rank, artist_msid, listens``: each user's ``k`` most played artists."""
    per = _per_artist_user(listens, tracks)
    w = Window.partitionBy("user_name").orderBy(F.desc("n"), "artist_msid")
    return (per.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select("user_name", F.col("rank").cast("int"), "artist_msid", F.col("n").cast("long").alias("listens")))


def top_tags(listens: DataFrame, track_tags: DataFrame, k: int = 20) -> DataFrame:
    """``tag, listens, recordings``: tags by listens, each listen once per tag of its recording."""
    per_rec = distinct_listens(listens).groupBy("recording_msid").agg(F.count(F.lit(1)).alias("n"))
    tags = track_tags.select("recording_msid", "tag").where(F.col("tag").isNotNull()).distinct()
    per_tag = per_rec.join(tags, "recording_msid").groupBy("tag").agg(
        F.sum("n").cast("long").alias("listens"), F.count(F.lit(1)).alias("recordings"))
    return per_tag.orderBy(F.desc("listens"), "tag").limit(k)


def track_listen_summary(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per recording in listens: ``track_name, listens, listeners, first_listen, last_listen``."""
    counted = distinct_listens(listens).groupBy("recording_msid").agg(
        F.count(F.lit(1)).alias("listens"), F.count_distinct("user_name").alias("listeners"),
        F.min("listened_at").alias("first_listen"), F.max("listened_at").alias("last_listen"))
    names = canonical_tracks(tracks).select("recording_msid", "track_name")
    return counted.join(names, "recording_msid", "left").select(
        "recording_msid", "track_name", "listens", "listeners", "first_listen", "last_listen")


def user_listening_summary(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """Per user: ``listens, tracks, artists, active_days, first_listen, last_listen``.

    One scan: distinct listens are reduced to one row per (user, recording, day), which
    then meets the track table for the artist, and one per-user aggregation counts the
    distinct recordings, artists and days.
    """
    per = (distinct_listens(listens)
           .groupBy("user_name", "recording_msid", F.col("listened_at").cast("date").alias("d"))
           .agg(F.count(F.lit(1)).alias("n"), F.min("listened_at").alias("lo"), F.max("listened_at").alias("hi")))
    with_artist = per.join(_track_artist(tracks), "recording_msid", "left")
    return with_artist.groupBy("user_name").agg(
        F.sum("n").cast("long").alias("listens"), F.count_distinct("recording_msid").alias("tracks"),
        F.count_distinct("artist_msid").alias("artists"), F.count_distinct("d").alias("active_days"),
        F.min("lo").alias("first_listen"), F.max("hi").alias("last_listen"))


def listens_enriched(listens: DataFrame, tracks: DataFrame, artists: DataFrame, releases: DataFrame) -> DataFrame:
    """Every distinct listen with its track, artist and release attributes (NULL when missing)."""
    t = canonical_tracks(tracks).select("recording_msid", "track_name", "artist_msid", "release_msid", "tracknumber")
    a = artists.groupBy("artist_msid").agg(F.min("artist_name").alias("artist_name"))
    r = releases.groupBy("release_msid").agg(F.min_by("release_name", "created_at").alias("release_name"))
    return (distinct_listens(listens).join(spread(t), "recording_msid", "left")
            .join(spread(a), "artist_msid", "left").join(spread(r), "release_msid", "left")
            .select("user_name", "recording_msid", "listened_at", "track_name", "artist_msid", "release_msid",
                    "tracknumber", "artist_name", "release_name"))


def artist_daily_listeners(listens: DataFrame, tracks: DataFrame) -> DataFrame:
    """``artist_msid, date, listeners, listens`` for listens whose recording has a track row."""
    per = (distinct_listens(listens)
           .groupBy("recording_msid", F.col("listened_at").cast("date").alias("date"), "user_name")
           .agg(F.count(F.lit(1)).alias("n")))
    return (per.join(_track_artist(tracks), "recording_msid")
            .groupBy("artist_msid", "date").agg(F.count_distinct("user_name").alias("listeners"),
                                                F.sum("n").cast("long").alias("listens")))


# Runners over a folder of stored tables.

def _t(spark, tables_dir, *names):
    spark = configure_session(spark)
    return [read_table(spark, tables_dir, n) for n in names]


def top_tracks_job(spark: SparkSession, tables_dir: str, k: int = 10):
    return top_tracks(*_t(spark, tables_dir, "listens", "tracks"), k)


def top_artists_job(spark: SparkSession, tables_dir: str, k: int = 10):
    return top_artists(*_t(spark, tables_dir, "listens", "tracks", "artists"), k)


def user_top_artists_job(spark: SparkSession, tables_dir: str, k: int = 3):
    return user_top_artists(*_t(spark, tables_dir, "listens", "tracks"), k)


def top_tags_job(spark: SparkSession, tables_dir: str, k: int = 20):
    return top_tags(*_t(spark, tables_dir, "listens", "track_tags"), k)


def track_listen_summary_job(spark: SparkSession, tables_dir: str):
    return track_listen_summary(*_t(spark, tables_dir, "listens", "tracks"))


def user_listening_summary_job(spark: SparkSession, tables_dir: str):
    return user_listening_summary(*_t(spark, tables_dir, "listens", "tracks"))


def listens_enriched_job(spark: SparkSession, tables_dir: str):
    return listens_enriched(*_t(spark, tables_dir, "listens", "tracks", "artists", "releases"))


def artist_daily_listeners_job(spark: SparkSession, tables_dir: str):
    return artist_daily_listeners(*_t(spark, tables_dir, "listens", "tracks"))
