"""A year in review for every user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.operators.keys import canonical_tracks, listens_by_recording, spread
from listenlake.session import configure_session, stage
from listenlake.sources.tables import read_table

_YEAR = ["user_name", "year"]


def _most(value: str) -> Column:
    """The ``value`` with the most plays ``n``; ties go to the smallest."""
    return F.min(F.struct((-F.col("n")).alias("n"), F.col(value).alias("value")))["value"]


def yearly_user_recap(listens: DataFrame, tracks: DataFrame, artists: DataFrame, track_tags: DataFrame) -> DataFrame:
    """One row per user and year with a listen: ``listens``, the favourite recording, artist and tag,
    the number of artists the user had never played before, and the busiest date.

    Listens are counted once per user, recording and year, with their days. The artist and the tags of
    recordings join these counts together, so no join sees single listens.
    """
    days = listens_by_recording(listens).groupBy("user_name", "recording_msid", F.col("listened_at").cast("date").alias("date")).agg(
        F.count(F.lit(1)).alias("n"))
    plays = stage(days.groupBy("user_name", F.year("date").alias("year"), "recording_msid").agg(
        F.sum("n").alias("n"), F.collect_list(F.struct("date", "n")).alias("days")), "played-years")
    busiest = plays.select(*_YEAR, F.inline("days")).groupBy(*_YEAR, "date").agg(F.sum("n").alias("n")).groupBy(*_YEAR).agg(
        F.sum("n").alias("listens"), _most("date").alias("busiest_date"))
    recordings = plays.groupBy(*_YEAR).agg(_most("recording_msid").alias("top_recording"))

    known = canonical_tracks(tracks).select("recording_msid", F.lit("artist").alias("kind"), F.col("artist_msid").alias("value"))
    tags = track_tags.select("recording_msid", F.lit("tag").alias("kind"), F.col("tag").alias("value")).where(
        F.col("tag").isNotNull()).distinct()
    credited = stage(plays.drop("days").join(spread(known.union(tags)), "recording_msid").groupBy(*_YEAR, "kind", "value").agg(
        F.sum("n").alias("n")), "played-artists-and-tags")
    of_artist = credited.where(F.col("kind") == "artist").withColumnRenamed("value", "artist_msid")
    favourite = of_artist.groupBy(*_YEAR).agg(_most("artist_msid").alias("top_artist"))
    names = spread(artists.groupBy("artist_msid").agg(F.min("artist_name").alias("top_artist_name")))
    favourite = favourite.join(names, F.col("top_artist") == F.col("artist_msid"), "left").drop("artist_msid")
    new = of_artist.groupBy("user_name", "artist_msid").agg(F.min("year").alias("year")).groupBy(*_YEAR).agg(
        F.count(F.lit(1)).alias("new_artists"))
    tagged = credited.where(F.col("kind") == "tag").groupBy(*_YEAR).agg(_most("value").alias("top_tag"))
    recap = busiest.join(recordings, _YEAR).join(favourite, _YEAR, "left").join(tagged, _YEAR, "left").join(new, _YEAR, "left")
    return recap.select(*_YEAR, "listens", "top_recording", "top_artist", "top_artist_name", "top_tag",
                        F.coalesce("new_artists", F.lit(0)).alias("new_artists"), "busiest_date")


def yearly_user_recap_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Year in review of every user over all stored listens."""
    spark = configure_session(spark)
    return yearly_user_recap(*(read_table(spark, tables_dir, name) for name in ("listens", "tracks", "artists", "track_tags")))
