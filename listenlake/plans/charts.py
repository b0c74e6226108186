"""Weekly track charts, and the map of recordings that are the same song.

Listens are reduced to one row per recording (and week) before anything is ranked or
joined, so hot recordings and users are collapsed by map-side aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlake.functions.times import week_start
from listenlake.operators.keys import canonical_tracks, distinct_listens, spread
from listenlake.session import configure_session, scratch_root
from listenlake.sources.tables import read_table


def weekly_track_chart(listens: DataFrame, tracks: DataFrame, k: int = 100) -> DataFrame:
    """Each week's ``k`` recordings with the most listeners, by week and position.

    ``previous_position`` is that of the calendar week before, NULL if the recording was not
    on that chart. ``peak_position`` and ``weeks_on_chart`` look back over all charts so far.
    """
    scratch_root(listens.sparkSession)
    counted = (distinct_listens(listens)
               .groupBy(week_start(F.col("listened_at").cast("date")).alias("week_start"), "recording_msid", "user_name")
               .agg(F.count(F.lit(1)).alias("n"))
               .groupBy("week_start", "recording_msid")
               .agg(F.count("user_name").alias("listeners"), F.sum("n").alias("listens")))
    best = Window.partitionBy("week_start").orderBy(F.desc("listeners"), F.desc("listens"), "recording_msid")
    # k rows a week: the names and the history below both read this instead of the listens.
    chart = counted.withColumn("position", F.row_number().over(best)).where(F.col("position") <= k).checkpoint()
    history = Window.partitionBy("recording_msid").orderBy("week_start")
    follows = F.lag("week_start").over(history) == F.date_sub("week_start", 7)
    names = canonical_tracks(tracks.join(chart, "recording_msid", "left_semi")).select("recording_msid", "track_name")
    return (chart.withColumn("previous_position", F.when(follows, F.lag("position").over(history)))
            .withColumn("peak_position", F.min("position").over(history))
            .withColumn("weeks_on_chart", F.row_number().over(history))
            .join(names, "recording_msid", "left")
            .select("week_start", "position", "recording_msid", "track_name", "listeners", "listens",
                    "previous_position", "peak_position", "weeks_on_chart")
            .orderBy("week_start", "position"))


def fold_name(name: Column) -> Column:
    """Lower case in any script, with single spaces between words and none around them."""
    return F.trim(F.regexp_replace(F.lower(name), r"(?U)\s+", " "))


def map_duplicate_recordings(tracks: DataFrame, artists: DataFrame, listens: DataFrame) -> DataFrame:
    """``recording_msid, main_msid, recordings, song_listens``: every recording with its song's main one.

    Recordings with equal folded titles and artist names are one song, and its most played
    recording is the main one. Without a title or an artist name, a recording stands alone.
    """
    scratch_root(tracks.sparkSession)
    played = distinct_listens(listens).groupBy("recording_msid").agg(F.count(F.lit(1)).alias("n"))
    names = artists.groupBy("artist_msid").agg(F.min("artist_name").alias("artist_name"))
    title, artist = fold_name(F.col("track_name")), fold_name(F.col("artist_name"))
    song = F.when((title != "") & (artist != ""), F.array(title, artist)).otherwise(F.array("recording_msid"))
    recordings = (canonical_tracks(tracks).select("recording_msid", "track_name", "artist_msid")
                  .join(played, "recording_msid", "left").join(spread(names), "artist_msid", "left")
                  .select("recording_msid", song.alias("song"), F.coalesce("n", F.lit(0)).alias("n")).checkpoint())
    songs = recordings.groupBy("song").agg(
        F.min_by("recording_msid", F.struct(-F.col("n"), "recording_msid")).alias("main_msid"),
        F.count(F.lit(1)).alias("recordings"), F.sum("n").alias("song_listens"))
    return recordings.join(spread(songs), "song").select("recording_msid", "main_msid", "recordings", "song_listens")


def weekly_track_chart_job(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    spark = configure_session(spark)
    return weekly_track_chart(read_table(spark, tables_dir, "listens"), read_table(spark, tables_dir, "tracks"), k)


def map_duplicate_recordings_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark = configure_session(spark)
    return map_duplicate_recordings(*[read_table(spark, tables_dir, n) for n in ("tracks", "artists", "listens")])
