"""Learned scores over listening: user churn and tag suggestions for untagged tracks.

Both build per-key features with aggregations (map-side partial first, so a hot user or
recording is one partial row per task) and learn or score with distributed Spark code.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlake.operators.keys import canonical_tracks, distinct_listens, listens_by_recording, spread
from listenlake.session import configure_session, stage
from listenlake.sources.tables import read_listens, read_table

CHURN_FEATURES = ["log_listens", "active_days", "days_since_last", "days_since_first", "log_tracks",
                  "recent_7", "recent_30", "listens_per_day"]


def user_activity_features(listens: DataFrame, as_of: dt.date) -> DataFrame:
    """Per user, activity features from listens before ``as_of`` (a date).

    The sketch that estimates a user's recordings takes some kB, so there is one for each user, not for each day.
    """
    cut = F.lit(as_of)
    earlier = listens.where(F.col("listened_at").cast("date") < cut)
    days = distinct_listens(earlier).groupBy("user_name", F.col("listened_at").cast("date").alias("d")).agg(F.count(F.lit(1)).alias("n"))
    since = lambda k: F.sum(F.when(F.col("d") >= F.date_sub(cut, k), F.col("n")).otherwise(0))
    active = days.groupBy("user_name").agg(
        F.sum("n").alias("n"), F.count(F.lit(1)).alias("active_days"), F.max("d").alias("last_day"), F.min("d").alias("first_day"),
        since(7).alias("recent_7"), since(30).alias("recent_30"))
    tracks = earlier.groupBy(F.col("user_name").alias("_user")).agg(F.approx_count_distinct("recording_msid", 0.02).alias("tracks"))
    agg = active.join(tracks, F.col("user_name").eqNullSafe(F.col("_user")))
    return agg.select(
        "user_name", "last_day",
        F.log1p("n").alias("log_listens"), F.col("active_days").cast("double"),
        F.datediff(cut, "last_day").cast("double").alias("days_since_last"),
        F.datediff(cut, "first_day").cast("double").alias("days_since_first"),
        F.log1p("tracks").alias("log_tracks"), F.col("recent_7").cast("double"), F.col("recent_30").cast("double"),
        (F.col("n") / F.col("active_days")).cast("double").alias("listens_per_day"))


def churn_training_set(listens: DataFrame, as_of: dt.date, horizon_days: int = 30) -> DataFrame:
    """Features before ``as_of`` and ``label`` 1.0 when the user has no listen in the next horizon."""
    later = (listens.where((F.col("listened_at") >= F.lit(as_of).cast("timestamp_ntz"))
                           & (F.col("listened_at") < F.lit(as_of + dt.timedelta(days=horizon_days)).cast("timestamp_ntz")))
             .select("user_name").distinct().withColumn("_active", F.lit(True)))
    feats = user_activity_features(listens, as_of)
    return feats.join(later, "user_name", "left").withColumn(
        "label", F.when(F.col("_active"), F.lit(0.0)).otherwise(F.lit(1.0))).drop("_active")


def churn_pipeline() -> Pipeline:
    return Pipeline(stages=[
        VectorAssembler(inputCols=CHURN_FEATURES, outputCol="raw"),
        StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True),
        LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01),
    ])


def history_end(listens: DataFrame) -> dt.date:
    """The last listen date plus one day: the first day without data."""
    last = listens.agg(F.max("listened_at").cast("date").alias("d")).first()["d"]
    return last + dt.timedelta(days=1)


def predict_user_churn(listens: DataFrame, horizon_days: int = 30) -> DataFrame:
    """``user_name, churn_probability, days_since_last, last_listen_date`` for every user.

    The model learns from the history cut ``horizon_days`` before its end (features
    before the cut, label: no listen in the following horizon) and then scores features
    over the whole history: the chance of no listen in the next ``horizon_days``. A history
    no longer than the horizon teaches nothing: its users get a NULL probability. Without
    listens there are no rows.
    """
    first = listens.agg(F.min("listened_at").cast("date")).first()[0]
    end = history_end(listens) if first else dt.date(1970, 1, 1)
    scored, chance = user_activity_features(listens, end), F.lit(None).cast("double")
    cut = end - dt.timedelta(days=horizon_days)
    if first and first < cut:
        scored = churn_pipeline().fit(stage(churn_training_set(listens, cut, horizon_days), "churn-training")).transform(scored)
        chance = vector_to_array("probability")[1]
    return scored.select("user_name", chance.alias("churn_probability"),
                         F.col("days_since_last").cast("int").alias("days_since_last"),
                         F.col("last_day").alias("last_listen_date"))


def suggest_tags_for_untagged_tracks(listens: DataFrame, tracks: DataFrame, track_tags: DataFrame,
                                     k: int = 3) -> DataFrame:
    """``recording_msid, rank, tag, score``: up to ``k`` tags for each untagged recording.

    An untagged recording (one with listens and no tag) gets the tags that its artist's other
    recordings carry. A tag scores the share of the artist's tagged listening that it covers,
    where a recording counts by its distinct listeners. Ties go to the tag in code-point
    order. Tags are ranked once for each artist, so the work grows with the recordings.
    """
    listeners = listens.select("user_name", "recording_msid").distinct().groupBy("recording_msid").agg(
        F.count(F.lit(1)).alias("listeners"))
    heard = listeners.join(canonical_tracks(tracks).select("recording_msid", "artist_msid"), "recording_msid")
    tags = track_tags.where(F.col("tag").isNotNull()).select("recording_msid", "tag").distinct()
    tagged = tags.select("recording_msid").distinct()
    per_artist = heard.join(tagged, "recording_msid", "left_semi").groupBy("artist_msid").agg(
        F.sum("listeners").alias("_total"))
    scored = heard.join(tags, "recording_msid").groupBy("artist_msid", "tag").agg(F.sum("listeners").alias("_sum")).join(
        per_artist, "artist_msid").select("artist_msid", "tag", (F.col("_sum") / F.col("_total")).alias("score"))
    w = Window.partitionBy("artist_msid").orderBy(F.desc("score"), "tag")
    best = scored.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return heard.join(tagged, "recording_msid", "left_anti").join(spread(best), "artist_msid").select(
        "recording_msid", F.col("rank").cast("int"), "tag", "score")


def predict_user_churn_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return predict_user_churn(read_listens(configure_session(spark), tables_dir))


def suggest_tags_for_untagged_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark = configure_session(spark)
    return suggest_tags_for_untagged_tracks(read_listens(spark, tables_dir), read_table(spark, tables_dir, "tracks"),
                                            read_table(spark, tables_dir, "track_tags"))


def recommend_tracks_for_users(listens: DataFrame, tracks: DataFrame, k: int = 10) -> DataFrame:
    """``user_name, rank, recording_msid, score``: up to ``k`` unplayed recordings per user.

    The model learned from all users is each recording's popularity (distinct listeners)
    within its artist; a user's taste is their share of listens per artist they played. A
    candidate scores ``share * ln(1 + listeners)``.

    A user who played ``p`` recordings of an artist has an unplayed one among its first ``p + 1``,
    if it has so many. The ``k``-th best of these sure scores is the least that can make the list:
    artists whose most popular recording scores less are left out. For the others the first
    ``k + p`` recordings can hold the user's best, so exactly those are looked up.
    """
    artist_of = spread(canonical_tracks(tracks).select("recording_msid", "artist_msid"))
    played = stage(listens_by_recording(listens).groupBy("user_name", "recording_msid").agg(F.count(F.lit(1)).alias("n"))
                   .join(artist_of, "recording_msid"), "played-recordings")
    popularity = played.groupBy("artist_msid", "recording_msid").agg(F.count(F.lit(1)).alias("listeners"))
    by_artist = Window.partitionBy("artist_msid").orderBy(F.desc("listeners"), "recording_msid")
    ranked = stage(popularity.select("*", F.row_number().over(by_artist).cast("long").alias("pos"),
                                     F.first("listeners").over(by_artist).alias("most")), "popular-recordings")

    per_ua = played.groupBy("user_name", "artist_msid").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("played"))
    taste = (per_ua.withColumn("pos", F.col("played") + 1).join(ranked.drop("recording_msid"), ["artist_msid", "pos"], "left")
             .withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("user_name")))
             .withColumn("sure", F.col("share") * F.log1p("listeners")))
    surest = Window.partitionBy("user_name").orderBy(F.desc("sure")).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing)
    # Without a sure score the user has played all recordings of the artist.
    hopeful = taste.withColumn("least", F.coalesce(F.nth_value("sure", k).over(surest), F.lit(0.0))).where(
        F.col("sure").isNotNull() & (F.col("share") * F.log1p("most") >= F.col("least")))
    wanted = hopeful.select("user_name", "artist_msid", "share", "least",
                            F.explode(F.sequence(F.lit(1), F.col("played") + F.lit(k))).alias("pos"))
    candidates = (wanted.join(ranked, ["artist_msid", "pos"]).withColumn("score", F.col("share") * F.log1p("listeners"))
                  .where(F.col("score") >= F.col("least"))
                  .join(played.select("user_name", "recording_msid"), ["user_name", "recording_msid"], "left_anti"))
    best = Window.partitionBy("user_name").orderBy(F.desc("score"), "recording_msid")
    return (candidates.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("user_name", F.col("rank").cast("int"), "recording_msid", "score"))


def recommend_tracks_for_users_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    spark = configure_session(spark)
    return recommend_tracks_for_users(read_listens(spark, tables_dir), read_table(spark, tables_dir, "tracks"))
