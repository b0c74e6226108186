"""User activity over time: active users per day, week and month, new users, retention,
streaks, sessions and the hour-of-day profile.

Per-user windows only run over per-user-day summaries (at most one row per user and
day), so a user holding a third of all listens still yields a small window partition.
Sessions, which need every listen, are split by user and day and stitched across days.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlake.functions.times import month_start, ntz_epoch_seconds, week_start
from listenlake.operators.calendar import day_spine
from listenlake.operators.keys import distinct_listens
from listenlake.session import configure_session, scratch_root
from listenlake.sources.tables import read_listens


def _with_date(listens: DataFrame) -> DataFrame:
    return listens.withColumn("date", F.col("listened_at").cast("date"))


def _spine_from(counted: DataFrame, col: str, step: str) -> DataFrame:
    """Every period between the smallest and largest ``col`` of a small per-period table."""
    return day_spine(counted.select(col), col, step, col)


def daily_active_users(listens: DataFrame) -> DataFrame:
    """``date, active_users`` for every day from the first to the last listen, 0 allowed.

    The per-day counts (one row per day) are checkpointed, and the day spine is taken
    from them, so listens are read once.
    """
    scratch_root(listens.sparkSession)
    counted = (_with_date(listens).groupBy("date").agg(F.count_distinct("user_name").alias("active_users"))
               .checkpoint())
    return (_spine_from(counted, "date", "1 day").join(counted, "date", "left")
            .select("date", F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"))
            .orderBy("date"))


def _active_per_period(listens: DataFrame, period, step: str, out: str) -> DataFrame:
    scratch_root(listens.sparkSession)
    keyed = distinct_listens(listens).withColumn(out, period(F.col("listened_at").cast("date")))
    counted = keyed.groupBy(out).agg(F.count_distinct("user_name").alias("active_users"),
                                     F.count(F.lit(1)).alias("listens")).checkpoint()
    return (_spine_from(counted, out, step).join(counted, out, "left")
            .select(out, F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"),
                    F.coalesce("listens", F.lit(0)).cast("long").alias("listens"))
            .orderBy(out))


def weekly_active_users(listens: DataFrame) -> DataFrame:
    """``week_start (Monday), active_users, listens`` for every week in the history."""
    return _active_per_period(listens, week_start, "7 days", "week_start")


def monthly_active_users(listens: DataFrame) -> DataFrame:
    """``month (first day), active_users, listens`` for every month in the history."""
    return _active_per_period(listens, month_start, "1 month", "month")


def new_users_per_day(listens: DataFrame) -> DataFrame:
    """``date, new_users, total_users``: users whose first listen is that day, and the running total.

    Per user the first and last listen dates; per first date the new users and the latest
    last date. That table (one row per day) is checkpointed, and the spine runs from its
    first date to the latest listen date, so listens are read once. The running total is
    a window over the day spine, one row per day.
    """
    scratch_root(listens.sparkSession)
    d = F.col("listened_at").cast("date")
    per_user = listens.groupBy("user_name").agg(F.min(d).alias("date"), F.max(d).alias("_last"))
    counted = per_user.groupBy("date").agg(F.count(F.lit(1)).alias("new_users"),
                                           F.max("_last").alias("_last")).checkpoint()
    bounds = counted.agg(F.min("date").alias("lo"), F.max("_last").alias("hi"))
    spine = bounds.where(F.col("lo").isNotNull()).select(F.explode(F.sequence("lo", "hi")).alias("date"))
    filled = spine.join(counted.select("date", "new_users"), "date", "left").select(
        "date", F.coalesce("new_users", F.lit(0)).cast("long").alias("new_users"))
    running = Window.orderBy("date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.withColumn("total_users", F.sum("new_users").over(running).cast("long")).orderBy("date")


def hourly_listening_profile(listens: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """24 rows ``hour, listens, listeners`` over the whole history, zeros included."""
    spark = spark or listens.sparkSession
    counted = distinct_listens(listens).groupBy(F.hour("listened_at").alias("hour")).agg(
        F.count(F.lit(1)).alias("listens"), F.count_distinct("user_name").alias("listeners"))
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    return (hours.join(counted, "hour", "left")
            .select("hour", F.coalesce("listens", F.lit(0)).cast("long").alias("listens"),
                    F.coalesce("listeners", F.lit(0)).cast("long").alias("listeners"))
            .orderBy("hour"))


def longest_daily_streak_per_user(listens: DataFrame) -> DataFrame:
    """``user_name, streak_days, streak_start, streak_end``: longest run of consecutive active days.

    Consecutive days share ``date - row_number``; the window runs over user-days only.
    """
    days = _with_date(listens).select("user_name", "date").distinct()
    w = Window.partitionBy("user_name").orderBy("date")
    islands = days.withColumn("_g", F.date_sub("date", F.row_number().over(w)))
    runs = islands.groupBy("user_name", "_g").agg(F.count(F.lit(1)).cast("int").alias("streak_days"),
                                                  F.min("date").alias("streak_start"),
                                                  F.max("date").alias("streak_end"))
    best = runs.groupBy("user_name").agg(
        F.max(F.struct(F.col("streak_days"), F.negative(F.datediff("streak_start", F.lit("1970-01-01")))
                       .alias("_neg"), "streak_start", "streak_end")).alias("b"))
    return best.select("user_name", "b.streak_days", "b.streak_start", "b.streak_end")


def user_retention_cohorts(listens: DataFrame) -> DataFrame:
    """``cohort_week, week_offset, cohort_size, active_users, retention`` by first-listen week."""
    # Distinct (user, week) pairs are far fewer than listens; checkpointing them lets the
    # cohorts, the activity and the last week all read them instead of the listens.
    scratch_root(listens.sparkSession)
    weeks = _with_date(listens).select("user_name", week_start(F.col("date")).alias("week")).distinct().checkpoint()
    cohorts = weeks.groupBy("user_name").agg(F.min("week").alias("cohort_week"))
    sizes = cohorts.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
    last_week = weeks.agg(F.max("week")).scalar()
    grid = sizes.select(
        "cohort_week", "cohort_size",
        F.explode(F.sequence(F.lit(0), (F.datediff(last_week, "cohort_week") / 7).cast("int")))
        .alias("week_offset"))
    active = (weeks.join(cohorts, "user_name")
              .select("cohort_week", (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_offset"))
              .groupBy("cohort_week", "week_offset").agg(F.count(F.lit(1)).alias("active_users")))
    return (grid.join(active, ["cohort_week", "week_offset"], "left")
            .select("cohort_week", "week_offset", "cohort_size",
                    F.coalesce("active_users", F.lit(0)).cast("long").alias("active_users"))
            .withColumn("retention", F.col("active_users").cast("double") / F.col("cohort_size").cast("double"))
            .orderBy("cohort_week", "week_offset"))


def listening_sessions(listens: DataFrame, gap_minutes: int = 30) -> DataFrame:
    """``user_name, session_start, session_end, listens, tracks``; a gap over ``gap_minutes`` splits.

    Listens are clustered and sorted once by (user, day): the dedup, the in-day ordering, the
    per-day summary and the join back all reuse that order, so a task holds its listens once
    and a heavy user is spread over their days. Copies of a listen follow each other. A small per-user window over the day
    summaries decides whether each day's first listen opens a session (its predecessor is
    the previous active day's last listen) and carries the latest session start forward.
    """
    gap = gap_minutes * 60
    keyed = (listens.select("user_name", "recording_msid", "listened_at",
                            F.col("listened_at").cast("date").alias("date"))
             .repartition("user_name", "date"))
    day_w = Window.partitionBy("user_name", "date").orderBy("listened_at", "recording_msid")
    place = F.struct("listened_at", "recording_msid")
    keyed = keyed.withColumn("_before", F.lag(place).over(day_w)).where(~place.eqNullSafe(F.col("_before")))
    keyed = keyed.select("user_name", "date", "recording_msid", "listened_at", ntz_epoch_seconds(F.col("listened_at")).alias("_s"),
                         ntz_epoch_seconds(F.col("_before.listened_at")).alias("_prev"))
    in_day_start = F.when(F.col("_prev").isNotNull() & (F.col("_s") - F.col("_prev") > gap), F.col("_s"))
    days = keyed.groupBy("user_name", "date").agg(F.min("_s").alias("_first"), F.max("_s").alias("_last"),
                                                  F.max(in_day_start).alias("_in_day_last_start"))
    user_w = Window.partitionBy("user_name").orderBy("date")
    prev_last = F.lag("_last").over(user_w)
    days = days.withColumn("_first_start", F.when(prev_last.isNull() | (F.col("_first") - prev_last > gap),
                                                  F.col("_first")))
    days = days.withColumn("_day_last_start", F.coalesce("_in_day_last_start", "_first_start"))
    days = days.withColumn("_carry", F.max("_day_last_start").over(
        user_w.rowsBetween(Window.unboundedPreceding, -1)))
    keyed = keyed.join(days.select("user_name", "date", "_first_start", "_carry"), ["user_name", "date"])
    start = F.when(F.col("_prev").isNull(), F.col("_first_start")).otherwise(in_day_start)
    running = day_w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    keyed = keyed.withColumn("_session", F.coalesce(F.max(start).over(running), F.col("_carry")))
    return (keyed.groupBy("user_name", "_session")
            .agg(F.min("listened_at").alias("session_start"), F.max("listened_at").alias("session_end"),
                 F.count(F.lit(1)).alias("listens"), F.count_distinct("recording_msid").alias("tracks"))
            .select("user_name", "session_start", "session_end", "listens", "tracks"))


# Runners over a folder of stored tables.

def _listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_listens(configure_session(spark), tables_dir)


def daily_active_users_job(spark, tables_dir):
    return daily_active_users(_listens(spark, tables_dir))


def weekly_active_users_job(spark, tables_dir):
    return weekly_active_users(_listens(spark, tables_dir))


def monthly_active_users_job(spark, tables_dir):
    return monthly_active_users(_listens(spark, tables_dir))


def new_users_per_day_job(spark, tables_dir):
    return new_users_per_day(_listens(spark, tables_dir))


def hourly_listening_profile_job(spark, tables_dir):
    return hourly_listening_profile(_listens(spark, tables_dir), spark)


def longest_daily_streak_per_user_job(spark, tables_dir):
    return longest_daily_streak_per_user(_listens(spark, tables_dir))


def user_retention_cohorts_job(spark, tables_dir):
    return user_retention_cohorts(_listens(spark, tables_dir))


def listening_sessions_job(spark, tables_dir, gap_minutes: int = 30):
    return listening_sessions(_listens(spark, tables_dir), gap_minutes)
