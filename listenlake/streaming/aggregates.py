"""Running aggregates over the raw-line stream.

Lines are accepted or rejected as in ``parse_listen_lines``. A listen counts once over
the whole stream: ``dropDuplicates`` keeps the keys seen so far in the state store (no
watermark, so late events of any age still update old results), and a streaming
``groupBy().count()`` keeps the running counts. Per-user counts (one row per user) are
written in update mode: each batch writes the rows it changed under its batch id, and
the current result is the latest row per key. Per-day, per-hour and per-file counts are
small, so they are written in complete mode and the current result is the newest batch.
Counts of distinct users per period come from a second query that deduplicates
(user, period) pairs, because one streaming query cannot aggregate twice; the two
results are joined when read.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlake.operators.parse import parse_listen_lines, quarantine_bad_lines
from listenlake.streaming.landing import read_landing_stream

LISTEN_KEY = ["user_name", "recording_msid", "listened_at"]


def _accepted(lines: DataFrame) -> DataFrame:
    return parse_listen_lines(lines).select(*LISTEN_KEY)


def _run_update_query(counts: DataFrame, out_dir: str, checkpoint_dir: str, available_now: bool = True,
                      output_mode: str = "update") -> None:
    def write_batch(batch: DataFrame, batch_id: int) -> None:
        # A batch replayed after a crash appends the same rows again; readers keep one.
        batch.write.mode("append").parquet(f"{out_dir}/batch_id={batch_id:010d}")

    writer = (counts.writeStream.outputMode(output_mode).foreachBatch(write_batch)
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    writer.start().awaitTermination()


def latest_result(spark: SparkSession, out_dir: str, key: Sequence[str]) -> DataFrame:
    """The current result of an update-mode query: the row of the latest batch for each key."""
    df = spark.read.parquet(out_dir)
    w = Window.partitionBy(*key).orderBy(F.desc("batch_id"))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


def latest_complete_result(spark: SparkSession, out_dir: str) -> DataFrame:
    """The current result of a complete-mode query: the newest batch's rows only.

    Only the newest ``batch_id=`` folder is read, whatever the number of batches; a batch
    written twice after a replay holds the same rows twice, so rows are made distinct.
    """
    jvm_path = spark._jvm.org.apache.hadoop.fs.Path(out_dir)
    fs = jvm_path.getFileSystem(spark._jsc.hadoopConfiguration())
    names = [status.getPath().getName() for status in fs.listStatus(jvm_path)]
    newest = max(n for n in names if n.startswith("batch_id="))
    return spark.read.parquet(f"{out_dir}/{newest}").distinct()


def run_listen_counts_per_user(spark, landing_dir, out_dir, checkpoint_dir, fmt="parquet", max_files=1):
    lines = read_landing_stream(spark, landing_dir, fmt, max_files)
    counts = _accepted(lines).dropDuplicates(LISTEN_KEY).groupBy("user_name").agg(F.count(F.lit(1)).alias("listens"))
    _run_update_query(counts, f"{out_dir}/per_user", f"{checkpoint_dir}/per_user")
    return latest_result(spark, f"{out_dir}/per_user", ["user_name"]).select("user_name", "listens")


def _per_period(spark, landing_dir, out_dir, checkpoint_dir, fmt, max_files, period, period_cols):
    lines = read_landing_stream(spark, landing_dir, fmt, max_files)
    keyed = _accepted(lines).dropDuplicates(LISTEN_KEY).withColumns(period)
    listens = keyed.groupBy(*period_cols).agg(F.count(F.lit(1)).alias("listens"))
    _run_update_query(listens, f"{out_dir}/listens", f"{checkpoint_dir}/listens", output_mode="complete")
    lines2 = read_landing_stream(spark, landing_dir, fmt, max_files)
    users = (_accepted(lines2).withColumns(period).select("user_name", *period_cols)
             .dropDuplicates(["user_name", *period_cols]).groupBy(*period_cols).agg(F.count(F.lit(1)).alias("users")))
    _run_update_query(users, f"{out_dir}/users", f"{checkpoint_dir}/users", output_mode="complete")
    return (latest_complete_result(spark, f"{out_dir}/listens")
            .join(latest_complete_result(spark, f"{out_dir}/users"), period_cols))


def run_daily_active_users(spark, landing_dir, out_dir, checkpoint_dir, fmt="parquet", max_files=1):
    out = _per_period(spark, landing_dir, out_dir, checkpoint_dir, fmt, max_files,
                      {"date": F.col("listened_at").cast("date")}, ["date"])
    return out.select("date", F.col("users").alias("active_users"), "listens")


def run_hourly_listens(spark, landing_dir, out_dir, checkpoint_dir, fmt="parquet", max_files=1):
    start = F.date_trunc("hour", F.col("listened_at")).cast("timestamp_ntz")
    out = _per_period(spark, landing_dir, out_dir, checkpoint_dir, fmt, max_files, {"window_start": start},
                      ["window_start"])
    return out.select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 HOUR")).alias("window_end"),
                      "listens", F.col("users").alias("listeners"))


def run_reject_counts(spark, landing_dir, out_dir, checkpoint_dir, fmt="parquet", max_files=1):
    """Running rejected lines per landing file and reason; also writes the rejected lines.

    The rejected lines go to ``out_dir/quarantine`` through the file sink, whose commit
    log makes each batch's files appear exactly once.
    """
    lines = read_landing_stream(spark, landing_dir, fmt, max_files)
    rejects = quarantine_bad_lines(lines)
    (rejects.writeStream.format("parquet").option("path", f"{out_dir}/quarantine")
     .option("checkpointLocation", f"{checkpoint_dir}/quarantine").trigger(availableNow=True)
     .start().awaitTermination())
    lines2 = read_landing_stream(spark, landing_dir, fmt, max_files)
    counts = quarantine_bad_lines(lines2).groupBy("landing_file", "reason").agg(F.count(F.lit(1)).alias("lines"))
    _run_update_query(counts, f"{out_dir}/counts", f"{checkpoint_dir}/counts", output_mode="complete")
    return latest_complete_result(spark, f"{out_dir}/counts").select("landing_file", "reason", "lines")
