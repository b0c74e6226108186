"""Read NDJSON text files as raw lines with their arrival order.

Each line becomes ``line_id, landing_file, value``. Arrival order is the order of the
file paths (landing names sort by arrival), then the position in the file. Spark packs
file splits into tasks by size, so the scan order alone is not the arrival order: each
line is tagged at the scan with its file, the split's byte offset and a per-task
increasing id, and the lines are range-sorted on those three. ``line_id`` is then the
dense position in that order: a per-partition row count (one small row per partition)
gives each partition's offset, and ``monotonically_increasing_id`` (partition id in the
upper 31 bits, row number in the lower 33) gives the row's place in its partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlake.schema import RAW_LINES
from listenlake.session import scratch_root

_ROW_BITS = 33


def tag_scan_order(text_lines: DataFrame) -> DataFrame:
    """Tag lines of a text scan with file, split offset and scan position (before any shuffle)."""
    return text_lines.select(
        F.col("_metadata.file_path").alias("landing_file"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"),
        F.regexp_replace("value", r"\r\z", "").alias("value"))


def number_in_arrival_order(tagged: DataFrame, first_id: int = 0) -> DataFrame:
    """``line_id, landing_file, value`` with dense ids from ``first_id`` in arrival order.

    ``tagged`` comes from ``tag_scan_order``. The sorted lines are checkpointed to the
    shared checkpoint folder, so they are sorted once and a lost executor costs a re-read.
    """
    scratch_root(tagged.sparkSession)
    ordered = (tagged.orderBy("landing_file", "_block", "_seq")
               .select("landing_file", "value", F.spark_partition_id().alias("_part"),
                       F.monotonically_increasing_id().alias("_pos"))
               .checkpoint())
    counts = ordered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(
        Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"))
    row_in_part = F.col("_pos") - F.shiftleft(F.col("_part").cast("long"), _ROW_BITS)
    numbered = ordered.join(F.broadcast(offsets), "_part").select(
        (F.lit(first_id) + F.col("_offset") + row_in_part).cast("long").alias("line_id"), "landing_file", "value")
    return numbered.select(*[F.col(f.name).cast(f.dataType) for f in RAW_LINES.fields])


def read_ndjson_lines(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Raw lines of NDJSON files (blank lines included) in arrival order."""
    paths = [paths] if isinstance(paths, str) else list(paths)
    return number_in_arrival_order(tag_scan_order(spark.read.text(paths)))
