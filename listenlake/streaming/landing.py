"""Read a landing folder of raw lines as a stream.

Two layouts are accepted. ``parquet``: files holding ``line_id, landing_file, value``.
``text``: NDJSON files; the line is ``value`` and the file path is ``landing_file``.
Text lines get ``line_id`` per micro-batch: ``batch_id * 2^40`` plus the line's dense
position in the batch in arrival order (file path, then place in the file), so later
batches always sort after earlier ones.
The file source tracks whole files, so new data must arrive as new files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.schema import RAW_LINES
from listenlake.sources.ndjson import number_in_arrival_order


def read_landing_stream(spark: SparkSession, landing_dir: str, fmt: str = "parquet",
                        max_files_per_trigger: int | None = None) -> DataFrame:
    reader = spark.readStream
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if fmt == "parquet":
        return reader.schema(RAW_LINES).parquet(landing_dir)
    if fmt == "text":
        return reader.text(landing_dir).select("value", "_metadata")
    raise ValueError(f"unknown landing format {fmt!r}")


def with_line_ids(batch: DataFrame, batch_id: int) -> DataFrame:
    """Give a micro-batch of text lines increasing ``line_id`` values (see module docstring)."""
    if "line_id" in batch.columns:
        return batch
    tagged = batch.select(
        F.col("_metadata.file_path").alias("landing_file"), F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_seq"), F.regexp_replace("value", r"\r\z", "").alias("value"))
    return number_in_arrival_order(tagged, first_id=batch_id << 40)
