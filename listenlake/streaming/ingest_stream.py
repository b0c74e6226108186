"""Load raw lines continuously from a landing folder with the line-loader rules.

Each micro-batch runs ``ingest_validated`` against the warehouse: keys already stored
are skipped, so the first arrival wins across batches and a replayed batch (after a crash
between the append and the checkpoint commit) appends nothing. There is no watermark:
events of any age are loaded, and the stored tables are the dedup state. The streaming
checkpoint records which files were processed; a restart resumes after the last
committed batch. Batch ``N`` writes load ``S<N>`` in every table and its rejected lines
to ``quarantine/load_id=S<N>``.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.plans.ingest import ingest_validated
from listenlake.plans.warehouse import Warehouse
from listenlake.schema import LOADED_TABLES
from listenlake.streaming.landing import read_landing_stream, with_line_ids

STREAM_LOAD_PREFIX = "S"


def start_ingest_stream(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                        fmt: str = "parquet", max_files_per_trigger: int | None = 64,
                        available_now: bool = True, load: Callable[[DataFrame, str], None] | None = None):
    """Start the stream; with ``available_now`` it processes the files present, then stops.

    Each micro-batch is one load (a dozen small Spark jobs), so batches take many files
    (``max_files_per_trigger``) rather than one. ``load`` replaces ``ingest_validated``; it takes
    the lines of a batch and its load id.
    """
    load = load or (lambda lines, load_id: ingest_validated(spark, lines, warehouse, load_id=load_id))

    def load_batch(batch: DataFrame, batch_id: int) -> None:
        load(with_line_ids(batch, batch_id), f"{STREAM_LOAD_PREFIX}{batch_id:010d}")

    writer = (read_landing_stream(spark, landing_dir, fmt, max_files_per_trigger).writeStream
              .foreachBatch(load_batch).option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_rows_added(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """``table_name, rows_added``: rows the stream's batches appended, per table."""
    counts = [(name, warehouse.loaded_rows(name, STREAM_LOAD_PREFIX).count()) for name in LOADED_TABLES]
    return spark.createDataFrame(counts, "table_name string, rows_added long")


def ingest_incremental(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                       fmt: str = "parquet", max_files_per_trigger: int | None = 64) -> DataFrame:
    """Process every file now in ``landing_dir``, then return the stream's rows added per table."""
    query = start_ingest_stream(spark, landing_dir, warehouse, checkpoint_dir, fmt, max_files_per_trigger)
    query.awaitTermination()
    return stream_rows_added(spark, warehouse)


def quarantined(spark: SparkSession, warehouse: Warehouse) -> DataFrame:
    """Rejected lines the stream's batches wrote, with their reasons (a replayed batch once)."""
    df = spark.read.parquet(f"{warehouse.root}/quarantine")
    return (df.where(F.col("load_id").cast("string").startswith(STREAM_LOAD_PREFIX)).drop("load_id")
            .dropDuplicates(["line_id"]))
