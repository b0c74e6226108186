"""Bulk loads of raw lines through a staging area that grows with every run.

``stage_new_lines`` reads the lines that arrived since the last run with a schema inferred from
them and stores them as one more part of the staging area. Parts keep their own schemas, so a
new field or type in later lines changes nothing stored. A log has the lines of each landing
file as they were when staged. Only files that differ from it are looked into line by line.

``load_staged`` loads the parts that no finished load has taken yet. Events whose track is
still unknown wait for later loads, which may bring it.
"""

from __future__ import annotations

import datetime as dt
import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.functions.ids import is_lower_uuid
from listenlake.operators.keys import spread
from listenlake.plans.ingest import ingest_bulk
from listenlake.plans.versions import current_version, new_version, path_exists, record_version
from listenlake.plans.warehouse import Warehouse
from listenlake.schema import LOADED_TABLES
from listenlake.session import configure_session, fresh_dir
from listenlake.sources.inferred import inferred_events, scan_ndjson_inferred
from listenlake.sources.tables import read_raw_lines

_LOG = "landing_file string, lines long, mark long, part string"


def _rows(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def _parts(spark: SparkSession, root: str, log: str) -> set[str]:
    """The parts that a log names; one for each run that found new lines."""
    return {r[0] for r in _rows(spark, f"{root}/{log}", "part string").distinct().collect()}


def stage_new_lines(lines: DataFrame, root: str) -> str | None:
    """Stage the lines that are not staged yet under ``root``; returns the new part, or None.

    Lines are told apart by landing file and ``line_id``. A run that stops before its log is
    written leaves a part that no load reads, and the next run stages its lines again.
    """
    spark, part = lines.sparkSession, f"P{uuid.uuid4().hex[:16]}"
    log = _rows(spark, f"{root}/staging-log", _LOG)
    files = lines.groupBy("landing_file").agg(F.count(F.lit(1)).alias("lines"), F.bit_xor(F.xxhash64("line_id")).alias("mark"))
    found = f"{root}/_runs/{part}/files"
    files.join(log.drop("part"), ["landing_file", "lines", "mark"], "left_anti").withColumn("part", F.lit(part)).write.parquet(found)
    changed = spark.read.schema(_LOG).parquet(found)
    if changed.isEmpty():
        return None
    new = lines.join(spread(changed.select("landing_file")), "landing_file", "left_semi")
    grown = spread(changed.select("landing_file").join(log, "landing_file", "left_semi"))
    earlier = [f"{root}/staged/{name}/lines" for name in sorted(_parts(spark, root, "staging-log"))]
    if earlier:
        known = spark.read.schema("landing_file string, line_id long").parquet(*earlier).join(grown, "landing_file", "left_semi")
        new = new.join(known, ["landing_file", "line_id"], "left_anti")
    # What the schema is inferred from is what is stored, and both are read from here.
    new.select("landing_file", "line_id", "value").write.parquet(f"{root}/_runs/{part}/lines")
    new = spark.read.parquet(f"{root}/_runs/{part}/lines")
    new.select("landing_file", "line_id").write.parquet(f"{root}/staged/{part}/lines")
    scan_ndjson_inferred(new).write.parquet(f"{root}/staged/{part}/events")
    changed.write.mode("append").parquet(f"{root}/staging-log")
    return part


def load_staged(warehouse: Warehouse, load_time: dt.datetime | None = None) -> DataFrame:
    """Load what is staged and not loaded yet by the bulk rules, with tags; returns ``table_name, rows_added``."""
    spark, root = warehouse.spark, warehouse.root
    parts = sorted(_parts(spark, root, "staging-log") - _parts(spark, root, "staging-loads"))
    if not parts:
        return spark.createDataFrame([(name, 0) for name in LOADED_TABLES], "table_name string, rows_added long")
    events = [inferred_events(spark.read.parquet(f"{root}/staged/{part}/events")) for part in parts]
    waiting = current_version(spark, root, "waiting-events")
    if waiting:
        events.append(spark.read.schema(events[0].schema).parquet(f"{root}/waiting-events-{waiting}"))
    taken = f"{root}/_runs/{new_version()}/events"
    reduce(DataFrame.unionByName, events).write.parquet(taken)
    events = spark.read.schema(events[0].schema).parquet(taken)
    added = ingest_bulk(spark, events, warehouse, load_time, tags=True)
    recording, version = F.col("track_metadata.additional_info.recording_msid"), new_version()
    known = spread(warehouse.read("tracks").select("recording_msid").distinct())
    events.where(is_lower_uuid(recording)).join(known, recording == known["recording_msid"], "left_anti").write.parquet(
        f"{root}/waiting-events-{version}")
    record_version(spark, root, "waiting-events", version)
    spark.createDataFrame([(part,) for part in parts], "part string").coalesce(1).write.mode("append").parquet(f"{root}/staging-loads")
    order = F.array_position(F.lit(LOADED_TABLES), F.col("table_name"))
    return added.orderBy(order)


def stage_and_load_bulk(lines: DataFrame, warehouse: Warehouse, load_time: dt.datetime | None = None) -> DataFrame:
    """Stage the lines that are new to the warehouse, then load what is staged.

    A rerun adds nothing; lines that arrive later are staged and loaded by the next run.
    """
    stage_new_lines(lines, warehouse.root)
    return load_staged(warehouse, load_time)


def stage_and_load_bulk_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bulk-load all raw lines into a warehouse that starts from the stored tables."""
    spark = configure_session(spark)
    return stage_and_load_bulk(read_raw_lines(spark, tables_dir), Warehouse(spark, fresh_dir(spark, "warehouse"), base_dir=tables_dir))
