"""Pages of a large table in key order, read through a stored index of key ranges.

The rows are stored once in key order, in files of bounded length, with the first and last
key of each file and the number of rows before it. A page reads only the files it lies in, so
the last page of a table costs as much as the first.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from listenlake.plans.versions import current_version, new_version, record_version

ROWS_PER_RANGE = 100_000


def content_mark(stored: DataFrame) -> str:
    """A name for the present content of a table read from files: it changes when files are added or rewritten."""
    files = stored.select("_metadata.file_path", "_metadata.file_size", "_metadata.file_modification_time").distinct()
    return "{}-{}".format(*files.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*files.columns))).first())


def store_in_key_order(rows: DataFrame, key: str, path: str, rows_per_range: int = ROWS_PER_RANGE) -> None:
    """Write ``rows``, one for each ``key``, to a new folder in key order, with the index of its ranges."""
    parts = max(1, math.ceil(rows.count() / rows_per_range))
    rows.repartitionByRange(parts, key).sortWithinPartitions(key).write.parquet(f"{path}/rows")
    ranges = rows.sparkSession.read.schema(rows.schema).parquet(f"{path}/rows").groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.min(key).alias("first"), F.max(key).alias("last"), F.count(F.lit(1)).alias("rows"))
    before = Window.orderBy(F.col("first").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, -1)  # a row for each file
    ranges.select("first", "last", "rows", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start")).coalesce(1).write.parquet(
        f"{path}/ranges")


def read_page(spark: SparkSession, path: str, key: str, page: int, page_size: int) -> DataFrame:
    """Rows ``page * page_size`` and following of a table in key order; none past its end. A null key comes first."""
    rows, low = spark.read.parquet(f"{path}/rows"), page * page_size
    held = spark.read.parquet(f"{path}/ranges").where((F.col("start") < low + page_size) & (F.col("start") + F.col("rows") > low)).agg(
        F.min("first").alias("first"), F.max("last").alias("last"), F.min("start").alias("start")).first()
    if held["start"] is None:
        return rows.limit(0)
    inside = F.col(key).between(held["first"], held["last"])
    if held["start"] == 0:
        inside |= F.col(key).isNull()
    return rows.where(inside).orderBy(key).offset(low - held["start"]).limit(page_size)


def indexed_pages(stored: DataFrame, rows: DataFrame, key: str, root: str, rows_per_range: int = ROWS_PER_RANGE) -> str:
    """The folder under ``root`` with ``rows`` in key order, made if ``stored``, their source, has changed since."""
    mark = content_mark(stored)
    version = current_version(stored.sparkSession, root, mark)
    if not version:
        version = new_version()
        store_in_key_order(rows, key, f"{root}/{version}", rows_per_range)
        record_version(stored.sparkSession, root, mark, version)
    return f"{root}/{version}"
