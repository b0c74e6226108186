"""Read stored tables by name from a folder of Parquet tables.

A folder holds one ``NAME.parquet`` (file or directory) per table. Reads select the
columns of the declared schema, so projections prune at the scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.schema import RAW_LINES, STAGED, TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One stored table with its declared columns and types."""
    schema = TABLES[name]
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields])


def read_listens(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "listens")


def read_tracks(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "tracks")


def read_raw_lines(spark: SparkSession, tables_dir: str, name: str = "listen_lines") -> DataFrame:
    """Raw lines as received: ``line_id``, ``landing_file`` and ``value``."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in RAW_LINES.fields])


def read_staged(spark: SparkSession, tables_dir: str, name: str = "staged_listens") -> DataFrame:
    """Staged nested events, cast to the staging schema."""
    df = spark.read.parquet(table_path(tables_dir, name))
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in STAGED.fields])
