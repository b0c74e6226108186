"""Runners for the raw-line operators: parsing, quarantine, table builds and id checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from listenlake.operators import build
from listenlake.operators.parse import invalid_id_report, parse_listen_lines
from listenlake.session import configure_session
from listenlake.sources.tables import read_raw_lines


def _accepted(spark: SparkSession, tables_dir: str) -> DataFrame:
    return parse_listen_lines(read_raw_lines(configure_session(spark), tables_dir))


def parse_listen_lines_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _accepted(spark, tables_dir)


def invalid_id_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return invalid_id_report(read_raw_lines(configure_session(spark), tables_dir))


def build_artists_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.build_artists(_accepted(spark, tables_dir))


def build_releases_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.build_releases(_accepted(spark, tables_dir))


def build_tracks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.build_tracks(_accepted(spark, tables_dir))


def build_track_tags_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.build_track_tags(_accepted(spark, tables_dir))


def build_listens_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return build.build_listens(_accepted(spark, tables_dir))
