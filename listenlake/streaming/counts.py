"""Listens per user and day, kept up to date by every batch of the ingest stream.

The counts are stored in pieces: one for the listens from before the stream, and one for each
batch, counted from the rows that the batch appended. A key is appended once only, so the sum
of the pieces is the count over all stored listens, without reading them again and without
streaming state. A batch that runs again replaces its own piece. From time to time the pieces
of finished batches are added up into the first one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from listenlake.plans.ingest import ingest_validated
from listenlake.plans.reports import daily_listen_counts
from listenlake.plans.versions import current_versions, new_version, record_versions
from listenlake.plans.warehouse import Warehouse
from listenlake.streaming.ingest_stream import start_ingest_stream

MAX_PIECES = 50
_SCHEMA = "user_name string, date date, listens long"
_FIRST, _MERGED = "user-days", "user-days-merged"  # the first piece, and the last batch that it holds


def _store(warehouse: Warehouse, name: str, counts: DataFrame, more: dict[str, str] | None = None) -> None:
    version = new_version()
    counts.write.parquet(f"{warehouse.root}/{name}-{version}")
    record_versions(warehouse.spark, warehouse.root, {name: version} | (more or {}))


def _pieces(warehouse: Warehouse, before: str | None = None) -> list[str]:
    """Folders of the current pieces, the first one first; only those of batches before ``before``."""
    versions = current_versions(warehouse.spark, warehouse.root)
    merged, prefix = versions.get(_MERGED, ""), f"{_FIRST}-of-"
    batches = sorted(name for name in versions if name.startswith(prefix) and name.removeprefix(prefix) > merged
                     and (before is None or name.removeprefix(prefix) < before))
    return [f"{warehouse.root}/{name}-{versions[name]}" for name in ([_FIRST] if _FIRST in versions else []) + batches]


def listens_per_user_day(warehouse: Warehouse) -> DataFrame:
    """The current counts: ``user_name, date, listens``."""
    paths = _pieces(warehouse)
    if not paths:
        return warehouse.spark.createDataFrame([], _SCHEMA)
    return _added_up(warehouse, paths)


def _added_up(warehouse: Warehouse, paths: list[str]) -> DataFrame:
    pieces = warehouse.spark.read.schema(_SCHEMA).parquet(*paths)
    return pieces.groupBy("user_name", "date").agg(F.sum("listens").alias("listens"))


def load_and_count(warehouse: Warehouse, lines: DataFrame, load_id: str, max_pieces: int = MAX_PIECES) -> None:
    """Load one batch of lines and store the counts of what it appended. Running it again changes no count.

    Load ids must grow from batch to batch.
    """
    if not _pieces(warehouse):
        _store(warehouse, _FIRST, daily_listen_counts(warehouse.read("listens")))
    ingest_validated(warehouse.spark, lines, warehouse, load_id=load_id)
    _store(warehouse, f"{_FIRST}-of-{load_id}", daily_listen_counts(warehouse.loaded_rows("listens", load_id)))
    finished = _pieces(warehouse, before=load_id)  # this batch may still run again
    if len(finished) > max_pieces:
        versions = current_versions(warehouse.spark, warehouse.root)
        last = max(name for name in versions if name.startswith(f"{_FIRST}-of-") and name < f"{_FIRST}-of-{load_id}")
        _store(warehouse, _FIRST, _added_up(warehouse, finished), {_MERGED: last.removeprefix(f"{_FIRST}-of-")})


def load_and_refresh_counts(spark: SparkSession, landing_dir: str, warehouse: Warehouse, checkpoint_dir: str,
                            fmt: str = "parquet", max_files_per_trigger: int | None = 64) -> DataFrame:
    """Process every file now in ``landing_dir``, then return the counts over all stored listens."""
    query = start_ingest_stream(spark, landing_dir, warehouse, checkpoint_dir, fmt, max_files_per_trigger,
                                load=lambda lines, load_id: load_and_count(warehouse, lines, load_id))
    query.awaitTermination()
    return listens_per_user_day(warehouse)
