"""Derive the five warehouse tables from accepted lines; the first arrival wins.

Input is the output of ``parse_listen_lines``. Each table keeps one whole row per key,
taken from the accepted line with the smallest ``line_id``, so values of different lines
are never mixed. ``created_at`` is one load time for all rows of a run.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from listenlake.operators.keys import first_per_key
from listenlake.schema import TABLES

TRACK_COLUMNS = [f.name for f in TABLES["tracks"].fields if f.name != "created_at"]


def load_time_now() -> dt.datetime:
    """The current UTC wall-clock time, whole microseconds, without zone."""
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def _stamp(df: DataFrame, name: str, load_time: dt.datetime | None) -> DataFrame:
    stamp = F.lit(load_time or load_time_now()).cast("timestamp_ntz")
    return df.withColumn("created_at", stamp).select(*[f.name for f in TABLES[name].fields])


def build_artists(accepted: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """One row per ``artist_msid``; the name of its first line, verbatim."""
    rows = first_per_key(accepted.select("artist_msid", "artist_name", "line_id"), ["artist_msid"], ["line_id"])
    return _stamp(rows, "artists", load_time)


def build_releases(accepted: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """One row per non-NULL ``release_msid``; mbid and name of its first line together."""
    rows = first_per_key(accepted.where(F.col("release_msid").isNotNull())
                         .select("release_msid", "release_mbid", "release_name", "line_id"),
                         ["release_msid"], ["line_id"])
    return _stamp(rows, "releases", load_time)


def build_tracks(accepted: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """One ten-column row per ``recording_msid``, all from its first line."""
    rows = first_per_key(accepted.select(*TRACK_COLUMNS, "line_id"), ["recording_msid"], ["line_id"])
    return _stamp(rows, "tracks", load_time)


def build_track_tags(accepted: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Distinct ``(recording_msid, tag)`` over every accepted line; tags verbatim."""
    pairs = (accepted.select("recording_msid", F.explode("tags").alias("tag"))
             .where(F.col("tag").isNotNull()).dropDuplicates(["recording_msid", "tag"]))
    return _stamp(pairs, "track_tags", load_time)


def build_listens(accepted: DataFrame, load_time: dt.datetime | None = None) -> DataFrame:
    """Distinct ``(user_name, recording_msid, listened_at)``; repeats and replays give one row."""
    keys = accepted.select("user_name", "recording_msid", "listened_at").dropDuplicates()
    return _stamp(keys, "listens", load_time)


BUILDERS = {
    "artists": build_artists,
    "releases": build_releases,
    "tracks": build_tracks,
    "track_tags": build_track_tags,
    "listens": build_listens,
}
