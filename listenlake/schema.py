"""Schemas and constraint metadata of the warehouse tables.

Identity keys (``*_msid``) and optional external ids (``*_mbid``) are stored as lower-case
8-4-4-4-12 UUID strings; Spark has no UUID type. Times are UTC wall clock in
``TIMESTAMP_NTZ``. Every table ends with ``created_at``, the time its row was stored.
"""

from __future__ import annotations

from pyspark.sql import types as T

S = T.StringType()
NTZ = T.TimestampNTZType()


def _table(*fields: tuple[str, T.DataType, bool]) -> T.StructType:
    return T.StructType([T.StructField(n, t, nullable) for n, t, nullable in fields]
                        + [T.StructField("created_at", NTZ, True)])


ARTISTS = _table(("artist_msid", S, False), ("artist_name", S, False))
RELEASES = _table(("release_msid", S, False), ("release_mbid", S, True), ("release_name", S, True))
TRACKS = _table(
    ("recording_msid", S, False), ("track_name", S, False), ("artist_msid", S, False),
    ("release_msid", S, True), ("recording_mbid", S, True), ("release_group_mbid", S, True),
    ("isrc", S, True), ("spotify_id", S, True), ("tracknumber", T.IntegerType(), True),
    ("track_mbid", S, True),
)
TRACK_TAGS = _table(("recording_msid", S, False), ("tag", S, False))
WORKS = _table(("work_mbid", S, False))
TRACK_WORKS = _table(("recording_msid", S, False), ("work_mbid", S, False))
LISTENS = _table(("user_name", S, False), ("recording_msid", S, False), ("listened_at", NTZ, False))

TABLES: dict[str, T.StructType] = {
    "artists": ARTISTS,
    "releases": RELEASES,
    "tracks": TRACKS,
    "track_tags": TRACK_TAGS,
    "works": WORKS,
    "track_works": TRACK_WORKS,
    "listens": LISTENS,
}

# The five tables that loads fill, parents before children.
LOADED_TABLES = ["artists", "releases", "tracks", "track_tags", "listens"]

# Primary key columns, in declaration order.
PRIMARY_KEYS: dict[str, list[str]] = {
    "artists": ["artist_msid"],
    "releases": ["release_msid"],
    "tracks": ["recording_msid"],
    "track_tags": ["recording_msid", "tag"],
    "works": ["work_mbid"],
    "track_works": ["recording_msid", "work_mbid"],
    "listens": ["listened_at", "recording_msid", "user_name"],
}

# Required (NOT NULL) columns of the five loaded tables, in declaration order.
REQUIRED_COLUMNS: list[tuple[str, str]] = [
    ("artists", "artist_msid"),
    ("artists", "artist_name"),
    ("releases", "release_msid"),
    ("tracks", "recording_msid"),
    ("tracks", "track_name"),
    ("tracks", "artist_msid"),
    ("track_tags", "recording_msid"),
    ("track_tags", "tag"),
    ("listens", "user_name"),
    ("listens", "recording_msid"),
    ("listens", "listened_at"),
]

# Foreign keys of the loaded tables: (child table, child column, parent table, parent column).
FOREIGN_KEYS: list[tuple[str, str, str, str]] = [
    ("tracks", "artist_msid", "artists", "artist_msid"),
    ("tracks", "release_msid", "releases", "release_msid"),
    ("track_tags", "recording_msid", "tracks", "recording_msid"),
    ("listens", "recording_msid", "tracks", "recording_msid"),
]

# Raw line as received: arrival order, the landing file it came in, and the text.
RAW_LINES = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("landing_file", S, False),
    T.StructField("value", S, False),
])

ADDITIONAL_INFO_FIELDS = [
    "artist_msid", "release_msid", "recording_msid", "release_mbid", "recording_mbid",
    "release_group_mbid", "track_mbid", "isrc", "spotify_id", "tracknumber",
]

# Nested record of the staging table; every leaf is text until it is cleaned.
TRACK_METADATA = T.StructType([
    T.StructField("artist_name", S), T.StructField("track_name", S),
    T.StructField("release_name", S),
    T.StructField("additional_info", T.StructType(
        [T.StructField(f, S) for f in ADDITIONAL_INFO_FIELDS]
        + [T.StructField("tags", T.ArrayType(S))])),
])

STAGED = T.StructType([
    T.StructField("line_id", T.LongType(), False),
    T.StructField("source_file", S, False),
    T.StructField("listened_at", T.LongType()),
    T.StructField("user_name", S),
    T.StructField("track_metadata", TRACK_METADATA),
])

# One row per table with a count, returned by the load jobs.
TABLE_COUNTS = T.StructType([T.StructField("table_name", S, False),
                             T.StructField("rows_added", T.LongType(), False)])
