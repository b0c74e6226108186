"""Table builds against plain-Python expectations, and the laws of the load jobs."""

from __future__ import annotations

import datetime as dt
import tempfile

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from listenlake.operators import build
from listenlake.operators.parse import parse_listen_lines
from listenlake.schema import LOADED_TABLES
from listenlake.sources.tables import read_raw_lines
from tests import brute_force

LOAD_TIME = dt.datetime(2030, 1, 1, 12, 0, 0)


def _accepted_python(tables):
    rows = sorted(pq.read_table(f"{tables}/listen_lines.parquet").to_pylist(), key=lambda r: r["line_id"])
    out = []
    for r in rows:
        reason, fields = brute_force.classify(r["value"])
        if reason is None:
            out.append(dict(fields, line_id=r["line_id"]))
    return out


def _first(rows, key, cols):
    seen = {}
    for r in rows:
        k = tuple(r[c] for c in key)
        if None in k:
            continue
        seen.setdefault(k, tuple(r[c] for c in key + cols))
    return set(seen.values())


def test_builds_match_first_arrival(spark, small):
    accepted_py = _accepted_python(small)
    accepted = parse_listen_lines(read_raw_lines(spark, small))
    track_cols = [c for c in build.TRACK_COLUMNS if c != "recording_msid"]
    expected = {
        "artists": _first(accepted_py, ["artist_msid"], ["artist_name"]),
        "releases": _first(accepted_py, ["release_msid"], ["release_mbid", "release_name"]),
        "tracks": _first(accepted_py, ["recording_msid"], track_cols),
        "track_tags": {(r["recording_msid"], t) for r in accepted_py for t in r["tags"]},
        "listens": {(r["user_name"], r["recording_msid"], r["listened_at"]) for r in accepted_py},
    }
    for name, builder in build.BUILDERS.items():
        df = builder(accepted, LOAD_TIME)
        rows = df.drop("created_at").collect()
        assert len(rows) == len(expected[name]), name
        assert {tuple(r) for r in rows} == expected[name], name
        assert df.where(F.col("created_at") != F.lit(LOAD_TIME)).count() == 0


def _snapshot(wh):
    return {n: sorted(tuple(r) for r in wh.read(n).drop("created_at").collect()) for n in LOADED_TABLES}
