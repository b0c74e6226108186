"""The song map against a plain-Python grouping, on whole tables and on names that need folding."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from listenlake.plans import charts
from listenlake.sources.tables import read_table

T0 = dt.datetime(2019, 3, 1)


def _expected(tracks, artists, listens):
    fold = lambda s: " ".join((s or "").lower().split())
    first = {}
    for t in sorted(tracks, key=lambda t: (t.created_at, t.track_name)):
        first.setdefault(t.recording_msid, t)
    names = {a.artist_msid: a.artist_name for a in artists}
    played = Counter(r for _, r, _ in {(x.user_name, x.recording_msid, x.listened_at) for x in listens})
    songs = defaultdict(list)
    for msid, t in first.items():
        key = fold(t.track_name), fold(names.get(t.artist_msid))
        songs[key if all(key) else msid].append(msid)
    return {(m, min(of, key=lambda r: (-played[r], r)), len(of), sum(played[r] for r in of)) for of in songs.values() for m in of}


@pytest.mark.parametrize("scale", ["small", "odd"])
def test_song_map_of_stored_tables(spark, scale, request):
    tables = [read_table(spark, request.getfixturevalue(scale), n) for n in ("tracks", "artists", "listens")]
    got = [tuple(r) for r in charts.map_duplicate_recordings(*tables).collect()]
    assert len(set(got)) == len(got)
    assert set(got) == _expected(*[t.collect() for t in tables])


def test_names_are_folded(spark):
    """Made-up recordings: three spellings of one song, one without a title, one without an artist row."""
    tracks = spark.createDataFrame(
        [("r1", "Été  Blue", "a1", T0), ("r2", " été blue ", "a2", T0), ("r3", "été\tBLUE", "a1", T0),
         ("r4", " ", "a1", T0), ("r5", "été blue", "gone", T0)],
        "recording_msid string, track_name string, artist_msid string, created_at timestamp_ntz")
    artists = spark.createDataFrame([("a1", "Ann"), ("a2", "ANN ")], "artist_msid string, artist_name string")
    listens = spark.createDataFrame([("u", "r2", T0), ("u", "r2", T0), ("v", "r3", T0), ("v", "r2", T0), ("v", "r5", T0)],
                                    "user_name string, recording_msid string, listened_at timestamp_ntz")
    got = {r.recording_msid: tuple(r)[1:] for r in charts.map_duplicate_recordings(tracks, artists, listens).collect()}
    assert got == {"r1": ("r2", 3, 3), "r2": ("r2", 3, 3), "r3": ("r2", 3, 3), "r4": ("r4", 1, 0), "r5": ("r5", 1, 1)}
