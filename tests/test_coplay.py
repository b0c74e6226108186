"""Co-play groups against a count of all pairs."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict
from itertools import combinations

import pytest

from listenlake.plans.coplay import artist_coplay_components, artist_coplay_components_job
from listenlake.schema import TABLES
from listenlake.sources.tables import read_listens, read_tracks
from tests.conftest import rows_of


def groups_of_all_pairs(plays: set[tuple[str, str]], shared_users: int = 3) -> list[tuple]:
    users = defaultdict(set)
    for user, artist in plays:
        users[user].add(artist)
    pairs = Counter(p for of in users.values() for p in combinations(sorted(of), 2))
    least = {artist: artist for _, artist in plays}

    def root(a):
        while least[a] != a:
            a = least[a]
        return a

    for (a, b), n in pairs.items():
        if n >= shared_users:
            a, b = sorted((root(a), root(b)))
            least[b] = a
    sizes = Counter(map(root, least))
    return sorted((a, root(a), sizes[root(a)]) for a in least)


@pytest.mark.parametrize("seed,hubs", [(1, 1), (2, 2), (3, 32)])
def test_equals_all_pairs_on_random_circles(spark, seed, hubs):
    """Made-up users play within circles of artists; two of them play nearly everything."""
    rng, t = random.Random(seed), dt.datetime(2020, 1, 1)
    circles = [[f"{c}{i:02d}" for i in range(rng.randint(1, 12))] for c in "abcdefgh"]
    every = [a for circle in circles for a in circle]
    plays = {(f"u{u}", a) for u in range(40) for circle in [rng.choice(circles)] for a in circle + rng.sample(every, 2) if rng.random() < 0.5}
    plays |= {(u, a) for u in ("busy", "busier") for a in every if rng.random() < 0.9}
    tracks = [(f"r-{a}", "t", a, *[None] * 7, t) for a in every] + [("r-a00", "t", "later row", *[None] * 7, t + dt.timedelta(1))]
    listens = [(u, f"r-{a}", t, t) for u, a in plays for _ in range(rng.randint(1, 2))] + [("u1", "unknown", t, t)]
    schema = lambda name: ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in TABLES[name].fields)
    found = artist_coplay_components(spark.createDataFrame(listens, schema("listens")), spark.createDataFrame(tracks, schema("tracks")), hubs=hubs)
    assert sorted(rows_of(found)) == groups_of_all_pairs(plays)


def test_equals_all_pairs_on_stored_listens(spark, tiny):
    tracks = {}
    for r in sorted(read_tracks(spark, tiny).collect(), key=lambda r: (r["created_at"], r["track_name"])):
        tracks.setdefault(r["recording_msid"], r["artist_msid"])
    plays = {(r["user_name"], tracks[r["recording_msid"]]) for r in read_listens(spark, tiny).collect() if r["recording_msid"] in tracks}
    assert sorted(rows_of(artist_coplay_components_job(spark, tiny))) == groups_of_all_pairs(plays)
    assert artist_coplay_components(read_listens(spark, tiny).limit(0), read_tracks(spark, tiny)).count() == 0
