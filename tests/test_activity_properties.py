"""Sessions and streaks on random listens equal plain-Python computations."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from listenlake.plans.activity import listening_sessions, longest_daily_streak_per_user

BASE = dt.datetime(2019, 3, 1, 22, 0, 0)

# Made-up listens: a few users and recordings, times clustered around midnight so that
# sessions cross days, with repeated keys and many listens in the same second.
listen = st.tuples(st.sampled_from(["u", "U", "v", "w "]), st.sampled_from(["r1", "r2", "r3"]),
                   st.integers(min_value=0, max_value=4 * 24 * 3600).map(lambda s: s - s % 600 + (s % 7)))


def _sessions(rows, gap=1800):
    per = defaultdict(set)
    for u, r, t in rows:
        per[u].add((t, r))
    out = set()
    for u, plays in per.items():
        ordered = sorted(plays)
        start = prev = None
        members = []
        for t, r in ordered:
            if prev is not None and (t - prev).total_seconds() > gap:
                out.add((u, start, prev, len(members), len({m for _, m in members})))
                members, start = [], None
            if start is None:
                start = t
            members.append((t, r))
            prev = t
        out.add((u, start, prev, len(members), len({m for _, m in members})))
    return out


def _streaks(rows):
    per = defaultdict(set)
    for u, _, t in rows:
        per[u].add(t.date())
    out = {}
    for u, days in per.items():
        best = None
        for d in sorted(days):
            if d - dt.timedelta(days=1) in days:
                continue
            end = d
            while end + dt.timedelta(days=1) in days:
                end += dt.timedelta(days=1)
            length = (end - d).days + 1
            if best is None or length > best[0]:
                best = (length, d, end)
        out[u] = best
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(listen, min_size=1, max_size=40))
def test_sessions_and_streaks_match_python(spark, raw):
    rows = [(u, r, BASE + dt.timedelta(seconds=s)) for u, r, s in raw]
    df = spark.createDataFrame([(u, r, t, BASE) for u, r, t in rows],
                               "user_name string, recording_msid string, listened_at timestamp_ntz, "
                               "created_at timestamp_ntz")
    got = {(r.user_name, r.session_start, r.session_end, r.listens, r.tracks)
           for r in listening_sessions(df).collect()}
    assert got == _sessions(rows)
    streaks = {r.user_name: (r.streak_days, r.streak_start, r.streak_end)
               for r in longest_daily_streak_per_user(df).collect()}
    assert streaks == _streaks(rows)
