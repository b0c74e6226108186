"""Sessions and streaks on hand-made listens: ties in one second, midnight, exact gaps."""

from __future__ import annotations

import datetime as dt

from listenlake.plans.activity import listening_sessions, longest_daily_streak_per_user


def _df(spark, rows):
    # Made-up listens for the test.
    return spark.createDataFrame(
        [(u, r, dt.datetime.fromisoformat(t), dt.datetime(2020, 1, 1)) for u, r, t in rows],
        "user_name string, recording_msid string, listened_at timestamp_ntz, created_at timestamp_ntz")


def test_sessions_cross_midnight_and_keep_ties_together(spark):
    rows = [("u", "a", "2019-03-01 23:50:00"), ("u", "b", "2019-03-02 00:10:00"),
            ("u", "c", "2019-03-02 00:40:00"),            # exactly 30 minutes: same session
            ("u", "d", "2019-03-02 01:10:01"), ("u", "e", "2019-03-02 01:10:01"),  # new session, tied second
            ("u", "e", "2019-03-02 01:10:01"),            # stored twice: one listen
            ("u", "f", "2019-03-04 09:00:00"), ("v", "a", "2019-03-02 00:10:00")]
    got = sorted((r.user_name, str(r.session_start), str(r.session_end), r.listens, r.tracks)
                 for r in listening_sessions(_df(spark, rows)).collect())
    assert got == [("u", "2019-03-01 23:50:00", "2019-03-02 00:40:00", 3, 3),
                   ("u", "2019-03-02 01:10:01", "2019-03-02 01:10:01", 2, 2),
                   ("u", "2019-03-04 09:00:00", "2019-03-04 09:00:00", 1, 1),
                   ("v", "2019-03-02 00:10:00", "2019-03-02 00:10:00", 1, 1)]


def test_streak_prefers_the_earliest_of_equal_runs(spark):
    rows = [("u", "a", "2019-03-01 10:00:00"), ("u", "a", "2019-03-02 10:00:00"), ("u", "a", "2019-03-05 10:00:00"),
            ("u", "a", "2019-03-06 10:00:00"), ("w", "a", "2019-03-06 10:00:00")]
    got = {r.user_name: (r.streak_days, str(r.streak_start), str(r.streak_end))
           for r in longest_daily_streak_per_user(_df(spark, rows)).collect()}
    assert got == {"u": (2, "2019-03-01", "2019-03-02"), "w": (1, "2019-03-06", "2019-03-06")}


def test_sessions_drop_copies_without_another_table_of_listens(spark):
    plan = listening_sessions(_df(spark, [("u", "a", "2019-03-01 10:00:00")]))._jdf.queryExecution().sparkPlan().toString()
    keys = [line.split("keys=[")[1].split("]")[0] for line in plan.splitlines() if "keys=[" in line]
    assert keys and not any("listened_at" in k for k in keys)
