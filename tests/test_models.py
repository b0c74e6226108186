"""Churn scores beat chance on held-out users; tag suggestions match a plain-Python scoring."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

from pyspark.ml.evaluation import BinaryClassificationEvaluator

from listenlake.plans.models import (churn_pipeline, churn_training_set, history_end, predict_user_churn,
                                     suggest_tags_for_untagged_tracks)
from listenlake.sources.tables import read_listens


def test_churn_model_ranks_held_out_users_better_than_chance(spark, small):
    listens = read_listens(spark, small)
    end = history_end(listens)
    data = churn_training_set(listens, end - dt.timedelta(days=30))
    train, test = data.randomSplit([0.7, 0.3], seed=7)
    model = churn_pipeline().fit(train)
    auc = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction").evaluate(
        model.transform(test))
    assert auc > 0.7


def test_churn_scores_every_user_once(spark, small):
    listens = read_listens(spark, small)
    out = predict_user_churn(listens)
    assert out.count() == listens.select("user_name").distinct().count()
    assert out.where("churn_probability < 0 OR churn_probability > 1 OR churn_probability IS NULL").count() == 0


def test_tag_suggestions_match_plain_python(spark):
    # Made-up listens, tracks and tags for the test. Recording z has no track row, s no tagged sibling.
    t = dt.datetime(2019, 3, 1)
    listens = [("u1", "r1", t), ("u2", "r1", t), ("u1", "r2", t), ("u1", "x", t), ("u1", "x", t + dt.timedelta(hours=1)),
               ("u3", "r3", t), ("u3", "y", t), ("u3", "z", t), ("u3", "s", t)]
    artist_of = {"r1": "a", "r2": "a", "x": "a", "r3": "b", "y": "b", "s": "c"}
    tags = [("r1", "rock"), ("r1", "Rock "), ("r1", "rock"), ("r2", "jazz"), ("r2", "rock"), ("r2", "live"), ("r3", ""), ("r3", None)]
    ldf = spark.createDataFrame(listens, "user_name string, recording_msid string, listened_at timestamp_ntz")
    rows = [(rec, artist, f"title {rec}", t) for rec, artist in artist_of.items()]
    kdf = spark.createDataFrame(rows, "recording_msid string, artist_msid string, track_name string, created_at timestamp_ntz")
    tdf = spark.createDataFrame(tags, "recording_msid string, tag string")
    got = {(r.recording_msid, r.rank): (r.tag, round(r.score, 9))
           for r in suggest_tags_for_untagged_tracks(ldf, kdf, tdf).collect()}
    tag_of, heard = defaultdict(set), defaultdict(set)
    for rec, tag in tags:
        if tag is not None:
            tag_of[rec].add(tag)
    for user, rec, _ in listens:
        heard[rec].add(user)
    want = {}
    for rec in artist_of.keys() - tag_of.keys():
        siblings = [r for r in tag_of if artist_of[r] == artist_of[rec]]
        total, score = sum(len(heard[r]) for r in siblings), defaultdict(int)
        for r in siblings:
            for tag in tag_of[r]:
                score[tag] += len(heard[r])
        for i, (tag, s) in enumerate(sorted(score.items(), key=lambda kv: (-kv[1], kv[0]))[:3], 1):
            want[(rec, i)] = (tag, round(s / total, 9))
    assert got == want and ("x", 3) in got


def test_churn_without_enough_history(spark):
    # Made-up listens for the test.
    schema = "user_name string, recording_msid string, listened_at timestamp_ntz"
    assert predict_user_churn(spark.createDataFrame([], schema)).collect() == []
    short = [("u", "r", dt.datetime(2019, 3, 1)), ("v", "r", dt.datetime(2019, 3, 9))]
    got = {r.user_name: (r.churn_probability, r.days_since_last) for r in predict_user_churn(spark.createDataFrame(short, schema)).collect()}
    assert got == {"u": (None, 9), "v": (None, 1)}


def test_recommendations_match_exhaustive_scoring(spark, small):
    import math

    import pyarrow.parquet as pq

    from listenlake.plans.models import recommend_tracks_for_users
    from listenlake.sources.tables import read_tracks
    listens = pq.read_table(f"{small}/listens.parquet").to_pylist()
    tracks = sorted(pq.read_table(f"{small}/tracks.parquet").to_pylist(),
                    key=lambda r: (r["created_at"], r["track_name"]))
    artist_of = {}
    for r in tracks:
        artist_of.setdefault(r["recording_msid"], r["artist_msid"])
    keys = {(r["user_name"], r["recording_msid"], r["listened_at"]) for r in listens}
    n = defaultdict(int)
    for u, rec, _ in keys:
        if rec in artist_of:
            n[(u, rec)] += 1
    listeners = defaultdict(int)
    per_ua = defaultdict(int)
    played = defaultdict(set)
    for (u, rec), c in n.items():
        listeners[rec] += 1
        per_ua[(u, artist_of[rec])] += c
        played[u].add(rec)
    recs_of = defaultdict(list)
    for rec in listeners:
        recs_of[artist_of[rec]].append(rec)
    want = {}
    for u in played:
        mine = sorted(((a, c) for (uu, a), c in per_ua.items() if uu == u), key=lambda x: (-x[1], x[0]))
        total = sum(c for _, c in mine)
        cands = []
        for a, c in mine:
            for rec in recs_of[a]:
                if rec not in played[u]:
                    cands.append((-(c / total) * math.log1p(listeners[rec]), rec))
        for i, (s, rec) in enumerate(sorted(cands)[:10], 1):
            want[(u, i)] = (rec, round(-s, 9))
    got = {(r.user_name, r.rank): (r.recording_msid, round(r.score, 9))
           for r in recommend_tracks_for_users(read_listens(spark, small), read_tracks(spark, small)).collect()}
    assert got == want


def test_recording_sketches_are_kept_per_user(spark):
    from listenlake.plans.models import user_activity_features
    listens = spark.createDataFrame([], "user_name string, recording_msid string, listened_at timestamp_ntz")
    plan = user_activity_features(listens.repartition(2), dt.date(2019, 3, 1))._jdf.queryExecution().sparkPlan().toString()
    sketches = [line for line in plan.splitlines() if "approx_count_distinct" in line and "Aggregate(keys=" in line]
    assert sketches and all("," not in line.split("keys=[")[1].split("]")[0] for line in sketches)


def test_recommendations_look_up_only_artists_that_can_make_the_list(spark):
    # Made-up listens for the test: u plays one recording of each of 40 artists, artist 0 most often. The fans make
    # two other recordings of each artist known.
    from listenlake.plans.models import recommend_tracks_for_users
    t = dt.datetime(2019, 3, 1)
    rows = [("u", f"{a}-0", t + dt.timedelta(hours=h)) for a in range(40) for h in range(60 if a == 0 else 1)]
    rows += [(f"fan{f}", f"{a}-{r}", t) for f in range(3) for a in range(40) for r in (1, 2)]
    listens = spark.createDataFrame(rows, "user_name string, recording_msid string, listened_at timestamp_ntz")
    tracks = spark.createDataFrame([(f"{a}-{r}", str(a), "x", t) for a in range(40) for r in range(3)],
                                   "recording_msid string, artist_msid string, track_name string, created_at timestamp_ntz")
    found = recommend_tracks_for_users(listens, tracks, k=2)
    assert [r.recording_msid for r in found.where("user_name = 'u'").orderBy("rank").collect()] == ["0-1", "0-2"]
    assert "listened_at" not in found._jdf.queryExecution().optimizedPlan().toString()
