"""Toxicity learned from document labels finds the offending sentences. All texts are made up for the test."""

import math
import random
import re

import pytest

from listenlake.llm import toxicity

BAD = ["grumpf", "zorkbad", "meanöword"]


def made(n, seed, bad_share=0.3):
    rng = random.Random(seed)
    vocabulary = [f"w{i}" for i in range(300)]
    rows = []
    for i in range(n):
        parts = [[rng.choice(vocabulary) for _ in range(rng.randrange(1, 12))] for _ in range(rng.randrange(1, 15))]
        bad = rng.random() < bad_share
        at = rng.randrange(len(parts))
        if bad:
            parts[at].insert(rng.randrange(len(parts[at]) + 1), rng.choice(BAD).upper() if i % 2 else rng.choice(BAD))
        rows.append((i, rng.choice([". ", "!\n"]).join(" ".join(p) for p in parts), int(bad), at if bad else None))
    return rows


def test_blames_the_right_sentence():
    train, test = made(700, 1), made(300, 2)
    model = toxicity.fit([(y, text.encode()) for _, text, y, _ in train])
    right = 0
    for _, text, y, at in test:
        scores = model.sentence_scores(text.encode())
        right += (toxicity.noisy_or(scores) >= 0.7) == y
        if y:
            assert scores.argmax() == at
    assert right >= 0.97 * len(test)


def test_job_holds_labels_out_and_handles_odd_rows(spark, tmp_path):
    rows = made(900, 3)
    docs = [(i, text) for i, text, _, _ in rows] + [(-1, None), (-2, ""), (-3, "!?. \n"), (-4, "w1 " * 60_000 + ". grumpf")]
    spark.createDataFrame(docs, "doc_id long, text string").write.parquet(str(tmp_path / "documents.parquet"))
    labels = [(i, 1, y) for i, _, y, _ in rows] + [(-1, 1, None), (99_999, 0, 1)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    got = {r.doc_id: r for r in toxicity.document_toxicity_job(spark, str(tmp_path)).collect()}
    assert set(got) == {i for i, _ in docs}
    held = [(got[i], y) for i, _, y, _ in rows if got[i].held_out]
    assert len(held) > 200 and sum(r.predicted == y for r, y in held) >= 0.95 * len(held)
    assert all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in got.values())
    assert [got[i].predicted for i in (-1, -2, -3, -4)] == [0, 0, 0, 1]


def test_without_labels_nothing_is_toxic(spark):
    docs = spark.createDataFrame([(1, "a text", "x")], "doc_id long, text string, score string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    got = toxicity.score_toxicity(docs, toxicity.train_toxicity_model(docs, labels)).collect()
    assert got[0].score < 1e-9 and got[0].toxic_sentences == []


def test_scores_are_the_noisy_or_of_all_sentences(spark):
    weights, bias = {b"grumpf": 4.5, b"w1": 0.7, "meanöword".encode(): 3.0, b"w2": -1.5}, -4.0
    texts = [text for _, text, _, _ in made(60, 4)] + ["", None, "GRUMPF w1 w1! unknown? w2\r\nmeanöword-meanöword", "grumpf. " * 500]

    def plain(text):
        clean, blamed, number = 1.0, [], 0
        for part in re.split(r"[.!?\r\n]", text or ""):
            words = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", part)
            if words:
                lower = ["".join(c.lower() if c < "\x7f" else c for c in w).encode() for w in words]
                chance = 1 / (1 + math.exp(-bias - sum(weights.get(w, 0) for w in lower)))
                clean *= 1 - chance
                blamed += [number] * (chance >= toxicity.OFFENDING)
                number += 1
        return 1 - clean, blamed

    found = toxicity.score_toxicity(spark.createDataFrame(list(enumerate(texts)), "id int, text string"), toxicity.ToxicityModel(weights, bias))
    got = {r.id: (r.score, [s.sentence for s in r.toxic_sentences]) for r in found.collect()}
    for i, text in enumerate(texts):
        score, blamed = plain(text)
        assert got[i] == (pytest.approx(score, abs=1e-9), blamed)
    assert any(blamed for _, blamed in got.values())
