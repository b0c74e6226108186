"""The byte network: gradients, agreement of training and labelling, held-out accuracy."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from listenlake.llm import language_id
from listenlake.llm.sampling import sample_by_label


def test_gradients_match_differences():
    rng = np.random.default_rng(0)
    model = language_id.new_model(["a", "b", "c"], rng, hidden=3)
    for name in ("byte", "gates", "state", "out", "bias"):
        setattr(model, name, getattr(model, name).astype(np.float64))
    x, y = rng.integers(97, 105, (6, 5)).astype(np.uint8), np.array([0, 1, 2, 1, 0])
    x[4:, 1] = 0
    _, grads = language_id.gradients(model, x, y)
    for name, grad in zip(("byte", "gates", "state", "out", "bias"), grads):
        weights = getattr(model, name)
        for at in map(tuple, np.argwhere(np.abs(grad) > 1e-3)[::7]):
            kept, losses = weights[at], []
            for step in (1e-4, -1e-4):
                weights[at] = kept + step
                losses.append(language_id.gradients(model, x, y)[0])
            weights[at] = kept
            assert (losses[0] - losses[1]) / 2e-4 == pytest.approx(grad[at], rel=0.02, abs=2e-4)


def test_pooling_covers_every_letter_of_the_text():
    rng = np.random.default_rng(1)
    model = language_id.new_model(["a", "b"], rng)
    text = b"some words, 123; " * 40
    total = np.zeros(2)
    for at in range(0, len(text), language_id.WINDOW):
        x = np.frombuffer(text[at:at + language_id.WINDOW].ljust(language_id.WINDOW, b"\0"), np.uint8)[:, None]
        states = [np.stack([k[4] for k in language_id._forward(model, 0, x)]),
                  np.stack([k[4] for k in language_id._forward(model, 1, x[::-1])])[::-1]]
        scores = np.exp(model.out[0] @ states[0] + model.out[1] @ states[1] + model.bias)[:, :, 0]
        chance = scores / scores.sum(1, keepdims=True)
        total += chance[[chr(c).isalpha() for c in x[:, 0]]].sum(0)
    assert model.document_probabilities([b"", text])[1] == pytest.approx(total / total.sum(), rel=1e-3)


def test_held_out_accuracy_and_odd_texts(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text", "lang")
    odd = [(-1, None, "en"), (-2, "", None), (-3, "123 !?", "fr"), (-4, "the and of " * 40_000, None), (-5, "…", "en")]
    docs.union(spark.createDataFrame(odd, docs.schema)).write.parquet(str(tmp_path / "documents.parquet"))
    rows = language_id.document_languages_job(spark, str(tmp_path)).collect()
    assert len(rows) == docs.count() + 5
    lang = {r.doc_id: r.lang for r in docs.collect()}
    held = [r for r in rows if r.held_out and r.doc_id >= 0]
    assert sum(r.lang_pred == lang[r.doc_id] for r in held) > 0.97 * len(held) > 0
    assert all(0 <= r.score <= 1 for r in rows)
    assert {r.doc_id: r.lang_pred for r in rows if r.doc_id < 0} == {-1: "und", -2: "und", -3: "und", -4: "en", -5: "und"}


def test_nothing_to_learn_from(spark):
    docs = spark.createDataFrame([(1, "text", None, "x")], "doc_id long, text string, lang string, Score string")
    model = language_id.train_language_model(docs)
    got = language_id.label_languages(docs, model)
    assert [r.lang_pred for r in got.collect()] == ["und"] and got.columns == ["doc_id", "text", "lang", "lang_pred", "score"]
    assert language_id.label_languages(docs.limit(0), model).count() == 0


def test_sample_is_bounded_and_repeatable(spark):
    rows = spark.range(5000).select("id", F.when(F.col("id") % 10 == 0, "rare").when(F.col("id") % 7 > 0, "common").alias("l"))
    got = sorted(map(tuple, sample_by_label(rows, "id", "l", 60).collect()))
    assert [sum(l == x for _, l in got) for x in ("rare", "common", None)] == [60, 60, 0]
    assert got == sorted(map(tuple, sample_by_label(rows.repartition(7), "id", "l", 60).collect()))
