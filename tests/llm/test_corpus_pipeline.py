"""Each stage's decisions take effect, on a small corpus made up for the test."""

import random

import corpus_pipeline


def test_stages(spark, tmp_path):
    rng = random.Random(4)
    vocabulary = {"en": ["the", "with", "house", "thing", "water"], "de": ["und", "nicht", "über", "straße", "zeit"]}
    text = lambda lang: " ".join(rng.choice(vocabulary[lang]) + rng.choice(["", "s", "er"]) for _ in range(80))
    rows = [(i, text(lang), lang, f"src{i % 3}", None) for i in range(300) for lang in [rng.choice(["en", "de"])]]
    passage = " ".join(f"item{i}" for i in range(12))
    rows += [(1000, rows[5][1], "en", "src0", 1), (1001, rows[5][1].replace(" ", "\n"), None, None, 1), (1002, "12 34", "en", "src1", 1),
             (1003, None, "en", None, None), (1004, text("en") + " " + passage, "en", "src2", 1)]
    # The last three columns are the user's own, under names that stages use or that need quoting.
    docs = spark.createDataFrame([(*row, 0.5, "mine", row[0]) for row in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long, score double, shard string, `a.b` long")
    spark.createDataFrame([(7, passage)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    docs = spark.read.parquet(str(tmp_path / "documents.parquet"))
    seen = []
    for name, apply in corpus_pipeline.STAGES[:4]:
        docs = apply(spark, docs, str(tmp_path))
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars", "score", "shard", "a.b"]
        assert {(r["score"], r["shard"], r["a.b"] - r["doc_id"]) for r in docs.collect()} == {(0.5, "mine", 0)}
        seen.append([r.doc_id for r in docs.collect()])
    known, single, clean, mixed = seen
    assert sorted(known) == sorted(set(r[0] for r in rows) - {1002, 1003})
    assert sorted(single) == sorted(set(known) - {1000, 1001})
    assert sorted(clean) == sorted(set(single) - {1004})
    assert set(mixed) < set(clean) and max(map(mixed.count, set(mixed))) in (2, 3)
    result = corpus_pipeline.run(spark, str(tmp_path))
    assert result.count() == len(mixed) and {r["shard"] for r in result.collect()} <= set(range(16))
