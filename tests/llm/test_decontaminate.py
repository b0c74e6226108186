"""Benchmark passages against a word-by-word search."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from listenlake.llm import decontaminate

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def words(text):
    lower = "".join(c.lower() if c < "\x7f" else c for c in text or "")
    return WORD.findall(lower)


def expected(docs, items, n):
    out = {}
    for doc_id, text in docs:
        w, hit, ids = words(text), set(), set()
        for item, item_text in items:
            q = words(item_text)
            size = min(n, len(q))
            windows = {tuple(q[i:i + size]) for i in range(len(q) - size + 1)} if size else set()
            for i in range(len(w) - size + 1 if size else 0):
                if tuple(w[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    ids.add(str(item))
        out[doc_id] = (len(w), len(hit), sorted(ids))
    return out


def made(seed=3):
    rng = random.Random(seed)
    vocabulary = ["ab", "c3", "é", "naïve", "x", "yes", "no"]
    line = lambda n: " ".join(rng.choice(vocabulary) for _ in range(n))
    items = [(i, line(n)) for i, n in enumerate([1, 3, 4, 6, 12, 9, 4])] + [(90, None), (91, "..."), (4, line(5))]
    docs = [(i, line(rng.randrange(0, 60)).upper().replace(" ", rng.choice([" ", ", ", "\n"]))) for i in range(60)]
    passage = items[4][1]
    docs += [(100, None), (101, ""), (102, passage), (103, "zz " + passage + " zz " + passage), (104, "!? " * 50),
             (105, "w " * 30_000 + passage), (106, passage)]
    return docs, [x for x in items if len(words(x[1])) != 1]


@pytest.mark.parametrize("block_words", [200_000, 12])
def test_matches_a_word_by_word_search(spark, block_words):
    docs, items = made()
    found = decontaminate.find_benchmark_passages(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string"),
        n=4, block_words=block_words)
    assert found._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1  # the windows of one block at a time
    got = {r.doc_id: (r.n_words, sum(b - a for a, b in zip(r.hit_from, r.hit_to)), r.hit_items) for r in found.collect()}
    assert got == expected(docs, items, 4)


def test_removal_keeps_clean_rows_and_clashing_columns(spark):
    passage = " ".join(f"w{i}" for i in range(12))
    docs = spark.createDataFrame([(1, f"before {passage} after", "a"), (2, "a clean text", "b"), (3, None, None)],
                                 "doc_id long, text string, n_words string")
    items = spark.createDataFrame([(1, passage)], "item_id long, text string")
    kept = decontaminate.remove_contaminated(docs, items)
    assert sorted(map(tuple, kept.collect()), key=str) == [(2, "a clean text", "b"), (3, None, None)]
    cut = decontaminate.cut_passages(docs, items)
    assert cut.schema == docs.schema
    assert {r.doc_id: r.text for r in cut.collect()} == {1: "before after", 2: "a clean text", 3: None}
    nothing = decontaminate.remove_contaminated(docs, items.limit(0))
    assert nothing.count() == 3
    assert decontaminate.remove_contaminated(docs.limit(0), items).count() == 0


def test_job_names_the_items(spark, tiny):
    rows = decontaminate.benchmark_contamination_job(spark, tiny).collect()
    docs = spark.read.parquet(f"{tiny}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{tiny}/benchmark.parquet").select("item_id", "text").collect()
    want = expected(docs, items, 10)
    for r in rows:
        n_words, n_hit, ids = want[r.doc_id]
        assert (r.n_words, r.n_hit, r.n_items, r.contaminated) == (n_words, n_hit, len(ids), n_hit > 0)
        assert r.items_sha256 == hashlib.sha256(",".join(ids).encode()).hexdigest()
    assert any(r.contaminated for r in rows)
