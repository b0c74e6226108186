"""Suffix-tree scores against a plain longest-suffix search; word scores against their formula."""

import math
import zlib
from collections import Counter

import numpy as np
import pytest

from listenlake.llm import suffix_tree
from listenlake.llm.suffix_tree import DEPTH


def tree_scores(spark, tree, texts):
    rows = spark.createDataFrame([(i, t, False) for i, t in enumerate(texts)], "doc_id long, text string, held boolean")
    return [r.score for r in sorted(suffix_tree.score_texts(rows, tree, "held").collect())]


@pytest.mark.parametrize("block", [8 << 20, 100])
def test_scores_agree_with_a_search_for_the_longest_suffix(spark, monkeypatch, block):
    monkeypatch.setattr(suffix_tree, "_COUNT_BYTES", block)
    monkeypatch.setattr(suffix_tree, "_CHUNK_BYTES", 2 * block)
    rng = np.random.default_rng(2)
    draw = lambda n: bytes(rng.choice(list(b"aab c"), n).tolist()).decode()
    learned = [draw(n) for n in (0, 1, 90, 400, 900)] + ["abcabc " * 40]
    line = lambda text: bytes(DEPTH) + b" ".join(text.encode().split()) + b"\0"
    counts = {}
    for x in map(line, learned):
        for i in range(DEPTH, len(x)):
            for j in range(i - DEPTH, i + 1):
                counts.setdefault(x[j:i], Counter())[x[i]] += 1

    def gain(context):
        n, above = counts[context], counts[context[1:]]
        return sum(k / n.total() * math.log(k / n.total() / (above[b] / above.total())) for b, k in n.items())

    kept = {c for c, n in counts.items() if not c or n.total() >= 9 and gain(c) >= 0.02}
    assert {len(c) for c in kept} == set(range(DEPTH + 1)) and len(kept) < len(counts)

    def chance(context, byte):
        n = counts[context]
        shorter = 1 / 256 if not context else chance(
            next(context[i:] for i in range(1, len(context) + 1) if context[i:] in kept), byte)
        return (n[byte] + 20 * shorter) / (n.total() + 20)

    texts = [draw(n) for n in (0, 1, 5, 255, 256, 257, 700)] + ["xa abcabc"]
    tree = suffix_tree.train_suffix_tree(spark.createDataFrame([(t,) for t in learned], "text string"),
                                         least_count=9, least_divergence=0.02)
    for text, got in zip(texts, tree_scores(spark, tree, texts), strict=True):
        x = line(text)
        want = sum(math.log10(chance(next(x[j:i] for j in range(i - DEPTH, i + 1) if x[j:i] in kept), x[i]))
                   for i in range(DEPTH, len(x)))
        assert got == pytest.approx(want, rel=1e-4)


def test_equal_texts_have_equal_scores_among_hundreds(spark):
    texts = ["quiz jinx", "", "the other one", " The  OTHER one ", "a\0b", "a\x01b", "\u00e9t\u00e9"] * 90
    tree = suffix_tree.train_suffix_tree(spark.createDataFrame([(t,) for t in texts], "text string"))
    got = tree_scores(spark, tree, texts)
    alone = [tree_scores(spark, tree, [t])[0] for t in texts[:7]]
    assert got == pytest.approx(alone * 90, rel=1e-6) and alone[2] == alone[3] and alone[4] == alone[5]
    assert len(set(alone)) == 5


def test_words_are_sent_once(spark):
    """Counting learned words and looking them up share one shuffle, which is over when scores are asked for."""
    rows = spark.createDataFrame([(1, "quiz jinx", False), (2, "jinx", True)], "doc_id long, text string, held boolean")
    tree = suffix_tree.train_suffix_tree(rows)
    plan = suffix_tree.score_texts(rows, tree, "held")._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(bucket" in plan and "hashpartitioning(section" not in plan


def test_a_large_source_does_not_displace_the_contexts_of_a_small_one(spark):
    small, large = [("quiz jinx",)] * 60, [("the other " * 100_000,)] * 8
    tree = suffix_tree.train_suffix_tree(spark.createDataFrame(small + large, "text string"))
    # After the first letter each byte is certain, and its context was seen 60 times.
    assert tree_scores(spark, tree, ["quiz jinx"])[0] > 10 * math.log10(60 / 80)


def test_contexts_are_counted_within_texts(spark):
    texts = ["ab  AB", None, "b", "abab " * 30]
    got = {r.gram: r.n for r in suffix_tree.count_contexts(spark.createDataFrame([(t,) for t in texts], "text string")).collect()}
    want = Counter()
    for t in texts:
        line = bytes(DEPTH) + " ".join((t or "").lower().split()).encode() + b"\0"
        want.update(int.from_bytes(line[i - DEPTH:i + 1], "big") for i in range(DEPTH, len(line)))
    assert got == want


def test_document_scores(spark, small, tmp_path):
    docs = spark.read.parquet(f"{small}/documents.parquet").select("doc_id", "text")
    docs.union(spark.createDataFrame([(-1, None), (-2, " "), (-3, "the " * 50_000), (-4, "A\x0bb")], docs.schema)).write.parquet(
        str(tmp_path / "documents.parquet"))
    rows = spark.read.parquet(str(tmp_path / "documents.parquet")).collect()
    lower = lambda t: "".join(c.lower() if c < "\x7f" else c for c in t or "").encode().split() + [b"\n"]
    held = {r.doc_id: zlib.crc32(str(r.doc_id).encode()) % 10 == 0 for r in rows}
    counts = Counter(w for r in rows if not held[r.doc_id] for w in lower(r.text))
    total, different = sum(counts.values()), len(counts)
    got = {r.doc_id: r for r in suffix_tree.document_scores_job(spark, str(tmp_path)).collect()}
    assert len(got) == len(rows)
    for r in rows:
        words, s = lower(r.text), got[r.doc_id]
        base = sum(math.log10((counts[w] + 0.1) / (total + 0.1 * (different + 1))) for w in words)
        assert (s.held_out, s.n_tokens, s.n_known, s.train_tokens) == (held[r.doc_id], len(words), sum(w in counts for w in words), total)
        assert s.base_score == pytest.approx(base, rel=1e-9) and s.score < 0
    out = [s for s in got.values() if s.held_out]
    assert sum(s.score for s in out) > sum(s.base_score for s in out)


def test_no_texts(spark):
    empty = spark.createDataFrame([], "doc_id long, text string, held boolean")
    tree = suffix_tree.train_suffix_tree(empty)
    assert tree_scores(spark, tree, ["ab"])[0] == pytest.approx(-3 * math.log10(256), rel=1e-5)
    assert suffix_tree.score_texts(empty, tree, "held").count() == 0
