"""Source divergence against a plain computation over the same small tables."""

from __future__ import annotations

import re
from collections import Counter

import pytest

from listenlake.llm.source_divergence import source_divergence

SCHEMA = "doc_id long, text string, lang string, source string, value long, section string"
# Made-up words; the repeated rows, null fields and ties are there for the test.
ROWS = [
    ("the cat sat on the mat", "en", "a"), ("The cat, the DOG and the mat!", "en", "b"), ("dog cat mat the the", "en", "b"),
    ("dog cat mat the the", "en", "b"), ("a cat and a dog and a mat", "en", None), ("émile dog", "en", "c"), ("émile sat", "en", "c"),
    ("émile sat2sat", "en", "c"), ("123 !!", "en", "d"), (None, "en", "e"), ("", "en", "a"), ("un deux", "fr", "a"), ("un", "fr", "b"),
    ("seul", "de", "a"), ("seul seul", "de", "a"), ("seul rest", "de", "a"), ("x y z", None, "a"), ("x y", None, None), ("x", "", ""),
]


def expected(rows, min_documents=3, top=200):
    rows = [(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")), g or "", s or "")
            for t, g, s in rows]
    out = []
    for lang in {g for _, g, _ in rows}:
        docs = [(w, s) for w, g, s in rows if g == lang]
        df = Counter(t for w, _ in docs for t in set(w))
        kept = [t for t in df if df[t] >= min_documents]
        counts = {s: Counter(t for w, of in docs if of == s for t in w if t in kept) for s in {s for _, s in docs}}
        share = lambda c: {t: 1 + 10**9 * (c[t] + 1) // (sum(c.values()) + len(kept)) for t in kept}
        whole = share(sum(counts.values(), Counter()))
        for s in counts:
            p = share(counts[s])
            pair = [(-sum((p[t] - q[t]) ** 2 // q[t] for t in kept), o.encode()) for o in counts if o != s for q in [share(counts[o])]]
            term = [(-((p[t] - whole[t]) ** 2 // whole[t]), t.encode()) for t in kept if counts[s][t] and p[t] > whole[t]]
            for part, found in (("pair", sorted(pair)), ("term", sorted(term)[:top])):
                out += [(lang, s, part, item.decode(), -value, k) for k, (value, item) in enumerate(found, 1)]
    return sorted(out)


@pytest.mark.parametrize("section_terms,top", [(1 << 17, 200), (1, 2)])
def test_equals_plain_computation(spark, section_terms, top):
    docs = spark.createDataFrame([(i % 7, *row, 5, "x") for i, row in enumerate(ROWS)], SCHEMA)
    found = source_divergence(docs, section_terms=section_terms, top_terms=top)
    assert found.columns == ["lang", "source", "part", "item", "value", "rank"]
    assert sorted(map(tuple, found.collect())) == expected(ROWS, top=top)


def test_no_documents_and_no_kept_terms(spark):
    assert source_divergence(spark.createDataFrame([], SCHEMA)).count() == 0
    docs = spark.createDataFrame([(1, "one", "en", "a", 5, "x"), (2, "two", "en", "b", 5, "x")], SCHEMA)
    assert sorted(map(tuple, source_divergence(docs).collect())) == [("en", "a", "pair", "b", 0, 1), ("en", "b", "pair", "a", 0, 1)]
