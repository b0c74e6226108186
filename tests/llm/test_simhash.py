"""SimHash fingerprints and groups against brute force over all pairs."""

import random

import numpy as np
import pytest
import xxhash

from listenlake.llm import golay, simhash
from listenlake.operators import components


def plain_fingerprint(text, size=3):
    w = "".join(c.lower() if c < "\x7f" else c for c in text or "").encode().split()
    shingles = [b" ".join(w[i:i + size]) for i in range(max(1, len(w) - size + 1))] if w else []
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_groups(prints, max_bits):
    """id -> smallest id reachable, from all pairs."""
    parent = {i: i for i, _ in prints}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i
    for k, (i, x) in enumerate(prints):
        for j, y in prints[:k]:
            if (x ^ y).bit_count() <= max_bits:
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {i: root(i) for i, _ in prints}


def test_golay_indices():
    rng = np.random.default_rng(1)
    words = rng.integers(0, 1 << 23, 2000)
    assert np.array_equal(np.unique(golay.nearest(np.arange(1 << 23))), np.arange(4096))
    for wrong in range(3):
        flips = np.array([sum(1 << int(b) for b in rng.choice(23, wrong, replace=False)) for _ in words], np.int64)
        for a, b in zip(golay.nearby(words), golay.nearby(words ^ flips)):
            assert set(a) & set(b) and len(set(a)) in (1, 6)


def test_fingerprints_match_the_definition():
    rng = random.Random(2)
    texts = [" ".join(rng.choice(["a", "Bé", "c", "dd"]) for _ in range(n)) for n in (0, 1, 2, 3, 4, 9, 254, 257, 258, 900)]
    texts += ["", "  \n ", "a b"]
    assert simhash.fingerprints([t.encode() for t in texts], 3).tolist() == [plain_fingerprint(t) for t in texts]


@pytest.mark.parametrize("max_bits", [0, 1, 3])
def test_links_connect_what_all_pairs_connect(spark, max_bits):
    rng = random.Random(max_bits)
    prints = {0, (1 << 64) - 1}
    for _ in range(60):
        x = rng.getrandbits(64)
        for _ in range(rng.randrange(8)):
            prints.add(x)
            for b in rng.sample(range(64), rng.randrange(1, 6)):
                x ^= 1 << b
    signed = [(x - (1 << 64) if x >> 63 else x,) for x in sorted(prints)]
    found = simhash.link_fingerprints(spark.createDataFrame(signed, "f long"), "f", max_bits)
    got = {r.node: r.component for r in components.connected_components(found, "a", "b").collect()}
    plain = plain_groups([(x, x % (1 << 64)) for x, in signed], max_bits)
    assert {x: got.get(x, x) for x, in signed} == plain


def test_groups_of_documents(spark, tiny):
    docs = spark.read.parquet(f"{tiny}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.collect()] + [(-5, None), (9_000_001, " "), (9_000_002, "one"), (9_000_003, "ONE")]
    got = simhash.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    prints = [(i, plain_fingerprint(t)) for i, t in rows]
    assert {r.doc_id: r.simhash % (1 << 64) for r in got} == dict(prints)
    assert {r.doc_id: r.component_id for r in got} == plain_groups(prints, 3)


def test_one_document_of_each_group_stays(spark):
    rows = [(3, "a b c d", "x"), (1, "A b c  d", "y"), (2, "quite another text", None), (None, "a b c d", "z")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, component_id string")
    kept = simhash.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(tuple, kept.collect()), key=str) == sorted([rows[1], rows[2], rows[3]], key=str)
    assert simhash.drop_near_duplicates(docs.limit(0)).count() == 0


def test_another_text_under_the_id_of_a_copy_stays(spark):
    rows = [(1, "a b c d"), (5, "a b c  d"), (5, "quite another text"), (7, "quite another  text")]
    kept = simhash.drop_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert sorted(map(tuple, kept.collect())) == [rows[0], rows[2]]


def test_components_of_long_paths_and_stars(spark):
    links = [(i, i + 1) for i in range(70)] + [(500, i) for i in range(501, 560)] + [(800, 800), (None, 3)]
    got = {r.node: r.component for r in components.connected_components(
        spark.createDataFrame(links, "a long, b long"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(71)}, **{i: 500 for i in range(500, 560)}}
