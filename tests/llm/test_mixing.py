"""Source targets against repeated resharing, and the balance of the mix."""

import random
from collections import defaultdict

import pytest

from listenlake.llm import mixing


def plain_targets(sizes, weights, cap):
    """Share by weight; cut what exceeds the limit and share it again, until nothing does."""
    order = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(order)}
    target, left, free = dict.fromkeys(order, 0.0), float(sum(sizes.values())), set(order)
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > cap * sizes[s]}
        if not over:
            target.update({s: left * weight[s] / total for s in free})
            break
        for s in over:
            target[s] = cap * sizes[s]
            left -= target[s]
        free -= over
    return target


@pytest.mark.parametrize("seed", range(4))
def test_targets_equal_repeated_resharing(spark, seed):
    rng = random.Random(seed)
    names = rng.sample(["a", "b", "é", "z", "src10", "src9", "Z", "", None], 7)
    sizes = {s: rng.choice([0, 3, 50, 1000, 40_000]) for s in names}
    got = mixing.source_targets(spark.createDataFrame(list(sizes.items()), "source string, source_size long"))
    want = plain_targets(sizes, mixing.WEIGHTS, 3.0)
    assert {r.source: pytest.approx(r.target, abs=1e-6) for r in got.collect()} == want


def test_taken_words_come_near_targets(spark):
    rng = random.Random(1)
    rows = [(i, " w" * int(rng.lognormvariate(4, 1.2)), rng.choice(["big"] * 8 + ["b", "c", None])) for i in range(3000)]
    rows += [(5000 + i, None, "nothing") for i in range(5)] + [(6000, "w " * 60_000, "big"), (6001, "one", "one")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(docs).collect()
    assert sorted(r.doc_id for r in got) == sorted(r[0] for r in rows)
    source = {r[0]: r[2] for r in rows}
    taken, target = defaultdict(int), {}
    for r in got:
        assert 0 <= r.copies <= 3
        taken[source[r.doc_id]] += r.copies * r.size
        target[source[r.doc_id]] = r.target
    assert len(target) == 6
    for s in target:
        assert abs(taken[s] - target[s]) <= max(3, 0.001 * target[s])
    again = mixing.mix_sources(docs.repartition(13)).collect()
    assert sorted(map(tuple, again)) == sorted(map(tuple, got))


def test_odd_rows(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, source string")
    assert mixing.mix_sources(empty).count() == 0
    repeated = spark.createDataFrame([(1, "a b", "s"), (1, "a b", "s"), (None, None, None)], empty.schema)
    got = mixing.mix_sources(repeated).collect()
    assert len(got) == 3 and all(r.size in (0, 2) for r in got)
