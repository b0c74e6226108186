"""Filter interactions against a plain run of every order over the same small tables."""

from __future__ import annotations

import re
from itertools import permutations

import pytest

from listenlake.llm.filter_audit import audit_filters

SCHEMA = "doc_id long, text string, lang string, digest string, number long"
LONG = " ".join(f"w{i}" for i in range(210))
# Made-up texts that fail different filters, with copies, repeated ids, ties and nulls.
ROWS = [(1, LONG, "en"), (2, LONG, "fr"), (2, LONG, "fr"), (3, "A B", "en"), (4, "a " * 300, "en"), (5, LONG + " 5%", "en"),
        (6, LONG + " 5%", "en"), (7, None, "fr"), (8, "", None), (9, "é" * 40 + " A", ""), (9, "x|y", "en"), (None, LONG, "en"),
        (10, ("A" * 9 + " ") * 300, "fr"), (11, LONG, "de"), (12, "A B " * 200, "de"), (None, None, None)]
LABELS = [(1, 1, 0), (2, 0, 1), (3, 1, 1), (4, None, 1), (6, 1, 0), (6, 1, 0), (9, 1, None), (99, 1, 1), (None, 1, 1)]


def expected():
    docs = []
    for i, text, part in ROWS:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": i is not None and any(j is not None and j < i and (t or "") == text for j, t, _ in ROWS)}
        marks = [x for x in LABELS if x[0] == i and i is not None]
        docs.append((part or "", fails, any(x[1] == 1 for x in marks), any(x[2] == 1 for x in marks)))
    out, total = {}, {}
    for part in {d[0] for d in docs}:
        for order in map("".join, permutations("ABCDE")):
            left, gone = [d for d in docs if d[0] == part], []
            for step, f in enumerate(order, 1):
                now = [d for d in left if d[1][f]]
                left = [d for d in left if not d[1][f]]
                only = sum(d[0] == part and [k for k in "ABCDE" if d[1][k]] == [f] for d in docs)
                out[part, order, step] = [len(left), len(now), sum(d[1][f] for d in gone), only, sum(d[2] for d in now), sum(d[3] for d in now)]
                total[part, f] = total.get((part, f), 0) + len(now)
                gone += now
    return sorted((*key, *row, total[key[0], key[1][key[2] - 1]]) for key, row in out.items())


@pytest.mark.parametrize("range_bits", [16, 0])
def test_equals_plain_run_of_every_order(spark, range_bits):
    docs = spark.createDataFrame([(*row, "own column", 3) for row in ROWS], SCHEMA).repartition(3)
    labels = spark.createDataFrame(LABELS, "doc_id long, quality int, toxic int")
    found = audit_filters(docs, labels, range_bits=range_bits)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(map(tuple, found.collect())) == expected()


def test_no_documents(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert audit_filters(spark.createDataFrame([], SCHEMA), labels).count() == 0
