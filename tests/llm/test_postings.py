"""Galloping merges against Python sets."""

from __future__ import annotations

from hypothesis import given
from hypothesis import strategies as st

from listenlake.llm.postings import common, difference, gallop, union

IDS = st.sets(st.integers(0, 60)).map(sorted)


@given(st.lists(IDS, max_size=5))
def test_union(lists):
    assert union(lists) == sorted(set().union(*lists))


@given(IDS, IDS)
def test_difference_and_common(a, b):
    assert difference(a, b) == sorted(set(a) - set(b))
    assert common(a, b) == len(set(a) & set(b))


@given(IDS, st.integers(-1, 61), st.integers(0, 10))
def test_gallop(ids, target, start):
    start = min(start, len(ids))
    assert gallop(ids, target, start) == start + sum(i < target for i in ids[start:])
