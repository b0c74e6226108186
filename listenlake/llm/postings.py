"""Sorted lists of ids: unions, differences and common ids by galloping.

A merge looks for the next id of interest in steps that double, then by halving, so a long
run of ids that only one list holds is passed over or copied at once.
"""

from __future__ import annotations

import heapq
from bisect import bisect_left
from collections.abc import Sequence


def gallop(ids: Sequence[int], target: int, start: int = 0) -> int:
    """The first place from ``start`` on whose id is ``target`` or larger."""
    step, end = 1, len(ids)
    while start + step < end and ids[start + step] < target:
        start += step
        step *= 2
    return bisect_left(ids, target, start, min(end, start + step + 1))


def union(lists: Sequence[list[int]]) -> list[int]:
    """The ids that any of the sorted lists holds."""
    heads = [(ids[0], k, 0) for k, ids in enumerate(lists) if ids]
    heapq.heapify(heads)
    merged: list[int] = []
    while len(heads) > 1:
        _, k, at = heads[0]
        ids, other = lists[k], min(heads[1:3])[0]
        end = gallop(ids, other, at)
        merged += ids[at:end]
        if end < len(ids) and ids[end] == other:
            end += 1  # the other list brings it
        if end < len(ids):
            heapq.heapreplace(heads, (ids[end], k, end))
        else:
            heapq.heappop(heads)
    for _, k, at in heads:
        merged += lists[k][at:]
    return merged


def difference(ids: list[int], without: list[int]) -> list[int]:
    """The sorted ``ids`` that are not in the sorted list ``without``."""
    kept: list[int] = []
    at = skip = 0
    while at < len(ids):
        skip = gallop(without, ids[at], skip)
        if skip == len(without):
            return kept + ids[at:]
        end = gallop(ids, without[skip], at)
        kept += ids[at:end]
        at = end + (end < len(ids) and ids[end] == without[skip])
    return kept


def common(ids: list[int], others: list[int]) -> int:
    """How many ids two sorted lists share."""
    found = at = other = 0
    while at < len(ids) and other < len(others):
        other = gallop(others, ids[at], other)
        if other == len(others):
            break
        at = gallop(ids, others[other], at)
        if at < len(ids) and ids[at] == others[other]:
            found, at, other = found + 1, at + 1, other + 1
    return found
