"""The vocabulary automaton against sorted lists of terms."""

from __future__ import annotations

import pytest
from hypothesis import given
from hypothesis import strategies as st

from listenlake.llm.transducer import Transducer

TERMS = st.sets(st.text("abcé", max_size=6).map(str.encode), max_size=40)


@given(TERMS, TERMS)
def test_ordinals_are_places_in_the_sorted_list(terms, others):
    ordered = sorted(terms)
    built = Transducer.unpacked(Transducer.of(ordered).packed())
    asked = ordered + sorted(others - terms)
    assert built.ordinals(asked).tolist() == [*range(len(ordered)), *[-1] * (len(asked) - len(ordered))]
    assert [built.term(k) for k in range(len(ordered))] == ordered


@given(TERMS)
def test_automaton_has_the_fewest_states(terms):
    """One state for each different set of endings that some beginning can take."""
    beginnings = {t[:k] for t in terms for k in range(len(t) + 1)} | {b""}
    endings = {frozenset(t[len(b):] for t in terms if t.startswith(b)) for b in beginnings}
    assert len(Transducer.of(sorted(terms)).final) == len(endings)


def test_long_terms_and_wrong_order():
    long = b"x" * 200_000
    assert Transducer.of([b"a", long]).ordinals([long, long[:-1], b"a"]).tolist() == [1, -1, 0]
    for wrong in ([b"b", b"a"], [b"a", b"a"], [b"", b""]):
        with pytest.raises(ValueError):
            Transducer.of(wrong)
