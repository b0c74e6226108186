"""A vocabulary as a minimal acyclic transducer that numbers its terms in sorted order.

Terms share their beginnings and their endings, so the automaton has the fewest states that
tell its terms from all others. Each arc carries a number; the sum along a term's path is
the term's ordinal, the number of terms sorted before it.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import count

import numpy as np

from listenlake.llm.packing import pack, unpack


class Transducer:
    """Arcs in order of (state, label), each with the state it leads to and its number."""

    def __init__(self, arcs: np.ndarray, targets: np.ndarray, numbers: np.ndarray, final: np.ndarray):
        self.arcs, self.targets, self.numbers, self.final = arcs, targets, numbers, final

    @classmethod
    def of(cls, terms: Iterable[bytes]) -> "Transducer":
        """Build from different terms in ascending order of their bytes."""
        known: dict[tuple, int] = {}  # finished states: whether a term ends there, then labels and targets
        open_states: list[list] = [[False]]  # the states along the last term, which may still get arcs
        last = b""

        def finish(depth: int) -> None:
            while len(open_states) > depth + 1:
                state = tuple(open_states.pop())
                open_states[-1].append(known.setdefault(state, len(known)))

        for term in terms:
            if term <= last and (last or open_states[0][0]):
                raise ValueError("terms must be different and in ascending order")
            shared = 0
            for a, b in zip(last, term):
                if a != b:
                    break
                shared += 1
            finish(shared)
            for label in term[shared:]:
                open_states[-1].append(label)
                open_states.append([False])
            open_states[-1][0] = True
            last = term
        finish(0)
        start = tuple(open_states[0])
        known.setdefault(start, len(known))  # nothing leads back to the start, so it comes last
        return cls._numbered(known)

    @classmethod
    def _numbered(cls, states: Iterable[tuple]) -> "Transducer":
        arcs, targets, numbers, final, sizes = [], [], [], [], []
        for state, (ends, *steps) in enumerate(states):
            before = int(ends)
            for label, target in zip(steps[::2], steps[1::2]):
                arcs.append(state << 8 | label)
                targets.append(target)
                numbers.append(before)
                before += sizes[target]  # targets are finished before the states that lead to them
            final.append(ends)
            sizes.append(before)
        return cls(np.array(arcs, np.int64), np.array(targets, np.int32), np.array(numbers, np.int32), np.array(final, bool))

    def ordinals(self, terms: list[bytes]) -> np.ndarray:
        """The ordinal of each term, -1 for those outside the vocabulary. All terms step at once."""
        sizes = np.fromiter(map(len, terms), np.int64, len(terms))
        text, starts = np.frombuffer(b"".join(terms), np.uint8), np.cumsum(sizes) - sizes
        found = np.full(len(terms), -1, np.int64)
        state, total = np.full(len(terms), len(self.final) - 1, np.int64), np.zeros(len(terms), np.int64)
        on = np.arange(len(terms))
        for step in count():
            done = sizes[on] == step
            ended = on[done]
            found[ended] = np.where(self.final[state[ended]], total[ended], -1)
            on = on[~done]
            if not len(on) or not len(self.arcs):
                return found
            arc = state[on] << 8 | text[starts[on] + step]
            at = np.minimum(np.searchsorted(self.arcs, arc), len(self.arcs) - 1)
            leads = self.arcs[at] == arc
            on, at = on[leads], at[leads]
            state[on] = self.targets[at]
            total[on] += self.numbers[at]

    def term(self, ordinal: int) -> bytes:
        """The term with this ordinal."""
        state, spelled = len(self.final) - 1, bytearray()
        while ordinal or not self.final[state]:
            lo, hi = np.searchsorted(self.arcs, [state << 8, state + 1 << 8])
            at = lo + np.searchsorted(self.numbers[lo:hi], ordinal, "right") - 1
            spelled.append(int(self.arcs[at]) & 255)
            ordinal -= int(self.numbers[at])
            state = int(self.targets[at])
        return bytes(spelled)

    def packed(self) -> list[bytes]:
        return [pack(x) for x in (self.arcs, self.targets, self.numbers, self.final)]

    @classmethod
    def unpacked(cls, parts: list[bytes]) -> "Transducer":
        return cls(*(unpack(x, kind) for x, kind in zip(parts, (np.int64, np.int32, np.int32, bool))))
