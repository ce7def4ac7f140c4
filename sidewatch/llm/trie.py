"""A double-array trie (Aoe, 1989) with vectorized matching from every position of a text."""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from operator import itemgetter

import numpy as np

_ROOT, _NONE = 0, -1


@dataclass(frozen=True, eq=False)
class DoubleArrayTrie:
    """A trie in which state `s` transitions on byte `b` to `t = base[s] + b` if `check[t] == s`.

    `value[t]` holds the value of the key that ends at state `t`.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, values: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build a trie from non-empty keys with non-negative values, using first-fit placement for child states."""
        occupied, first_free = bytearray(b"\1"), 256
        bases, parents, terminal_values = {}, {}, {}
        queue = deque([(_ROOT, 0, sorted(values))])
        while queue:
            state, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                terminal_values[state], keys = values[keys[0]], keys[1:]
            children = {
                byte: list(group) for byte, group in groupby(keys, itemgetter(depth))
            }
            if not children:
                continue
            occupied.extend(bytes(max(occupied.rindex(1) + 1024 - len(occupied), 0)))
            slot = first_free = occupied.index(0, first_free)
            min_byte = min(children)
            while any(occupied[slot + byte - min_byte] for byte in children):
                slot = occupied.index(0, slot + 1)
            bases[state] = slot - min_byte
            for byte, group in children.items():
                child = bases[state] + byte
                occupied[child], parents[child] = 1, state
                queue.append((child, depth + 1, group))

        def to_dense(entries: Mapping[int, int], default: int) -> np.ndarray:
            array = np.full(len(occupied) + 256, default, np.int32)
            array[list(entries)] = list(entries.values())
            return array

        return cls(
            to_dense(bases, 0),
            to_dense(parents, _NONE),
            to_dense(terminal_values, _NONE),
        )

    def matches(
        self, data: np.ndarray, max_lengths: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (length, start offsets, values) for the keys found in `data`, one key length at a time.

        `max_lengths` gives the maximum match length at each start offset.
        """
        starts = np.flatnonzero(max_lengths)
        states, length = np.full(len(starts), _ROOT), 0
        while len(starts):
            next_states = self.base[states] + data[starts + length]
            length += 1
            valid = np.flatnonzero(self.check[next_states] == states)
            starts, states = starts[valid], next_states[valid]
            values = self.value[states]
            matched = np.flatnonzero(values != _NONE)
            yield length, starts[matched], values[matched]
            extendable = np.flatnonzero(max_lengths[starts] > length)
            starts = starts[extendable]
            states = states[extendable]
