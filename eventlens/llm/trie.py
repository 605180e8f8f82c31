"""A double-array trie (Aoe, 1989) with prefix search vectorized across text positions."""

from collections.abc import Iterator, Mapping
from itertools import groupby

import numpy as np

ALPHABET_SIZE = 256
NONE = -1


class DoubleArrayTrie:
    """Maps non-empty byte strings to non-negative integers.

    Byte ``b`` transitions from state ``s`` to ``t = base[s] + b`` if ``check[t] == s``. The root
    is state 0.
    """

    def __init__(self, entries: Mapping[bytes, int]):
        base, check, value = {}, {}, {}
        occupied = bytearray(b"\1" * ALPHABET_SIZE)
        first_free = ALPHABET_SIZE
        stack = [(0, 0, sorted(entries))]
        while stack:
            state, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                value[state], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(group)
                for byte, group in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            occupied.extend(
                bytes(occupied.rfind(1) + 1 + ALPHABET_SIZE - len(occupied))
            )
            first_free = occupied.find(0, first_free)
            base[state] = _first_fit(occupied, first_free, list(children))
            for byte, child_keys in children.items():
                child = base[state] + byte
                occupied[child], check[child] = 1, state
                stack.append((child, depth + 1, child_keys))
        size = len(occupied) + ALPHABET_SIZE
        self.base = _as_array(base, size, 0)
        self.check = _as_array(check, size, NONE)
        self.value = _as_array(value, size, NONE)

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Find all keys that are prefixes of ``data[starts[i]:limits[i]]``. No slice may be empty.

        Yields the key length, matching indices ``i`` and their values, by ascending key length.
        """
        active = np.arange(len(starts))
        states = np.zeros(len(starts), np.int32)
        length = 0
        while len(active):
            next_states = self.base[states] + data[starts[active] + length]
            has_transition = self.check[next_states] == states
            active = active[has_transition]
            states = next_states[has_transition]
            length = length + 1
            values = self.value[states]
            yield length, active[values != NONE], values[values != NONE]
            in_bounds = starts[active] + length < limits[active]
            active = active[in_bounds]
            states = states[in_bounds]


def _first_fit(occupied: bytearray, slot: int, labels: list[int]) -> int:
    """Return the lowest base with a free slot for every label. ``labels`` must be ascending."""
    while any(occupied[slot - labels[0] + label] for label in labels[1:]):
        slot = occupied.find(0, slot + 1)
    return slot - labels[0]


def _as_array(entries: dict[int, int], size: int, default: int) -> np.ndarray:
    array = np.full(size, default, np.int32)
    array[list(entries)] = list(entries.values())
    return array
