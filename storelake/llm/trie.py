"""A double-array trie (Aoe, 1989) over byte strings, with vectorized search from every offset."""

from collections import deque
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby
from typing import Self

import numpy as np

_NONE = -1
_ALPHABET = 256
# Search only this many trailing slots for free space, which keeps the build time linear.
_SEARCH_WINDOW = 2048


@dataclass(frozen=True)
class DoubleArrayTrie:
    """A trie where node ``n`` has child ``c = base[n] + b`` for byte ``b`` if ``check[c] == n``.

    Node 0 is the root. ``value`` holds the value of the key ending at each node, or -1 if none.
    """

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> Self:
        """Build a trie from a mapping of non-empty keys to non-negative values."""
        occupied = bytearray(b"\1") + bytes(_ALPHABET)
        base, check, value = {}, {}, {}
        queue = deque([(0, 0, sorted(entries))])
        while queue:
            node, depth, keys = queue.popleft()
            if keys and len(keys[0]) == depth:
                value[node] = entries[keys.pop(0)]
            branches = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if branches:
                base[node] = _claim_slots(occupied, list(branches))
            for byte, child_keys in branches.items():
                check[base[node] + byte] = node
                queue.append((base[node] + byte, depth + 1, child_keys))
        size = len(occupied)
        return cls(
            _dense(base, size, 0),
            _dense(check, size, _NONE),
            _dense(value, size, _NONE),
        )

    def find_all(self, data: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the start offsets and values of the matches for each key length, starting at 1."""
        starts = np.arange(len(data), dtype=np.int32)
        nodes, depth = np.zeros(len(data), np.int32), 0
        while n_active := int(np.searchsorted(starts, len(data) - depth)):
            starts = starts[:n_active]
            nodes = nodes[:n_active]
            children = self.base[nodes] + data[starts + depth]
            has_child = self.check[children] == nodes
            starts = starts[has_child]
            nodes = children[has_child]
            depth = depth + 1
            values = self.value[nodes]
            yield starts[values != _NONE], values[values != _NONE]


def _claim_slots(occupied: bytearray, labels: list[int]) -> int:
    """Return a base that maps all the sorted ``labels`` to free slots, and mark them occupied."""
    slot = occupied.index(0, max(labels[0], len(occupied) - _SEARCH_WINDOW))
    while True:
        base = slot - labels[0]
        occupied.extend(bytes(max(base + _ALPHABET + 1 - len(occupied), 0)))
        if not any(occupied[base + label] for label in labels):
            break
        slot = occupied.index(0, slot + 1)
    for label in labels:
        occupied[base + label] = 1
    return base


def _dense(sparse: Mapping[int, int], size: int, default: int) -> np.ndarray:
    dense = np.full(size, default, np.int32)
    dense[list(sparse)] = list(sparse.values())
    return dense
