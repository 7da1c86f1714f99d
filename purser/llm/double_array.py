"""A double-array trie over byte strings (Aoe 1989) with vectorised common-prefix search."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from itertools import groupby

import numpy as np


@dataclass(frozen=True)
class DoubleArrayTrie:
    """Node `s` has a child for byte `b` at `t = base[s] + b` if `check[t] == s`. The root is 0."""

    base: np.ndarray
    check: np.ndarray
    value: np.ndarray

    @classmethod
    def build(cls, entries: Mapping[bytes, int]) -> DoubleArrayTrie:
        """Build the trie with first-fit slot allocation. Values must be non-negative."""
        occupied = bytearray(b"\1" * 256 + b"\0" * 512)
        bases, parents, values = {}, {}, {}
        # Search cursors for single-child and multi-child nodes; earlier free slots have been tried.
        cursors = [0, 0]
        stack = [(0, 0, sorted(entries))]
        while stack:
            node, depth, keys = stack.pop()
            if keys and len(keys[0]) == depth:
                values[node], keys = entries[keys[0]], keys[1:]
            children = {
                byte: list(child_keys)
                for byte, child_keys in groupby(keys, lambda key: key[depth])
            }
            if not children:
                continue
            min_byte, is_branching = min(children), len(children) > 1
            slot = occupied.find(0, cursors[is_branching])
            while any(occupied[slot - min_byte + byte] for byte in children):
                slot = occupied.find(0, slot + 1)
            cursors[is_branching], bases[node] = slot, slot - min_byte
            occupied.extend(bytes(max(0, slot + 768 - len(occupied))))
            for byte, child_keys in children.items():
                child = slot - min_byte + byte
                occupied[child], parents[child] = 1, node
                stack.append((child, depth + 1, child_keys))

        def to_dense(sparse: dict[int, int], fill_value: int) -> np.ndarray:
            array = np.full(len(occupied), fill_value, np.int32)
            array[list(sparse)] = list(sparse.values())
            return array

        return cls(to_dense(bases, 0), to_dense(parents, -1), to_dense(values, -1))

    def prefixes(
        self, data: np.ndarray, starts: np.ndarray, limits: np.ndarray
    ) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
        """Yield (starts, length, values) for the keys of each length that match within `limits`."""
        nodes = np.zeros(len(starts), np.intp)
        max_lengths = limits - starts
        length = 0
        while len(starts):
            children = np.add(
                self.base.take(nodes), data[length:].take(starts), dtype=np.intp
            )
            exists = self.check.take(children) == nodes
            values = self.value.take(children)
            length += 1
            matches = np.flatnonzero(exists & (values >= 0))
            yield starts.take(matches), length, values.take(matches)
            active = np.flatnonzero(exists & (max_lengths > length))
            starts = starts.take(active)
            max_lengths = max_lengths.take(active)
            nodes = children.take(active)
