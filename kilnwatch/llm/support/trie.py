"""A trie of id sequences whose levels are Elias-Fano sequences (Pibiri and Venturini, 2017)."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from kilnwatch.llm.support.succinct import EliasFano
from kilnwatch.llm.support.words import counts_to_offsets, run_start_mask, sort_rows


@dataclass(frozen=True)
class TrieLevel:
    """The trie nodes at one depth, numbered from left to right, with the next level in ``below``.

    ``pointers`` holds the offset of each parent's first child. A node's label is its id plus one plus the last label
    of the previous sibling group, so that labels increase across the whole level.
    """

    pointers: EliasFano
    labels: EliasFano
    below: TrieLevel | None

    @classmethod
    def of(
        cls, paths: Sequence[np.ndarray], parents: np.ndarray | None = None
    ) -> TrieLevel:
        """Build a trie from distinct, sorted paths of equal length, given as one array of ids per depth."""
        ids, *suffixes = paths
        parents = np.zeros(len(ids), np.int64) if parents is None else parents
        is_new_node = run_start_mask(parents, ids)
        node_ids = ids[is_new_node].astype(np.int64)
        first_child = np.flatnonzero(run_start_mask(parents[is_new_node]))
        gaps = np.diff(node_ids, prepend=0)
        gaps[first_child] = node_ids[first_child] + 1
        next_level = cls.of(suffixes, np.cumsum(is_new_node) - 1) if suffixes else None
        return cls(
            EliasFano.of(np.append(first_child, len(gaps))),
            EliasFano.of(counts_to_offsets(gaps)),
            next_level,
        )

    def walk(
        self, paths: Sequence[np.ndarray], parents: np.ndarray | None = None
    ) -> list[np.ndarray]:
        """Return each path's node at each depth, or -1 once its prefix is not in the trie or contains the id -1."""
        ids, *suffixes = paths
        parents = np.zeros(len(ids), np.int64) if parents is None else parents
        active = np.flatnonzero((parents >= 0) & (ids >= 0))
        order, is_run_start = sort_rows(parents[active], ids[active])
        rows, nodes = active[order], np.full(len(ids), -1)
        nodes[rows] = self._children(
            parents[rows[is_run_start]], ids[rows[is_run_start]]
        )[np.cumsum(is_run_start) - 1]
        return [nodes, *(self.below.walk(suffixes, nodes) if suffixes else ())]

    def _children(self, parents: np.ndarray, ids: np.ndarray) -> np.ndarray:
        is_new_parent = run_start_mask(parents)
        parent_indices = np.cumsum(is_new_parent) - 1
        pointers = self.pointers.reader(len(ids))
        labels = self.labels.reader(len(ids))
        distinct_parents = parents.compress(is_new_parent)
        begin = pointers[distinct_parents]
        end = pointers[distinct_parents + 1]
        label_indices, is_match = labels.successor(
            labels[begin][parent_indices] + ids + 1
        )
        return np.where(
            is_match & (label_indices <= end[parent_indices]), label_indices - 1, -1
        )
