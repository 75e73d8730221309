"""A prefix tree for similarity search over sets whose elements follow a global ordering."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass, field
from fractions import Fraction

import numpy as np

_MEMBERSHIP_CELLS = 1 << 24


@dataclass
class _Node:
    """A run of elements shared by all sets in the subtree, ending `depth` elements from the root."""

    run: np.ndarray
    depth: int
    smallest_size: int
    best_margin: int
    children: dict[int, _Node] = field(default_factory=dict)
    ending: list[int] = field(default_factory=list)


class PrefixTree:
    """Indexes sets as ascending ranks below `universe`. Set sizes may include unindexed elements.

    For a Jaccard threshold p/q, sets of sizes m and n match if (p + q) * overlap >= p * (m + n).
    """

    def __init__(
        self,
        sets: Sequence[np.ndarray],
        sizes: np.ndarray,
        universe: int,
        threshold: Fraction,
    ):
        self._sizes, self._universe = sizes, universe
        self._per_size = threshold.numerator
        self._per_overlap = threshold.numerator + threshold.denominator
        self._roots: dict[int, _Node] = {}
        for set_index, ranks in enumerate(sets):
            self._insert(set_index, ranks)

    def search(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield tuples of (stored set index, matching probe indices, overlap sizes)."""
        batch_size = max(1, _MEMBERSHIP_CELLS // self._universe)
        for start in range(0, len(probes), batch_size):
            batch = slice(start, start + batch_size)
            for set_index, matches, overlaps in self._traverse(
                probes[batch], sizes[batch]
            ):
                yield set_index, start + matches, overlaps

    def _insert(self, set_index: int, ranks: np.ndarray) -> None:
        size = int(self._sizes[set_index])
        margin = self._per_overlap * len(ranks) - self._per_size * size
        children, depth = self._roots, 0
        while depth < len(ranks):
            suffix = ranks[depth:]
            node = children.setdefault(
                int(suffix[0]), _Node(suffix, len(ranks), size, margin)
            )
            mismatches = np.flatnonzero(
                node.run[: len(suffix)] != suffix[: len(node.run)]
            )
            prefix_len = (
                int(mismatches[0])
                if mismatches.size
                else min(len(suffix), len(node.run))
            )
            if prefix_len < len(node.run):
                child, child.run = node, node.run[prefix_len:]
                node = _Node(
                    suffix[:prefix_len],
                    depth + prefix_len,
                    child.smallest_size,
                    child.best_margin,
                )
                node.children[int(child.run[0])] = child
                children[int(suffix[0])] = node
            node.smallest_size = min(node.smallest_size, size)
            node.best_margin = max(node.best_margin, margin)
            children, depth = node.children, node.depth
            if depth == len(ranks):
                node.ending.append(set_index)

    def _traverse(
        self, probes: Sequence[np.ndarray], sizes: np.ndarray
    ) -> Iterator[tuple]:
        """Search depth-first for all probes, computing each node's overlap once for its subtree."""
        lengths = np.array([len(ranks) for ranks in probes])
        probe_indices = np.arange(len(probes))
        ends = np.cumsum(lengths)
        element_probes = np.repeat(probe_indices, lengths)
        ranks = np.concatenate(probes)
        membership = np.zeros((self._universe, len(probes)), bool)
        membership[ranks, element_probes] = True
        positions = element_probes * self._universe + ranks
        costs = self._per_size * sizes

        stack = [(root, probe_indices, 0) for root in self._roots.values()]
        while stack:
            node, active, overlap = stack.pop()
            overlap = overlap + membership[node.run][:, active].sum(axis=0)
            suffix_starts = np.searchsorted(
                positions, active * self._universe + node.run[-1], "right"
            )
            # Prune a probe if its suffix or the subtree's suffixes are too short to reach the threshold.
            deficit = costs[active] - self._per_overlap * overlap
            max_gain = self._per_overlap * (ends[active] - suffix_starts)
            is_candidate = (
                deficit <= max_gain - self._per_size * node.smallest_size
            ) & (deficit <= node.best_margin - self._per_overlap * node.depth)
            if not is_candidate.any():
                continue
            active, overlap, deficit = (
                active[is_candidate],
                overlap[is_candidate],
                deficit[is_candidate],
            )
            for set_index in node.ending:
                is_match = deficit + self._per_size * self._sizes[set_index] <= 0
                if is_match.any():
                    yield set_index, active[is_match], overlap[is_match]
            stack += [(child, active, overlap) for child in node.children.values()]
