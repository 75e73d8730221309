"""Per-partition logic of the Jaccard similarity join: probe each block's prefix tree."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import chain, groupby

import numpy as np
import pyarrow as pa

from quaytally.llm.prefix_tree import PrefixTree

BLOCK_KEY = ("anchor", "connected", "slice")


def search_blocks(
    parts: Iterator[pa.RecordBatch], threshold: Fraction, report: Callable
) -> Iterator[tuple]:
    """Call `report` with each block and its probe sets, and yield the results.

    Input rows must be sorted by `BLOCK_KEY` and `visits`. A block's indexed sets are also used as
    probes (a self-join), unless they are already known to be connected.
    """
    for indexed, probes in _iter_blocks(parts):
        searching = (
            probes if indexed["connected"][0].as_py() else chain([indexed], probes)
        )
        if (first_batch := next(searching, None)) is not None:
            yield from report(
                Block(indexed, threshold), chain([first_batch], searching)
            )


class Block:
    """Prefix tree index for one block. Shingles get local ranks that preserve the global order."""

    def __init__(self, indexed: pa.RecordBatch, threshold: Fraction):
        self.stored = indexed
        self.ids = indexed["id"].to_numpy()
        self.sizes = indexed["size"].to_numpy()
        self._known, first = np.unique(
            indexed["shingles"].flatten().to_numpy(), return_index=True
        )
        frequency = indexed["frequency"].flatten().to_numpy()[first]
        self._ranks = np.argsort(np.argsort(frequency, kind="stable"))
        self._tree = PrefixTree(
            self._ranked(indexed), self.sizes, len(self._known), threshold
        )

    def search(
        self, batch: pa.RecordBatch
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (position of an indexed set, positions of its matches in `batch`, overlaps)."""
        return self._tree.search(self._ranked(batch), batch["size"].to_numpy())

    def _ranked(self, batch: pa.RecordBatch) -> list[np.ndarray]:
        ranked = []
        for shingles in batch["shingles"]:
            hashes = shingles.values.to_numpy()
            positions = np.searchsorted(self._known, hashes) % len(self._known)
            ranked.append(self._ranks[positions[self._known[positions] == hashes]])
        return ranked


def all_links(block: Block, searching: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Yield all similar pairs as arrays of (smaller id, larger id, Jaccard similarity)."""
    for batch in searching:
        ids = batch["id"].to_numpy()
        sizes = batch["size"].to_numpy()
        for set_idx, matches, overlaps in block.search(batch):
            set_id, match_ids = block.ids[set_idx], ids[matches]
            similarity = overlaps / (block.sizes[set_idx] + sizes[matches] - overlaps)
            columns = (
                np.minimum(set_id, match_ids),
                np.maximum(set_id, match_ids),
                similarity,
            )
            yield tuple(column[match_ids != set_id] for column in columns)


def spanning_links(
    block: Block, searching: Iterator[pa.RecordBatch]
) -> Iterator[tuple]:
    """Yield one edge per indexed or matched set, to the lowest indexed id known to be connected."""
    components = np.arange(len(block.ids))

    def get_component_min_ids() -> np.ndarray:
        min_ids = np.full(len(components), block.ids.max())
        np.minimum.at(min_ids, components, block.ids)
        return min_ids[components]

    for batch in searching:
        is_self_join = batch is block.stored
        last_match = np.arange(len(batch)) if is_self_join else np.full(len(batch), -1)
        for set_idx, matches, _ in block.search(batch):
            prev_matches = last_match[matches]
            to_merge = components[prev_matches[prev_matches >= 0]]
            if (to_merge != components[set_idx]).any():
                components[np.isin(components, to_merge)] = components[set_idx]
            last_match[matches] = set_idx
        if not is_self_join:
            has_match = last_match >= 0
            yield batch["id"].to_numpy()[has_match], get_component_min_ids()[
                last_match[has_match]
            ]
    yield block.ids, get_component_min_ids()


def _iter_blocks(
    parts: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator]]:
    """Yield (all sets to index, lazy probe batches) per block. Input must be sorted by block."""
    for _, runs in groupby(_iter_key_runs(parts), key=lambda run: run[0][:-1]):
        indexed, probes = [], iter(())
        for (*_, is_probe), rows in runs:
            if is_probe:
                probes = chain([rows], (batch for _, batch in runs))
                break
            indexed.append(rows)
        if indexed:
            yield pa.concat_batches(indexed), probes


def _iter_key_runs(
    parts: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple, pa.RecordBatch]]:
    for part in parts:
        start = 0
        for key, rows in groupby(
            zip(*(part[name].to_pylist() for name in (*BLOCK_KEY, "visits")))
        ):
            count = sum(1 for _ in rows)
            yield key, part[start : start + count]
            start += count
