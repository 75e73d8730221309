"""Bin-pack document pieces into as few fixed-length training sequences as possible.

Pieces of equal length are interchangeable, so the plan is built from a length histogram with at
most `capacity` entries, regardless of corpus size. Spark then assigns pieces according to the plan.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator, Mapping
from itertools import pairwise, product

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    aggregate,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    least,
    lit,
    sort_array,
    struct,
)

from quaytally.llm.columns import pack_passthrough_columns, unpack_passthrough_columns
from quaytally.llm.skew import assign_to_runs
from quaytally.operators.frames import literal_frame
from quaytally.session import materialize

_MAX_COMBINATION_SIZE = 3
_RUNS_SCHEMA = """length long, run_start long, run_stop long, first_sequence long, per_sequence long,
    first_offset long"""


def pack_sequences(pieces_df: DataFrame, capacity: int = 2048) -> DataFrame:
    """Assign each piece a `sequence_id` (consecutive from 0) and an `offset` in that sequence.

    `pieces_df` needs `doc_id`, `piece` and `length`, as returned by `tokenize_into_pieces`. Other
    columns pass through, and existing `sequence_id` and `offset` columns are overwritten. Duplicate
    rows and rows with a null id are packed normally. Pieces of equal length are assigned by a hash
    of id and piece. Pieces with a null or non-positive length are dropped, and empty input returns
    no rows. Raises ValueError if any piece is longer than `capacity`.
    """
    valid_df = pieces_df.filter(col("length") > 0).select(
        pack_passthrough_columns(pieces_df.columns),
        col("length").cast("long"),
        struct("doc_id", "piece").alias("identity"),
    )
    valid_df = materialize(valid_df)
    counts = dict(
        valid_df.groupBy(least("length", lit(capacity + 1))).count().collect()
    )
    if capacity + 1 in counts:
        raise ValueError(
            f"{counts[capacity + 1]} pieces are longer than {capacity} tokens."
        )
    runs_df = literal_frame(
        pieces_df.sparkSession,
        _plan_to_runs(plan_sequences(counts, capacity)),
        _RUNS_SCHEMA,
    )
    packed_df = assign_to_runs(
        valid_df, "length", col("identity"), broadcast(runs_df)
    ).withColumns(
        {
            "sequence_id": expr("first_sequence + place div per_sequence"),
            "offset": expr("first_offset + place % per_sequence * length"),
        }
    )
    return unpack_passthrough_columns(packed_df, "sequence_id", "offset")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence, with concatenated `ids` and its pieces' `doc_ids` and `offsets`."""
    parts = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("parts")
    return (
        packed_df.groupBy("sequence_id")
        .agg(parts)
        .select(
            "sequence_id",
            aggregate("parts.ids", lit(b""), lambda acc, x: concat(acc, x)).alias(
                "ids"
            ),
            col("parts.doc_id").alias("doc_ids"),
            col("parts.offset").alias("offsets"),
        )
    )


def plan_sequences(
    counts: Mapping[int, int], capacity: int
) -> list[tuple[Counter, int]]:
    """Return (layout, sequence count) pairs, where a layout counts one sequence's pieces by length.

    Each sequence starts with the longest piece, and up to three others fill the remaining space
    exactly. The layout is repeated as often as the counts allow. Pieces with no exact complement
    fall back to best fit.

    Preferring complements of few, similarly sized pieces saves short pieces for later and usually
    reaches the lower bound on the sequence count. If it doesn't, e.g. with many duplicates of one
    text, a second plan uses only complements that include the longest piece that fits. The plan
    with fewer sequences is returned.
    """
    lower_bound = -(
        -sum(length * count for length, count in counts.items()) // capacity
    )
    plans = {}
    for longest_first in (False, True):
        plan = list(_generate_layouts(_PiecePool(counts, capacity, longest_first)))
        plans.setdefault(sum(n_sequences for _, n_sequences in plan), plan)
        if lower_bound in plans:
            break
    return plans[min(plans)]


def _generate_layouts(pool: _PiecePool) -> Iterator[tuple[Counter, int]]:
    """Yield exact-fit, then best-fit layouts for each length range, with their sequence counts.

    The ranges are over 1/2, 1/3 and 1/4 of the capacity, then the rest. Long pieces need sequences
    anyway, so short pieces are better used to fill those than packed with each other.
    """
    for upper, lower in pairwise(
        [*(pool.capacity // divisor for divisor in (1, 2, 3, 4)), 0]
    ):
        for exact, first_length in product((True, False), range(upper, lower, -1)):
            while pool.counts[first_length] and (
                layout := pool.layout(first_length, exact)
            ):
                n_sequences = int(
                    min(pool.counts[length] // n for length, n in layout.items())
                )
                for length, n in layout.items():
                    pool.add(length, -n * n_sequences)
                yield layout, n_sequences


class _PiecePool:
    """Tracks unassigned pieces, with a subset-sum index over combinations of up to three."""

    def __init__(self, counts: Mapping[int, int], capacity: int, longest_first: bool):
        self.capacity = capacity
        self.counts = np.zeros(capacity + 1, np.int64)
        self._longest_first = longest_first
        # _ways[k, s]: number of combinations of k available pieces whose lengths sum to s.
        self._ways = np.zeros((_MAX_COMBINATION_SIZE + 1, capacity + 1), np.int64)
        self._ways[0, 0] = 1
        for length, count in counts.items():
            self.add(length, count)

    def add(self, length: int, delta: int) -> None:
        """Adjust the count for `length` by `delta`. At most three pieces per length are indexed."""
        before = min(self.counts[length], _MAX_COMBINATION_SIZE)
        self.counts[length] += delta
        after = min(self.counts[length], _MAX_COMBINATION_SIZE)
        for _ in range(before, after):
            for k in range(_MAX_COMBINATION_SIZE, 0, -1):
                self._ways[k, length:] += self._ways[k - 1, :-length]
        for _ in range(after, before):
            for k in range(1, _MAX_COMBINATION_SIZE + 1):
                self._ways[k, length:] -= self._ways[k - 1, :-length]

    def layout(self, first_length: int, exact: bool) -> Counter | None:
        """Build a layout starting with `first_length`. Return None if `exact` and space remains."""
        selected = Counter()
        remaining = self.capacity
        length = first_length
        while length:
            self.add(length, -1)
            selected[length] += 1
            remaining -= length
            length = self._next_piece(remaining, exact)
        for length, n in selected.items():
            self.add(length, n)
        return None if exact and remaining else selected

    def _next_piece(self, remaining: int, exact: bool) -> int:
        """Return the next piece length for the `remaining` space, or 0 if none is suitable."""
        candidates = np.flatnonzero(self.counts[: remaining + 1])
        if not candidates.size:
            return 0
        longest = int(candidates[-1])
        if self._longest_first:
            if self._completes(longest, _MAX_COMBINATION_SIZE, remaining):
                return longest
        elif self._ways[1:, remaining].any():
            return self._even_part(remaining)
        exceeds_max_sum = remaining > _MAX_COMBINATION_SIZE * longest
        return longest if exceeds_max_sum or not exact else 0

    def _even_part(self, total: int) -> int:
        """Return the shortest length in the smallest, most balanced combination summing to `total`."""
        n_pieces = np.flatnonzero(self._ways[:, total])[0]
        lengths = np.arange(total // n_pieces, 0, -1)
        is_candidate = (self.counts[lengths] > 0) & (
            self._ways[n_pieces - 1, total - lengths] > 0
        )
        return next(
            n
            for n in lengths[is_candidate].tolist()
            if self._completes(n, n_pieces, total)
        )

    def _completes(self, length: int, max_pieces: int, total: int) -> bool:
        """Check whether up to `max_pieces` pieces, including one of `length`, can sum to `total`."""
        self.add(length, -1)
        is_feasible = self._ways[:max_pieces, total - length].any()
        self.add(length, 1)
        return is_feasible


def _plan_to_runs(plan: list[tuple[Counter, int]]) -> list[tuple]:
    """Return one run per layout and length, mapping a range of pieces to sequences and offsets."""
    runs, assigned, sequence_id = [], Counter(), 0
    for layout, n_sequences in plan:
        offset = 0
        for length, n in layout.items():
            runs.append(
                (
                    length,
                    assigned[length],
                    assigned[length] + n * n_sequences,
                    sequence_id,
                    n,
                    offset,
                )
            )
            assigned[length] += n * n_sequences
            offset += n * length
        sequence_id += n_sequences
    return runs
