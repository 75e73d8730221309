"""Bin-pack documents into size-bounded shards with best-fit decreasing, never splitting a group.

Groups of equal size are interchangeable, so the packing is planned from a histogram of group sizes
and Spark then assigns groups according to that plan. The histogram stays small even with exact
sizes: n distinct sizes require over n * n / 2 bytes, so a terabyte has fewer than 1.5 million.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    expr,
    octet_length,
    sha2,
    struct,
    unhex,
)

from quaytally.llm.balanced_tree import BalancedTree
from quaytally.llm.columns import (
    pack_passthrough_columns,
    named,
    unpack_passthrough_columns,
    text_of,
)
from quaytally.llm.skew import assign_to_runs, salted_row_number, salted_join
from quaytally.operators.frames import literal_frame
from quaytally.session import materialize

_RUNS_SCHEMA = (
    "planned long, run_start long, run_stop long, first_shard int, per_shard long"
)


class ShardRun(NamedTuple):
    """A range [`start`, `stop`) of equal-size groups, spread evenly over consecutive shards."""

    size: int
    start: int
    stop: int
    first_shard: int
    per_shard: int

    @property
    def next_shard(self) -> int:
        return self.first_shard + (self.stop - self.start) // self.per_shard


def assign_shards(
    docs: DataFrame,
    *,
    capacity: int | None = None,
    shards: int | None = None,
    group_col: str | None = None,
    keep: Sequence[str] | None = None,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Add each document's `size`, 0-based `shard` and contiguous 0-based `slot` within the shard.

    Pass either `capacity`, to pack into as few shards of that many bytes as the heuristic can, or
    `shards`, to use the smallest capacity that needs at most that many. A document's size is its
    UTF-8 byte length plus one for a separator. Documents with the same `group_col` value (default:
    the text) go to the same shard, and a group that exceeds the capacity gets its own shard.

    Columns in `keep` (default: all) are passed through; output columns overwrite any with the same
    name. A null text or group is treated as an empty string. Every row gets a slot, including
    duplicates and rows with a null id. Ties in remaining capacity go to the lowest shard number.
    Empty input produces an empty result.
    """
    if (capacity is None) == (shards is None) or (capacity or shards or 0) < 1:
        raise ValueError(
            "Name either a positive capacity or a positive number of shards."
        )
    sized_df = docs.select(
        pack_passthrough_columns(keep or docs.columns),
        named(id_col).alias("id"),
        unhex(sha2(text_of(group_col or text_col), 256)).substr(1, 16).alias("group"),
        (octet_length(text_of(text_col)).cast("long") + 1).alias("size"),
    )
    sized_df = materialize(sized_df)
    groups_df = materialize(
        sized_df.groupBy("group").agg(F.sum("size").alias("planned"))
    )
    counts = dict(groups_df.groupBy("planned").count().collect())
    plan = (
        best_fit_decreasing(counts, capacity)
        if capacity
        else plan_for_shards(counts, shards)
    )
    runs_df = broadcast(literal_frame(docs.sparkSession, plan, _RUNS_SCHEMA))
    group_shards_df = assign_to_runs(
        groups_df, "planned", col("group"), runs_df
    ).select("group", expr("int(first_shard + place div per_shard) AS shard"))
    assigned_df = materialize(
        salted_join(sized_df, group_shards_df, "group", col("id"))
    )
    numbered_df = salted_row_number(assigned_df, "shard", struct("id", "group"), "slot")
    return unpack_passthrough_columns(numbered_df, "size", "shard", "slot")


def write_shards(df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by shard, with a sorted slot range in each file."""
    sorted_df = df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(path)


def best_fit_decreasing(counts: Mapping[int, int], capacity: int) -> list[ShardRun]:
    """Assign each group, largest first, to the shard with the least free space that fits it."""
    open_shards = BalancedTree()
    runs = []
    num_shards = 0
    for size, count in sorted(counts.items(), reverse=True):
        assigned = 0
        while assigned < count:
            free, shard = open_shards.pop_at_least((size, 0)) or (
                max(capacity, size),
                num_shards,
            )
            num_shards = max(num_shards, shard + 1)
            # Assign in bulk: this shard remains the best fit until no more groups of this size fit.
            num_groups = min(count - assigned, free // size)
            if assigned and (runs[-1].next_shard, runs[-1].per_shard) == (
                shard,
                num_groups,
            ):
                runs[-1] = runs[-1]._replace(stop=assigned + num_groups)
            else:
                runs.append(
                    ShardRun(size, assigned, assigned + num_groups, shard, num_groups)
                )
            if free > num_groups * size:
                open_shards.add((free - num_groups * size, shard))
            assigned += num_groups
    return runs


def plan_for_shards(counts: Mapping[int, int], shards: int) -> list[ShardRun]:
    """Binary search for the smallest byte capacity that fits in `shards`, and return its plan."""

    def try_capacity(capacity: int) -> list[ShardRun] | None:
        plan = best_fit_decreasing(counts, capacity)
        return plan if all(run.next_shard <= shards for run in plan) else None

    lower_bound = _balanced_shard_size(counts, shards) - 1
    step = 1
    while (plan := try_capacity(lower_bound + step)) is None:
        lower_bound, step = lower_bound + step, 2 * step
    while step > 1:
        step //= 2
        if candidate_plan := try_capacity(lower_bound + step):
            plan = candidate_plan
        else:
            lower_bound += step
    return plan


def _balanced_shard_size(counts: Mapping[int, int], shards: int) -> int:
    """Return the mean bytes per shard after giving each group above that mean its own shard."""
    total_bytes = sum(size * count for size, count in counts.items())
    for size, count in sorted(counts.items(), reverse=True):
        if size * shards <= total_bytes:
            break
        total_bytes = total_bytes - size * count
        shards = shards - count
    return max(1, -(-total_bytes // shards))
