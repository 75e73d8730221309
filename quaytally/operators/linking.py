"""Group events by time proximity (sessionization) or by a shared identifier."""

from __future__ import annotations

from bisect import bisect_right
from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    bit_or,
    col,
    collect_list,
    collect_set,
    count,
    datediff,
    expr,
    flatten,
    inline,
    lag,
    lit,
    sort_array,
    struct,
    unix_date,
    when,
)

from quaytally.functions.python import make_row_udf
from quaytally.operators.frames import sum_columns


def with_run_start(
    df: DataFrame, keys: Sequence[str], time_col: str, max_gap: str
) -> DataFrame:
    """Add `run_start`: the first `time_col` in each run of rows with gaps of at most `max_gap`.

    `max_gap` is an interval such as '3 DAYS'. Pre-aggregate to one row per key and day or hour to
    keep each window partition bounded.
    """
    window = Window.partitionBy(*keys).orderBy(time_col)
    within_gap = col(time_col) - lag(time_col).over(window) <= expr(
        f"INTERVAL {max_gap}"
    )
    marked_df = df.withColumn(
        "run_start", when(within_gap, None).otherwise(col(time_col))
    )
    return marked_df.withColumn("run_start", F.max("run_start").over(window))


def link_events(
    events: DataFrame,
    keys: Sequence[str],
    date_col: str,
    id_col: str,
    flags_col: str,
    max_days: int,
) -> DataFrame:
    """Group each key's events that are at most `max_days` apart or share an `id_col` value.

    Links are transitive. Returns one row per group, with its `first_day`, `last_day`,
    `row_count`, and the bitwise OR of `flags_col`.

    To avoid a self-join, events are aggregated to days and then runs, and each ID links to its
    first-seen day. Only a key's runs, bounded by its day count, are merged in a single task.
    """
    date_bounds = [
        F.min("run_start").alias("first_day"),
        F.max("run_end").alias("last_day"),
    ]
    return (
        _group_runs(events, keys, date_col, id_col, flags_col, max_days)
        .groupBy(*keys, "group_no")
        .agg(
            *date_bounds, *sum_columns("row_count"), bit_or(flags_col).alias(flags_col)
        )
        .drop("group_no")
    )


def linked_days(
    events: DataFrame, keys: Sequence[str], date_col: str, id_col: str, max_days: int
) -> DataFrame:
    """Map each key and event date to the `first_day` of its `link_events` group.

    Groups may interleave, so a group's date range alone doesn't determine which events it contains.
    """
    unflagged_df = events.withColumn("no_flags", lit(0))
    days_sql = "explode(transform(sequence(0, datediff(run_end, run_start)), n -> run_start + n))"
    return (
        _group_runs(unflagged_df, keys, date_col, id_col, "no_flags", max_days)
        .withColumn(
            "first_day", F.min("run_start").over(Window.partitionBy(*keys, "group_no"))
        )
        .select(*keys, "first_day", expr(days_sql).alias(date_col))
    )


def _group_runs(
    events: DataFrame,
    keys: Sequence[str],
    date_col: str,
    id_col: str,
    flags_col: str,
    max_days: int,
) -> DataFrame:
    """Sessionize each key's events into runs; runs linked by an ID get the same `group_no`."""
    aggregates = [*sum_columns("row_count"), bit_or(flags_col).alias(flags_col)]
    id_window = Window.partitionBy(*keys, id_col)
    first_seen = when(col(id_col).isNotNull(), F.min(date_col).over(id_window))
    link_day = when(
        datediff(date_col, "first_seen") > max_days, unix_date("first_seen")
    )
    daily_df = (
        events.groupBy(*keys, id_col, date_col)
        .agg(count("*").alias("row_count"), bit_or(flags_col).alias(flags_col))
        .withColumn("first_seen", first_seen)
        .groupBy(*keys, date_col)
        .agg(*aggregates, collect_set(link_day).alias("ties"))
    )
    links = array_distinct(flatten(collect_list("ties"))).alias("ties")
    runs = (
        with_run_start(daily_df, keys, date_col, f"{max_days} DAYS")
        .groupBy(*keys, "run_start")
        .agg(
            unix_date("run_start").alias("start"),
            F.max(date_col).alias("run_end"),
            links,
            *aggregates,
        )
    )
    run_struct = struct("start", "run_start", "run_end", "ties", "row_count", flags_col)
    group_no = make_row_udf(_group_numbers, "array<int>")(
        col("runs.start"), col("runs.ties")
    )
    return (
        runs.groupBy(*keys)
        .agg(sort_array(collect_list(run_struct)).alias("runs"))
        .withColumn("group_no", group_no)
        .select(*keys, inline(arrays_zip("runs", "group_no")))
        .select(*keys, "group_no", "runs.*")
    )


def _group_numbers(starts: list[int], ties: list[list[int]]) -> list[int]:
    """Group runs with union-find, merging each with the runs containing the days in its `ties`."""
    parents = list(range(len(starts)))

    def find_root(run: int) -> int:
        while parents[run] != run:
            parents[run] = parents[parents[run]]
            run = parents[run]
        return run

    for run, days in enumerate(ties):
        for day in days:
            parents[find_root(run)] = find_root(bisect_right(starts, day) - 1)
    return [find_root(run) for run in range(len(starts))]
