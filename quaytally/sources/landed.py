"""Landed table directories, which any query or job accepts in place of the raw data directory.

The landing jobs parse the data once, partitioning official imports by month and line-ups by agent
and position date. Reading from their output skips parsing and allows partition pruning. Readers
that need raw values fall back to the original raw directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quaytally.files import exists
from quaytally.sinks.outputs import Output, list_published_partitions, read_published

LANDED_OFFICIAL = "official"
LANDED_LINEUPS = "lineups"
_ORIGIN = "origin"


def record_origin(spark: SparkSession, output_dir: str, data_dir: str) -> None:
    """Record which raw directory the landed tables in `output_dir` were built from."""
    raw_dir = resolve_raw_folder(spark, data_dir)
    with Output(spark, f"{output_dir}/{_ORIGIN}").new_run() as run:
        run.details = {"data_dir": raw_dir}


def resolve_raw_folder(spark: SparkSession, data_dir: str) -> str:
    """Return the raw directory recorded for `data_dir`, or `data_dir` itself if there is none."""
    run = Output(spark, f"{data_dir}/{_ORIGIN}").last_run()
    return run.details["data_dir"] if run else str(data_dir)


def read_landed_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    raw_table: str,
    agents: tuple[str, ...] = (),
) -> DataFrame | None:
    """Read the landed table `name`, or return None if it is unpublished or lacks any of `agents`.

    Also returns None if `raw_table` is in the same directory. The raw table takes precedence
    because it may have received new data since the landing job ran.
    """
    path = f"{data_dir}/{name}"
    if (
        exists(spark, f"{data_dir}/{raw_table}.parquet")
        or not Output(spark, path).last_run()
    ):
        return None
    has_all_agents = set(agents) <= list_published_partitions(spark, path, "agent")
    return read_published(spark, path) if has_all_agents else None
