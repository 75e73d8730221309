"""Versioned outputs that are replaced atomically on each run.

Overwriting a directory deletes it first, so a job that fails midway leaves readers with missing or
partial data. Instead, each run writes to a new numbered directory under a stable path and commits
by writing a completion marker. Readers use the latest finished run. Earlier runs are immutable.
"""

from __future__ import annotations

import json
import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from itertools import takewhile

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from quaytally import files

log = logging.getLogger(__name__)

_RUN_PREFIX = "run="
_FINISHED_MARKER = "_FINISHED.json"


class MissingOutputError(FileNotFoundError):
    """Raised when a job reads an output that has not been published."""


@dataclass
class Run:
    """A single run of an output, with its directory and the metadata recorded on completion."""

    name: str
    folder: str
    details: dict = field(default_factory=dict)


class Output:
    """A stable path that resolves to its latest finished run. Not safe for concurrent writers."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = path

    def finished_runs(self) -> Iterator[Run]:
        """Yield the finished runs, newest first."""
        for run in map(self._run, sorted(self._run_numbers(), reverse=True)):
            marker_path = f"{run.folder}/{_FINISHED_MARKER}"
            if files.exists(self.spark, marker_path):
                run.details = json.loads(files.read_text(self.spark, marker_path))
                yield run

    def last_run(self) -> Run | None:
        """Return the latest finished run, or None if no run has finished."""
        return next(self.finished_runs(), None)

    def current(self) -> Run:
        """Return the latest finished run, or raise `MissingOutputError` if there is none."""
        run = self.last_run()
        if run is None:
            raise MissingOutputError(f"Nothing has been published at {self.path} yet.")
        return run

    def superseded_folders(self) -> list[str]:
        """List older run directories the current run doesn't reference, for retention cleanup."""
        current_run = self.current()
        details = current_run.details
        referenced_runs = {
            *details.get("partitions", {}).values(),
            *details.get("sizes", ()),
        }
        runs = map(self._run, sorted(self._run_numbers()))
        earlier_runs = takewhile(lambda run: run.name != current_run.name, runs)
        return [run.folder for run in earlier_runs if run.name not in referenced_runs]

    @contextmanager
    def new_run(self) -> Iterator[Run]:
        """Yield a new run to write to, and commit it unless the block raises."""
        run = self._run(max(self._run_numbers(), default=0) + 1)
        files.make_folder(self.spark, run.folder)
        yield run
        files.write_text_atomic(
            self.spark, f"{run.folder}/{_FINISHED_MARKER}", json.dumps(run.details)
        )

    def _run_numbers(self) -> list[int]:
        names = files.list_names(self.spark, self.path, _RUN_PREFIX)
        return [int(name.removeprefix(_RUN_PREFIX)) for name in names]

    def _run(self, run_number: int) -> Run:
        name = f"{_RUN_PREFIX}{run_number:06d}"
        return Run(name, f"{self.path}/{name}")


def publish_table(
    df: DataFrame, path: str, *partition_by: str, sort_by: Sequence[str] = ()
) -> DataFrame:
    """Replace the Parquet table at `path` with `df`, log the row count, and read it back.

    The table is partitioned by `partition_by`, and rows within each file are sorted by `sort_by`.
    """
    run = _publish(df, path, partition_by, sort_by)
    log.info("Wrote %d rows to %s.", run.details["rows"], run.folder)
    return read_run(df.sparkSession, run)


def set_aside(df: DataFrame, path: str, description: str) -> None:
    """Quarantine rejected rows at `path`, and log a warning if there are any."""
    run = _publish(df, path)
    if run.details["rows"]:
        log.warning(
            "Set aside %d %s in %s.", run.details["rows"], description, run.folder
        )


def list_published_partitions(spark: SparkSession, path: str, column: str) -> set[str]:
    """Return the values of `column`, the top-level partition column of the table at `path`."""
    run_dir = Output(spark, path).current().folder
    return {
        name.split("=", 1)[1]
        for name in files.list_names(spark, f"{run_dir}/table", column)
    }


def read_published(spark: SparkSession, path: str) -> DataFrame:
    """Read the latest table that `publish_table` wrote to `path`."""
    return read_run(spark, Output(spark, path).current())


def read_run(spark: SparkSession, run: Run) -> DataFrame:
    """Read the table that `publish_table` wrote in `run`, preserving the original column order."""
    schema = StructType.fromJson(run.details["schema"])
    return (
        spark.read.schema(schema).parquet(f"{run.folder}/table").select(*schema.names)
    )


def _publish(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
    sort_by: Sequence[str] = (),
) -> Run:
    observation = Observation()
    with Output(df.sparkSession, path).new_run() as run:
        output_df = df.observe(observation, count("*").alias("rows"))
        if sort_by:
            output_df = output_df.sortWithinPartitions(*partition_by, *sort_by)
        output_df.write.partitionBy(*partition_by).parquet(f"{run.folder}/table")
        run.details = {"schema": df.schema.jsonValue(), "rows": observation.get["rows"]}
    return run
