"""Checkpoint between phases of a long job to free scratch space for the next phase."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quaytally.session import materialize


def checkpoint_and_release_shuffles(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame with `materialize` and clean up its upstream shuffle files.

    The files aren't needed once the checkpoint is written, but would otherwise stay on executor
    disks until garbage collection happens to run on the driver.
    """
    checkpointed_df = materialize(df)
    df._jdf.queryExecution().toRdd().cleanShuffleDependencies(False)
    return checkpointed_df
