"""Salted row numbering and joins for skewed keys."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, pmod, xxhash64

from quaytally.session import get_task_count


def salted_row_number(
    df: DataFrame, key: str, order_by: Column, out_col: str
) -> DataFrame:
    """Add `out_col`, a contiguous 0-based row number within each non-null `key`.

    Rows are salted by a hash of `order_by` and numbered one salt bucket after another, so the
    numbering does not follow `order_by` but is deterministic across task retries. `df` is scanned
    twice.
    """
    salted = _with_salt(df, order_by)
    running_count = F.sum("count").over(Window.partitionBy(key).orderBy("salt"))
    offsets = salted.groupBy(key, "salt").count()
    offsets = offsets.select(key, "salt", (running_count - col("count")).alias(out_col))
    local_idx = (
        F.row_number().over(Window.partitionBy(key, "salt").orderBy(order_by)) - 1
    )
    numbered = salted.join(offsets, [key, "salt"]).withColumn(
        out_col, col(out_col) + local_idx
    )
    return numbered.drop("salt")


def assign_to_runs(
    df: DataFrame, key: str, order_by: Column, runs_df: DataFrame
) -> DataFrame:
    """Assign each row to a run with the same key, and add its 0-based run offset as `place`.

    A run covers the key's row numbers in [`run_start`, `run_stop`). This allows a plan computed
    from aggregate counts to be applied to the underlying rows.
    """
    numbered = salted_row_number(df, key, order_by, "place")
    row_number = col("place")
    in_run = (row_number >= col("run_start")) & (row_number < col("run_stop"))
    runs_df = runs_df.withColumnRenamed(key, "run_key")
    assigned = numbered.join(runs_df, (col(key) == col("run_key")) & in_run)
    return assigned.withColumn("place", row_number - col("run_start"))


def salted_join(
    df: DataFrame, lookup_df: DataFrame, key: str, salt_by: Column, how: str = "inner"
) -> DataFrame:
    """Join `df` to a lookup table with one row per `key`, salting to spread hot keys across tasks.

    Each lookup row is replicated only for the salts that occur with its key. `df` is scanned twice.
    """
    salted = _with_salt(df, salt_by)
    replicated = salted.select(key, "salt").distinct().join(lookup_df, key)
    return salted.join(replicated, [key, "salt"], how).drop("salt")


def _with_salt(df: DataFrame, salt_by: Column) -> DataFrame:
    return df.withColumn(
        "salt", pmod(xxhash64(salt_by), get_task_count(df.sparkSession))
    )
