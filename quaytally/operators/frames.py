"""General-purpose row and column operators for DataFrames."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, expr, struct
from pyspark.sql.types import NumericType, StructType

from quaytally.functions.numbers import reported_tonnes, exact_sum
from quaytally.functions.text import clean_name, quoted
from quaytally.session import materialize, get_task_count

BROADCAST_BYTES = 64 * 1024 * 1024


def with_pushdown_barrier(
    df: DataFrame, *columns: str, keep: str = "true"
) -> DataFrame:
    """Block predicate pushdown on `columns`, moving them to the front of the schema.

    Spark pushes a filter below a projection by inlining the projection's expressions, so a value
    parsed from text is parsed again for every predicate. Filters on a generator's output can't be
    pushed down, so this inserts a generator that emits the rows matching the SQL predicate `keep`.
    """
    columns_sql = ", ".join(map(quoted, columns))
    other_cols = [quoted(column) for column in df.columns if column not in columns]
    return df.selectExpr(
        f"inline(IF({keep}, array(struct({columns_sql})), NULL))", *other_cols
    )


def drop_incomplete(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of `columns`, evaluating each column only once."""
    all_not_null = " AND ".join(f"{quoted(column)} IS NOT NULL" for column in columns)
    return with_pushdown_barrier(df, *columns, keep=all_not_null)


def with_clean_names(df: DataFrame, *columns: str) -> DataFrame:
    """Normalize the case and whitespace of the values in `columns` with `clean_name`."""
    return df.withColumns({column: clean_name(column) for column in columns})


def require_clean_names(df: DataFrame, *columns: str) -> DataFrame:
    """Apply `with_clean_names`, then drop rows with a null in any of `columns`."""
    return drop_incomplete(with_clean_names(df, *columns), *columns)


def with_rounded_tonnes(df: DataFrame, *columns: str) -> DataFrame:
    """Convert the exact amounts in `columns` to doubles rounded to 2 decimals."""
    return df.withColumns({column: reported_tonnes(column) for column in columns})


def sum_columns(*columns: str) -> list[Column]:
    """Return a sum aggregate for each count column, aliased to the column's name."""
    return [expr(f"sum({quoted(column)}) AS {quoted(column)}") for column in columns]


def totals(*columns: str) -> list[Column]:
    """Return an `exact_sum` aggregate for each amount column, aliased to the column's name."""
    return [exact_sum(quoted(column)).alias(column) for column in columns]


def numeric_columns(df: DataFrame) -> list[str]:
    """Return the names of the numeric columns."""
    return [
        field.name for field in df.schema if isinstance(field.dataType, NumericType)
    ]


def union_all(dfs: Sequence[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    union_df = dfs[0]
    for df in dfs[1:]:
        union_df = union_df.unionByName(df, allowMissingColumns=True)
    return union_df


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    summed: Sequence[str] = (),
) -> DataFrame:
    """Keep the latest row per key by `order_by`; columns in `summed` are summed per key instead.

    Uses an aggregate rather than a window, so each task shuffles one row per key even under skew.
    """
    other_cols = [
        column for column in df.columns if column not in (*keys, *order_by, *summed)
    ]
    latest = F.max(struct(*order_by, *other_cols)).alias("_latest")
    return (
        df.groupBy(*keys)
        .agg(latest, *sum_columns(*summed))
        .select(*keys, "_latest.*", *summed)
    )


def repartition_for_parallelism(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition by `keys` into enough partitions to use every core.

    Use this for compute-heavy work on small inputs, which adaptive execution would otherwise
    coalesce into a few slow tasks.
    """
    return df.repartition(get_task_count(df.sparkSession), *keys) if keys else df


def broadcast_if_small(df: DataFrame, max_bytes: int = BROADCAST_BYTES) -> DataFrame:
    """Materialize `df` and add a broadcast hint if its size as JSON is at most `max_bytes`.

    Adaptive execution would also choose a broadcast, but only after shuffling the large side.
    """
    materialized_df = materialize(df)
    return (
        broadcast(materialized_df)
        if json_size_bytes(materialized_df) <= max_bytes
        else materialized_df
    )


def json_size_bytes(df: DataFrame) -> int:
    """Return the total size in bytes of the rows of `df` serialized as JSON."""
    return df.selectExpr("sum(octet_length(to_json(struct(*))))").first()[0] or 0


def literal_frame(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame of settings or model results without needing a Python worker."""
    struct_type = StructType.fromDDL(schema)
    columns = {
        name: [row[i] for row in rows] for i, name in enumerate(struct_type.names)
    }
    return spark.createDataFrame(pa.table(columns), struct_type)
