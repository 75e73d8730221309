"""Split monthly series chronologically so that future data never leaks into training."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    col,
    count,
    expr,
    floor,
    lit,
    row_number,
    when,
)

FOLDS = 5


def to_decimal_share(train_share: float) -> Decimal:
    """A training share as the decimal that was meant: 0.29 of 100 months is 29, and not 28."""
    if not 0 < train_share <= 1:
        raise ValueError(
            f"The training share must be above 0 and at most 1, not {train_share}."
        )
    return Decimal(str(train_share))


def with_split(
    df: DataFrame, keys: Sequence[str], time_col: str, train_share: float
) -> DataFrame:
    """Add a 1-based `month_index` and `split_name`: 'train' up to `train_share`, then 'test'."""
    last_train_index = floor(col("_months") * lit(to_decimal_share(train_share)))
    split_name = when(col("month_index") <= last_train_index, "train").otherwise("test")
    return (
        _with_month_index(df, keys, time_col)
        .withColumn("split_name", split_name)
        .drop("_months")
    )


def train_test_split(
    df: DataFrame, keys: Sequence[str], time_col: str, train_share: float
) -> tuple[DataFrame, DataFrame]:
    """Split each series chronologically into training and test sets with the schema of `df`."""
    labelled = with_split(df, keys, time_col, train_share)
    train, test = (
        labelled.filter(col("split_name") == name) for name in ("train", "test")
    )
    return train.drop("month_index", "split_name"), test.drop(
        "month_index", "split_name"
    )


def compute_fold_bounds(
    df: DataFrame, keys: Sequence[str], time_col: str, folds: int = FOLDS
) -> DataFrame:
    """Add `fold_no`: each month's expanding-window test fold, or 0 for training-only months.

    The last months of a series form `folds` equal test blocks. Each fold trains on all rows with a
    lower `fold_no`, so rows aren't duplicated per fold. Series with too few months are dropped.
    """
    test_size_sql = f"(_months DIV {folds + 1})"
    fold_no = expr(
        f"int(greatest({folds} - (_months - month_index) DIV {test_size_sql}, 0))"
    )
    eligible_series = _with_month_index(df, keys, time_col).filter(
        col("_months") > folds
    )
    return eligible_series.withColumn("fold_no", fold_no).drop("_months")


def fold_bounds(
    df: DataFrame, keys: Sequence[str], time_col: str, folds: int = FOLDS
) -> DataFrame:
    """Return the size, start and end of the training and test sets per gapless series and fold."""
    train_months = F.min("month_index") - 1
    return (
        compute_fold_bounds(df, keys, time_col, folds)
        .filter("fold_no > 0")
        .groupBy(*keys, "fold_no")
        .agg(
            train_months.alias("train_months"),
            count("*").cast("int").alias("test_months"),
            add_months(F.min(time_col), -train_months).alias("train_start"),
            add_months(F.min(time_col), -1).alias("train_end"),
            F.min(time_col).alias("test_start"),
            F.max(time_col).alias("test_end"),
        )
    )


def _with_month_index(df: DataFrame, keys: Sequence[str], time_col: str) -> DataFrame:
    series_window = Window.partitionBy(*keys).orderBy(time_col)
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            "month_index": row_number().over(series_window),
            "_months": count("*").over(unbounded_window),
        }
    )
