"""Feature engineering for monthly series without gaps.

Each function expects one row per series and month, so window size is bounded by the month count.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    cos,
    count,
    median,
    month,
    quarter,
    sin,
    when,
    year,
)

from quaytally.functions.text import quoted

LAGS = (1, 2, 12)
MEAN_SPANS = (3, 6, 12)


def lag_feature_names(
    prefix: str = "", lags: Sequence[int] = LAGS, spans: Sequence[int] = MEAN_SPANS
) -> list[str]:
    """Return the names of the columns that `with_lag_features` adds."""
    return [f"{prefix}lag_{lag}" for lag in lags] + [
        f"{prefix}mean_{span}" for span in spans
    ]


def with_lag_features(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    prefix: str = "",
    lags: Sequence[int] = LAGS,
    spans: Sequence[int] = MEAN_SPANS,
) -> DataFrame:
    """Add lagged values and trailing rolling means of `value_col`.

    Every feature excludes the current month to prevent target leakage. A rolling mean is null
    unless every month in its window has a value.
    """
    partition_clause = f"PARTITION BY {', '.join(map(quoted, keys))} " if keys else ""
    window_spec = f"{partition_clause}ORDER BY {quoted(time_col)}"
    value_sql = f"double({quoted(value_col)})"
    features = [f"lag({value_sql}, {lag}) OVER ({window_spec})" for lag in lags]
    for span in spans:
        over_clause = (
            f"OVER ({window_spec} ROWS BETWEEN {span} PRECEDING AND 1 PRECEDING)"
        )
        features.append(
            f"IF(count({value_sql}) {over_clause} = {span}, avg({value_sql}) {over_clause}, NULL)"
        )
    names = lag_feature_names(prefix, lags, spans)
    return df.selectExpr(
        "*", *(f"{sql} AS {quoted(name)}" for sql, name in zip(features, names))
    )


def with_calendar_features(df: DataFrame, time_col: str) -> DataFrame:
    """Add year, month, quarter and a cyclical month encoding that puts December next to January."""
    angle = month(time_col) * (2 * math.pi / 12)
    return df.withColumns(
        {
            "year_no": year(time_col),
            "month_no": month(time_col),
            "quarter_no": quarter(time_col),
            "month_sin": sin(angle),
            "month_cos": cos(angle),
        }
    )


def seasonal_profile(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str
) -> DataFrame:
    """Compute `month_count` and `mean` per series and `month_no`, and the `median` of the means."""
    means = df.groupBy(*keys, month(time_col).alias("month_no")).agg(
        count(value_col).alias("month_count"),
        avg(value_col).cast("double").alias("mean"),
    )
    return means.withColumn("median", median("mean").over(Window.partitionBy(*keys)))


def with_high_season(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    fit_until: date | None = None,
) -> DataFrame:
    """Add `high_season`: 1 where the calendar month's mean is at least the median monthly mean.

    By default the means cover the whole series, including future months. Pass `fit_until` to
    prevent data after that date from leaking into the flag.
    """
    train_value = (
        col(value_col)
        if fit_until is None
        else when(col(time_col) <= fit_until, col(value_col))
    )
    month_window = Window.partitionBy(*keys, month(time_col))
    mean = avg(train_value).over(month_window).cast("double")
    first_date = F.min(time_col).over(month_window)
    means = df.withColumns({"_mean": mean, "_first": first_date})
    deduplicated_mean = when(col(time_col) == col("_first"), col("_mean"))
    is_high = col("_mean") >= median(deduplicated_mean).over(Window.partitionBy(*keys))
    return means.withColumn("high_season", when(is_high, 1).otherwise(0)).drop(
        "_mean", "_first"
    )
