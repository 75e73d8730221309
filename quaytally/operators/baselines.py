"""Baseline forecasts for monthly series, and error metrics for comparing forecasts.

Forecasts use per-series window functions, so they scale to any number of series without UDFs.
"""

from __future__ import annotations

import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    greatest,
    lit,
    max_by,
    regr_intercept,
    regr_slope,
    sqrt,
    stddev_samp,
    try_divide,
)

from quaytally.functions.dates import month_index
from quaytally.operators.resample import extend_calendar

BASELINE_MODELS = ("last", "mean", "seasonal")

# 80% of a normal distribution lies within this many standard deviations of its mean.
Z_SCORE_80 = 1.2816


def with_baseline_forecasts(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, fold_col: str
) -> DataFrame:
    """Add three baseline forecasts for each month, using only months with a lower `fold_col`.

    `last` is the latest of those values, `mean` is their mean, and `seasonal` is their mean for the
    same calendar month, falling back to `mean` if there are none.
    """

    def build_history_window(*partition_cols: str | Column) -> Window:
        window = Window.partitionBy(*partition_cols).orderBy(fold_col)
        return window.rangeBetween(Window.unboundedPreceding, -1)

    baselines = df.withColumns(
        {
            "last": max_by(value_col, time_col).over(build_history_window(*keys)),
            "mean": avg(value_col).over(build_history_window(*keys)),
        }
    )
    seasonal_mean = avg(value_col).over(build_history_window(*keys, F.month(time_col)))
    return baselines.withColumn("seasonal", coalesce(seasonal_mean, "mean"))


def fit_seasonal_trend(
    df: DataFrame, keys: Sequence[str], time_col: str, value_col: str, horizon: int
) -> DataFrame:
    """Fit a linear trend plus calendar-month effects, and forecast `horizon` months ahead.

    Adds `predicted` and `margin` (half-width of the 80% interval). Missing months are allowed; a
    series with fewer than two months produces no rows.
    """
    series_window = Window.partitionBy(*keys)
    actual = col(value_col)
    month = col("_month")
    trend = (
        regr_intercept(actual, month).over(series_window)
        + regr_slope(actual, month).over(series_window) * month
    )
    month_effect = avg(actual - col("_trend")).over(
        Window.partitionBy(*keys, F.month(time_col))
    )
    return (
        extend_calendar(df, keys, time_col, horizon)
        .withColumn("_month", month_index(time_col))
        .withColumn("_trend", trend)
        .filter("_trend IS NOT NULL")
        .withColumn("predicted", col("_trend") + coalesce(month_effect, lit(0.0)))
        .withColumn(
            "margin",
            stddev_samp(actual - col("predicted")).over(series_window) * Z_SCORE_80,
        )
        .drop("_month", "_trend")
    )


def rmse(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the root mean squared error."""
    return sqrt(avg((actual - predicted) * (actual - predicted)))


def mape(actual: Column, predicted: Column) -> Column:
    """Return an aggregate expression for the mean absolute percentage error, as a fraction.

    The denominator is floored at machine epsilon, so any error on a zero actual gives a huge value.
    """
    epsilon = lit(sys.float_info.epsilon)
    return avg(F.abs(actual - predicted) / greatest(F.abs(actual), epsilon))


def nonzero_mape(actual: Column, predicted: Column) -> Column:
    """Return `mape` excluding zero actuals, for series with zero-valued months."""
    return avg(try_divide(F.abs(actual - predicted), F.abs(actual)))
