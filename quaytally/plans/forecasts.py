"""Forecast multiple series in parallel, fitting a separate model to each."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, expr

from quaytally.functions.numbers import rounded
from quaytally.operators.additive import fit_additive, fitted_points
from quaytally.operators.baselines import fit_seasonal_trend
from quaytally.operators.frames import repartition_for_parallelism
from quaytally.operators.resample import extend_calendar
from quaytally.plans.market import ALIGNED_DRIVERS
from quaytally.plans.series import (
    SERIES_KEYS,
    load_observed_months,
    load_series_and_market,
)

FORECAST_MONTHS = 7


def format_forecast_rows(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Select the monthly report columns: actuals, plus predictions and bounds to 2 decimals."""
    predicted = col("predicted")
    margin = col("margin")
    return points.select(
        *keys,
        "month_start",
        col("tonnes").alias("actual"),
        rounded(predicted, 2).alias("predicted"),
        rounded(predicted - margin, 2).alias("lower_bound"),
        rounded(predicted + margin, 2).alias("upper_bound"),
    )


def trend_season_forecast(
    spark: SparkSession, data_dir: str, *, horizon: int = FORECAST_MONTHS
) -> DataFrame:
    """Forecast each series with a linear trend and monthly seasonality, with 80% intervals.

    This baseline is fitted only to months with imports and requires at least two of them.
    """
    observed_months = repartition_for_parallelism(
        load_observed_months(spark, data_dir).drop("lots"), SERIES_KEYS
    )
    fitted = fit_seasonal_trend(
        observed_months, SERIES_KEYS, "month_start", "tonnes", horizon
    )
    return format_forecast_rows(fitted, SERIES_KEYS)


def port_market_forecast(
    spark: SparkSession, data_dir: str, *, horizon: int = 6
) -> DataFrame:
    """Forecast tonnage per normalized port from trend, seasonality and market drivers.

    Each port's series is zero-filled through the latest month across all ports and requires at
    least two months. For the following `horizon` months, the last driver values are carried
    forward, and negative predictions and bounds are clipped to 0.
    """
    series, aligned = load_series_and_market(spark, data_dir, ["port"])
    # Safe to broadcast: the drivers have one row per month.
    drivers = aligned.select("month_start", *ALIGNED_DRIVERS)
    history = series.join(broadcast(drivers), "month_start")
    extended = extend_calendar(
        history, ["port"], "month_start", horizon, hold=ALIGNED_DRIVERS
    )
    fitted = fit_additive(extended, ["port"], "month_start", "tonnes", ALIGNED_DRIVERS)
    forecasts = format_forecast_rows(fitted_points(fitted, ["port"]), ["port"])
    return forecasts.withColumns(
        {
            name: expr(f"IF(actual IS NULL, greatest({name}, 0D), {name})")
            for name in ("predicted", "lower_bound", "upper_bound")
        }
    )
