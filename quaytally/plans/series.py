"""Monthly import time series by port and product, with derived features and statistics.

A series is keyed by normalized port and product. Lots are aggregated by month before partitioning
by series, so high-volume series do not cause data skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, count, expr, inline

from quaytally.functions.numbers import reported_tonnes, rounded, exact_sum
from quaytally.operators.features import MEAN_SPANS, seasonal_profile, with_lag_features
from quaytally.operators.frames import (
    require_clean_names,
    totals,
    with_clean_names,
    with_rounded_tonnes,
)
from quaytally.operators.resample import MONTHLY, fill_gaps
from quaytally.operators.splits import FOLDS, fold_bounds, with_split
from quaytally.plans.market import align_lots_with_market
from quaytally.session import materialize
from quaytally.settings import TRAIN_SHARE
from quaytally.sources.market import load_market_readings
from quaytally.sources.official import read_lots

SERIES_KEYS = ("port", "product")


def load_observed_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lot count (`lots`) and total `tonnes` for each series and month with data."""
    return (
        require_clean_names(read_lots(spark, data_dir), *SERIES_KEYS)
        .groupBy(*SERIES_KEYS, "month_start")
        .agg(
            count("*").alias("lots"),
            reported_tonnes(exact_sum("tonnes")).alias("tonnes"),
        )
    )


def series_monthly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series, zero-filled from its first month to the latest month of any series."""
    monthly_totals = load_observed_months(spark, data_dir)
    return fill_gaps(
        monthly_totals,
        SERIES_KEYS,
        "month_start",
        zero=["lots", "tonnes"],
        end_together=True,
    )


def load_series_tonnes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `series_monthly_volume` without the lot count."""
    return series_monthly_volume(spark, data_dir).drop("lots")


def load_series_and_market(
    spark: SparkSession, data_dir: str, keys: Sequence[str] = SERIES_KEYS
) -> tuple[DataFrame, DataFrame]:
    """Return monthly tonnes and market drivers from a single scan of the lots.

    The results match `load_series_tonnes` (by normalized `keys`) and `aligned_market_drivers`.
    """
    lots = with_clean_names(read_lots(spark, data_dir), *keys)
    monthly_totals = materialize(
        lots.groupBy(*keys, "month_start").agg(*totals("tonnes"))
    )
    valid_totals = with_rounded_tonnes(
        monthly_totals.dropna(subset=list(keys)), "tonnes"
    )
    return (
        fill_gaps(
            valid_totals, keys, "month_start", zero=["tonnes"], end_together=True
        ),
        align_lots_with_market(
            monthly_totals,
            load_market_readings(spark, data_dir),
            "month_start",
            MONTHLY,
        ),
    )


def series_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' 1, 2 and 12-month lags and means of the prior 3, 6 and 12 months."""
    features = with_lag_features(
        load_series_tonnes(spark, data_dir), SERIES_KEYS, "month_start", "tonnes"
    )
    mean_cols = [f"mean_{span}" for span in MEAN_SPANS]
    return features.withColumns({name: rounded(col(name), 6) for name in mean_cols})


def high_season_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag calendar months as high season if their mean is at least the series' median month's."""
    profile = seasonal_profile(
        load_series_tonnes(spark, data_dir), SERIES_KEYS, "month_start", "tonnes"
    )
    return profile.select(
        *SERIES_KEYS,
        "month_no",
        "month_count",
        rounded(col("mean"), 6).alias("mean_tonnes"),
        rounded(col("median"), 6).alias("median_tonnes"),
    ).withColumn("high_season", expr("int(mean_tonnes >= median_tonnes)"))


def chronological_split(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Label the first `train_share` of each series' months 'train' and the rest 'test'."""
    split_df = with_split(
        load_series_tonnes(spark, data_dir), SERIES_KEYS, "month_start", train_share
    )
    return split_df.select(
        *SERIES_KEYS, "month_start", "month_index", "tonnes", "split_name"
    )


def expanding_folds(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Build cross-validation folds per series; each trains on all months before its test period."""
    return fold_bounds(
        load_series_tonnes(spark, data_dir), SERIES_KEYS, "month_start", folds
    )


def series_driver_correlation(
    spark: SparkSession,
    data_dir: str,
    *,
    drivers: Sequence[str] = ("fx_rate", "freight", "enso"),
    lags: Sequence[int] = (0, 1, 2, 12),
    min_months: int = 24,
) -> DataFrame:
    """Compute the Pearson correlation between each series and each lagged market driver.

    Series shorter than `min_months` are excluded. The result is null if either input is constant.
    """
    lag_exprs = [
        f"struct('{name}' AS driver, {lag} AS lag_months,"
        f" lag({name}, {lag}) OVER (ORDER BY month_start) AS value)"
        for name in drivers
        for lag in lags
    ]
    series, aligned_drivers = load_series_and_market(spark, data_dir)
    readings = aligned_drivers.selectExpr(
        "month_start", f"array({', '.join(lag_exprs)}) AS readings"
    )
    # One row per month, driver and lag, so it is safe to broadcast.
    lagged_drivers = broadcast(readings.select("month_start", inline("readings")))
    joined_df = series.join(lagged_drivers, "month_start")
    joined_df = joined_df.withColumn("tonnes", expr("IF(value IS NULL, NULL, tonnes)"))
    # The built-in `corr` raises on constant input in ANSI mode, even inside a conditional.
    pearson_expr = """IF(min(tonnes) < max(tonnes) AND min(value) < max(value),
        try_divide(covar_pop(tonnes, value), stddev_pop(tonnes) * stddev_pop(value)), NULL)"""
    return (
        joined_df.groupBy(*SERIES_KEYS, "driver", "lag_months")
        .agg(
            count("*").alias("months"),
            count("value").alias("pairs"),
            expr(f"{pearson_expr} r"),
        )
        .filter(col("months") >= min_months)
        .withColumn("correlation", expr("IF(abs(r) > 1, sign(r), r)"))
        .drop("months", "r")
    )
