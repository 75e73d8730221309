"""Total monthly imports aligned with candidate market drivers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count

from quaytally.functions.numbers import rounded, exact_sum
from quaytally.operators.features import (
    lag_feature_names,
    with_calendar_features,
    with_high_season,
    with_lag_features,
)
from quaytally.operators.resample import (
    MONTHLY,
    WEEKLY,
    Frequency,
    align_drivers,
    expand_monthly_to_periods,
    resample,
)
from quaytally.sources.market import MARKET_DRIVERS, PRICE_HEADERS, load_market_readings
from quaytally.sources.official import read_lots

TARGET = "volume_total"
# All other market series are monthly.
DAILY_DRIVERS = ("freight", "fx_rate")
RELATIVE_PRICES = {f"{price}_rel": (price, "fx_rate") for price in PRICE_HEADERS}
ALIGNED_DRIVERS = (*MARKET_DRIVERS, *RELATIVE_PRICES)

# Only these columns get lags and rolling means: with so few months, more features would overfit.
LAGGED_COLUMNS = (TARGET, "fx_rate", "freight", "enso")


def driver_monthly_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each market series to monthly means, which are null for months without values."""
    aggregations = {"observations": count("value"), "mean_value": avg("value")}
    readings = load_market_readings(spark, data_dir).withColumnRenamed(
        "day", "month_start"
    )
    return resample(
        readings, ["driver"], "month_start", aggregations, zero=["observations"]
    )


def aligned_market_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly official tonnes with market series and prices divided by the exchange rate.

    The official dataset determines the date range. Market series that end early are forward-filled
    and those that start late are backfilled, so the models don't have to drop any months.
    """
    lots = read_lots(spark, data_dir)
    readings = load_market_readings(spark, data_dir)
    return align_lots_with_market(lots, readings, "month_start", MONTHLY)


def weekly_market_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return `aligned_market_drivers` by Monday-to-Sunday week, the agents' reporting frequency.

    Each week uses the mean prices of the months it overlaps, and the ENSO index of the first.
    """
    lots = read_lots(spark, data_dir).withColumn("week_start", col("period_date"))
    return align_lots_with_market(
        lots, load_market_readings(spark, data_dir), "week_start", WEEKLY
    )


def market_feature_table(
    spark: SparkSession, data_dir: str, *, season_until: date | None = None
) -> DataFrame:
    """Build the monthly training table with lag, rolling mean, calendar and high-season features.

    Months with missing features, such as the first twelve, are dropped. The high-season flag is
    learned from the months up to `season_until`, or from all months by default.
    """
    features_df = aligned_market_drivers(spark, data_dir).select(
        "month_start", *LAGGED_COLUMNS
    )
    for column in LAGGED_COLUMNS:
        features_df = with_lag_features(
            features_df, [], "month_start", column, prefix=f"{column}_"
        )
    features_df = with_calendar_features(
        features_df.drop(*MARKET_DRIVERS), "month_start"
    )
    features_df = with_high_season(
        features_df, [], "month_start", TARGET, season_until
    ).na.drop("any")
    double_cols = [
        name for name, data_type in features_df.dtypes if data_type == "double"
    ]
    return features_df.withColumns(
        {name: rounded(col(name), 6) for name in double_cols}
    )


def market_feature_names() -> list[str]:
    """Return the feature columns of `market_feature_table`; month is encoded as sine and cosine."""
    lag_features = [
        name for column in LAGGED_COLUMNS for name in lag_feature_names(f"{column}_")
    ]
    return [
        *lag_features,
        "year_no",
        "quarter_no",
        "month_sin",
        "month_cos",
        "high_season",
    ]


def align_lots_with_market(
    lots: DataFrame, readings: DataFrame, time_col: str, frequency: Frequency
) -> DataFrame:
    """Resample lot `tonnes` on `time_col` and align with the output of `load_market_readings`."""
    volumes = resample(
        lots, [], time_col, {TARGET: exact_sum("tonnes")}, [TARGET], frequency
    )
    if frequency != MONTHLY:
        is_daily = col("driver").isin(*DAILY_DRIVERS)
        is_enso = col("driver") == "enso"
        monthly = expand_monthly_to_periods(
            readings.filter(~is_daily), frequency, first_month_only=is_enso
        )
        readings = readings.filter(is_daily).unionByName(monthly)
    return align_drivers(
        volumes, readings, time_col, MARKET_DRIVERS, RELATIVE_PRICES, frequency
    )
