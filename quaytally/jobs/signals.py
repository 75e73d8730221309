"""Forecast next month's tonnes per port and product from signals known before the month starts."""

from __future__ import annotations

import logging
from datetime import date

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    expr,
    lag,
    lit,
    zeroifnull,
)

from quaytally.operators.least_squares import (
    linear_sql,
    compute_gram_matrices,
    regression_coefficients,
)
from quaytally.operators.resample import extend_calendar
from quaytally.operators.splits import to_decimal_share
from quaytally.plans.series import SERIES_KEYS, load_series_and_market
from quaytally.plans.signals import MONTH_SIGNALS, PLANTING_DAY, with_signals
from quaytally.session import materialize, resolve_output_folder
from quaytally.settings import MAIN_AGENT, TRAIN_SHARE, Agent
from quaytally.sinks.outputs import publish_table
from quaytally.sources.tables import SourceError

log = logging.getLogger(__name__)

# Features measured in tonnes. `level` is a series' trailing mean over up to twelve prior months.
_TONNAGE_FEATURES = (
    "scheduled_tonnes",
    "transit_tonnes",
    "naive",
    "year_before",
    "level",
)
# Features that scale a series' level up or down. They vary mostly by month, and there are few
# months to train on, so their coefficients are shrunk to about a fifth.
_MARKET_DRIVERS = ("freight", "enso")
_CONDITION_FEATURES = ("queue_vessels", *MONTH_SIGNALS, *_MARKET_DRIVERS)
_RIDGE_PENALTY = 5.0
# Round fitted parameters to this precision so that results don't depend on task completion order.
_DIGITS = 6


def import_signal_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_share: float = TRAIN_SHARE,
    planting_day: date = PLANTING_DAY,
    agent: Agent = MAIN_AGENT,
) -> DataFrame:
    """Train one regression for all series on `import_signal_features`, and predict later months.

    The earliest `train_share` of the months with observed tonnes is the training set. Predictions
    for the remaining months and the upcoming month are written with the `naive` baseline (the
    previous month's tonnes). A separate report lists the signals used and the test RMSE of the
    model, the schedule alone, and the naive baseline.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    features_df = materialize(
        _build_training_table(spark, data_dir, planting_day, agent)
    )
    labeled_months = (
        features_df.filter("tonnes IS NOT NULL")
        .select("month_start")
        .distinct()
        .collect()
    )
    train_months = sorted(month for (month,) in labeled_months)[
        : int(len(labeled_months) * to_decimal_share(train_share))
    ]
    if not train_months:
        raise SourceError(
            "There is no month to train on that has tonnes and an earlier schedule."
        )
    is_training = col("month_start") <= train_months[-1]
    signal_names, prediction_sql = _fit_ridge(features_df.filter(is_training))
    forecast_df = features_df.filter(~is_training).selectExpr(
        *SERIES_KEYS,
        "month_start",
        "tonnes AS actual",
        "scheduled_tonnes",
        "naive",
        f"greatest({prediction_sql}, 0D) AS predicted",
    )
    predictions = publish_table(forecast_df, f"{output_dir}/signal_forecast")
    forecast_cols = {
        "model": "predicted",
        "schedule": "scheduled_tonnes",
        "naive": "naive",
    }
    rmse_exprs = (
        f"sqrt(avg(pow({column} - actual, 2))) AS {name}_rmse"
        for name, column in forecast_cols.items()
    )
    report = predictions.agg(lit(signal_names).alias("signals"), *map(expr, rmse_exprs))
    log.info(
        "%s",
        publish_table(report, f"{output_dir}/signal_forecast_report").first().asDict(),
    )
    return predictions


def _build_training_table(
    spark: SparkSession, data_dir: str, planting_day: date, agent: Agent
) -> DataFrame:
    """Combine the signals with each series' lagged tonnes and the prior month's market drivers."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("month_start")
    level = zeroifnull(avg("tonnes").over(series_window.rowsBetween(-12, -1)))
    lag_features = {
        "naive": lag("tonnes", 1, 0.0).over(series_window),
        "year_before": coalesce(lag("tonnes", 12).over(series_window), level),
        "level": level,
    }
    series, aligned_market = load_series_and_market(spark, data_dir)
    extended_series = extend_calendar(series, SERIES_KEYS, "month_start", 1)
    lagged_market = aligned_market.selectExpr(
        "add_months(month_start, 1) AS month_start", *_MARKET_DRIVERS
    )
    signals = with_signals(
        extended_series.withColumns(lag_features), data_dir, planting_day, agent
    )
    # The market data has one row per month, so it is small enough to broadcast.
    return signals.join(broadcast(lagged_market), "month_start", "left")


def _fit_ridge(train_df: DataFrame) -> tuple[list[str], str]:
    """Fit a ridge regression and return its feature names and prediction SQL expression.

    Condition features that are constant in the training set are dropped.
    """
    stats_exprs = map(
        "array(avg({0}), stddev_pop({0}), max({0}) - min({0}))".format,
        _CONDITION_FEATURES,
    )
    terms = {name: name for name in _TONNAGE_FEATURES}
    for name, (mean, stddev, value_range) in zip(
        _CONDITION_FEATURES, train_df.selectExpr(*stats_exprs).first()
    ):
        if value_range:
            z_score = (
                f"coalesce(({name} - {mean:.{_DIGITS}e}) / {stddev:.{_DIGITS}e}, 0)"
            )
            terms[name] = f"(level * least(greatest({z_score}, -2), 2))"
    design_df = train_df.selectExpr(
        *(f"{sql} AS {name}" for name, sql in terms.items()), "tonnes"
    )
    gram_matrix = compute_gram_matrices(design_df, design_df.columns)[()]
    penalized_indices = np.arange(1 + len(_TONNAGE_FEATURES), 1 + len(terms))
    gram_matrix[penalized_indices, penalized_indices] *= _RIDGE_PENALTY
    weights = [
        float(f"{weight:.{_DIGITS}e}")
        for weight in regression_coefficients(gram_matrix)
    ]
    return list(terms), linear_sql(weights, list(terms.values()))
