"""Global lag regression models, each trained once across all ports and products."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from datetime import date

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, expr, greatest, lit, size

from quaytally.functions.numbers import rounded
from quaytally.operators.features import LAGS, lag_feature_names
from quaytally.operators.least_squares import (
    linear_sql,
    compute_gram_matrices,
    regression_coefficients,
)
from quaytally.operators.resample import collect_series_points
from quaytally.operators.splits import to_decimal_share
from quaytally.plans.series import SERIES_KEYS, series_lag_features, load_series_tonnes
from quaytally.session import materialize
from quaytally.settings import TRAIN_SHARE

log = logging.getLogger(__name__)

# Weight, in rows, of the pooled data added to each calendar month's regression. This shrinks
# months with little data toward the pooled fit.
_MAX_POOLED_ROWS = 1000
# Round the pooled model's coefficients so that results don't depend on task completion order.
_COEFFICIENT_DECIMALS = 6

_MAX_LAG = max(LAGS)


def pooled_lag_model(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Fit a pooled regression on lag features and return one-month-ahead test predictions.

    Coefficients vary by calendar month, so seasonality scales with the level of each series. All
    series share one split: the first `train_share` of months is used for training and the rest are
    returned, with the previous month's tonnes as the `naive` baseline. If there are no training
    months, log a warning and use the baseline as the prediction.
    """
    features = lag_feature_names()
    features_df = materialize(series_lag_features(spark, data_dir).na.drop("any"))
    gram_matrices = compute_gram_matrices(
        features_df, [*features, "tonnes"], by=["month_start"]
    )
    months = sorted(month for (month,) in gram_matrices)
    train_months = months[: int(len(months) * to_decimal_share(train_share))]

    predicted = col("lag_1")
    if train_months:
        predicted = _predict_seasonal_regression(
            {month: gram_matrices[month,] for month in train_months}, features
        )
        features_df = features_df.filter(col("month_start") > train_months[-1])
    else:
        log.warning("There is no month to train on; every prediction is the naive one.")
    return features_df.select(
        *SERIES_KEYS,
        "month_start",
        col("tonnes").alias("actual"),
        col("lag_1").alias("naive"),
        greatest(predicted, lit(0.0)).alias("predicted"),
    )


def recursive_lag_forecast(
    spark: SparkSession, data_dir: str, *, horizon: int = 6
) -> DataFrame:
    """Forecast all series recursively with one least-squares model on lags of 1, 2 and 12 months.

    Each forecast is clipped at 0 and fed back as a lag for later months. A series needs twelve
    months of history to be forecast, and at least one series needs thirteen to fit the model.
    """
    series = materialize(
        collect_series_points(
            load_series_tonnes(spark, data_dir), SERIES_KEYS, "month_start"
        )
        .filter(size("points") >= _MAX_LAG)
        .selectExpr(
            *SERIES_KEYS,
            "points.tonnes AS known",
            "array_max(points.month_start) AS latest",
        )
    )
    lagged = (
        series.selectExpr("known", "posexplode(known) AS (at, tonnes)")
        .filter(col("at") >= _MAX_LAG)
        .selectExpr(*(f"known[at - {lag}] AS lag_{lag}" for lag in LAGS), "tonnes")
    )
    gram_matrix = compute_gram_matrices(lagged, lagged.columns).get(())
    if gram_matrix is None:
        # No training data: run the plan below on an empty input to preserve the output schema.
        series = series.limit(0)
        gram_matrix = np.eye(len(LAGS) + 2)

    lag_exprs = [f"element_at(so_far, -{lag})" for lag in LAGS]
    step_sql = linear_sql(regression_coefficients(gram_matrix), lag_exprs)
    forecast_sql = f"""aggregate(sequence(1, {horizon}), slice(known, -{_MAX_LAG}, {_MAX_LAG}),
                         (so_far, ahead) -> array_append(so_far, greatest({step_sql}, 0D)))"""
    forecasts = series.selectExpr(
        "*", f"posexplode(slice({forecast_sql}, -{horizon}, {horizon})) AS (at, y)"
    )
    return forecasts.select(
        *SERIES_KEYS,
        expr("at + 1 AS horizon"),
        expr("add_months(latest, at + 1) AS month_start"),
        rounded(col("y"), 4).alias("forecast_tonnes"),
    )


def _predict_seasonal_regression(
    gram_by_month: Mapping[date, np.ndarray], features: Sequence[str]
) -> Column:
    """Fit a regression per calendar month from Gram matrices and return the prediction column."""
    pooled_gram = sum(gram_by_month.values())
    prior_gram = pooled_gram * _MAX_POOLED_ROWS / pooled_gram[0, 0]
    cases = []
    for month_no in range(1, 13):
        month_gram = sum(
            gram for month, gram in gram_by_month.items() if month.month == month_no
        )
        coefficients = regression_coefficients(month_gram + prior_gram).round(
            _COEFFICIENT_DECIMALS
        )
        cases.append(f"WHEN {month_no} THEN {linear_sql(coefficients, features)}")
    return expr(f"CASE month(month_start) {' '.join(cases)} END")
