"""Backtest forecasts with expanding-window cross-validation for each port and product."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    lit,
    min_by,
    struct,
)

from quaytally.functions.numbers import rounded
from quaytally.operators.additive import fit_additive, fitted_points
from quaytally.operators.baselines import (
    BASELINE_MODELS,
    nonzero_mape,
    rmse,
    with_baseline_forecasts,
)
from quaytally.operators.resample import extend_calendar
from quaytally.operators.splits import FOLDS, compute_fold_bounds
from quaytally.plans.series import SERIES_KEYS, load_series_tonnes

_SCORE_KEYS = [*SERIES_KEYS, "fold_no", "model"]


def forecast_backtest(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Score the three baseline models per series and fold, as a benchmark for fitted models.

    MAPE excludes test months with no imports; `scored_months` counts the months it includes.
    """
    forecasts = _build_baseline_forecasts(
        _load_months_with_folds(spark, data_dir, folds)
    )
    return forecasts.groupBy(*_SCORE_KEYS).agg(*_error_metrics())


def additive_backtest(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Score the additive model's forecasts, clipped at 0, on the folds of `forecast_backtest`."""
    keys = [*SERIES_KEYS, "fold_no"]
    # Each fold is fitted separately, so replicate each month to its test fold and all later folds.
    by_fold = (
        _load_months_with_folds(spark, data_dir, folds)
        .withColumnRenamed("fold_no", "tested_in")
        .withColumn(
            "fold_no", expr(f"explode(sequence(greatest(tested_in, 1), {folds}))")
        )
        .selectExpr(
            *keys,
            "month_start",
            "tonnes",
            "IF(tested_in < fold_no, tonnes, NULL) AS seen",
        )
    )
    predictions = fitted_points(
        fit_additive(by_fold, keys, "month_start", "seen"), keys
    )
    forecasts = predictions.filter("seen IS NULL").selectExpr(
        *keys, "'additive' AS model", "tonnes", "greatest(predicted, 0D) AS forecast"
    )
    return forecasts.groupBy(*_SCORE_KEYS).agg(*_error_metrics())


def best_model_per_series(
    spark: SparkSession, data_dir: str, *, folds: int = FOLDS
) -> DataFrame:
    """Return each series' baseline with the lowest backtest MAPE and its next-month forecast."""
    # Treat next month as an extra fold with no actuals, so one pass both scores and forecasts.
    months = extend_calendar(
        _load_months_with_folds(spark, data_dir, folds), SERIES_KEYS, "month_start", 1
    )
    last_month = F.max("month_start").alias("month_start")
    next_forecast = expr("max(forecast) FILTER (WHERE tonnes IS NULL) AS ahead")
    model_scores = (
        _build_baseline_forecasts(months.na.fill(folds + 1, "fold_no"))
        .groupBy(*_SCORE_KEYS)
        .agg(*_error_metrics(), last_month, next_forecast)
        .groupBy(*SERIES_KEYS, "model")
        .agg(
            count("mape").alias("folds"),
            avg("mape").alias("mean_mape"),
            last_month,
            rounded(greatest(F.max("ahead"), lit(0.0)), 6).alias("forecast_tonnes"),
        )
        .filter("folds > 0")
    )
    model_details = struct(
        "model", "folds", "mean_mape", "month_start", "forecast_tonnes"
    )
    best_model = min_by(model_details, struct(rounded(col("mean_mape"), 9), "model"))
    return (
        model_scores.groupBy(*SERIES_KEYS)
        .agg(best_model.alias("best"))
        .select(*SERIES_KEYS, "best.*")
    )


def _load_months_with_folds(
    spark: SparkSession, data_dir: str, folds: int
) -> DataFrame:
    return compute_fold_bounds(
        load_series_tonnes(spark, data_dir), SERIES_KEYS, "month_start", folds
    )


def _build_baseline_forecasts(months: DataFrame) -> DataFrame:
    """Return one `forecast` row per series, test month and baseline model."""
    forecasts = with_baseline_forecasts(
        months, SERIES_KEYS, "month_start", "tonnes", "fold_no"
    )
    # Unlike `unpivot`, a generator preserves the plan's output partitioning by series.
    model_structs = ", ".join(
        f"struct('{name}' AS model, `{name}` AS forecast)" for name in BASELINE_MODELS
    )
    return forecasts.filter("fold_no > 0").selectExpr(
        *SERIES_KEYS,
        "fold_no",
        "month_start",
        "tonnes",
        f"inline(array({model_structs}))",
    )


def _error_metrics() -> list[Column]:
    actual = col("tonnes")
    forecast = col("forecast")
    return [
        count_if(actual != 0).alias("scored_months"),
        rounded(nonzero_mape(actual, forecast), 6).alias("mape"),
        rounded(rmse(actual, forecast), 6).alias("rmse"),
    ]
