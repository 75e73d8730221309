"""Multivariate model of total imports with trend, yearly seasonality and market drivers."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    desc,
    greatest,
    inline,
    lit,
    row_number,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from quaytally.functions.numbers import dotted_text, percent_text
from quaytally.operators.additive import fit_additive, fitted_points
from quaytally.operators.baselines import mape, rmse, with_baseline_forecasts
from quaytally.operators.frames import numeric_columns
from quaytally.operators.resample import extend_calendar
from quaytally.operators.splits import with_split
from quaytally.plans.market import TARGET, aligned_market_drivers
from quaytally.session import materialize
from quaytally.settings import TRAIN_SHARE
from quaytally.sources.tables import SourceError

log = logging.getLogger(__name__)

MODEL_NAME = "market"
COMPARED_MODELS = (MODEL_NAME, "mean", "seasonal")
TOP_DRIVER_COUNT = 5


@dataclass(frozen=True)
class MarketModel:
    """A fitted model: the materialized single-row `fit_additive` output and its driver columns."""

    fit: DataFrame
    drivers: tuple[str, ...]

    def months(self) -> DataFrame:
        """Return all historical and future months with drivers, `split_name` and `predicted`."""
        return fitted_points(self.fit, [])

    def holdout(self) -> DataFrame:
        """Return actual and predicted tonnes for the training and test months."""
        history = self.months().filter("horizon = 0")
        return history.selectExpr(
            "month_start", "split_name", f"{TARGET} AS actual", "predicted"
        )

    def forecast(self) -> DataFrame:
        """Return future months with forward-filled drivers and `volume_forecast` clipped at 0."""
        future = self.months().filter("horizon > 0")
        volume = greatest("predicted", lit(0.0)).alias("volume_forecast")
        return future.select("month_start", "horizon", *self.drivers, volume)

    def scores(self) -> DataFrame:
        """Return test-set error metrics for this model and two baselines."""
        months = self.holdout().selectExpr(
            "*", f"predicted AS {MODEL_NAME}", "int(split_name = 'test') AS block"
        )
        forecasts = (
            with_baseline_forecasts(months, [], "month_start", "actual", "block")
            .filter("block = 1")
            .unpivot("actual", list(COMPARED_MODELS), "model", "forecast")
        )
        actual = col("actual")
        forecast = col("forecast")
        return forecasts.groupBy("model").agg(
            F.count("*").alias("test_months"),
            mape(actual, forecast).alias("mape"),
            rmse(actual, forecast).alias("rmse"),
        )

    def importance(self) -> DataFrame:
        """Return each used driver's effect per standard deviation, in tonnes and as a `weight`."""
        driver_structs = [
            struct(
                lit(name).alias("driver"),
                col(name).cast("double").alias("value"),
                col("effects")[index].alias("effect"),
            )
            for index, name in enumerate(self.drivers)
        ]
        effects = (
            self.fit.select(inline("points"), "effects")
            .filter("split_name = 'train'")
            .select(inline(array(*driver_structs)))
            .filter("value IS NOT NULL")
            .groupBy("driver")
            .agg(
                avg("value").alias("train_mean"),
                stddev_samp("value").alias("train_sd"),
                F.max("effect").alias("effect_tonnes"),
            )
        )
        abs_effect = F.abs("effect_tonnes")
        weight = coalesce(
            try_divide(abs_effect, F.sum(abs_effect).over(Window.partitionBy())),
            lit(0.0),
        )
        return (
            effects.withColumn("weight", weight)
            .withColumn(
                "place", row_number().over(Window.orderBy(desc("weight"), "driver"))
            )
            .withColumn("in_top_five", col("place") <= TOP_DRIVER_COUNT)
        )


def train_market_model(
    aligned_df: DataFrame, train_share: float = TRAIN_SHARE, horizon: int = 0
) -> MarketModel:
    """Fit on the first `train_share` of months, then predict all months plus `horizon` more.

    Every numeric column except the target is a driver, and is forward-filled into future
    months. Log the drivers used and the test metrics.
    """
    drivers = [name for name in numeric_columns(aligned_df) if name != TARGET]
    months = with_split(aligned_df, [], "month_start", train_share)
    months = extend_calendar(months, [], "month_start", horizon, hold=drivers)
    months = months.withColumn("seen", when(col("split_name") == "train", col(TARGET)))
    # The fit is a single row; coalescing to one partition avoids downstream shuffles.
    fit = materialize(
        fit_additive(months, [], "month_start", "seen", drivers)
    ).coalesce(1)
    model = MarketModel(fit, tuple(drivers))
    _report_training(model)
    return model


def market_model_holdout(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Return predictions for every aligned month from a model fitted on the training split only."""
    return train_market_model(
        aligned_market_drivers(spark, data_dir), train_share
    ).holdout()


def driver_importance(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Rank market drivers by the effect of a one-standard-deviation change on the prediction.

    The weights sum to 1 and are independent of the drivers' units.
    """
    return train_market_model(
        aligned_market_drivers(spark, data_dir), train_share
    ).importance()


def model_comparison_card(
    spark: SparkSession, data_dir: str, *, train_share: float = TRAIN_SHARE
) -> DataFrame:
    """Compare the model with the training-mean and seasonal-mean baselines on the same test set."""
    scores = train_market_model(
        aligned_market_drivers(spark, data_dir), train_share
    ).scores()
    return scores.withColumns(
        {
            "mape_text": percent_text(col("mape")),
            "rmse_text": dotted_text(col("rmse")),
            "is_best": row_number().over(Window.orderBy("mape", "model")) == 1,
        }
    )


def _report_training(model: MarketModel) -> None:
    """Log the drivers used and the test metrics, or raise `SourceError` if fitting failed."""
    test_actual = when(col("split_name") == "test", col(TARGET))
    predicted = col("predicted")
    metrics = [F.count("*"), mape(test_actual, predicted), rmse(test_actual, predicted)]
    summary = model.months().agg(*metrics, *map(F.count, model.drivers)).first()
    month_count, test_mape, test_rmse, *non_null_counts = summary
    if not month_count:
        raise SourceError(
            f"The market model can't be trained: {model.fit.first().problem}."
        )
    used_drivers = [
        name for name, count in zip(model.drivers, non_null_counts) if count
    ]
    if unused_drivers := [name for name in model.drivers if name not in used_drivers]:
        log.warning(
            "Training without %s: no values in the official months.",
            ", ".join(unused_drivers),
        )
    log.info(
        "Trained on %s; test MAPE %s, RMSE %s.", used_drivers, test_mape, test_rmse
    )
