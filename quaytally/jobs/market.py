"""Jobs that publish the multivariate forecast of total imports and its chart data."""

from __future__ import annotations

import json
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    get,
    lead,
    lit,
    row_number,
    struct,
    transform,
    when,
)

from quaytally import files
from quaytally.functions.numbers import dotted_text, percent_text
from quaytally.operators.frames import union_all
from quaytally.plans.market import ALIGNED_DRIVERS, TARGET, aligned_market_drivers
from quaytally.plans.market_model import (
    TOP_DRIVER_COUNT,
    MODEL_NAME,
    MarketModel,
    train_market_model,
)
from quaytally.session import resolve_output_folder
from quaytally.settings import TRAIN_SHARE
from quaytally.sinks import formats
from quaytally.sinks.outputs import MissingOutputError, Output, publish_table

MARKET_FORECAST = "market_forecast"

_ALIGNED_SCHEMA = ", ".join(
    ["month_start date", *(f"{c} double" for c in (TARGET, *ALIGNED_DRIVERS))]
)
_FORECAST_SCHEMA = """month_start date, horizon int, freight double, fx_rate double, enso double,
    volume_forecast double"""
_RESULTS_SCHEMA = """run_time string, models array<string>,
    metrics map<string, struct<mape: double, rmse: double>>,
    forecast array<struct<month_start: date, horizon: int, volume_forecast: double>>,
    driver_weights map<string, double>"""


def market_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    train_share: float = TRAIN_SHARE,
    horizon: int = 6,
) -> DataFrame:
    """Align the market series with imports, train and test the model, and forecast total tonnes.

    Market drivers are held at their last values. Writes the aligned table and the forecast as CSV,
    and one JSON document with the metrics, the forecast and the driver weights.
    """
    model = train_market_model(
        aligned_market_drivers(spark, data_dir), train_share, horizon
    )
    aligned_df = (
        model.months()
        .filter("horizon = 0")
        .select("month_start", TARGET, *ALIGNED_DRIVERS)
    )
    forecast_df = model.forecast().select(
        "month_start", "horizon", "freight", "fx_rate", "enso", "volume_forecast"
    )
    results = _build_results_document(model)
    with Output(
        spark, f"{resolve_output_folder(spark, output_dir)}/{MARKET_FORECAST}"
    ).new_run() as run:
        formats.write_csv(aligned_df, f"{run.folder}/aligned")
        formats.write_csv(forecast_df, f"{run.folder}/forecast")
        files.write_text_atomic(
            spark, f"{run.folder}/results.json", json.dumps(results, default=str)
        )
    metrics = results["metrics"].get(MODEL_NAME, {})
    return formats.read_csv(
        spark, f"{run.folder}/forecast", _FORECAST_SCHEMA
    ).withColumns(
        {name: lit(metrics.get(name)).cast("double") for name in ("mape", "rmse")}
    )


def forecast_chart_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the market forecast as two chart series that meet at the last observed month.

    Also writes a summary card with the best model and the top market drivers. Reads the output of
    `market_forecast_job` from `output_dir` and fails if it is missing. Only when `output_dir` is
    omitted does it run the forecast first, in a new directory.
    """
    if not output_dir:
        output_dir = resolve_output_folder(spark, None)
        market_forecast_job(spark, data_dir, output_dir)
    aligned_df, forecast_df, results_df = read_market_forecast(spark, output_dir)
    publish_table(_build_chart_card(results_df), f"{output_dir}/chart_card")

    month_window = Window.orderBy("month_start")
    actual = col(TARGET)
    predicted = col("volume_forecast")
    is_last_actual = lead(actual).over(month_window).isNull()
    segment = (
        when(actual.isNull(), "forecast")
        .when(is_last_actual, "joint")
        .otherwise("history")
    )
    points_df = union_all([aligned_df, forecast_df]).select(
        "month_start",
        row_number().over(month_window).alias("point_no"),
        segment.alias("segment"),
        actual.alias("history_value"),
        coalesce(predicted, when(is_last_actual, actual)).alias("forecast_value"),
    )
    return publish_table(points_df, f"{output_dir}/chart")


def read_market_forecast(
    spark: SparkSession, output_dir: str
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Read the aligned table, forecast and results from the latest `market_forecast_job` run."""
    run_dir = Output(spark, f"{output_dir}/{MARKET_FORECAST}").current().folder
    aligned_path, forecast_path, results_path = paths = [
        f"{run_dir}/{name}" for name in ("aligned", "forecast", "results.json")
    ]
    if missing_paths := [path for path in paths if not files.exists(spark, path)]:
        raise MissingOutputError(
            f"The market forecast lacks {missing_paths}; run its job again."
        )
    return (
        formats.read_csv(spark, aligned_path, _ALIGNED_SCHEMA),
        formats.read_csv(spark, forecast_path, _FORECAST_SCHEMA),
        formats.read_json(spark, results_path, _RESULTS_SCHEMA),
    )


def _build_results_document(model: MarketModel) -> dict:
    """Collect the model metrics, forecast and driver weights (a few rows each) into a dict."""
    scores = model.scores().orderBy("model").collect()
    forecast_rows = (
        model.forecast().select("month_start", "horizon", "volume_forecast").collect()
    )
    return {
        "run_time": datetime.now(UTC).isoformat(timespec="seconds"),
        "models": [score.model for score in scores],
        "metrics": {
            score.model: {"mape": score.mape, "rmse": score.rmse} for score in scores
        },
        "forecast": [row.asDict() for row in forecast_rows],
        "driver_weights": dict(model.importance().select("driver", "weight").collect()),
    }


def _build_chart_card(results_df: DataFrame) -> DataFrame:
    """Format the results as one display row, with models sorted by MAPE and drivers by weight."""

    def format_model(entry: Column) -> Column:
        metrics = percent_text(entry["mape"]).alias("mape"), dotted_text(
            entry["rmse"]
        ).alias("rmse")
        return struct(entry["model"].alias("model"), *metrics)

    def format_driver(entry: Column) -> Column:
        weight = percent_text(-entry["rank"], places=1)
        return struct(entry["driver"].alias("driver"), weight.alias("weight"))

    sorted_models = expr(
        """sort_array(transform(map_entries(metrics),
               entry -> struct(entry.value.mape, entry.key AS model, entry.value.rmse)))"""
    )
    sorted_drivers = expr("""sort_array(transform(map_entries(driver_weights),
               entry -> struct(-entry.value AS rank, entry.key AS driver)))""")
    return results_df.select(
        "run_time",
        get(sorted_models, 0)["model"].alias("best_model"),
        transform(sorted_models, format_model).alias("models"),
        transform(F.slice(sorted_drivers, 1, TOP_DRIVER_COUNT), format_driver).alias(
            "leading_drivers"
        ),
    )
