"""Jobs that fit the additive model to multiple time series and publish the forecasts."""

from __future__ import annotations

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, array_compact, col, explode, lit, upper, when

from quaytally.functions.numbers import reported_tonnes, exact_sum
from quaytally.operators.additive import fit_additive, get_fit_failures, fitted_points
from quaytally.operators.frames import repartition_for_parallelism, totals
from quaytally.operators.resample import extend_calendar
from quaytally.plans.forecasts import FORECAST_MONTHS, format_forecast_rows
from quaytally.plans.series import SERIES_KEYS, load_observed_months
from quaytally.session import materialize, resolve_output_folder
from quaytally.sinks.outputs import publish_table, read_published
from quaytally.sources.official import read_lots
from quaytally.sources.tables import SourceError

log = logging.getLogger(__name__)

FORECAST = "forecast"

# Name of the total imports series, and the products that are forecast individually.
OVERALL = "GERAL"
MAIN_PRODUCTS = ("MOP", "SAM", "UREA", "MAP", "NP", "SSP", "TSP")


def product_forecast_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: int = FORECAST_MONTHS,
    products: Sequence[str] = MAIN_PRODUCTS,
) -> DataFrame:
    """Forecast monthly tonnes overall and for the main products, with fitted history and bounds.

    A series that cannot be fitted is logged and left empty. If the overall series cannot be
    fitted, the job fails and writes nothing.
    """
    product = upper("product")
    main_product = when(product.isin([name.upper() for name in products]), product)
    monthly_df = (
        read_lots(spark, data_dir)
        .groupBy("month_start", main_product.alias("product"))
        .agg(*totals("tonnes"))
        .withColumn("series", explode(array_compact(array(lit(OVERALL), "product"))))
        .groupBy("series", "month_start")
        .agg(reported_tonnes(exact_sum("tonnes")).alias("tonnes"))
    )
    fits_df = _fit_and_forecast(monthly_df, ["series"], horizon)
    fit_errors = dict.fromkeys(
        [OVERALL, *(name.upper() for name in products)], "no rows"
    )
    fit_errors.update(fits_df.select("series", "problem").collect())
    if fit_errors[OVERALL]:
        raise SourceError(f"There is no overall forecast: {fit_errors[OVERALL]}.")
    for series, error in fit_errors.items():
        if error:
            log.warning("There is no forecast for %s: %s.", series, error)
    forecast_df = format_forecast_rows(fitted_points(fits_df, ["series"]), ["series"])
    return publish_table(
        forecast_df, f"{resolve_output_folder(spark, output_dir)}/{FORECAST}", "series"
    )


def read_product_forecast(
    spark: SparkSession, output_dir: str, series: str = OVERALL
) -> DataFrame:
    """Read one series of the published product forecast, scanning only its partition."""
    forecast_df = read_published(spark, f"{output_dir}/{FORECAST}")
    return forecast_df.filter(col("series") == series.upper())


def series_additive_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    horizon: int = FORECAST_MONTHS,
) -> DataFrame:
    """Fit the additive model per port and product, using only the months with imports.

    Skipped and failed series are written to a separate table with the reason.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    monthly_df = repartition_for_parallelism(
        load_observed_months(spark, data_dir).drop("lots"), SERIES_KEYS
    )
    fits_df = _fit_and_forecast(monthly_df, SERIES_KEYS, horizon)
    publish_table(
        get_fit_failures(fits_df, SERIES_KEYS), f"{output_dir}/series_without_forecast"
    )
    forecast_df = format_forecast_rows(fitted_points(fits_df, SERIES_KEYS), SERIES_KEYS)
    return publish_table(forecast_df, f"{output_dir}/series_forecast")


def _fit_and_forecast(
    monthly_df: DataFrame, keys: Sequence[str], horizon: int
) -> DataFrame:
    extended_df = extend_calendar(monthly_df, keys, "month_start", horizon)
    return materialize(fit_additive(extended_df, keys, "month_start", "tonnes"))
