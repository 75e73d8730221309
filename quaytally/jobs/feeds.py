"""Load the market, weather and crop feeds into typed tables."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import year

from quaytally.operators.frames import latest_per_key, sum_columns, totals
from quaytally.plans.crops import CROPS_TABLE, SEASON_KEY
from quaytally.session import materialize, resolve_output_folder
from quaytally.sinks.merge_table import MergeTable
from quaytally.sinks.outputs import publish_table, set_aside
from quaytally.sources import market, rain
from quaytally.sources.tables import SourceError, read_table

log = logging.getLogger(__name__)


def freight_series_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the freight index's closing prices by local timestamp."""
    freight_df = market.freight_series(read_table(spark, data_dir, "freight_quotes"))
    return publish_table(
        freight_df, f"{resolve_output_folder(spark, output_dir)}/freight"
    )


def fx_series_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert exchange-rate API responses into a table with one rate per day.

    The most recently fetched record is kept, regardless of load order. Invalid responses and
    records are quarantined with a reject reason and never overwrite a valid rate.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    records_df = market.parse_fx_records(read_table(spark, data_dir, "fx_responses"))
    rejected_df = records_df.filter("problem IS NOT NULL").drop("rate_date", "fx_rate")
    set_aside(
        rejected_df,
        f"{output_dir}/fx_rejects",
        "unusable exchange-rate answers and records",
    )
    valid_df = market.filter_valid_rates(records_df).withColumn(
        "year_no", year("rate_date")
    )
    rates_table = MergeTable(spark, f"{output_dir}/fx_rates", "year_no")
    rates_table.merge(valid_df, market.latest_rates)
    return rates_table.read().select("rate_date", "fx_rate", "response_id")


def enso_index_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the monthly ENSO index and log the number of non-data lines skipped."""
    lines_df = read_table(spark, data_dir, "market_lines")
    skipped_count = (
        market.parse_enso_lines(lines_df).filter("month_start IS NULL").count()
    )
    log.info("Skipped %d lines of %s.", skipped_count, market.ENSO_FILE)
    return publish_table(
        market.enso_index(lines_df), f"{resolve_output_folder(spark, output_dir)}/enso"
    )


def fertilizer_prices_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the four monthly fertilizer price series from the commodity price sheet."""
    prices_df = market.fertilizer_prices(read_table(spark, data_dir, "market_lines"))
    path = f"{resolve_output_folder(spark, output_dir)}/prices"
    return publish_table(prices_df, path, sort_by=["month_start", "line_no"])


def port_rain_daily_job(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write daily rainfall per station, using the latest valid response to each request.

    Skipped responses are quarantined with the reason and the start of the response body. The job
    fails if no response is valid.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    response_days_df = materialize(
        rain.aggregate_responses_by_day(read_table(spark, data_dir, rain.RAIN_TABLE))
    )
    skipped_df = rain.get_skipped_responses(response_days_df)
    set_aside(skipped_df, f"{output_dir}/rain_skipped", "unusable weather answers")
    if response_days_df.filter("problem IS NULL").isEmpty():
        raise SourceError(f"No response in {rain.RAIN_TABLE} is usable.")
    daily_rain_df = (
        rain.get_latest_valid_days(response_days_df)
        .groupBy("station", "rain_date")
        .agg(*sum_columns("readings"), *totals("rain_mm"))
    )
    return publish_table(daily_rain_df, f"{output_dir}/rain_daily")


def crop_estimates_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain the full history of crop estimates and a table of the latest estimate per season.

    Each load adds new rows to the history and recomputes the affected seasons. Loads are
    idempotent, and estimates can be loaded incrementally in any order.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    estimates_df = read_table(spark, data_dir, CROPS_TABLE)
    history_table = MergeTable(spark, f"{output_dir}/crop_estimates", "season_year")
    affected_seasons = history_table.partitions_of(estimates_df)
    if history_table.exists():
        estimates_df = estimates_df.unionByName(
            history_table.read(affected_seasons).exceptAll(estimates_df)
        )
    history_table.replace_partitions(estimates_df)

    surveys_df = (
        history_table.read(affected_seasons).distinct().selectExpr("*", "1L AS surveys")
    )
    latest_df = latest_per_key(
        surveys_df, SEASON_KEY, ["survey_no"], summed=["surveys"]
    )
    current_table = MergeTable(spark, f"{output_dir}/crop_current", "season_year")
    current_table.replace_partitions(latest_df)
    value_cols = ["region_name", "published_on", "planted_area", "production"]
    return current_table.read().select(*SEASON_KEY, "survey_no", "surveys", *value_cols)
