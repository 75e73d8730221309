"""Port rainfall request planning and analysis. Rain halts fertilizer unloading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array_contains,
    coalesce,
    col,
    collect_list,
    count,
    count_distinct,
    explode,
    expr,
    lit,
    struct,
    trunc,
    when,
)

from quaytally.functions.dates import split_date_range
from quaytally.functions.numbers import ratio, reported_tonnes
from quaytally.operators.frames import require_clean_names, totals
from quaytally.sources.official import read_lots
from quaytally.sources.rain import (
    DAY_FIELD,
    RAIN_TABLE,
    get_latest_valid_days,
    aggregate_responses_by_day,
)
from quaytally.sources.responses import unpack_responses
from quaytally.sources.tables import read_table


def rain_request_plan(
    spark: SparkSession,
    data_dir: str,
    *,
    start: date = date(2025, 7, 1),
    end: date = date(2026, 6, 25),
    piece_months: int = 1,
    inclusive_end: bool = False,
) -> DataFrame:
    """List the requests needed to cover a date range for each station, with their status.

    The service returns up to six months per request. A request is 'done' if any attempt returned
    a valid response, 'failed' if none did, and 'missing' if it was never attempted.
    """
    range_exprs = [
        f"struct(DATE'{start_day}' AS start_day, DATE'{end_day}' AS end_day)"
        for start_day, end_day in split_date_range(
            start, end, piece_months, inclusive_end
        )
    ]
    planned_ranges = expr(f"array({', '.join(range_exprs)})")
    requested_range = struct("start_day", "end_day")
    records = unpack_responses(read_table(spark, data_dir, RAIN_TABLE), [DAY_FIELD])
    # Requests for other ranges collapse into one row per station, keeping the station in the plan.
    attempts = (
        records.filter("coalesce(record_no, 0) = 0")
        .groupBy(
            "station",
            when(
                array_contains(planned_ranges, requested_range), requested_range
            ).alias("asked"),
        )
        .agg(count("*").alias("attempts"), expr("bool_or(problem IS NULL) AS usable"))
    )
    outcome_expr = "get(filter(tried, attempt -> attempt.asked = piece), 0)"
    return (
        attempts.groupBy("station")
        .agg(collect_list(struct("asked", "attempts", "usable")).alias("tried"))
        .withColumn("piece", explode(planned_ranges))
        .withColumn("outcome", expr(outcome_expr))
        .selectExpr(
            "station",
            "piece.*",
            "coalesce(outcome.attempts, 0) AS attempts",
            """CASE WHEN outcome IS NULL THEN 'missing'
                    WHEN outcome.usable THEN 'done' ELSE 'failed' END AS request_state""",
        )
    )


def port_rain_vs_imports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each port's monthly rainfall, averaged over its stations, with its discharged tonnes."""
    join_keys = ["port", "month_start"]
    daily_rain = get_latest_valid_days(
        aggregate_responses_by_day(read_table(spark, data_dir, RAIN_TABLE))
    )
    port_rain = require_clean_names(daily_rain, "port")
    # Track each month's rainy days in a bitmask to avoid a second distinct count.
    rainy_days_expr = (
        "bit_count(bit_or(IF(peak_mm > 0, shiftleft(1L, day(rain_date)), 0L)))"
    )
    monthly_rain = port_rain.groupBy(
        "port", trunc("rain_date", "month").alias("month_start")
    ).agg(
        count_distinct("station").alias("stations"),
        *totals("rain_mm"),
        expr(f"bigint({rainy_days_expr}) AS rainy_days"),
    )
    lots = require_clean_names(read_lots(spark, data_dir), "port")
    return monthly_rain.join(
        lots.groupBy(*join_keys).agg(*totals("tonnes")), join_keys, "left"
    ).withColumns(
        {
            "rain_mm": ratio(col("rain_mm"), col("stations")),
            "tonnes": coalesce(reported_tonnes("tonnes"), lit(0.0)),
        }
    )
