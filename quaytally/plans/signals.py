"""Point-in-time schedule, vessel queue, market and crop features, as of each month's start."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_distinct,
    expr,
    lag,
    last,
    lit,
    max_by,
    struct,
)

from quaytally.functions.numbers import (
    finite_or_null,
    exact_subtract,
    reported_tonnes,
    exact_sum,
)
from quaytally.operators.frames import (
    drop_incomplete,
    latest_per_key,
    totals,
    union_all,
    with_clean_names,
)
from quaytally.operators.resample import extend_calendar
from quaytally.plans.crops import CROPS_TABLE
from quaytally.plans.series import SERIES_KEYS, load_series_tonnes
from quaytally.session import materialize
from quaytally.settings import MAIN_AGENT, Agent
from quaytally.sources.lineups import build_position_calendar, read_lineups
from quaytally.sources.market import fx_series
from quaytally.sources.tables import read_table

# Start of the soybean planting season. Only the month and day are used.
PLANTING_DAY = date(2026, 9, 15)
FX_LAG_DAYS = (60, 90)
SCHEDULE_SIGNALS = ("scheduled_tonnes", "transit_tonnes", "queue_vessels")
MONTH_SIGNALS = (
    *(f"fx_lag_{days}" for days in FX_LAG_DAYS),
    "planted_area",
    "days_to_planting",
)


def import_signal_features(
    spark: SparkSession,
    data_dir: str,
    *,
    planting_day: date = PLANTING_DAY,
    agent: Agent = MAIN_AGENT,
) -> DataFrame:
    """Build start-of-month signals for each series, extended by one month with null tonnes.

    Scheduled tonnes, tonnes in transit and waiting vessels come from the port's last line-up
    received in the previous month. The other signals are the exchange rate lagged 60 and 90 days,
    the planted area as published at the time, and the days until the next `planting_day`.
    Months with no position in the previous month are excluded.
    """
    extended_series = extend_calendar(
        load_series_tonnes(spark, data_dir), SERIES_KEYS, "month_start", 1
    )
    return with_signals(extended_series.drop("horizon"), data_dir, planting_day, agent)


def with_signals(
    df: DataFrame, data_dir: str, planting_day: date, agent: Agent
) -> DataFrame:
    """Add the signal columns to rows keyed by `port`, `product` and `month_start`."""
    spark = df.sparkSession
    outlook_months = build_position_calendar(spark, data_dir, [agent]).select(
        _next_month_start("position_date")
    )
    rates = fx_series(read_table(spark, data_dir, "fx_responses"))
    signal_dfs = [_get_lagged_rates(rates, days) for days in FX_LAG_DAYS]
    signal_dfs.append(_compute_planted_area(read_table(spark, data_dir, CROPS_TABLE)))
    monthly_signals = _join_as_of(outlook_months.distinct(), signal_dfs)
    cargoes, queues = _summarize_latest_lineups(read_lineups(spark, data_dir, [agent]))
    return (
        df.join(broadcast(monthly_signals), "month_start")
        .join(queues, ["port", "month_start"], "left")
        .join(cargoes, [*SERIES_KEYS, "month_start"], "left")
        .withColumn("days_to_planting", _days_until(planting_day))
        .fillna(0, list(SCHEDULE_SIGNALS))
        .select(*df.columns, *SCHEDULE_SIGNALS, *MONTH_SIGNALS)
    )


def _summarize_latest_lineups(lineups: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return tonnes by product and queue length from each port's last line-up before each month."""
    cleaned_df = with_clean_names(
        lineups.drop("month_start"), "port", "product", "stage"
    )
    cleaned_df = drop_incomplete(cleaned_df, "port", "position_date")
    keys = ["port", "month_start"]
    version_cols = ["position_date", "received_at"]
    tonnage_aggs = {
        "scheduled_tonnes": exact_sum(
            "tonnes", where="trunc(etb, 'month') = month_start"
        ),
        "transit_tonnes": exact_sum(
            "tonnes", where="stage = 'EXPECTED' AND vessel_id IS NOT NULL"
        ),
    }
    waiting_vessel_id = expr("IF(stage = 'WAITING', vessel_id, NULL) AS waiting")
    partial_totals = materialize(
        cleaned_df.select("*", _next_month_start("position_date"))
        .filter("date(received_at) < month_start")
        .groupBy(*keys, *version_cols, "product", waiting_vessel_id)
        .agg(*(agg_expr.alias(name) for name, agg_expr in tonnage_aggs.items()))
    )
    vessel_count = count_distinct("waiting").alias("queue_vessels")
    queues = latest_per_key(
        partial_totals.groupBy(*keys, *version_cols).agg(vessel_count),
        keys,
        version_cols,
    )
    cargoes = (
        partial_totals.groupBy(*keys, *version_cols, "product")
        .agg(*(reported_tonnes(exact_sum(name)).alias(name) for name in tonnage_aggs))
        .join(queues, [*keys, *version_cols], "left_semi")
    )
    return cargoes.drop(*version_cols), queues.drop(*version_cols)


def _get_lagged_rates(rates: DataFrame, lag_days: int) -> DataFrame:
    """Return the latest rate at least `lag_days` old at month start, for months with a new rate."""
    effective_month = _next_month_start(f"date_add(rate_date, {lag_days - 1})")
    return rates.groupBy(effective_month).agg(
        max_by("fx_rate", "rate_date").alias(f"fx_lag_{lag_days}")
    )


def _compute_planted_area(estimates: DataFrame) -> DataFrame:
    """Sum the latest planted area across regions and crops, for months with new estimates.

    Uses a cumulative sum of deltas to avoid forward-filling each estimate into later months.
    """
    valid_estimates = estimates.filter(
        finite_or_null("planted_area").isNotNull() & col("published_on").isNotNull()
    )
    latest_estimate = F.max(struct("season_year", "survey_no", "planted_area")).alias(
        "newest"
    )
    history_window = Window.partitionBy("region_id", "crop").orderBy("month_start")
    return (
        valid_estimates.groupBy("region_id", "crop", _next_month_start("published_on"))
        .agg(latest_estimate)
        .withColumn("area", F.max("newest").over(history_window)["planted_area"])
        .withColumn("before", lag("area", 1, 0.0).over(history_window))
        .withColumn("change", exact_subtract(col("area"), col("before")))
        .groupBy("month_start")
        .agg(*totals("change"))
        .selectExpr(
            "month_start", "sum(change) OVER (ORDER BY month_start) AS planted_area"
        )
    )


def _join_as_of(months: DataFrame, signal_dfs: Sequence[DataFrame]) -> DataFrame:
    """As-of join each signal onto `months`. Every input must have at most one row per month."""
    combined_df = union_all([months.withColumn("wanted", lit(True)), *signal_dfs])
    fill_window = Window.orderBy("month_start")
    signal_cols = [df.columns[-1] for df in signal_dfs]
    filled_df = combined_df.withColumns(
        {name: last(name, ignorenulls=True).over(fill_window) for name in signal_cols}
    )
    return filled_df.filter("wanted").drop("wanted")


def _days_until(target_date: date) -> Column:
    target_month = (
        f"add_months(month_start, pmod({target_date.month} - month(month_start), 12))"
    )
    return expr(f"datediff({target_month}, month_start) + {target_date.day - 1}")


def _next_month_start(date_expr: str) -> Column:
    return expr(f"add_months(trunc({date_expr}, 'month'), 1) AS month_start")
