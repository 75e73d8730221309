"""Match scheduled cargoes to customs clearances and report unmatched records on both sides."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    col,
    count,
    expr,
    trunc,
    unix_date,
    zeroifnull,
)

from quaytally.operators.frames import (
    literal_frame,
    require_clean_names,
    totals,
    union_all,
    with_rounded_tonnes,
)
from quaytally.settings import AGENTS, Agent
from quaytally.sources.lineups import build_position_calendar, read_lineups
from quaytally.sources.official import read_official_months, read_lots

AGENTS_WITH_IMPORTER_ID = tuple(
    agent for agent in AGENTS if "importer_id" in agent.extras
)

_TRADE_KEYS = ["port", "product", "importer_id"]


def cargo_clearance_matching(
    spark: SparkSession,
    data_dir: str,
    *,
    max_days: int = 5,
    agents: Sequence[Agent] = AGENTS_WITH_IMPORTER_ID,
) -> DataFrame:
    """Label each agent's cargoes 'matched' or 'not_cleared', and unmatched lots 'unlisted'.

    A cargo is keyed by importer, product, port and berthing date, and comes from the agent's last
    position in the following month. Each official lot is matched to the nearest such cargo within
    `max_days`; ties go to the earlier one. Only months with both official rows and such a position
    are evaluated.
    """
    positions = _get_evaluation_positions(spark, data_dir, agents).collect()
    schema = "agent string, month_start date, position_date date"
    positions_df = broadcast(literal_frame(spark, positions, schema))
    lineups = read_lineups(
        spark, data_dir, agents, sorted({row.position_date for row in positions})
    )
    cargoes = (
        _require_trade_keys(
            lineups.join(positions_df, positions_df.columns, "left_semi")
        )
        .groupBy("agent", *_TRADE_KEYS, col("etb").alias("day"))
        .agg(*totals("tonnes"))
        .withColumnRenamed("tonnes", "volume_lineup")
    )
    lots = (
        _require_trade_keys(
            read_lots(spark, data_dir, sorted({row.month_start for row in positions}))
        )
        .groupBy("month_start", *_TRADE_KEYS, col("period_date").alias("day"))
        .agg(count("*").alias("lots"), *totals("tonnes"))
        .withColumnRenamed("tonnes", "volume_official")
        .join(positions_df, "month_start")
    )
    # Both sides are already aggregated by day, so a window partition has at most two rows per day.
    trade_window = Window.partitionBy("agent", *_TRADE_KEYS).orderBy(unix_date("day"))
    berthing_date = expr("IF(volume_lineup IS NULL, NULL, day)")
    candidate_dates = {
        "before": F.max(berthing_date).over(trade_window.rangeBetween(-max_days, 0)),
        "after": F.min(berthing_date).over(trade_window.rangeBetween(0, max_days)),
    }
    nearest_date = "IF(after - day < day - before, after, coalesce(before, after, day)) AS cargo_date"
    outcome = """CASE WHEN count(volume_lineup) = 0 THEN 'unlisted'
                      WHEN count(lots) = 0 THEN 'not_cleared' ELSE 'matched' END AS outcome"""
    volume_cols = ["volume_lineup", "volume_official"]
    match_results = (
        union_all([cargoes, lots])
        .withColumns(candidate_dates)
        .groupBy("agent", *_TRADE_KEYS, expr(nearest_date))
        .agg(
            expr(outcome),
            zeroifnull(F.sum("lots")).alias("lots"),
            *totals(*volume_cols),
        )
    )
    return with_rounded_tonnes(match_results, *volume_cols)


def _get_evaluation_positions(
    spark: SparkSession, data_dir: str, agents: Sequence[Agent]
) -> DataFrame:
    """Return each agent's last `position_date` in the month after each official `month_start`."""
    previous_month = add_months(trunc("position_date", "month"), -1)
    return (
        build_position_calendar(spark, data_dir, agents)
        .groupBy("agent", previous_month.alias("month_start"))
        .agg(F.max("position_date").alias("position_date"))
        .join(
            broadcast(read_official_months(spark, data_dir)), "month_start", "left_semi"
        )
        .select("agent", "month_start", "position_date")
    )


def _require_trade_keys(df: DataFrame) -> DataFrame:
    return require_clean_names(df.filter("importer_id IS NOT NULL"), "port", "product")
