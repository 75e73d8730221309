"""Reconcile each agent's schedule against one month of official imports."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number

from quaytally.functions.numbers import reported_tonnes, exact_sum
from quaytally.operators.frames import require_clean_names, totals, with_rounded_tonnes
from quaytally.operators.reconcile import (
    compare_agents,
    discrepancy,
    largest_discrepancies,
    rank_agents,
    reconcile,
    share_of_official,
    volume_totals,
)
from quaytally.settings import (
    AGENTS,
    ARRIVAL_MONTH,
    OFFICIAL_YEAR,
    POSITION,
    Agent,
    get_agent_names,
)
from quaytally.sources.lineups import read_lineups
from quaytally.sources.official import read_lots

SUMMARY_LINES = 20


def lineup_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    position: date = POSITION,
    month: int = ARRIVAL_MONTH,
    year: int = OFFICIAL_YEAR,
    match_year: bool = False,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Compare each agent's scheduled tonnes with official tonnes, by raw product name.

    Uses the agent's line-up dated `position`, filtered to cargoes berthing in `month`. Agents
    mistype years, so the ETB year must equal `year` only when `match_year` is set. Each agent also
    gets a total row whose `pct_disc` is its weighted absolute error.
    """
    official_month = date(year, month, 1)
    arrival_filter = (
        col("month_start") == official_month if match_year else F.month("etb") == month
    )
    lineups = read_lineups(spark, data_dir, agents, [position]).filter(arrival_filter)
    return reconcile(
        lineups, read_lots(spark, data_dir, [official_month]), get_agent_names(agents)
    )


def top_discrepancies(
    spark: SparkSession,
    data_dir: str,
    *,
    count: int = SUMMARY_LINES,
    position: date = POSITION,
    month: int = ARRIVAL_MONTH,
    year: int = OFFICIAL_YEAR,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Return the largest discrepancies between any agent's schedule and official imports."""
    reconciled = lineup_reconciliation(
        spark, data_dir, position=position, month=month, year=year, agents=agents
    )
    return largest_discrepancies(reconciled, count)


def agent_reliability_ranking(
    spark: SparkSession,
    data_dir: str,
    *,
    position: date = POSITION,
    month: int = ARRIVAL_MONTH,
    year: int = OFFICIAL_YEAR,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Rank agents by weighted absolute error, with the official total and the sources compared."""
    reconciled = lineup_reconciliation(
        spark, data_dir, position=position, month=month, year=year, agents=agents
    )
    return rank_agents(reconciled)


def official_product_totals(
    spark: SparkSession,
    data_dir: str,
    *,
    month: int = ARRIVAL_MONTH,
    year: int = OFFICIAL_YEAR,
) -> DataFrame:
    """Return the reconciliation baseline: one month's official tonnes by raw product name."""
    return (
        read_lots(spark, data_dir, [date(year, month, 1)])
        .filter("product IS NOT NULL")
        .groupBy("product")
        .agg(reported_tonnes(exact_sum("tonnes")).alias("volume_official"))
    )


def port_reconciliation(
    spark: SparkSession,
    data_dir: str,
    *,
    position: date = POSITION,
    month: int = ARRIVAL_MONTH,
    year: int = OFFICIAL_YEAR,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Rank agents by error within each port, using normalized names; `place` 1 is most accurate."""
    official_month = date(year, month, 1)
    keys = ["port", "product"]
    lineups = read_lineups(spark, data_dir, agents, [position])
    lineups = require_clean_names(
        lineups.filter(col("month_start") == official_month), *keys
    )
    lots = require_clean_names(read_lots(spark, data_dir, [official_month]), *keys)
    port_errors = (
        compare_agents(lineups, lots, get_agent_names(agents), keys)
        .withColumn("abs_error", F.abs(discrepancy()))
        .groupBy("agent", "port")
        .agg(*volume_totals(), *totals("abs_error"))
        .withColumn("wape", share_of_official(col("abs_error")))
    )
    rounded_errors = with_rounded_tonnes(
        port_errors, "volume_lineup", "volume_official", "abs_error"
    )
    rank_window = Window.partitionBy("port").orderBy("abs_error", "agent")
    return rounded_errors.withColumn("place", row_number().over(rank_window))
