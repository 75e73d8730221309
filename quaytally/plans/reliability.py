"""Accuracy, revisions and ensemble weights of the agents' schedules across all positions."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, count, lit, trunc

from quaytally.functions.dates import add_months
from quaytally.functions.numbers import exact_subtract, reported_tonnes, exact_sum
from quaytally.functions.text import literal, quoted
from quaytally.operators.frames import (
    drop_incomplete,
    literal_frame,
    require_clean_names,
    totals,
    union_all,
    with_clean_names,
)
from quaytally.operators.least_squares import (
    fit_ensemble_weights,
    compute_gram_matrices,
)
from quaytally.operators.reconcile import (
    discrepancy,
    score_positions,
    share_of_official,
    volume_totals,
)
from quaytally.settings import AGENTS, Agent, get_agent_names
from quaytally.sources.lineups import build_position_calendar, read_lineups
from quaytally.sources.official import OFFICIAL, read_official_months, read_lots

_COMPARISON_KEYS = ["month_start", "port", "product"]


def compute_position_reliability(
    spark: SparkSession,
    data_dir: str,
    *,
    position: date | None = None,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Score every position, or only `position`, against the previous month's official imports."""
    positions = [position] if position else []
    lineups = read_lineups(spark, data_dir, agents, positions)
    lots = read_lots(spark, data_dir, [add_months(day, -1) for day in positions])
    return score_positions(lineups, lots, leads=[-1]).select(
        "agent",
        "position_date",
        "month_start",
        "products",
        reported_tonnes("volume_lineup").alias("volume_lineup"),
        reported_tonnes("volume_official").alias("volume_official"),
        share_of_official(col("abs_error")).alias("wape"),
    )


def reliability_by_lead_time(
    spark: SparkSession,
    data_dir: str,
    *,
    leads: Sequence[int] = (-1, 0, 1),
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Compute each agent's error and bias by lead time in months.

    Products are matched on normalized names. A positive `bias` means that the agent
    overestimates imports.
    """
    lineups = with_clean_names(read_lineups(spark, data_dir, agents), "product")
    lots = with_clean_names(read_lots(spark, data_dir), "product")
    return (
        score_positions(lineups, lots, leads)
        .groupBy("agent", "lead_months")
        .agg(count("*").alias("positions"), *volume_totals(), *totals("abs_error"))
        .select(
            "agent",
            "lead_months",
            "positions",
            reported_tonnes("volume_lineup").alias("volume_lineup"),
            reported_tonnes("volume_official").alias("volume_official"),
            share_of_official(col("abs_error")).alias("wape"),
            share_of_official(discrepancy()).alias("bias"),
        )
    )


def schedule_revisions(
    spark: SparkSession, data_dir: str, *, agents: Sequence[Agent] = AGENTS
) -> DataFrame:
    """Return the volumes each agent added, dropped or changed since its previous position.

    Tonnes are compared by arrival month and normalized port and product. Months before the later
    position's month are excluded, since older cargoes age out of the line-ups.
    """
    lineups = drop_incomplete(
        read_lineups(spark, data_dir, agents), "position_date", "month_start"
    )
    upcoming_filter = "month_start >= trunc(position_date, 'month')"
    position_totals = (
        require_clean_names(lineups.filter(upcoming_filter), "port", "product")
        .groupBy("agent", "position_date", *_COMPARISON_KEYS)
        .agg(reported_tonnes(exact_sum("tonnes")).alias("tonnes"))
        .join(
            broadcast(build_position_calendar(spark, data_dir, agents)),
            ["agent", "position_date"],
        )
    )
    # Emit each total as "after" for its own position and "before" for the next, so a single
    # additional groupBy pairs all consecutive positions.
    stacked_df = position_totals.selectExpr(
        "agent",
        *_COMPARISON_KEYS,
        """stack(2, previous_position, position_date, NULL, tonnes,
                    position_date, next_position, tonnes, NULL)
           AS (previous_position, position_date, before, after)""",
    )
    keys = ["agent", "position_date", *_COMPARISON_KEYS, "previous_position"]
    return (
        stacked_df.filter(f"previous_position IS NOT NULL AND {upcoming_filter}")
        .groupBy(*keys)
        .agg(F.max("before").alias("before"), F.max("after").alias("after"))
        .filter("coalesce(before, 0) <> coalesce(after, 0)")
        .selectExpr(
            *keys,
            "coalesce(before, 0) AS tonnes_before",
            "coalesce(after, 0) AS tonnes_after",
            "bround(coalesce(after, 0) - coalesce(before, 0), 2) AS tonnes_change",
            """CASE WHEN before IS NULL THEN 'added'
                    WHEN after IS NULL THEN 'dropped' ELSE 'changed' END AS change_kind""",
        )
    )


def agent_blend_weights(
    spark: SparkSession, data_dir: str, *, agents: Sequence[Agent] = AGENTS
) -> DataFrame:
    """Fit ensemble weights that combine the agents' schedules into a month-ahead forecast.

    An agent's outlook for a month is its last position in the previous month. The fit uses all
    months with official data and an outlook from every agent. The weights minimize squared error
    by month and normalized port and product; they are non-negative and sum to 1.
    """
    agent_names = get_agent_names(agents)
    schema = "agent string, weight double, cell_count bigint, agent_rmse double, blend_rmse double"
    outlooks = _collect_outlook_positions(spark, data_dir, agents)
    matrices = outlooks and compute_gram_matrices(
        _compute_outlook_errors(spark, data_dir, agents, outlooks), agent_names
    )
    if not matrices:
        return literal_frame(spark, [], schema)
    [gram_matrix] = matrices.values()
    cell_count = gram_matrix[0, 0]
    second_moments = gram_matrix[1:, 1:] / cell_count
    weights = fit_ensemble_weights(second_moments)
    blend_rmse = math.sqrt(max(weights @ second_moments @ weights, 0.0))
    rows = [
        (name, float(weight), int(cell_count), math.sqrt(mse), blend_rmse)
        for name, weight, mse in zip(agent_names, weights, second_moments.diagonal())
    ]
    return literal_frame(spark, rows, schema)


def _collect_outlook_positions(
    spark: SparkSession, data_dir: str, agents: Sequence[Agent]
) -> list[Row]:
    """Collect the `position_date` of each outlook, one row per `agent` and `month_start`."""
    next_month = F.add_months(trunc("position_date", "month"), 1)
    return (
        build_position_calendar(spark, data_dir, agents)
        .groupBy("agent", next_month.alias("month_start"))
        .agg(F.max("position_date").alias("position_date"))
        .withColumn("agents", count("*").over(Window.partitionBy("month_start")))
        .filter(col("agents") == len(agents))
        .join(
            broadcast(read_official_months(spark, data_dir)), "month_start", "left_semi"
        )
        .select("agent", "month_start", "position_date")
        .collect()
    )


def _compute_outlook_errors(
    spark: SparkSession, data_dir: str, agents: Sequence[Agent], outlooks: Sequence[Row]
) -> DataFrame:
    """Compute outlook minus official tonnes by month, port and product, one column per agent."""
    positions = sorted({outlook.position_date for outlook in outlooks})
    outlook_keys = literal_frame(
        spark, outlooks, "agent string, month_start date, position_date date"
    )
    lineups = drop_incomplete(
        read_lineups(spark, data_dir, agents, positions), "month_start"
    )
    outlook_lineups = lineups.join(
        broadcast(outlook_keys), outlook_keys.columns, "left_semi"
    )
    lots = read_lots(
        spark, data_dir, sorted({outlook.month_start for outlook in outlooks})
    )
    source_dfs = [
        outlook_lineups.select(*_COMPARISON_KEYS, "tonnes", "agent"),
        lots.select(*_COMPARISON_KEYS, "tonnes", lit(OFFICIAL).alias("agent")),
    ]
    agent_names = get_agent_names(agents)
    pivoted_df = (
        require_clean_names(union_all(source_dfs), "port", "product")
        .groupBy(*_COMPARISON_KEYS)
        .agg(
            *(
                exact_sum("tonnes", f"agent = {literal(name)}").alias(name)
                for name in (*agent_names, OFFICIAL)
            )
        )
    )
    return pivoted_df.select(
        *(
            exact_subtract(col(quoted(name)), col(OFFICIAL)).alias(name)
            for name in agent_names
        )
    )
