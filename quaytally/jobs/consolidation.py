"""Consolidate all agents' schedules into one weekly line-up, deduplicated by port call."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_set,
    count,
    date_add,
    expr,
    sort_array,
    struct,
    unix_date,
)

from quaytally.functions.numbers import reported_tonnes
from quaytally.operators.frames import (
    broadcast_if_small,
    drop_incomplete,
    totals,
    with_clean_names,
)
from quaytally.plans.calls import MAX_CALL_GAP_DAYS, assign_port_calls
from quaytally.session import materialize, resolve_output_folder, get_task_count
from quaytally.settings import AGENTS, Agent
from quaytally.sinks.outputs import publish_table, set_aside
from quaytally.sources.lineups import read_lineups

_SLOT_KEY = ["agent", "position_date", "port"]
_DELIVERY_KEY = [*_SLOT_KEY, "received_at"]
_CALL_DAY_KEY = ["vessel_id", "port", "etb"]
_PORT_CALL_KEY = ["port", "vessel_id", "first_etb"]
_REJECT_REASON_SQL = """CASE WHEN vessel_id IS NULL THEN 'no ship' WHEN product IS NULL THEN 'no product'
                  WHEN etb IS NULL THEN 'no ETB' END"""


def consolidated_lineup_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    max_age_days: int = 13,
    agents: Sequence[Agent] = AGENTS,
    rows_per_task: int = 400_000,
) -> DataFrame:
    """Merge the agents' schedules into one line-up of named vessels, partitioned by position date.

    Reads the landed line-ups from `data_dir`, falling back to the raw ones. For each position date,
    each agent's latest schedule for a port is used if it is at most `max_age_days` old. All rows of
    a port call come from the agent with the most recent schedule containing it, with ties broken
    alphabetically; `listed_by` holds every agent that reported the call. Rows missing a vessel,
    product or ETB are quarantined with a reject reason.

    Nearly every row is a distinct cargo, so pre-aggregating would use memory without reducing the
    data. Rows are instead repartitioned to about `rows_per_task` per task and aggregated last.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    lineups_df = read_lineups(spark, data_dir, agents)
    cleaned_df = drop_incomplete(
        with_clean_names(lineups_df, "port", "product"), "position_date", "port"
    )
    max_received_at = F.max("received_at").alias("received_at")
    deliveries_df = materialize(
        cleaned_df.groupBy(*_SLOT_KEY).agg(
            max_received_at, count("*").alias("row_count")
        )
    )
    row_count = deliveries_df.agg(F.sum("row_count")).first()[0] or 0
    num_partitions = max(get_task_count(spark), math.ceil(row_count / rows_per_task))

    # If the schedules are too large to broadcast, the shuffle join uses their partition count.
    schedules_df = broadcast_if_small(_with_last_age(deliveries_df, max_age_days))
    schedule_rows_df = (
        cleaned_df.select(*_DELIVERY_KEY, "vessel_id", "product", "etb", "tonnes")
        .join(schedules_df.repartition(num_partitions, *_DELIVERY_KEY), _DELIVERY_KEY)
        .withColumn("reason", expr(_REJECT_REASON_SQL))
    )
    rejected_df = schedule_rows_df.filter("reason IS NOT NULL").drop("last_age")
    set_aside(
        rejected_df,
        f"{output_dir}/unconsolidated",
        "listed rows without ship, product or ETB",
    )

    cargoes_df = (
        schedule_rows_df.filter("reason IS NULL")
        .withColumnRenamed("position_date", "source_position")
        .repartition(num_partitions, *_CALL_DAY_KEY)
        .join(assign_port_calls(lineups_df, MAX_CALL_GAP_DAYS), _CALL_DAY_KEY)
        .join(
            broadcast(_expand_position_dates(deliveries_df, max_age_days)),
            "source_position",
        )
        .filter("age <= last_age")
    )
    # Each window partition holds the rows of one port call, from one schedule per agent.
    call_window = Window.partitionBy("position_date", *_PORT_CALL_KEY)
    latest_agent = F.min(struct(-unix_date("source_position"), "agent")).over(
        call_window
    )["agent"]
    reporting_agents = sort_array(collect_set("agent").over(call_window))
    group_cols = [
        "position_date",
        *_PORT_CALL_KEY,
        "product",
        "agent",
        "source_position",
    ]
    consolidated_df = (
        cargoes_df.repartition(num_partitions, "position_date", *_PORT_CALL_KEY)
        .withColumns({"chosen": latest_agent, "listed_by": reporting_agents})
        .filter("agent = chosen")
        .groupBy(*group_cols, "listed_by")
        .agg(F.max("etb").alias("etb"), *totals("tonnes"))
        .select(
            *group_cols, "etb", reported_tonnes("tonnes").alias("tonnes"), "listed_by"
        )
    )
    path = f"{output_dir}/consolidated_lineup"
    return publish_table(
        consolidated_df.hint("rebalance", "position_date"), path, "position_date"
    )


def _with_last_age(deliveries_df: DataFrame, max_age_days: int) -> DataFrame:
    """Add `last_age`, the number of days each schedule remains valid after its position date."""
    next_position = (
        "lead(position_date) OVER (PARTITION BY agent, port ORDER BY position_date)"
    )
    last_age = f"least(datediff({next_position}, position_date) - 1, {max_age_days}) AS last_age"
    return deliveries_df.selectExpr(*_DELIVERY_KEY, last_age)


def _expand_position_dates(deliveries_df: DataFrame, max_age_days: int) -> DataFrame:
    """Pair each `source_position` with every `position_date` up to `max_age_days` later.

    `age` is the difference in days. The result has at most one row per date and age, regardless of
    input size.
    """
    positions_df = deliveries_df.select("position_date").distinct()
    ages = f"explode(sequence(0, {max_age_days})) AS age"
    return (
        positions_df.selectExpr("position_date AS source_position", ages)
        .withColumn("position_date", date_add("source_position", "age"))
        .join(broadcast(positions_df), "position_date")
    )
