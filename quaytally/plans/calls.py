"""Port call queries: waiting times, tonnage in transit and record linkage across agents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    getbit,
    lag,
    lit,
    median,
    row_number,
    when,
)

from quaytally.functions.numbers import exact_subtract, plus, exact_sum
from quaytally.operators.frames import (
    drop_incomplete,
    with_clean_names,
    with_rounded_tonnes,
)
from quaytally.operators.linking import link_events, linked_days
from quaytally.settings import AGENTS, MAIN_AGENT, Agent, get_agent_names
from quaytally.sources.lineups import build_position_calendar, read_lineups

# Listings for the same vessel and port with ETBs at most this many days apart belong to one call.
MAX_CALL_GAP_DAYS = 3


def port_waiting_time(
    spark: SparkSession, data_dir: str, *, agent: Agent = MAIN_AGENT
) -> DataFrame:
    """Measure port congestion as days from arrival to berthing, by port and berthing month.

    Berthed calls are deduplicated to their latest listing. Calls with a negative wait are dropped
    as data entry errors. The median is exact.
    """
    lineups = with_clean_names(read_lineups(spark, data_dir, [agent]), "port", "stage")
    berthed = lineups.filter("call_id IS NOT NULL AND stage IN ('BERTHED', 'SAILED')")
    dedup_window = Window.partitionBy("call_id").orderBy(
        *map(desc, ["position_date", "received_at", "etb", "eta"]), "port"
    )
    # Spark also applies the rank limit before the shuffle, so each task writes one row per call.
    calls = (
        drop_incomplete(berthed, "port", "position_date", "eta", "etb")
        .withColumn("rank", row_number().over(dedup_window))
        .filter("rank = 1")
        .selectExpr(
            "port", "trunc(etb, 'month') AS month_start", "datediff(etb, eta) AS wait"
        )
        .filter("wait >= 0")
    )
    # The median's aggregation buffer holds one count per distinct wait, not one entry per call.
    return calls.groupBy("port", "month_start").agg(
        count("*").alias("calls"),
        avg("wait").alias("mean_wait"),
        median("wait").alias("median_wait"),
        F.max("wait").alias("max_wait"),
    )


def tonnes_in_transit(
    spark: SparkSession, data_dir: str, *, agent: Agent = MAIN_AGENT
) -> DataFrame:
    """Sum the tonnage at sea and waiting to berth, by position and product.

    `tonnes_change` is the change in their combined total since the agent's previous position. A
    product that wasn't in transit in that position counts as 0.
    """
    lineups = with_clean_names(
        read_lineups(spark, data_dir, [agent]), "product", "stage"
    )
    in_transit = lineups.filter("stage IN ('EXPECTED', 'WAITING')")
    totals = (
        drop_incomplete(in_transit, "position_date", "product")
        .groupBy("position_date", "product")
        .agg(
            exact_sum("tonnes", where="stage = 'EXPECTED'").alias("tonnes_at_sea"),
            exact_sum("tonnes", where="stage = 'WAITING'").alias("tonnes_waiting"),
            count_distinct("vessel_id").alias("vessels"),
        )
    )
    product_window = Window.partitionBy("product").orderBy("position_date")
    total_tonnes = plus(col("tonnes_at_sea"), col("tonnes_waiting"))
    previous_position = col("previous_position")
    was_listed = lag("position_date").over(product_window) == previous_position
    previous_tonnes = when(was_listed, lag(total_tonnes).over(product_window)).when(
        previous_position.isNotNull(), 0
    )
    changes = (
        totals.join(
            broadcast(build_position_calendar(spark, data_dir, [agent])),
            "position_date",
        )
        .withColumn("before", previous_tonnes)
        .select(
            *totals.columns,
            exact_subtract(total_tonnes, col("before")).alias("tonnes_change"),
        )
    )
    return with_rounded_tonnes(
        changes, "tonnes_at_sea", "tonnes_waiting", "tonnes_change"
    )


def cross_agent_call_linking(
    spark: SparkSession,
    data_dir: str,
    *,
    max_days: int = MAX_CALL_GAP_DAYS,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Link listings across all agents and weeks into distinct port calls.

    Listings for the same vessel and port belong to one call if their ETBs are at most `max_days`
    apart or they share a `call_id`. Links are transitive.
    """
    agent_names = sorted(get_agent_names(agents))
    lineups = with_clean_names(read_lineups(spark, data_dir, agents), "port")
    agent_bitmasks = [
        when(col("agent") == name, 1 << i) for i, name in enumerate(agent_names)
    ]
    flagged = lineups.filter("vessel_id IS NOT NULL").withColumn(
        "listed_by", coalesce(*agent_bitmasks)
    )
    listings = drop_incomplete(flagged, "port", "etb")
    calls = link_events(
        listings, ["vessel_id", "port"], "etb", "call_id", "listed_by", max_days
    )
    return calls.select(
        "vessel_id",
        "port",
        col("first_day").alias("first_etb"),
        col("last_day").alias("last_etb"),
        "row_count",
        F.filter(lit(agent_names), lambda name, i: getbit("listed_by", i) == 1).alias(
            "agents"
        ),
    )


def assign_port_calls(lineups: DataFrame, max_days: int) -> DataFrame:
    """Map each listed `vessel_id`, normalized `port` and `etb` to its port call's `first_etb`."""
    normalized = with_clean_names(lineups.filter("vessel_id IS NOT NULL"), "port")
    listings = drop_incomplete(normalized, "port", "etb")
    call_dates = linked_days(
        listings, ["vessel_id", "port"], "etb", "call_id", max_days
    )
    return call_dates.withColumnRenamed("first_day", "first_etb")
