"""Streaming jobs for agent line-ups and official import lots."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    expr,
    inline,
    lit,
    sort_array,
    struct,
    to_date,
    trunc,
    zeroifnull,
)

from quaytally.functions.numbers import reported_tonnes, rounded, exact_sum
from quaytally.operators.frames import (
    drop_incomplete,
    latest_per_key,
    require_clean_names,
    union_all,
)
from quaytally.operators.nutrients import average_formula, nutrient_sums
from quaytally.operators.reconcile import comparison_columns
from quaytally.session import resolve_output_folder
from quaytally.settings import AGENTS, MAIN_AGENT, Agent
from quaytally.sinks.change_log import ChangeLog
from quaytally.sinks.merge_table import MergeTable
from quaytally.sources.lineups import stream_lineups
from quaytally.sources.official import OFFICIAL_TABLE, read_lots, parse_lots
from quaytally.sources.tables import stream_table
from quaytally.streaming.runner import run_batches, upsert_totals


def stream_lineup_reconciliation(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Reconcile each position's prior-month tonnage against that month's official tonnage.

    The output has one row per agent, position date and listed product. Each micro-batch reads
    official lots only for the affected months and upserts the comparisons. Lots often arrive after
    the positions that cover their month, so new official files also trigger a recompute.
    """
    keys = ["agent", "position_date", "product"]
    path = f"{resolve_output_folder(spark, output_dir)}/live_reconciliation"
    table = MergeTable(spark, path, "month_start", sort_by=keys)

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        month_counts = batch_df.groupBy("month_start").agg(count("agent")).collect()
        partitions = table.partitions()
        months = [
            month
            for month, listing_count in month_counts
            if listing_count or str(month) in partitions
        ]
        scheduled = batch_df.filter("agent IS NOT NULL").withColumn(
            "batch_no", lit(batch_no)
        )
        if affected_partitions := partitions.keys() & map(str, months):
            existing = table.read(affected_partitions).select(scheduled.columns)
            scheduled = latest_per_key(scheduled.union(existing), keys, ["batch_no"])
        lots = read_lots(spark, data_dir, months).filter(lit(bool(months)))
        official = lots.groupBy("month_start", "product").agg(
            exact_sum("tonnes").alias("cleared")
        )
        volume_cols = {
            "volume_lineup": col("listed"),
            "volume_official": zeroifnull("cleared"),
        }
        joined = scheduled.join(
            official, ["month_start", "product"], "left"
        ).withColumns(volume_cols)
        reconciled = joined.select(
            *keys, *comparison_columns(), "month_start", "listed", "batch_no"
        )
        table.replace_partitions(reconciled)

    lineups = stream_lineups(spark, data_dir, agents, files_per_batch).filter(
        "product IS NOT NULL"
    )
    listings = (
        drop_incomplete(lineups, "position_date", "month_start")
        .filter("add_months(month_start, 1) = trunc(position_date, 'month')")
        .select(*keys, "month_start", "tonnes")
    )
    official_months = parse_lots(stream_table(spark, data_dir, OFFICIAL_TABLE)).select(
        "month_start"
    )
    grouped = union_all([listings, official_months]).groupBy(*keys, "month_start")
    run_batches(grouped.agg(exact_sum("tonnes").alias("listed")), path, upsert_batch)
    return table.read().drop("month_start", "listed", "batch_no")


def stream_nutrient_formula(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain monthly tonnage and the volume-weighted nutrient formula per port.

    Only ports with clean names are included. Late-arriving lots are always counted.
    """
    raw = stream_table(spark, data_dir, OFFICIAL_TABLE, files_per_batch=files_per_batch)
    lots = require_clean_names(parse_lots(raw), "port")
    keys = ["month_start", "port"]
    formula = nutrient_sums(lots, keys).select(
        *keys,
        "lots",
        reported_tonnes("tonnes").alias("tonnes"),
        *(
            rounded(average, 6).alias(name)
            for name, average in average_formula().items()
        ),
    )
    path = f"{resolve_output_folder(spark, output_dir)}/live_formula"
    return upsert_totals(formula, path, keys, "month_start")


def stream_late_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Count rows per agent and week received. Rows received after their position date are late."""
    received_date = to_date("received_at")
    keys = ["agent", "week_start"]
    weekly_stats = (
        stream_lineups(spark, data_dir, agents, files_per_batch)
        .withColumn("week_start", trunc(received_date, "week"))
        .withColumn("delay", datediff(received_date, "position_date"))
        .groupBy(*keys)
        .agg(
            count("*").alias("row_count"),
            expr("count_if(delay IS NULL) AS undated_rows"),
            expr("count_if(delay > 0) AS late_rows"),
            F.max("delay").alias("max_delay"),
        )
    )
    path = f"{resolve_output_folder(spark, output_dir)}/late_deliveries"
    return upsert_totals(weekly_stats, path, keys, "week_start")


def stream_call_tracker(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    agent: Agent = MAIN_AGENT,
) -> DataFrame:
    """Track each port call across position dates and report how far its berthing date slipped.

    Each call stores its full ETB history, so late-arriving positions are merged in date order.
    """
    lineups = stream_lineups(spark, data_dir, [agent], files_per_batch).filter(
        "call_id IS NOT NULL"
    )
    listings = drop_incomplete(lineups, "position_date", "etb").selectExpr(
        "call_id", "array(struct(position_date, etb)) AS history"
    )
    path = f"{resolve_output_folder(spark, output_dir)}/calls"
    change_log = ChangeLog(spark, path, _merge_call_history)
    run_batches(listings, path, change_log.upsert, cache=False)
    return change_log.read().drop("history")


def _merge_call_history(calls: DataFrame) -> DataFrame:
    """Merge each call's `history` arrays into one entry per position date and add summary columns."""
    history = sort_array(collect_list(struct("position_date", "etb")))
    etb_changed = "(entry, at) -> entry.etb <> get(history, at - 1).etb"
    return (
        calls.select("call_id", inline("history"))
        .groupBy("call_id", "position_date")
        .agg(F.max("etb").alias("etb"))
        .groupBy("call_id")
        .agg(history.alias("history"))
        .selectExpr(
            "*",
            "history[0].position_date AS first_position",
            "element_at(history, -1).position_date AS last_position",
            "bigint(size(history)) AS positions",
            "history[0].etb AS first_etb",
            "element_at(history, -1).etb AS last_etb",
            "datediff(element_at(history, -1).etb, history[0].etb) AS slip_days",
            f"bigint(size(filter(history, {etb_changed}))) AS etb_changes",
        )
    )
