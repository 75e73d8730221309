"""Jobs that write the reconciliation reports and the error history per position date."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, lit, lower, row_number

from quaytally.operators.frames import literal_frame, union_all
from quaytally.operators.reconcile import largest_discrepancies
from quaytally.plans.reconciliation import (
    SUMMARY_LINES,
    lineup_reconciliation,
    official_product_totals,
)
from quaytally.plans.reliability import compute_position_reliability
from quaytally.session import materialize, resolve_output_folder
from quaytally.settings import AGENTS, ARRIVAL_MONTH, OFFICIAL_YEAR, POSITION, Agent
from quaytally.sinks.merge_table import MergeTable
from quaytally.sinks.outputs import Output, publish_table, read_run

log = logging.getLogger(__name__)

REPORTS = "reports"
SUMMARY = "summary"
OFFICIAL_BASE = "official_base"
_COMPARISON_PREFIX = "comp_"
_REPORT_LINE_SCHEMA = """report string, line_no int, agent string, product string, volume_lineup double,
    volume_official double, discrepancy double, pct_disc double, is_total boolean"""


def report_names(agents: Sequence[Agent] = AGENTS) -> list[str]:
    """Return the report names: the summary, one comparison per agent, and the official base."""
    return [
        SUMMARY,
        *(_COMPARISON_PREFIX + agent.name.lower() for agent in agents),
        OFFICIAL_BASE,
    ]


def reconciliation_report_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    position: date = POSITION,
    month: int = ARRIVAL_MONTH,
    year: int = OFFICIAL_YEAR,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Reconcile the agents' schedules with the official imports and publish the reports.

    'summary' lists the largest discrepancies across agents. 'comp_<agent>' lists one agent's
    products, largest discrepancy first and total row last. 'official_base' lists official tonnes.
    """
    reconciled_df = materialize(
        lineup_reconciliation(
            spark, data_dir, position=position, month=month, year=year, agents=agents
        )
    )
    official_totals_df = official_product_totals(
        spark, data_dir, month=month, year=year
    )
    report_dfs = [
        largest_discrepancies(reconciled_df, SUMMARY_LINES).withColumn(
            "report", lit(SUMMARY)
        ),
        reconciled_df.withColumn(
            "report", concat(lit(_COMPARISON_PREFIX), lower("agent"))
        ),
        official_totals_df.withColumn("report", lit(OFFICIAL_BASE)),
    ]
    # Each report has one row per product, so the window sorts only aggregates, not individual lots.
    magnitude = coalesce(F.abs("discrepancy"), "volume_official")
    report_window = Window.partitionBy("report").orderBy(
        "is_total", magnitude.desc(), "agent", "product"
    )
    numbered_df = (
        union_all(report_dfs)
        .na.fill(False, "is_total")
        .select(
            "report",
            row_number().over(report_window).alias("line_no"),
            *(column for column in reconciled_df.columns if column != "is_total"),
            "is_total",
        )
    )
    return publish_table(
        numbered_df, f"{resolve_output_folder(spark, output_dir)}/{REPORTS}", "report"
    )


def read_reports(spark: SparkSession, output_dir: str, *names: str) -> DataFrame:
    """Read the named reports, excluding total rows. A missing report returns no rows."""
    run = Output(spark, f"{output_dir}/{REPORTS}").last_run()
    if run is None:
        log.warning("There are no reports in %s.", output_dir)
    reports_df = (
        read_run(spark, run) if run else literal_frame(spark, [], _REPORT_LINE_SCHEMA)
    )
    return reports_df.filter(col("report").isin(*names) & ~col("is_total")).drop(
        "is_total"
    )


def reliability_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    position: date | None = None,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Backfill scores for each agent and position date against the prior month's official imports.

    If `position` is given, only that partition is recomputed and the rest are left unchanged.
    """
    history = MergeTable(
        spark,
        f"{resolve_output_folder(spark, output_dir)}/reliability",
        "position_date",
    )
    scores_df = compute_position_reliability(
        spark, data_dir, position=position, agents=agents
    )
    history.replace_partitions(
        scores_df, [position.isoformat()] if position else history.partitions()
    )
    return history.read()
