"""Jobs that write dashboard payloads and export search results."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from quaytally import files
from quaytally.functions.dates import week_stamp
from quaytally.functions.numbers import number_or_zero, reported_tonnes, exact_sum
from quaytally.functions.text import quoted
from quaytally.jobs.reports import (
    OFFICIAL_BASE,
    read_reports,
    reconciliation_report_job,
    report_names,
)
from quaytally.operators import nutrients
from quaytally.operators.frames import literal_frame, union_all
from quaytally.operators.search import Search
from quaytally.plans.nutrients import to_dashboard_records
from quaytally.plans.panels import (
    DEFAULT_SEARCH,
    PLANNING_AGENTS,
    resolve_period_agents,
)
from quaytally.session import materialize, resolve_output_folder
from quaytally.settings import AGENTS, MAIN_AGENT, RUN_DATE, Agent, get_agent_names
from quaytally.sinks import formats
from quaytally.sinks.outputs import Output
from quaytally.sources.lineups import agent_schema, read_lineups
from quaytally.sources.official import OFFICIAL, OFFICIAL_TABLE, read_lots
from quaytally.sources.tables import read_table

log = logging.getLogger(__name__)

PAYLOAD = "payload"
OFFICIAL_RAW = "official_raw"
LINEUP_RAW = "lineup_raw"

_NUTRIENT_SCHEMA = """section string, position_date date, ym string, port string, product string,
    tonnes double, mass_n double, mass_p double, mass_k double, coefficient double"""
_EXPORT_COLUMN_TYPES = {
    "agent": "string",
    "position_date": "date",
    "etb": "date",
    "port": "string",
    "product": "string",
    "tonnes": "double",
    "vessel_id": "bigint",
    "remarks": "string",
}


def dataset_names(agents: Sequence[Agent] = AGENTS) -> list[str]:
    """Return the main dashboard's dataset names: one per report, plus the two raw datasets."""
    return [*report_names(agents), OFFICIAL_RAW, LINEUP_RAW]


def dashboard_payload_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    period_agents: Sequence[Sequence[Agent]] = PLANNING_AGENTS,
    agents: Sequence[Agent] = AGENTS,
    max_plain_records: int = formats.MAX_UNCOMPRESSED_RECORDS,
) -> DataFrame:
    """Write the main dashboard's JSON datasets and return their record counts and tonnes per agent.

    The datasets are the published reports without total rows, the raw official imports, and the
    raw line-ups tagged with their agent. A report missing from `output_dir` produces an empty
    dataset; only when `output_dir` is omitted are the reports generated first, in a new directory.
    The planning config lists each period's agents, defaulting to all agents. Datasets with more
    than `max_plain_records` records are gzip-compressed.
    """
    if not output_dir:
        output_dir = resolve_output_folder(spark, None)
        reconciliation_report_job(spark, data_dir, output_dir, agents=agents)
    reports_df = read_reports(spark, output_dir, *report_names(agents))
    datasets = [
        reports_df.withColumnRenamed("report", "dataset"),
        read_table(spark, data_dir, OFFICIAL_TABLE).withColumn(
            "dataset", lit(OFFICIAL_RAW)
        ),
        *(
            read_table(spark, data_dir, agent.table, agent_schema(agent)).withColumns(
                {"agent": lit(agent.name), "dataset": lit(LINEUP_RAW)}
            )
            for agent in agents
        ),
    ]
    records_df = union_all([formats.fill_nulls_for_dashboard(df) for df in datasets])
    agents_by_period = resolve_period_agents(period_agents, agents)
    planning_config = {
        period: get_agent_names(selected)
        for period, selected in enumerate(agents_by_period, start=1)
    }
    with Output(spark, f"{output_dir}/{PAYLOAD}").new_run() as run:
        formats.write_json_datasets(
            records_df,
            f"{run.folder}/data",
            "dataset",
            dataset_names(agents),
            max_plain_records,
        )
        files.write_text_atomic(
            spark, f"{run.folder}/planning.json", json.dumps(planning_config)
        )
    return payload_summary(spark, output_dir, agents)


def read_payload(spark: SparkSession, output_dir: str, *fields: str) -> DataFrame:
    """Read `dataset` and the given fields as strings from every record of the published payload."""
    run_dir = Output(spark, f"{output_dir}/{PAYLOAD}").current().folder
    if not fields:
        # Each line is one record and `dataset` is a partition column, so no JSON parsing is needed.
        lines_df = spark.read.schema("value string, dataset string").text(
            f"{run_dir}/data"
        )
        return lines_df.select("dataset")
    schema = ", ".join(
        f"{quoted(field)} string" for field in dict.fromkeys(["dataset", *fields])
    )
    return formats.read_json(spark, f"{run_dir}/data", schema)


def payload_summary(
    spark: SparkSession, output_dir: str, agents: Sequence[Agent] = AGENTS
) -> DataFrame:
    """Return the record count, missing-product count and total tonnes per dataset and agent."""
    quantity_cols = ["volume_lineup", "volume", *(agent.quantity for agent in agents)]
    product_cols = ["product", *(agent.product for agent in agents)]
    records_df = read_payload(
        spark, output_dir, "agent", "volume_official", *quantity_cols, *product_cols
    )
    dataset = col("dataset")
    quantity = when(dataset == OFFICIAL_BASE, col("volume_official")).otherwise(
        coalesce(*map(quoted, quantity_cols))
    )
    agent = when(dataset.isin(OFFICIAL_BASE, OFFICIAL_RAW), OFFICIAL).otherwise(
        col("agent")
    )
    return (
        records_df.withColumns({"agent": agent, "tonnes": quantity})
        .withColumn("tonnes", number_or_zero("tonnes"))
        .groupBy("dataset", "agent")
        .agg(
            count("*").alias("records"),
            count_if(coalesce(*map(quoted, product_cols)) == "0").alias(
                "zero_products"
            ),
            reported_tonnes(exact_sum("tonnes")).alias("tonnes"),
        )
    )


def nutrient_payload_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
    agent: Agent = MAIN_AGENT,
) -> DataFrame:
    """Write the nutrient dashboard's JSON sections for the week of `run_date`.

    The sections are the official masses, scheduled tonnes, product coefficients and filter
    metadata. Returns the records of the first three.
    """
    official_df = materialize(nutrients.official_masses(read_lots(spark, data_dir)))
    scheduled_tonnes_df = nutrients.scheduled_tonnes(
        read_lineups(spark, data_dir, [agent])
    )
    schedule_df = materialize(nutrients.dashboard_schedule(scheduled_tonnes_df))
    grades = [
        (product, grade) for product, (_, grade) in nutrients.PRODUCT_GRADES.items()
    ]
    sections = {
        "official": to_dashboard_records(official_df, *nutrients.AMOUNT_COLUMNS),
        "schedule": to_dashboard_records(schedule_df, "tonnes"),
        "coefficients": literal_frame(
            spark, grades, "product string, coefficient double"
        ),
    }
    records_df = union_all(
        [df.withColumn("section", lit(name)) for name, df in sections.items()]
    )

    week_label = week_stamp(run_date)
    output = Output(
        spark, f"{resolve_output_folder(spark, output_dir)}/week={week_label}/nutrients"
    )
    with output.new_run() as run:
        record_counts = formats.write_json_datasets(
            records_df, f"{run.folder}/data", "section", [*sections]
        )
        metadata_df = nutrients.build_filter_metadata(official_df, schedule_df)
        metadata_df.write.json(f"{run.folder}/meta", ignoreNullFields=False)
    log.info("Nutrient records written for week %s: %s.", week_label, record_counts)
    published_df = formats.read_json(spark, f"{run.folder}/data", _NUTRIENT_SCHEMA)
    return published_df.select(lit(week_label).alias("week_stamp"), "*")


def search_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    search: Search = DEFAULT_SEARCH,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Export the line-up rows that match a search to CSV, preserving text values verbatim."""
    matches_df = search.apply(
        read_lineups(spark, data_dir, agents, etb_years=search.etb_years)
    )
    columns = [
        col(name).cast(data_type) for name, data_type in _EXPORT_COLUMN_TYPES.items()
    ]
    with Output(
        spark, f"{resolve_output_folder(spark, output_dir)}/search"
    ).new_run() as run:
        formats.write_csv(matches_df.select(*columns), f"{run.folder}/rows")
    schema = ", ".join(
        f"{name} {data_type}" for name, data_type in _EXPORT_COLUMN_TYPES.items()
    )
    return formats.read_csv(spark, f"{run.folder}/rows", schema)
