"""Weekly job that publishes reports, dashboard payload and product forecast by week stamp."""

from __future__ import annotations

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from quaytally.functions.dates import add_months, week_position_date, week_stamp
from quaytally.jobs.forecasts import (
    FORECAST,
    MAIN_PRODUCTS,
    OVERALL,
    product_forecast_job,
)
from quaytally.jobs.payloads import (
    PAYLOAD,
    dashboard_payload_job,
    dataset_names,
    read_payload,
)
from quaytally.jobs.reports import REPORTS, reconciliation_report_job, report_names
from quaytally.operators.frames import literal_frame, union_all
from quaytally.session import resolve_output_folder
from quaytally.settings import RUN_DATE
from quaytally.sinks.outputs import Output, read_published

log = logging.getLogger(__name__)

STAGES = (REPORTS, PAYLOAD, FORECAST)


def refresh_week(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    run_date: date = RUN_DATE,
    stop_after: str = STAGES[-1],
) -> list[str]:
    """Publish the pending stages for the week of `run_date`, and return their names.

    The position date is the week's Thursday, and the preceding month is reconciled. Each stage is
    published atomically as a separate output, so an interrupted run can be resumed by rerunning it.
    """
    if stop_after not in STAGES:
        raise ValueError(f"There is no stage {stop_after!r}; the stages are {STAGES}.")
    week_dir = week_folder(output_dir, run_date)
    position_date = week_position_date(run_date)
    arrival_date = add_months(position_date, -1)
    jobs = {
        REPORTS: partial(
            reconciliation_report_job,
            position=position_date,
            month=arrival_date.month,
            year=arrival_date.year,
        ),
        PAYLOAD: dashboard_payload_job,
        FORECAST: product_forecast_job,
    }
    requested_stages = STAGES[: STAGES.index(stop_after) + 1]
    pending_stages = [
        stage
        for stage in requested_stages
        if not Output(spark, f"{week_dir}/{stage}").last_run()
    ]
    for stage in pending_stages:
        jobs[stage](spark, data_dir, week_dir)
        log.info("Published %s for week %s.", stage, week_stamp(run_date))
    return pending_stages


def week_folder(output_dir: str, run_date: date) -> str:
    """Return the output directory for the week of `run_date`."""
    return f"{output_dir}/week={week_stamp(run_date)}"


def count_weekly_records(
    spark: SparkSession, output_dir: str, run_date: date
) -> DataFrame:
    """Count the records in each report, dataset and forecast series of a completed week."""
    week_dir = week_folder(output_dir, run_date)
    series_names = [OVERALL, *MAIN_PRODUCTS]
    stages = {
        REPORTS: (
            report_names(),
            read_published(spark, f"{week_dir}/{REPORTS}"),
            "report",
        ),
        PAYLOAD: (dataset_names(), read_payload(spark, week_dir), "dataset"),
        FORECAST: (
            series_names,
            read_published(spark, f"{week_dir}/{FORECAST}"),
            "series",
        ),
    }
    expected = [
        (stage, name) for stage, (names, _, _) in stages.items() for name in names
    ]
    published_dfs = [
        df.selectExpr(f"'{stage}' AS stage", f"{name_col} AS dataset", "true AS stored")
        for stage, (_, df, name_col) in stages.items()
    ]
    return (
        union_all(
            [
                literal_frame(spark, expected, "stage string, dataset string"),
                *published_dfs,
            ]
        )
        .groupBy(lit(week_stamp(run_date)).alias("week_stamp"), "stage", "dataset")
        .agg(count("stored").alias("records"))
    )


def weekly_refresh_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    run_date: date = RUN_DATE,
) -> DataFrame:
    """Publish a week's pending stages, and return its record counts."""
    output_dir = resolve_output_folder(spark, output_dir)
    refresh_week(spark, data_dir, output_dir, run_date=run_date)
    return count_weekly_records(spark, output_dir, run_date)


def rehearse_weekly_refresh(
    spark: SparkSession, data_dir: str, *, run_date: date = RUN_DATE
) -> DataFrame:
    """Verify in a new directory that the weekly job is resumable, and return its record counts.

    The first run stops after the reports, the second resumes, and the third must be a no-op.
    """
    output_dir = resolve_output_folder(spark, None)
    refresh = partial(refresh_week, spark, data_dir, output_dir, run_date=run_date)
    refresh(stop_after=REPORTS)
    refresh()
    if repeated_stages := refresh():
        raise RuntimeError(
            f"The stages {repeated_stages} were not recorded as finished."
        )
    return count_weekly_records(spark, output_dir, run_date)
