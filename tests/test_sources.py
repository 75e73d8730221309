"""Tests for reading raw and landed tables: numeric precision and per-file schema validation."""

import re
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from quaytally.jobs.feeds import port_rain_daily_job
from quaytally.jobs.incremental import lineup_delivery_upsert
from quaytally.jobs.landing import lineups_landing, official_imports_landing
from quaytally.jobs.reports import reconciliation_report_job
from quaytally.jobs.weekly import weekly_refresh_job
from quaytally.plans import (
    calls,
    nutrients,
    panels,
    quality,
    reconciliation,
    reliability,
    weather,
)
from quaytally.settings import AGENTS
from quaytally.sources.lineups import read_lineups
from quaytally.sources.tables import read_table
from quaytally.streaming.deliveries import stream_lineup_reconciliation
from quaytally.streaming.rain import stream_rain_spells
from tests.support import (
    assert_matches_definition,
    write_raw_tables,
    make_lineup_row,
    make_lot,
    make_rain_response,
    collect_rows,
)

TASK_FAILURE_ERRORS = (PySparkException, Py4JJavaError)


def add_file_missing_column(data_dir, table, column):
    """Copy the table's single file with `column` renamed, using a file name that sorts last."""
    [file] = Path(data_dir, f"{table}.parquet").iterdir()
    pq.write_table(
        pq.read_table(file).rename_columns({column: "other"}), file.with_stem("z")
    )


@pytest.fixture(scope="module")
def landed_dir(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("landed"))
    official_imports_landing(spark, awkward_dir, output_dir)
    lineups_landing(spark, awkward_dir, output_dir)
    return output_dir


def test_aggregates_handle_extreme_and_high_precision_values(spark, tables):
    lots = [
        make_lot("HUGE", "1e15", n="0.5"),
        make_lot("TINY", "1e-10"),
        make_lot("RICH", 2, n="10000"),
        make_lot("THIRD", 90_000_000, n="0.3333333333333"),
        *(make_lot("REVERSED", volume, n="0.46") for volume in ("0.1", "0.2", "-0.3")),
    ]
    data_dir = tables(official_imports=lots)
    masses_df = nutrients.nutrient_mass_monthly(spark, data_dir)
    assert collect_rows(masses_df, "product", "tonnes", "mass_n") == [
        ("HUGE", 1e15, 5e14),
        ("RICH", 2.0, 20_000.0),
        ("THIRD", 90_000_000.0, 30_000_000.0),
        ("TINY", 0.0, 0.0),
    ]
    repair_df = quality.volume_locale_repair(spark, data_dir)
    assert collect_rows(repair_df, "plain_rows", "tonnes_before") == [
        (7, 1_000_000_090_000_002.0)
    ]
    assert set(
        collect_rows(quality.source_quality_profile(spark, data_dir), "bad_tonnes")
    ) == {(0,)}


def test_any_positive_reading_counts_as_rain(spark, tables):
    readings = [("2026-01-01", "0000", "1e9"), ("2026-01-02", "0000", "1e-10")]
    data_dir = tables(rain_responses=[make_rain_response(1, readings)])
    assert collect_rows(stream_rain_spells(spark, data_dir), "rain_mm") == [
        (1e-10,),
        (1e9,),
    ]
    assert collect_rows(port_rain_daily_job(spark, data_dir), "rain_mm") == [
        (1e-10,),
        (1e9,),
    ]
    monthly_df = weather.port_rain_vs_imports(spark, data_dir)
    assert collect_rows(monthly_df, "rain_mm", "rainy_days") == [(1e9, 2)]


@pytest.mark.parametrize(
    "job, column",
    [
        (reconciliation_report_job, "qtty"),
        (reconciliation_report_job, "position_date"),
        (lineups_landing, "vessel_id"),
        (lineup_delivery_upsert, "qtty"),
        (stream_lineup_reconciliation, "qtty"),
    ],
)
def test_missing_column_in_later_file_raises_with_column_and_file_name(
    spark, tables, out, job, column
):
    data_dir = tables(lineup_atol=[make_lineup_row()])
    add_file_missing_column(data_dir, "lineup_atol", column)
    with pytest.raises(
        TASK_FAILURE_ERRORS, match=rf"lineup_atol lacks the column {column} in .*/z\."
    ):
        job(spark, data_dir, out)


@pytest.mark.parametrize(
    "table, column",
    [
        ("port_pages", "html_bytes"),
        ("port_pages", "fetched_at"),
        ("report_rows", "cells"),
        ("report_rows", "page_no"),
        ("report_rows", "report_month"),
        ("freight_quotes", "close_price"),
    ],
)
def test_missing_column_is_distinguished_from_nulls_for_any_type(
    spark, tmp_path, table, column
):
    data_dir = write_raw_tables(tmp_path, **{table: [{}]})
    assert collect_rows(read_table(spark, data_dir, table), column) == [(None,)]
    add_file_missing_column(data_dir, table, column)
    assert len(read_table(spark, data_dir, table).drop(column).collect()) == 2
    with pytest.raises(TASK_FAILURE_ERRORS, match=f"lacks the column {column}"):
        read_table(spark, data_dir, table).collect()


@pytest.mark.parametrize(
    "query",
    [
        reconciliation.lineup_reconciliation,
        reliability.schedule_revisions,
        nutrients.nutrient_period_kpis,
        panels.search_breakdowns,
        calls.port_waiting_time,
        quality.volume_locale_repair,
        weekly_refresh_job,
    ],
)
def test_landed_and_raw_tables_produce_same_results(
    spark, awkward_dir, landed_dir, query
):
    assert_matches_definition(
        query(spark, landed_dir).toArrow(), awkward_dir, query.__name__
    )


def test_reconciliation_prunes_landed_partitions_by_position_and_month(
    spark, landed_dir, capsys
):
    reconciliation.lineup_reconciliation(spark, landed_dir).explain("formatted")
    plan = capsys.readouterr().out
    lineup_filters, official_filters = re.findall(r"PartitionFilters: \[(.*)\]", plan)
    assert (
        "= 2026-06-11" in lineup_filters
        and "= 2026-05" in official_filters
        and "RLIKE" not in plan
    )


def test_weekly_reports_read_only_target_position_partitions(
    spark, tables, tmp_path, out
):
    lineups = {
        agent.table: [make_lineup_row(), make_lineup_row(position="2026-06-04")]
        for agent in AGENTS
    }
    data_dir = tables(
        official_imports=[make_lot(day="2026-04-10"), make_lot()], **lineups
    )
    landing_dir = str(tmp_path / "landed")
    lineups_landing(spark, data_dir, landing_dir)
    files = Path(landing_dir).glob("lineups/*/table/*/*2026-06-04/*.parquet")
    # Corrupt these files so the job fails if it opens any of them.
    assert [file.write_bytes(b"damaged") for file in files] == [7] * len(AGENTS)
    record_counts = {
        row[1:3]: row.records
        for row in weekly_refresh_job(spark, landing_dir, out).collect()
    }
    assert (
        record_counts["reports", "comp_duna"],
        record_counts["payload", "lineup_raw"],
    ) == (2, 8)


def test_agent_without_landed_data_falls_back_to_raw_table(spark, tables, out):
    data_dir = tables(lineup_atol=[make_lineup_row()], lineup_duna=[make_lineup_row()])
    lineups_landing(spark, data_dir, out, agents=AGENTS[:1])
    assert collect_rows(read_lineups(spark, out), "agent") == [("ATOL",), ("DUNA",)]
