"""Tests for physical plan properties that affect scalability, such as pushdown and shuffles."""

import re
from datetime import date

import pytest

from quaytally.operators.search import Search
from quaytally.plans import (
    backtests,
    calls,
    publications,
    reconciliation,
    series,
    weather,
)
from quaytally.sources.lineups import read_lineups
from quaytally.sources.tables import read_table


@pytest.fixture
def plan_of(capsys):
    def explain(df, mode="simple"):
        df.explain(mode=mode)
        return capsys.readouterr().out

    return explain


def test_position_and_month_filters_are_pushed_down(spark, tiny_dir, plan_of):
    plan = plan_of(reconciliation.lineup_reconciliation(spark, tiny_dir), "formatted")
    assert plan.count("StringContains(position_date,2026-06-11)") == 4
    assert plan.count("StringContains(period_date,2026-05-)") == 1
    assert "remarks" not in plan


def test_search_pushes_down_year_filter_and_prunes_other_agent_tables(
    spark, tiny_dir, plan_of
):
    search = Search(date(2025, 12, 1), date(2026, 1, 31), agents=["duna"])
    lineups_df = read_lineups(spark, tiny_dir, etb_years=search.etb_years)
    plan = plan_of(search.apply(lineups_df), "formatted")
    assert plan.count("Or(StringContains(etb,2025),StringContains(etb,2026))") == 1
    assert plan.count("PushedFilters") == 1


def test_series_queries_scan_lots_once_and_do_not_shuffle_after_gap_fill(
    spark, tiny_dir, plan_of
):
    volume_df = series.series_monthly_volume(spark, tiny_dir)
    exchange_count = plan_of(volume_df).count("Exchange")
    for query in (series.high_season_months, backtests.best_model_per_series):
        assert plan_of(query(spark, tiny_dir)).count("Exchange") == exchange_count
    volume_df.collect()
    assert "ReusedExchange" in plan_of(volume_df)


@pytest.mark.parametrize(
    "query", [weather.port_rain_vs_imports, weather.rain_request_plan]
)
def test_json_payload_is_parsed_once(spark, tiny_dir, plan_of, query):
    assert plan_of(query(spark, tiny_dir)).count("from_json") == 1


@pytest.mark.parametrize(
    "query", [calls.port_waiting_time, weather.port_rain_vs_imports]
)
def test_window_group_limit_applies_before_shuffle(spark, tiny_dir, plan_of, query):
    assert re.search("WindowGroupLimit .* Partial", plan_of(query(spark, tiny_dir)))


def test_link_extraction_does_not_shuffle(spark, tiny_dir, plan_of):
    assert "Exchange" not in plan_of(publications.report_link_harvest(spark, tiny_dir))


@pytest.mark.parametrize(
    "query", [publications.port_statistics_wide, publications.report_extraction_audit]
)
def test_header_and_data_rows_share_one_scan(spark, tiny_dir, plan_of, query):
    df = query(spark, tiny_dir)
    df.collect()
    assert plan_of(df).partition("== Initial Plan ==")[0].count("FileScan") == 1
