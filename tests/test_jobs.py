"""Tests for job outputs and rerun behavior."""

import gzip
import json
import logging
from datetime import date, datetime
from pathlib import Path

import pytest

from quaytally.cli import main
from quaytally.jobs import feeds
from quaytally.jobs.incremental import (
    replay_lineup_deliveries,
    replay_official_deliveries,
)
from quaytally.jobs.landing import lineups_landing, official_imports_landing
from quaytally.jobs.payloads import (
    dashboard_payload_job,
    dataset_names,
    nutrient_payload_job,
)
from quaytally.jobs.reports import (
    read_reports,
    reconciliation_report_job,
    reliability_backfill,
)
from quaytally.jobs.weekly import (
    refresh_week,
    rehearse_weekly_refresh,
    count_weekly_records,
)
from quaytally.plans.weather import rain_request_plan
from quaytally.settings import AGENTS
from quaytally.sinks.outputs import Output, read_published
from quaytally.sources.tables import SourceError
from tests.support import (
    assert_matches_definition,
    make_market_lines,
    make_lineup_row,
    make_lot,
    make_rain_response,
    collect_rows,
)


def current(spark, path):
    return Path(Output(spark, path).current().folder)


def read_json_records(folder):
    return [
        json.loads(line)
        for path in folder.glob("*.json")
        for line in path.read_bytes().splitlines()
    ]


def snapshot_mtimes(folder):
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*")}


def test_rerun_replaces_reports_and_each_is_readable_separately(spark, tables, out):
    data_dir = tables(
        official_imports=[make_lot("MAY"), make_lot("APRIL", day="2025-04-01")]
    )
    reconciliation_report_job(spark, data_dir, out)
    reconciliation_report_job(spark, data_dir, out, month=4, year=2025)
    partition_df = spark.read.parquet(
        f"{current(spark, f'{out}/reports')}/table/report=comp_duna"
    )
    assert collect_rows(partition_df, "line_no", "product") == [
        (1, "APRIL"),
        (2, "TOTAL"),
    ]
    assert collect_rows(
        read_reports(spark, out, "comp_duna", "unknown"), "product"
    ) == [("APRIL",)]


def test_payload_includes_all_datasets_and_agent_specific_columns(spark, tables, out):
    data_dir = tables(lineup_coral=[make_lineup_row('É "x"\ny', None, port=None)])
    reconciliation_report_job(spark, data_dir, out, agents=AGENTS[:1])
    dashboard_payload_job(spark, data_dir, out, period_agents=[])
    payload_dir = current(spark, f"{out}/payload")
    records = {
        name: read_json_records(payload_dir / f"data/dataset={name}")
        for name in dataset_names()
    }
    assert len(list(payload_dir.glob("data/dataset=*"))) == 8
    assert records.pop("lineup_raw") == [
        {
            "agent": "CORAL",
            "port": "0",
            "position_date": "2026-06-11",
            "etb": "2026-05-10",
            "product": 'É "x"\ny',
            "quantity": "0",
            "vessel_id": 0,
            "importer_id": 0,
            "received_at": "2026-06-11 12:00:00",
        }
    ]
    assert not any(records.values())
    planning = json.loads((payload_dir / "planning.json").read_text())
    assert planning == dict.fromkeys("123", ["ATOL", "BRISA", "CORAL", "DUNA"])


def test_large_dataset_is_compressed_without_data_loss(spark, tables, out):
    rows = [
        make_lineup_row('É "x"\ny', vessel_id=vessel_id) for vessel_id in range(500)
    ]
    data_dir = tables(
        official_imports=[make_lot()],
        lineup_atol=rows,
        lineup_coral=[make_lineup_row(None)],
    )
    summary = collect_rows(
        dashboard_payload_job(spark, data_dir, out, max_plain_records=501)
    )
    uncompressed_files = list(
        current(spark, f"{out}/payload").glob("data/dataset=lineup_raw/part-*")
    )
    assert (
        collect_rows(dashboard_payload_job(spark, data_dir, out, max_plain_records=500))
        == summary
    )
    payload_dir = current(spark, f"{out}/payload")
    compressed_parts = [
        path.read_bytes() for path in payload_dir.glob("data/dataset=lineup_raw/part-*")
    ]
    lines = b"".join(path.read_bytes() for path in uncompressed_files).splitlines()
    assert len(lines) == 501
    assert sorted(
        b"".join(map(gzip.decompress, compressed_parts)).splitlines()
    ) == sorted(lines)
    assert sum(map(len, compressed_parts)) < sum(map(len, lines)) / 5
    assert len(read_json_records(payload_dir / "data/dataset=official_raw")) == 1
    assert len(list(payload_dir.glob("data/dataset=*"))) == 8


def test_nutrient_payload_overwrites_only_target_week(spark, tables, out, caplog):
    caplog.set_level(logging.INFO, "quaytally")
    old_dir, new_dir = (
        tables(official_imports=[make_lot(port=port)]) for port in ("OLD", " São ")
    )
    nutrient_payload_job(spark, old_dir, out, run_date=date(2026, 6, 7))
    prior_week_mtimes = snapshot_mtimes(f"{out}/week=04-06-2026")
    nutrient_payload_job(spark, old_dir, out, run_date=date(2026, 6, 8))
    payload_df = nutrient_payload_job(spark, new_dir, out, run_date=date(2026, 6, 14))
    actual = collect_rows(
        payload_df.filter("section = 'official'"), "week_stamp", "port"
    )
    assert actual == [("11-06-2026", " São ")]
    assert (
        prior_week_mtimes
        and snapshot_mtimes(f"{out}/week=04-06-2026") == prior_week_mtimes
    )
    [meta] = read_json_records(
        current(spark, f"{out}/week=11-06-2026/nutrients") / "meta"
    )
    assert (meta["official_ports"], meta["default_position"]) == ([" São "], None)
    assert "'official': 1, 'schedule': 0" in caplog.text


def test_weekly_refresh_resumes_from_failed_stage(spark, tables, out):
    monday = date(2026, 1, 5)
    sunday = date(2026, 1, 11)
    lots = [make_lot(day="2025-12-01")]
    lineup = [make_lineup_row("SAM", etb="2025-12-02", position="2026-01-08")]
    with pytest.raises(SourceError, match="no overall forecast"):
        refresh_week(
            spark,
            tables(official_imports=lots, lineup_atol=lineup),
            out,
            run_date=monday,
        )
    report_mtimes = snapshot_mtimes(f"{out}/week=08-01-2026/reports")

    repaired_dir = tables(
        official_imports=[*lots, make_lot(day="2025-11-01")], lineup_atol=lineup
    )
    assert refresh_week(spark, repaired_dir, out, run_date=sunday) == ["forecast"]
    assert refresh_week(spark, repaired_dir, out, run_date=sunday) == []
    assert (
        report_mtimes
        and snapshot_mtimes(f"{out}/week=08-01-2026/reports") == report_mtimes
    )
    record_counts = {
        row[1:3]: row.records
        for row in count_weekly_records(spark, out, monday).collect()
    }
    assert len(record_counts) == 22
    assert (
        record_counts["reports", "comp_atol"],
        record_counts["payload", "comp_atol"],
    ) == (3, 2)
    assert (record_counts["forecast", "MOP"], record_counts["forecast", "SAM"]) == (
        9,
        0,
    )


def test_large_weekly_refresh_writes_compact_output_and_counts_all_records(
    spark, tables, out
):
    run_date = date(2026, 6, 13)
    lots = [make_lot(), make_lot(day="2026-04-01")]
    rows = [make_lineup_row(vessel_id=vessel_id) for vessel_id in range(120_000)]
    refresh_week(
        spark, tables(official_imports=lots, lineup_duna=rows), out, run_date=run_date
    )
    record_counts = {
        row[1:3]: row.records
        for row in count_weekly_records(spark, out, run_date).collect()
    }
    assert (
        record_counts["payload", "lineup_raw"],
        record_counts["payload", "official_raw"],
    ) == (120_000, 2)
    assert sum(path.stat().st_size for path in Path(out).rglob("part-*")) < 20 * len(
        rows
    )


def test_backfill_recomputes_only_requested_position_date(spark, tables, out):
    def write_inputs(tonnes):
        rows = [
            make_lineup_row(tonnes=tonnes, position=day)
            for day in ("2026-06-04", "2026-06-11")
        ]
        return tables(official_imports=[make_lot(volume=100)], lineup_atol=rows)

    reliability_backfill(spark, write_inputs(90), out)
    history_df = reliability_backfill(
        spark, write_inputs(50), out, position=date(2026, 6, 11)
    )
    actual = collect_rows(history_df, "position_date", "wape")
    assert actual == [(date(2026, 6, 4), 0.1), (date(2026, 6, 11), 0.5)]


def test_landing_partitions_by_month_and_agent_and_quarantines_invalid_dates(
    spark, tables, out
):
    data_dir = tables(
        official_imports=[
            make_lot(),
            make_lot(volume="1,5", day="s/d"),
            make_lot(day=None),
        ],
        lineup_duna=[make_lineup_row()],
    )
    for _ in range(2):
        assert official_imports_landing(spark, data_dir, out).count() == 1
    quarantine_df = read_published(spark, f"{out}/official_quarantine")
    assert collect_rows(quarantine_df, "period_date", "volume") == [
        (None, "100"),
        ("s/d", "1,5"),
    ]
    assert (current(spark, f"{out}/official") / "table/ym=2026-05").is_dir()
    lineups_landing(spark, data_dir, out)
    assert (current(spark, f"{out}/lineups") / "table/agent=DUNA").is_dir()


def test_stale_exchange_rate_does_not_overwrite_newer_rate(spark, tables, out):
    def make_fx_response(response_id, *rates):
        payload = json.dumps([{"data": day, "valor": rate} for day, rate in rates])
        return {
            "response_id": response_id,
            "fetched_at": datetime(2026, 1, response_id),
            "http_status": 200,
            "payload": payload,
        }

    newer = make_fx_response(2, ("02/01/2026", "5"), ("31/12/2025", "n/d"))
    older = make_fx_response(1, ("02/01/2026", "4"), ("31/12/2025", "3"))
    feeds.fx_series_load(spark, tables(fx_responses=[newer, make_fx_response(3)]), out)
    rejects_df = read_published(spark, f"{out}/fx_rejects")
    assert collect_rows(rejects_df, "response_id", "problem") == [
        (2, "unreadable rate"),
        (3, "no records"),
    ]
    rates_df = feeds.fx_series_load(spark, tables(fx_responses=[older]), out)
    assert collect_rows(rates_df) == [
        (date(2025, 12, 31), 3.0, 1),
        (date(2026, 1, 2), 5.0, 2),
    ]


def test_crop_estimates_load_is_idempotent_and_order_independent(spark, tables, out):
    for survey_no, area in ((2, None), (1, 10.0), (1, 10.0)):
        row = {
            "region_id": 1,
            "crop": "SOJA",
            "season_year": 2025,
            "survey_no": survey_no,
            "planted_area": area,
        }
        latest_df = feeds.crop_estimates_load(
            spark, tables(crop_estimates=[row, row]), out
        )
    assert collect_rows(latest_df, "survey_no", "surveys", "planted_area") == [
        (2, 2, None)
    ]
    assert spark.read.parquet(str(current(spark, f"{out}/crop_estimates"))).count() == 4


def test_skipped_input_is_reported(spark, tables, out, caplog):
    caplog.set_level(logging.INFO, "quaytally")
    responses = [
        make_rain_response(1, [("2026-01-01", "0000", "2")]),
        make_rain_response(2, [], payload="<" * 300),
    ]
    data_dir = tables(
        rain_responses=responses,
        market_lines=make_market_lines("enso.txt", "SEAS", "", "DJF 2020 1 1"),
    )
    assert collect_rows(feeds.port_rain_daily_job(spark, data_dir, out), "rain_mm") == [
        (2.0,)
    ]
    skipped_df = read_published(spark, f"{out}/rain_skipped")
    actual = collect_rows(skipped_df, "response_id", "reason", "excerpt")
    assert actual == [(2, "not valid JSON", "<" * 200)]
    feeds.enso_index_load(spark, data_dir, out)
    assert (
        "Set aside 1 unusable weather" in caplog.text
        and "Skipped 2 lines" in caplog.text
    )


def test_rain_request_plan_supports_six_month_chunks(spark, tables):
    half_year_response = make_rain_response(
        1, [("2026-01-01", "0000", "0")], end_day=date(2026, 6, 30)
    )
    settings = {"start": date(2026, 1, 1), "end": date(2026, 8, 15), "piece_months": 6}
    assert collect_rows(
        rain_request_plan(
            spark, tables(rain_responses=[half_year_response]), **settings
        )
    ) == [
        ("S", date(2026, 1, 1), date(2026, 6, 30), 1, "done"),
        ("S", date(2026, 7, 1), date(2026, 8, 15), 0, "missing"),
    ]


def test_cli_forwards_options(spark, tables, out, capsys, monkeypatch):
    monkeypatch.setattr("quaytally.cli.build_session", lambda: spark)
    rows = [make_lineup_row("SAM", position="2026-06-04"), make_lineup_row("TSP")]
    path_args = ["--data", tables(lineup_atol=rows, lineup_duna=rows), "--output", out]

    main(
        [
            "top_discrepancies",
            *path_args,
            "--position",
            "2026-06-04",
            "--agents",
            "duna",
        ]
    )
    actual = collect_rows(
        read_published(spark, f"{out}/top_discrepancies"), "agent", "product"
    )
    assert actual == [("DUNA", "SAM")]
    main(["search_export", *path_args, "--search-products", "tsp"])
    assert capsys.readouterr().out.count("TSP") == 2
    main(["agent_volume_cards", *path_args, "--agents", "atol", "--csv", f"{out}/csv"])
    cards_df = spark.read.csv(f"{out}/csv", header=True, escape='"')
    assert collect_rows(cards_df, "agent", "top_products") == [("ATOL", '["TSP"]')]
    with pytest.raises(SystemExit, match="was not found"):
        main(["nutrient_timeline", "--data", out])


def test_explicit_output_dir_without_reports_yields_empty_report_datasets(
    spark, tables, out
):
    data_dir = tables(
        official_imports=[make_lot()], lineup_atol=[make_lineup_row(tonnes=5)]
    )
    actual = collect_rows(dashboard_payload_job(spark, data_dir, out), "dataset")
    assert actual == [("lineup_raw",), ("official_raw",)]
    assert Output(spark, f"{out}/reports").last_run() is None


@pytest.mark.parametrize(
    "rebuild, job",
    [
        (rehearse_weekly_refresh, "weekly_refresh_job"),
        (replay_lineup_deliveries, "lineup_delivery_upsert"),
        (replay_official_deliveries, "official_monthly_merge"),
    ],
)
def test_incremental_run_matches_single_pass(spark, awkward_dir, rebuild, job):
    assert_matches_definition(rebuild(spark, awkward_dir).toArrow(), awkward_dir, job)
