"""Tests that incremental loads are unaffected by batching, ordering, replays or interruptions."""

import os
from datetime import date, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import udf
from quaytally.jobs.incremental import (
    LineupHistory,
    MonthlyTotals,
    lineup_delivery_upsert,
    official_monthly_merge,
)
from quaytally.sinks.merge_table import MergeTable
from quaytally.sources.lineups import read_raw_lineups
from quaytally.sources.rain import rain_records
from quaytally.sources.tables import read_table
from quaytally.streaming.deliveries import (
    stream_call_tracker,
    stream_lineup_reconciliation,
    stream_nutrient_formula,
)
from quaytally.streaming.rain import stream_rain_hourly_upsert, stream_rain_spells
from tests.support import (
    write_raw_tables,
    make_lineup_row,
    make_lot,
    make_page,
    make_rain_response,
    collect_rows,
)


def test_stream_reads_partitioned_table(spark, tables, tmp_path, out):
    lots_df = read_table(
        spark, tables(official_imports=[make_lot(port="SUL")]), "official_imports"
    )
    lots_df.write.partitionBy("port").parquet(f"{tmp_path}/official_imports.parquet")
    formula_df = stream_nutrient_formula(spark, str(tmp_path), out)
    assert collect_rows(formula_df, "port", "tonnes") == [("SUL", 100.0)]


def test_formula_stream_writes_one_file_per_month(spark, tmp_path, out):
    lots = [
        make_lot(day=f"2026-0{month}-10", port=f"P{n}")
        for month in (3, 4, 5)
        for n in range(20)
    ]
    for run, batch, num_months in ((1, lots, 3), (2, lots[:30], 2)):
        formula_df = stream_nutrient_formula(
            spark, write_raw_tables(tmp_path, official_imports=batch), out
        )
        assert (
            len(list(Path(out).glob(f"live_formula/run={run:06d}/*/*.parquet")))
            == num_months
        )
    assert collect_rows(formula_df.groupBy("lots", "tonnes").count()) == [
        (1, 100.0, 30),
        (2, 200.0, 30),
    ]


def test_formula_stream_handles_invalid_duplicate_and_empty_input(spark, tmp_path, out):
    rejected_lots = [
        make_lot(port=None),
        make_lot(port=" "),
        make_lot(day=None),
        make_lot(day="s/d"),
    ]
    accepted_lots = [
        make_lot(n="0.5"),
        make_lot(port=" a", k2o="x"),
        make_lot(volume=None, port="B", n="0.5"),
    ]
    for batch in (
        [],
        rejected_lots,
        accepted_lots * 2,
        [],
        [make_lot(volume=-200), *rejected_lots],
    ):
        formula_df = stream_nutrient_formula(
            spark, write_raw_tables(tmp_path, official_imports=batch), out
        )
    assert collect_rows(formula_df) == [
        (date(2026, 5, 1), "A", 5, 200.0, 0.5, 0.0, 0.0),
        (date(2026, 5, 1), "B", 2, 0.0, None, None, None),
    ]


def test_late_response_merges_rain_spells_across_months(spark, tmp_path, out):
    def ingest_and_collect_spells(response_id, *hours):
        response = make_rain_response(
            response_id, [(day, hour, "1.5") for day, hour in hours]
        )
        return collect_rows(
            stream_rain_spells(
                spark, write_raw_tables(tmp_path, rain_responses=[response]), out
            )
        )

    assert (
        len(
            ingest_and_collect_spells(1, ("2026-01-31", "2200"), ("2026-02-01", "0400"))
        )
        == 2
    )
    assert ingest_and_collect_spells(2, ("2026-02-01", "0100")) == [
        ("S", datetime(2026, 1, 31, 22), datetime(2026, 2, 1, 4), 3, 4.5)
    ]
    assert ingest_and_collect_spells(3, ("2026-02-01", "0400"), ("2026-02-01", "0700"))[
        0
    ][2:] == (
        datetime(2026, 2, 1, 7),
        4,
        6.0,
    )


def test_rain_stream_quarantines_unusable_responses(spark, tables, out):
    responses = [
        make_rain_response(1, [], http_status=503),
        make_rain_response(2, [("2026-01-01", "0300", "x")]),
    ]
    hourly_df = stream_rain_hourly_upsert(spark, tables(rain_responses=responses), out)
    assert collect_rows(hourly_df) == [("S", date(2026, 1, 1), 3, 0.0, 2)]
    quarantined_df = MergeTable(spark, f"{out}/rain_unusable", "batch_no").read()
    assert collect_rows(quarantined_df, "response_id", "reason") == [
        (1, "request failed")
    ]


def test_rain_stream_parses_each_response_once(spark, tmp_path, out, monkeypatch):
    parse_count = spark.sparkContext.accumulator(0)

    def count_parse(payload):
        parse_count.add(1)
        return payload

    def rain_records_spy(responses):
        payload = udf(count_parse).asNondeterministic()("payload")
        return rain_records(responses.withColumn("payload", payload))

    monkeypatch.setattr("quaytally.streaming.rain.rain_records", rain_records_spy)
    for run in (1, 2):
        response = make_rain_response(run, [("2026-01-01", "0300", str(run))])
        hourly_df = stream_rain_hourly_upsert(
            spark, write_raw_tables(tmp_path, rain_responses=[response]), out
        )
        assert parse_count.value == run
    assert collect_rows(hourly_df) == [("S", date(2026, 1, 1), 3, 2.0, 2)]


def test_rain_stream_handles_invalid_duplicate_and_empty_input(spark, tmp_path, out):
    day = "2026-01-01"
    readings = [
        (day, "0300", "1"),
        (day, "0300", None),
        (None, "0400", "1"),
        (day, "2400", "1"),
    ]
    valid_responses = [
        make_rain_response(1, readings),
        make_rain_response(2, readings[:1], station=None),
    ]
    # These invalid responses are synthetic test data.
    invalid_responses = [
        make_rain_response(3, [], payload=None),
        make_rain_response(4, [], payload='[{"CHUVA"', port=None),
        make_rain_response(5, [], http_status=None),
        make_rain_response(6, []),
    ]
    for batch in ([], valid_responses * 2, invalid_responses * 2):
        hourly_df = stream_rain_hourly_upsert(
            spark, write_raw_tables(tmp_path, rain_responses=batch), out
        )
    assert collect_rows(hourly_df.drop("rain_date")) == [
        (None, 3, 1.0, 2),
        ("S", 3, 0.0, 1),
    ]
    quarantined_df = MergeTable(spark, f"{out}/rain_unusable", "batch_no").read()
    assert collect_rows(
        quarantined_df.groupBy("response_id", "port", "reason", "excerpt").count()
    ) == [
        (3, "A", "not valid JSON", None, 2),
        (4, None, "not valid JSON", '[{"CHUVA"', 2),
        (5, "A", "request failed", "[]", 2),
        (6, "A", "no records", "[]", 2),
    ]


def test_lineup_history_handles_split_out_of_order_and_replayed_deliveries(
    spark, tables, out
):
    original_at = datetime(2026, 6, 11, 9)
    corrected_at = datetime(2026, 6, 12, 9)
    batches = {
        "half of the correction": [
            make_lineup_row(tonnes=1, received_at=corrected_at),
            make_lineup_row(position="s/d"),
        ],
        "original": [
            make_lineup_row(tonnes=50, received_at=original_at),
            make_lineup_row(tonnes=7, position="2026-06-04"),
        ],
        "other half": [make_lineup_row(tonnes=1, port=" a", received_at=corrected_at)],
    }
    history = LineupHistory(spark, out)
    for batch_id in (*batches, "half of the correction"):
        history.load(
            read_raw_lineups(spark, tables(lineup_atol=batches[batch_id])), batch_id
        )
    assert collect_rows(history.slots(), "position_date", "row_count", "tonnes") == [
        (date(2026, 6, 4), 1, 7.0),
        (date(2026, 6, 11), 2, 2.0),
    ]
    assert history.rows.partitions() == {
        "2026-06-04": "run=000002",
        "2026-06-11": "run=000003",
    }
    assert collect_rows(history.quarantine.read(), "position_date") == [("s/d",)]


def test_monthly_totals_load_is_idempotent_per_batch_id(spark, tables, out):
    raw_df = read_table(
        spark, tables(official_imports=[make_lot(day="2026-04-30")]), "official_imports"
    )
    monthly = MonthlyTotals(spark, out)
    for batch_id in ("june", "june", "july"):
        monthly.load(raw_df, batch_id)
    assert collect_rows(monthly.totals(), "lots", "tonnes", "late_tonnes") == [
        (2, 200.0, 200.0)
    ]


def test_merge_skips_processed_files_and_loads_late_arriving_files(
    spark, tmp_path, out
):
    data_dir = write_raw_tables(
        tmp_path,
        official_imports=[make_lot(volume=100, received_at=datetime(2026, 7, 1))],
    )
    official_monthly_merge(spark, data_dir, out)

    # Modify the already processed file so that rereading it would change the totals.
    [processed_file] = Path(data_dir, "official_imports.parquet").iterdir()
    pq.write_table(
        pa.concat_tables([pq.read_table(processed_file)] * 5), processed_file
    )
    write_raw_tables(
        tmp_path,
        official_imports=[make_lot(volume=-30, received_at=datetime(2026, 6, 1))],
    )
    [late_file] = set(processed_file.parent.iterdir()) - {processed_file}
    backdated_mtime = processed_file.stat().st_mtime - 365 * 86_400
    os.utime(late_file, (backdated_mtime, backdated_mtime))
    totals_df = official_monthly_merge(spark, data_dir, out)
    assert collect_rows(totals_df, "lots", "tonnes", "late_tonnes") == [
        (2, 70.0, 100.0)
    ]


def make_pilotage_page(page_id, ships):
    rows = "".join(f"<tr><td>{ship}<td>Atracação" for ship in ships)
    html = f"<table></table><table><tr><th>Navio<th>Manobra{rows}</table>"
    return make_page(page_id, "pilotage", html)


@pytest.mark.parametrize(
    "job, most_rows",
    [
        (stream_call_tracker, 1),
        (stream_lineup_reconciliation, 20),
        (stream_nutrient_formula, 20),
        (official_monthly_merge, 20),
        (lineup_delivery_upsert, 21),
    ],
)
def test_small_batch_has_bounded_write_amplification(
    spark, tables, out, job, most_rows
):
    cargoes = [
        (f"P{n}", n, f"{year}-05-10") for year in range(2000, 2025) for n in range(20)
    ]
    lots = [make_lot(*cargo, port=cargo[0]) for cargo in cargoes]
    rows = [
        make_lineup_row(
            *cargo, f"{cargo[2][:4]}-06-11", port=cargo[0], call_id=i * 10**9
        )
        for i, cargo in enumerate(cargoes)
    ]
    pages = [make_pilotage_page(1, range(500))]
    data_dir = tables(official_imports=lots, lineup_atol=rows, port_pages=pages)
    assert job(spark, data_dir, out).count() == 500
    existing_files = set(Path(out).rglob("*.parquet"))

    write_raw_tables(
        data_dir,
        official_imports=lots[:1],
        lineup_atol=rows[:1],
        port_pages=[make_pilotage_page(2, [7])],
    )
    assert job(spark, data_dir, out).count() == 500
    new_files = set(Path(out).rglob("*.parquet")) - existing_files
    assert 0 < sum(pq.read_metadata(file).num_rows for file in new_files) <= most_rows
