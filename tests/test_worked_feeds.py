"""Tests for raw feed and publication queries, using small inputs with hand-computed results."""

import math
from datetime import date

import pytest

from quaytally.plans import crops, publications, quality, sketches, weather
from quaytally.sources.market import fertilizer_prices, fx_series
from quaytally.sources.tables import read_table
from tests.support import (
    make_report_rows,
    make_fx_response,
    make_lineup_row,
    make_lot,
    make_price_sheet,
    make_rain_response,
    collect_rows,
)

MAY = date(2026, 5, 1)


def test_quality_profile_counts_row_under_each_failed_check(spark, tables):
    lots = [make_lot(None, None, None)] * 2 + [
        make_lot("", "1,5"),
        make_lot("mop", day="2020-01-31"),
    ]
    rows = [make_lineup_row(etb="13/05/2026", position="06/11/2026")]
    profile_df = quality.source_quality_profile(
        spark, tables(official_imports=lots, lineup_duna=rows)
    )
    assert collect_rows(profile_df)[2:] == [
        ("CORAL", 0, 0, 0, 0, 0, 0, 0, None, None),
        ("DUNA", 1, 0, 0, 1, 0, 0, 0, date(2026, 5, 13), date(2026, 5, 13)),
        ("OFFICIAL", 4, 1, 2, None, 3, 2, 2, date(2020, 1, 31), date(2026, 5, 10)),
    ]


def test_locale_repair_leaves_plain_numbers_unchanged(spark, tables):
    lots = [
        make_lot(volume=volume) for volume in ("1.000", "1.000,50", "1,5", "7 MT", None)
    ]
    result_df = quality.volume_locale_repair(
        spark, tables(official_imports=[*lots, make_lot(day="s/d")])
    )
    assert collect_rows(result_df) == [(MAY, 1, 2, 2, 1.0, 1003.0)]


def test_major_importer_threshold_includes_exactly_one_percent(spark, tables):
    lots = [make_lot(importer_id=n) for n in [1] * 295 + [2] * 3 + [3, 4] + [None] * 50]
    result_df = sketches.approx_major_importers(spark, tables(official_imports=lots))
    assert collect_rows(result_df) == [(1, 295, 300), (2, 3, 300)]


def test_price_parser_handles_commas_in_padded_quoted_fields(spark, tables):
    header = ', "Crude oil, avg",Urea,DAP,TSP, "Potassium chloride **" '
    sheet = make_price_sheet(header, "2020M01,1,2,3,4,5", '2020M02, "1,5" ,"6",...,8')
    lines_df = read_table(spark, tables(market_lines=sheet), "market_lines")
    assert collect_rows(fertilizer_prices(lines_df).drop("line_no")) == [
        (date(2020, 1, 1), 2.0, 3.0, 4.0, 5.0),
        (date(2020, 2, 1), 6.0, None, 8.0, None),
    ]


@pytest.mark.parametrize(
    "tail", [" \n", ',"x":1', ',"x":[]', ',"records":[{}]', "}", "]", " []"]
)
def test_fx_parser_allows_only_whitespace_after_response_array(spark, tables, tail):
    # The payloads are corrupted on purpose.
    response = make_fx_response(("31/01/2020", "3.2"))
    data_dir = tables(fx_responses=[response | {"payload": response["payload"] + tail}])
    assert (
        fx_series(read_table(spark, data_dir, "fx_responses")).count() == tail.isspace()
    )


def test_extraction_audit_counts_gaps_duplicates_and_ragged_rows(spark, tables):
    first_page = make_report_rows(
        1, ["A", None], ["1", "2"], [" \n", None], ["1"], page_no=1
    )
    later_page = make_report_rows(1, ["A", None], [], page_no=4)
    result_df = publications.report_extraction_audit(
        spark, tables(report_rows=first_page + later_page + later_page)
    )
    assert collect_rows(result_df) == [(1, 6, 2, 2, [0, 2, 3], 2, 2, 2, 1)]


def test_port_statistics_compare_only_published_ports_and_months_with_pushdown(
    spark, tables, capsys
):
    def make_statistics_rows(doc_id, *rows):
        header = ["PRODUTO", "TONELADAS"]
        return make_report_rows(
            doc_id, header, *rows, file_name="produto.pdf", report_month=MAY
        )

    rows = make_statistics_rows(1, ["mop", "1.000,5"], ["SAM", "n/d"], ["TOTAL", "9"])
    rows += make_statistics_rows(2, ["MOP", "99,5"], ["TSP", "1"])
    lots = [
        make_lot("MOP", 1000),
        make_lot("UREA", 7),
        make_lot(port="B"),
        make_lot(day="2026-04-30"),
    ]
    data_dir = tables(report_rows=rows, official_imports=lots)
    result_df = publications.port_statistics_vs_official(spark, data_dir)
    assert collect_rows(result_df) == [
        ("A", MAY, "MOP", 1100.0, 1000.0, 100.0, 0.1),
        ("A", MAY, "SAM", 0.0, 0.0, 0.0, 0.0),
        ("A", MAY, "TSP", 1.0, 0.0, 1.0, 1.0),
        ("A", MAY, "UREA", 0.0, 7.0, -7.0, -1.0),
    ]
    result_df.explain("formatted")
    assert "StringContains(period_date,2026-05-)" in capsys.readouterr().out


def test_multiple_stations_do_not_inflate_rainfall_or_tonnes(spark, tables):
    responses = [
        make_rain_response(
            1, [("2026-01-01", "0000", "0.1"), ("2026-01-02", "0000", "0")], "S"
        ),
        make_rain_response(
            2, [("2026-01-01", "0100", "0.2"), ("2026-01-31", "0000", "2.7")], "T"
        ),
        make_rain_response(3, [("2026-01-01", "0000", "x")], "U", port="b"),
        make_rain_response(4, [("2026-01-01", "0000", "9")], "V", port=None),
    ]
    lots = [make_lot(None, 5, "2026-01-09"), make_lot("MOP", 6, "2026-01-10", port="a")]
    data_dir = tables(rain_responses=responses, official_imports=lots)
    result_df = weather.port_rain_vs_imports(spark, data_dir)
    assert collect_rows(result_df.drop("month_start")) == [
        ("A", 2, 1.5, 2, 11.0),
        ("B", 1, 0.0, 0, 0.0),
    ]


def test_planted_area_change_compares_only_consecutive_seasons(spark, tables):
    surveys = [(2019, 1, 0.0), (2020, 1, 9.0), (2020, 2, 8.0), (2020, 3, math.nan)]
    surveys += [(2021, 1, 10.0), (2022, 1, None), (2023, 1, 5.0)]
    columns = ["season_year", "survey_no", "planted_area"]
    rows = [dict(zip(columns, survey), region_id=1, crop="SOJA") for survey in surveys]
    result_df = crops.planted_area_change(spark, tables(crop_estimates=rows))
    assert collect_rows(result_df.drop("region_id", "crop")) == [
        (2019, 0.0, None, None),
        (2020, 8.0, 0.0, None),
        (2021, 10.0, 8.0, 0.25),
        (2023, 5.0, None, None),
    ]
