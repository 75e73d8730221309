"""Tests for nutrient queries, using small inputs with hand-computed results."""

from datetime import date

from quaytally.plans import nutrient_choices, nutrients
from tests.support import assert_same_rows, make_lineup_row, make_lot, collect_rows

POSITION = date(2026, 6, 11)


def test_monthly_mass_rounds_half_to_even_and_drops_only_all_zero_groups(spark, tables):
    lots = [
        make_lot("UREA", "100.25", n="0.46"),
        make_lot("UREA ", "100.75", n="0.46", k2o="0,6"),
        *(make_lot("", 10, p2o5="0.5"), make_lot("", -10, p2o5="0.2")),
        *(
            make_lot("GONE", "0.1", n="0.3"),
            make_lot("GONE", "0.2", n="0.3"),
            make_lot("GONE", "-0.3", n="0.3"),
        ),
        make_lot(port=None),
    ]
    result_df = nutrients.nutrient_mass_monthly(spark, tables(official_imports=lots))
    assert collect_rows(result_df.drop("ym", "port")) == [
        ("", 0.0, 0.0, 3.0, 0.0),
        ("UREA", 100.25, 46.12, 0.0, 0.0),
        ("UREA ", 100.75, 46.34, 0.0, 0.0),
    ]


def test_default_ranges_count_available_months_and_cross_year_boundary(spark, tables):
    lots = [
        make_lot(day=f"2025-{month:02d}-01", port="b") for month in (1, 3, 4, 7, 8, 12)
    ]
    lots += [
        make_lot("", day="2025-12-01", port="B"),
        make_lot(volume=0, day="2026-01-01"),
    ]
    rows = [
        make_lineup_row(port=" A ", position="2026-01-08"),
        make_lineup_row(tonnes=0),
    ]
    data_dir = tables(official_imports=lots, lineup_atol=rows)
    row = nutrients.nutrient_filter_metadata(spark, data_dir).first()
    assert row[1:5] == (["B", "b"], ["MOP"], "2025-03", "2025-12")
    assert row[5:9] == (["2026-01-08"], ["2026-05"], ["A"], ["MOP"])
    assert row[9:] == ("2026-01-08", "2025-12", "2026-01")


def test_each_scheduled_product_maps_to_at_most_one_nutrient(spark, tables):
    products = ["sam", "UREA ", "MAP", "NP", "SSP", "TSP", "MOP", "DAP", "", None]
    data_dir = tables(
        lineup_atol=[make_lineup_row(product, 100) for product in products]
    )
    result_rows = collect_rows(nutrients.schedule_nutrient_mass(spark, data_dir))
    assert result_rows == [(POSITION, "2026-05", "A", 800.0, 67.0, 159.0, 60.0, 100.0)]


def test_period_kpis_are_weighted_and_use_point_in_time_schedule(spark, tables):
    lots = [
        make_lot("UREA", 300, n="0.4"),
        make_lot("MOP", 100, k2o="0.4"),
        make_lot("X", 100, "2025-05-01"),
    ]
    rows = [
        make_lineup_row("MOP", 10),
        make_lineup_row("UREA", 99, position="2026-06-04"),
        make_lineup_row("MAP", 20, "2025-06-01", "2025-06-26"),
        make_lineup_row("SAM", 99, "2025-06-01", "2025-07-03"),
    ]
    result_df = nutrients.nutrient_period_kpis(
        spark, tables(official_imports=lots, lineup_atol=rows)
    )
    expected = [
        (
            "official",
            1,
            "2025-05",
            "2026-05",
            None,
            500.0,
            0.75,
            0.0,
            0.25,
            0.24,
            0.0,
            0.08,
        ),
        (
            "official",
            2,
            "2024-05",
            "2025-05",
            None,
            100.0,
            None,
            None,
            None,
            0.0,
            0.0,
            0.0,
        ),
        (
            "schedule",
            1,
            "2026-05",
            "2026-06",
            POSITION,
            10.0,
            0.0,
            0.0,
            1.0,
            0.0,
            0.0,
            0.6,
        ),
        (
            "schedule",
            2,
            "2025-05",
            "2025-06",
            date(2025, 6, 26),
            20.0,
            0,
            1,
            0,
            0,
            0.52,
            0,
        ),
    ]
    assert_same_rows(collect_rows(result_df), expected)


def test_timeline_ratios_use_unrounded_sums_and_are_null_for_zero_denominator(
    spark, tables
):
    lots = [
        make_lot(volume=1, n="0.001", k2o="0.003"),
        make_lot(volume=3),
        make_lot(volume=0, day="2026-04-01"),
    ]
    assert collect_rows(
        nutrients.nutrient_timeline(spark, tables(official_imports=lots))
    ) == [
        *(("2026-04", nutrient, 0.0, None, None) for nutrient in "KNP"),
        ("2026-05", "K", 0.0, 0.75, 0.00075),
        ("2026-05", "N", 0.0, 0.25, 0.00025),
        ("2026-05", "P", 0.0, 0.0, 0.0),
    ]


def test_product_share_uses_port_total_and_port_share_uses_grand_total(spark, tables):
    lots = [make_lot("UREA", 6, f"2026-0{month}-01", n="0.5") for month in range(1, 6)]
    lots += [make_lot("MOP", 10), make_lot("OLD", 99, "2025-12-01")]
    lots += [make_lot("X", 5, port="B"), make_lot("Y", -5, port="B")]
    result_df = nutrients.nutrient_mix_by_port(spark, tables(official_imports=lots))
    assert collect_rows(result_df.drop("avg_p", "avg_k")) == [
        ("all", "ALL", "ALL", 40.0, 1.0, 0.375),
        ("port", "A", "ALL", 40.0, 1.0, 0.375),
        ("port", "B", "ALL", 0.0, 0.0, None),
        ("product", "A", "MOP", 10.0, 0.25, 0.0),
        ("product", "A", "UREA", 30.0, 0.75, 0.5),
        ("product", "B", "X", 5.0, None, 0.0),
        ("product", "B", "Y", -5.0, None, 0.0),
    ]


def test_kpis_filter_by_port_product_and_period(spark, tables):
    lots = [
        make_lot("mop ", 1, port=" a", k2o="0.5"),
        make_lot("X", 2),
        make_lot("MOP", 4, port="B"),
    ]
    rows = [
        make_lineup_row("MOP", "0.01"),
        make_lineup_row("DAP", "0.03"),
        make_lineup_row(position="2026-06-04"),
    ]
    data_dir = tables(official_imports=lots, lineup_atol=rows)
    period = {"first_months": [date(2026, 4, 1)], "last_months": [date(2026, 5, 1)]}

    def collect_kpis(**filters):
        query = nutrient_choices.nutrient_period_kpis_filtered
        result_rows = query(
            spark, data_dir, **period, positions=[POSITION], **filters
        ).collect()
        return {
            (row.pick, row.base, row.ym): (row.tonnes, row.mass_k, row.avg_k)
            for row in result_rows
        }

    kpis = collect_kpis(ports=["a"], products=["MOP"])
    assert len(kpis) == 3 * 2 * 3
    assert kpis["ports", "official", "ALL"] == (3.0, 0.5, 0.5 / 3)
    assert kpis["products", "official", "2026-05"] == (5.0, 0.5, 0.1)
    assert kpis["both", "official", "ALL"] == (1.0, 0.5, 0.5)
    assert kpis["ports", "schedule", "ALL"] == (0.04, 0.006, 0.15)
    assert kpis["both", "schedule", "2026-04"] == (0.0, 0.0, None)
    assert collect_kpis(ports=[], products=[])["both", "official", "ALL"][0] == 7.0


def test_schedule_mix_is_compared_with_official_mix_over_same_two_months(spark, tables):
    rows = [
        make_lineup_row("mop", 10),
        make_lineup_row("DAP", 30, "2026-06-30"),
        make_lineup_row("SSP", 10, port="B"),
    ]
    rows += [
        make_lineup_row(etb="2026-07-01"),
        make_lineup_row(etb="TBC", position="2026-04-02"),
    ]
    lots = [make_lot("MOP", 3), make_lot("UREA", 1), make_lot("SAM", 8, "2026-04-30")]
    data_dir = tables(official_imports=lots, lineup_atol=rows)
    result_df = nutrient_choices.schedule_product_mix(spark, data_dir)
    assert collect_rows(
        result_df.filter("position_date = '2026-06-11'").drop("position_date")
    ) == [
        ("all", "ALL", "DAP", 30.0, 0.6, None, 0.0, 0.0, 0.0, 0.0),
        ("all", "ALL", "MOP", 10.0, 0.2, "K", 6.0, 0.75, 3.0, 0.75),
        ("all", "ALL", "SSP", 10.0, 0.2, "P", 2.0, 0.25, 0.0, 0.0),
        ("all", "ALL", "UREA", 0.0, 0.0, "N", 0.0, 0.0, 1.0, 0.25),
        ("port", "A", "DAP", 30.0, 0.75, None, 0.0, 0.0, 0.0, 0.0),
        ("port", "A", "MOP", 10.0, 0.25, "K", 6.0, 1.0, 3.0, 0.75),
        ("port", "A", "UREA", 0.0, 0.0, "N", 0.0, 0.0, 1.0, 0.25),
        ("port", "B", "SSP", 10.0, 1.0, "P", 2.0, 1.0, 0.0, None),
    ]
    april_df = result_df.filter("position_date = '2026-04-02'")
    assert (
        collect_rows(april_df, "product", "tonnes_share", "official_tonnes")
        == [("SAM", None, 8.0)] * 2
    )
