"""Tests for agent schedule queries, using small inputs with hand-computed results."""

from datetime import date, datetime

from quaytally.jobs.consolidation import consolidated_lineup_job
from quaytally.jobs.landing import lineups_landing
from quaytally.plans import (
    berths,
    calls,
    clearance,
    panels,
    reconciliation,
    reliability,
)
from quaytally.sinks.outputs import list_published_partitions, read_published
from quaytally.streaming import deliveries
from tests.support import (
    make_report_rows,
    write_raw_tables,
    make_lineup_row,
    make_lot,
    make_page,
    collect_rows,
)

MAY = date(2026, 5, 1)


def may(day):
    return date(2026, 5, day)


def june(day):
    return date(2026, 6, day)


def test_official_totals_preserve_raw_product_names_and_filter_to_month(spark, tables):
    lots = [
        make_lot("MOP", "0.125"),
        make_lot("mop", 2),
        make_lot("", 3),
        make_lot(None, 4),
        make_lot(day="2025-05-10"),
    ]
    result_df = reconciliation.official_product_totals(
        spark, tables(official_imports=lots)
    )
    assert collect_rows(result_df) == [("", 3.0), ("MOP", 0.12), ("mop", 2.0)]


def test_port_reconciliation_ranks_agents_by_error_and_breaks_ties_by_name(
    spark, tables
):
    data_dir = tables(
        official_imports=[make_lot("MOP", 100), make_lot("SAM", 100, port=" a")],
        lineup_duna=[
            make_lineup_row("mop", 130),
            make_lineup_row("SAM", 70),
            make_lineup_row(tonnes=5, port="B"),
        ],
        lineup_coral=[make_lineup_row(tonnes=999, etb="2025-05-10")],
    )
    result_df = reconciliation.port_reconciliation(spark, data_dir)
    assert collect_rows(
        result_df, "port", "place", "agent", "volume_lineup", "abs_error", "wape"
    ) == [
        ("A", 1, "DUNA", 200.0, 60.0, 0.3),
        ("A", 2, "ATOL", 0.0, 200.0, 1.0),
        ("A", 3, "BRISA", 0.0, 200.0, 1.0),
        ("A", 4, "CORAL", 0.0, 200.0, 1.0),
        ("B", 1, "DUNA", 5.0, 5.0, 0.0),
    ]


def test_reliability_counts_official_month_once_per_position(spark, tables):
    rows = [
        make_lineup_row("mop", 150, position="2026-04-02"),
        make_lineup_row("SAM", 10, etb="TBC", position="2026-04-09"),
        make_lineup_row("MOP", 90),
    ]
    data_dir = tables(official_imports=[make_lot("MOP", 100)], lineup_atol=rows)
    assert collect_rows(reliability.reliability_by_lead_time(spark, data_dir)) == [
        ("ATOL", -1, 1, 90.0, 100.0, 0.1, -0.1),
        ("ATOL", 1, 2, 150.0, 200.0, 0.75, -0.25),
    ]


def test_revisions_start_at_second_position_and_ignore_past_months(spark, tables):
    before = {"SAME": "1.001", "MORE": "0.1", "GONE": 5}
    after = {"SAME": "1.004", "MORE": "0.3", "NEW": 7, "NOTHING": 0}
    rows = [
        make_lineup_row(*cargo, "2026-06-20", "2026-04-02") for cargo in before.items()
    ]
    rows += [make_lineup_row(*cargo, "2026-06-20") for cargo in after.items()]
    rows += [make_lineup_row("PAST", 9, "2026-05-20", "2026-04-02")]
    result_df = reliability.schedule_revisions(spark, tables(lineup_atol=rows))
    assert collect_rows(result_df.drop("agent", "month_start", "port")) == [
        (june(11), "GONE", date(2026, 4, 2), 5.0, 0.0, -5.0, "dropped"),
        (june(11), "MORE", date(2026, 4, 2), 0.1, 0.3, 0.2, "changed"),
        (june(11), "NEW", date(2026, 4, 2), 0.0, 7.0, 7.0, "added"),
    ]


def test_monthly_volume_groups_by_position_and_includes_null_ports(spark, tables):
    rows = [
        make_lineup_row(" map", 1, port=None),
        make_lineup_row("UREA", 2),
        make_lineup_row("SAM", 4),
    ]
    rows += [
        make_lineup_row(etb="TBC"),
        make_lineup_row(tonnes=8, position="2026-06-04"),
    ]
    assert collect_rows(
        panels.agent_monthly_volume(spark, tables(lineup_duna=rows))
    ) == [
        ("DUNA", june(4), MAY, 1, 8.0),
        ("DUNA", june(11), MAY, 2, 3.0),
    ]


def test_overlap_is_one_day_for_shared_endpoint_and_zero_for_disjoint_ranges(
    spark, tables
):
    data_dir = tables(
        lineup_atol=[
            make_lineup_row(tonnes=1, etb="2026-05-01"),
            make_lineup_row(tonnes=2, etb="2026-05-10"),
        ],
        lineup_brisa=[
            make_lineup_row(tonnes=4, etb="2026-05-10"),
            make_lineup_row(tonnes=8, etb="2026-05-11"),
        ],
        lineup_coral=[make_lineup_row(etb="TBC")],
        lineup_duna=[make_lineup_row(tonnes=16, etb="2026-05-11")],
    )
    result_df = panels.agent_time_overlap(spark, data_dir)
    assert collect_rows(result_df.drop("first_a", "last_a", "first_b", "last_b")) == [
        ("ATOL", "BRISA", may(10), may(10), 1, 2.0, 4.0),
        ("ATOL", "DUNA", None, None, 0, 0.0, 0.0),
        ("BRISA", "DUNA", may(11), may(11), 1, 8.0, 16.0),
    ]


def test_waiting_time_uses_latest_call_record_and_excludes_negative_waits(
    spark, tables
):
    def make_call(call_id, eta_day, stage="SAILED", position="2026-06-11"):
        return make_lineup_row(
            position=position, call_id=call_id, eta=str(may(eta_day)), stage=stage
        )

    rows = [
        make_call(1, 1, position="2026-06-04"),
        make_call(1, 9, " berthed"),
        make_call(2, 8),
        make_call(3, 3),
    ]
    rows += [
        make_call(4, 10),
        make_call(5, 1, position="2026-06-04"),
        make_call(5, 11),
        make_call(6, 1, "WAITING"),
    ]
    result_df = calls.port_waiting_time(spark, tables(lineup_atol=rows))
    assert collect_rows(result_df) == [("A", MAY, 4, 2.5, 1.5, 7)]


def test_tonnes_in_transit_change_is_relative_to_previous_position(spark, tables):
    def make_cargo(position_day, tonnes, stage, vessel_id=None):
        return make_lineup_row(
            tonnes=tonnes,
            position=str(may(position_day)),
            stage=stage,
            vessel_id=vessel_id,
        )

    rows = [
        make_cargo(7, 10, "EXPECTED", 1),
        make_cargo(7, 5, "waiting", 1),
        make_cargo(14, 12, "EXPECTED"),
    ]
    rows += [make_cargo(21, 99, "SAILED"), make_cargo(28, 4, "WAITING", 2)]
    assert collect_rows(
        calls.tonnes_in_transit(spark, tables(lineup_atol=rows)).drop("product")
    ) == [
        (may(7), 10.0, 5.0, 1, None),
        (may(14), 12.0, 0.0, 0, -3.0),
        (may(28), 0.0, 4.0, 1, 4.0),
    ]


def test_streaming_reconciliation_updates_on_late_deliveries_and_lots(
    spark, tables, out
):
    def run_reconciliation():
        result_df = deliveries.stream_lineup_reconciliation(spark, data_dir, out)
        return collect_rows(result_df.drop("agent", "position_date"))

    rows = [
        make_lineup_row("MOP", 30),
        make_lineup_row("SAM", 5),
        make_lineup_row("TSP", 0),
        make_lineup_row(etb="2026-06-01"),
    ]
    data_dir = tables(
        official_imports=[make_lot("MOP", 40), make_lot("UREA", 9)], lineup_coral=rows
    )
    zero_row = ("TSP", 0.0, 0.0, 0.0, 0.0)
    assert run_reconciliation() == [
        ("MOP", 30.0, 40.0, -10.0, -0.25),
        ("SAM", 5.0, 0.0, 5.0, 1.0),
        zero_row,
    ]
    write_raw_tables(data_dir, lineup_coral=[make_lineup_row("MOP", 30)])
    assert run_reconciliation()[0] == ("MOP", 60.0, 40.0, 20.0, 0.5)
    write_raw_tables(data_dir, official_imports=[make_lot("SAM", 15)])
    assert run_reconciliation()[1] == ("SAM", 5.0, 15.0, -10.0, -0.6667)


def test_call_tracker_merges_late_position_into_history_in_date_order(
    spark, tables, out
):
    def make_observation(position_day, etb_day):
        return make_lineup_row(
            position=str(may(position_day)), etb=str(june(etb_day)), call_id=1
        )

    data_dir = tables(
        lineup_atol=[
            make_observation(7, 10),
            make_observation(21, 8),
            make_observation(21, 3),
            make_observation(28, 8),
        ]
    )
    result_rows = collect_rows(deliveries.stream_call_tracker(spark, data_dir, out))
    assert result_rows == [(1, may(7), may(28), 3, june(10), june(8), -2, 1)]
    write_raw_tables(data_dir, lineup_atol=[make_observation(14, 20)])
    result_rows = collect_rows(deliveries.stream_call_tracker(spark, data_dir, out))
    assert result_rows == [(1, may(7), may(28), 4, june(10), june(8), -2, 2)]


def test_rows_received_after_position_date_are_late(spark, tables):
    timestamps = [
        datetime(2026, 6, 11, 23, 59),
        datetime(2026, 6, 12),
        datetime(2026, 6, 14, 23, 59),
    ]
    rows = [make_lineup_row(received_at=timestamp) for timestamp in timestamps]
    rows.append(make_lineup_row(position="s/d", received_at=datetime(2026, 6, 15)))
    assert collect_rows(
        deliveries.stream_late_deliveries(spark, tables(lineup_brisa=rows))
    ) == [
        ("BRISA", june(8), 3, 0, 2, 3),
        ("BRISA", june(15), 1, 1, 0, None),
    ]


def test_lot_matches_nearest_cargo_within_five_days_preferring_earlier_on_ties(
    spark, tables
):
    def make_cargo(etb, position="2026-06-11", importer_id=1):
        return make_lineup_row(
            tonnes=10, etb=etb, position=position, importer_id=importer_id
        )

    rows = [
        make_cargo("2026-05-10"),
        make_cargo("2026-05-10"),
        make_cargo("2026-05-14"),
        make_cargo("2026-05-31"),
    ]
    rows += [
        make_cargo("2026-04-30", "2026-05-28"),
        make_cargo("2026-05-20", "2026-06-04"),
    ]
    rows += [make_cargo("2026-05-20", importer_id=None), make_cargo("2026-06-02")]
    days = [
        "2026-05-02",
        "2026-05-12",
        "2026-05-13",
        "2026-05-19",
        "2026-05-20",
        "2026-06-01",
    ]
    lots = [make_lot(" mop", 3, day, importer_id=1) for day in days] + [
        make_lot(None, day="2026-04-01")
    ]
    data_dir = tables(official_imports=lots, lineup_atol=rows)
    result_df = clearance.cargo_clearance_matching(spark, data_dir)
    assert collect_rows(result_df.drop("agent", "port", "product", "importer_id")) == [
        (date(2026, 4, 30), "matched", 1, 10.0, 3.0),
        (may(10), "matched", 1, 20.0, 3.0),
        (may(14), "matched", 2, 10.0, 6.0),
        (may(20), "unlisted", 1, 0.0, 3.0),
        (may(31), "not_cleared", 0, 10.0, 0.0),
    ]


def test_latest_fetched_berth_lineup_per_week_is_compared_with_each_agent(
    spark, tables
):
    def make_notice_page(page_id, file_name, day):
        link = f'<a href="/{file_name}">Line up de granéis sólidos de importação</a>'
        return make_page(page_id, "notices", link, fetched_day=day)

    header = ["CHEGADA\nPREVISTA", "TONELADAS", "MERCADORIA", "TONELADAS"]
    latest_report = make_report_rows(
        2,
        header,
        [" 10/06/2026\n15:00", "1.000,50", "mop\n \nRocha  fosfática", "7"],
        ["12/06/2026", "n/d", "UREA"],
        ["20/06/2026", "5"],
        ["31/06/2026", "9", "MOP"],
        header,
        file_name="new.pdf",
        port=" a",
    )
    older_report = make_report_rows(
        3, header, ["01/06/2026", "1", "OLD"], file_name="old.pdf"
    )
    undated_report = make_report_rows(
        4, header, ["soon", "1", "MOP"], file_name="undated.pdf"
    )
    pages = [make_notice_page(1, "new.pdf", 14), make_notice_page(2, "old.pdf", 8)]
    pages += [make_notice_page(3, "old.pdf", 1), make_notice_page(4, "undated.pdf", 2)]
    rows = [
        make_lineup_row("MOP", "1000.5", "2026-06-10"),
        make_lineup_row("SAM", 4, "2026-06-20"),
    ]
    rows += [
        make_lineup_row("MOP", 9, "2026-06-21"),
        make_lineup_row("OLD", 1, "2026-06-01", "2026-06-04"),
    ]
    data_dir = tables(
        port_pages=pages,
        report_rows=[*latest_report, *latest_report, *older_report, *undated_report],
        lineup_atol=rows,
        lineup_duna=[make_lineup_row(port="ELSEWHERE")],
    )
    result_df = berths.berth_lineup_vs_schedule(spark, data_dir)
    assert set(collect_rows(result_df, "port", "position_date", "doc_id")) == {
        ("A", june(11), 2)
    }
    assert collect_rows(result_df.drop("port", "position_date", "doc_id")) == [
        ("ATOL", "MOP", 1000.5, 500.25, 500.25, 1.0),
        ("ATOL", "ROCHA FOSFÁTICA", 0.0, 500.25, -500.25, -1.0),
        ("ATOL", "SAM", 4.0, 0.0, 4.0, 1.0),
        ("ATOL", "UREA", 0.0, 0.0, 0.0, 0.0),
        ("DUNA", "MOP", 0.0, 500.25, -500.25, -1.0),
        ("DUNA", "ROCHA FOSFÁTICA", 0.0, 500.25, -500.25, -1.0),
        ("DUNA", "UREA", 0.0, 0.0, 0.0, 0.0),
    ]


def test_consolidation_takes_entire_call_from_latest_active_lineup(
    spark, tables, tmp_path, out
):
    def make_cargo(position_day, tonnes, etb_day=10, product="MOP", **overrides):
        return (
            make_lineup_row(
                product, tonnes, str(june(etb_day)), str(may(position_day)), vessel_id=1
            )
            | overrides
        )

    superseded = make_cargo(1, 99, etb_day=7, received_at=datetime(2026, 5, 1))
    data_dir = tables(
        lineup_atol=[make_cargo(14, 3, etb_day=12), make_cargo(15, 0, vessel_id=None)],
        lineup_coral=[superseded, make_cargo(1, 1), make_cargo(1, 1, etb_day=11)],
        lineup_duna=[make_cargo(1, 5, product="SAM"), make_cargo(1, 5, product=" ")],
    )
    lineups_landing(spark, data_dir, str(tmp_path / "landed"))
    result_df = consolidated_lineup_job(spark, str(tmp_path / "landed"), out)
    assert collect_rows(result_df.drop("port", "vessel_id")) == [
        (may(1), june(7), "MOP", "CORAL", may(1), june(11), 2.0, ["CORAL", "DUNA"]),
        (
            may(14),
            june(7),
            "MOP",
            "ATOL",
            may(14),
            june(12),
            3.0,
            ["ATOL", "CORAL", "DUNA"],
        ),
    ]
    reasons = collect_rows(
        read_published(spark, f"{out}/unconsolidated"), "agent", "reason"
    )
    assert reasons == [("ATOL", "no ship"), ("DUNA", "no product")]
    positions = list_published_partitions(
        spark, f"{out}/consolidated_lineup", "position_date"
    )
    assert positions == {"2026-05-01", "2026-05-14"}


def test_call_within_date_range_of_another_is_not_merged(spark, tables):
    call_ids_by_day = {1: 7, 10: None, 20: 7}
    rows = [
        make_lineup_row(etb=str(june(day)), vessel_id=1, call_id=call_id)
        for day, call_id in call_ids_by_day.items()
    ]
    result_df = consolidated_lineup_job(spark, tables(lineup_atol=rows))
    assert collect_rows(result_df, "first_etb", "etb", "tonnes") == [
        (june(1), june(20), 200.0),
        (june(10), june(10), 100.0),
    ]
