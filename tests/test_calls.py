"""Tests comparing port call linking, consolidation and approximate aggregates to exact results."""

import random
from collections import defaultdict
from datetime import date, timedelta

import pytest
from pyspark.sql.functions import col

from quaytally.jobs.consolidation import consolidated_lineup_job
from quaytally.plans.calls import cross_agent_call_linking
from quaytally.plans.sketches import approx_distinct_vessels, approx_lot_size_quantiles
from tests.support import (
    run_sql_definition,
    sort_rows,
    make_lineup_row,
    make_lot,
    collect_rows,
)


def brute_force_groups(data_dir):
    columns = "vessel_id, clean_port, etb, call_id, agent"
    not_null_filter = (
        "vessel_id IS NOT NULL AND clean_port IS NOT NULL AND etb IS NOT NULL"
    )
    groups_by_key = defaultdict(list)
    for vessel, port, etb, call_id, agent in run_sql_definition(
        data_dir, "lineup_rows", columns, not_null_filter
    ):
        merged_group = [(etb, call_id, agent)]
        unlinked_groups = []
        for group in groups_by_key[vessel, port]:
            days, call_ids, _ = zip(*group)
            if min(abs((etb - day).days) for day in days) <= 3 or call_id in set(
                call_ids
            ) - {None}:
                merged_group += group
            else:
                unlinked_groups.append(group)
        groups_by_key[vessel, port] = [*unlinked_groups, merged_group]
    for key, groups in groups_by_key.items():
        for days, _, agents in (zip(*group) for group in groups):
            yield key, days, agents


def brute_force_calls(data_dir):
    for key, days, agents in brute_force_groups(data_dir):
        yield *key, min(days), max(days), len(days), sorted(set(agents))


def brute_force_lineup(data_dir):
    first_etb = {
        (*key, d): min(days)
        for key, days, _ in brute_force_groups(data_dir)
        for d in days
    }
    columns = "clean_port, agent, position_date, received_at, vessel_id, clean_product, etb, tonnes"
    not_null_filter = "clean_port IS NOT NULL AND position_date IS NOT NULL"
    lineups = defaultdict(lambda: defaultdict(list))
    for port, agent, day, received_at, *row in run_sql_definition(
        data_dir, "lineup_rows", columns, not_null_filter
    ):
        lineups[port, agent][day, received_at].append(row)

    candidates = defaultdict(lambda: defaultdict(list))
    for position_date in {
        day for deliveries in lineups.values() for day, _ in deliveries
    }:
        for (port, agent), deliveries in lineups.items():
            recent_keys = [
                key for key in deliveries if 0 <= (position_date - key[0]).days <= 13
            ]
            for vessel, product, etb, tonnes in (
                deliveries[max(recent_keys)] if recent_keys else ()
            ):
                if None not in (vessel, product, etb):
                    call_key = position_date, port, vessel, first_etb[vessel, port, etb]
                    candidates[call_key][
                        position_date - max(recent_keys)[0], agent
                    ].append((product, etb, tonnes))
    for call_key, rows_by_lineup in candidates.items():
        (age, agent), rows = min(rows_by_lineup.items())
        for product in {row[0] for row in rows}:
            _, days, tonnes = zip(*(row for row in rows if row[0] == product))
            details = agent, call_key[0] - age, max(days), float(round(sum(tonnes), 2))
            yield *call_key, product, *details, sorted(
                name for _, name in rows_by_lineup
            )


def make_lineup_row_on_day(day_offset, **overrides):
    return make_lineup_row(
        etb=str(date(2000, 1, 1) + timedelta(days=day_offset)), **overrides
    )


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_linked_calls_match_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = collect_rows(cross_agent_call_linking(spark, data_dir))
    assert actual == sort_rows(brute_force_calls(data_dir))


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_consolidated_lineup_matches_brute_force(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    actual = collect_rows(consolidated_lineup_job(spark, data_dir))
    assert actual and actual == sort_rows(brute_force_lineup(data_dir))


@pytest.mark.parametrize("ships, join", [(10, "broadcast"), (30, "merge")])
def test_consolidation_task_count_scales_with_input_size(
    spark, tables, monkeypatch, ships, join
):
    monkeypatch.setattr(
        "quaytally.jobs.consolidation.broadcast_if_small", lambda df: df.hint(join)
    )
    rows = [
        make_lineup_row(product, position=f"2026-06-{day:02d}", vessel_id=vessel_id)
        for vessel_id in range(ships)
        for product in ("MOP", "MOP", "SAM")
        for day in (4, 11)
    ]
    data_dir = tables(lineup_atol=rows[::2], lineup_brisa=rows)
    sc = spark.sparkContext
    job_group = f"consolidation of {ships} ships"
    sc.setLocalProperty("spark.jobGroup.id", job_group)
    try:
        lineup_df = consolidated_lineup_job(spark, data_dir, rows_per_task=9)
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert collect_rows(lineup_df) == sort_rows(brute_force_lineup(data_dir))
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = map(
        tracker.getStageInfo, {stage for job in jobs for stage in job.stageIds}
    )
    # Three stages should scale: building the line-ups, joining to calls, and selecting an agent.
    assert [stage.numCompletedTasks for stage in stages if stage].count(ships) >= 3


def test_linking_is_transitive_across_long_interleaved_chains(spark, tables):
    rng = random.Random(4)
    slots = rng.sample(range(600), 600)
    # Build two chains whose links alternate between a shared call ID and a three-day ETB gap.
    chained_rows = [
        make_lineup_row_on_day(slot * 10 + step * 3, vessel_id=1, call_id=i + 2 * step)
        for i, slot in enumerate(slots)
        for step in (0, 1)
    ]
    random_rows = [
        make_lineup_row_on_day(
            rng.randrange(900), vessel_id=2, call_id=rng.choice([None, *range(300)])
        )
        for _ in range(150)
    ]
    data_dir = tables(
        lineup_atol=chained_rows + random_rows, lineup_duna=random_rows[::3]
    )
    calls = collect_rows(cross_agent_call_linking(spark, data_dir))
    assert [call[4] for call in calls if call[0] == 1] == [600, 600]
    assert calls == sort_rows(brute_force_calls(data_dir))


def test_approx_distinct_vessels_is_within_five_percent(spark, tables):
    rows = [
        make_lineup_row(
            etb=f"2026-0{i % 3 + 1}-01", port="ab"[i % 50 == 0], vessel_id=i // 2
        )
        for i in range(120_000)
    ]
    data_dir = tables(
        lineup_atol=rows,
        lineup_coral=[
            *rows[:9],
            make_lineup_row(),
            make_lineup_row(port=" ", vessel_id=1),
        ],
    )
    vessel_ids_by_group = defaultdict(list)
    for row in rows + rows[:9]:
        port, month = row["port"].upper(), row["etb"][:7]
        for key in (
            ("port_month", port, month),
            ("port", port, "ALL"),
            ("all", "ALL", "ALL"),
        ):
            vessel_ids_by_group[key].append(row["vessel_id"])
    estimates = {
        row[:3]: row[3:]
        for row in collect_rows(approx_distinct_vessels(spark, data_dir))
    }
    assert estimates == {
        key: (len(ids), pytest.approx(len(set(ids)), rel=0.05))
        for key, ids in vessel_ids_by_group.items()
    }


def test_lot_size_quantiles_are_input_values_within_rank_error(spark, tables):
    sizes = random.Random(5).sample(range(1, 60_001), 60_000)
    invalid_lots = [
        make_lot(volume=0),
        make_lot(volume=-5),
        make_lot(volume="TBC"),
        make_lot(None),
        make_lot(day="s/d"),
    ]
    data_dir = tables(
        official_imports=[
            *(make_lot(" mop", size) for size in sizes),
            make_lot("SAM", 7),
            *invalid_lots,
        ]
    )
    quantiles_df = approx_lot_size_quantiles(spark, data_dir)
    ranks = [pytest.approx(rank, abs=61) for rank in (30_000, 54_000, 59_400)]
    actual = collect_rows(quantiles_df)
    assert actual == [
        ("MOP", 2026, 60_000, 1, 60_000, *ranks),
        ("SAM", 2026, 1, 7, 7, 7, 7, 7),
    ]
    assert quantiles_df.filter(col("p90") % 1 != 0).isEmpty()
