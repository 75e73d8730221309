"""Tests for reconciling schedules with official imports, using hand-computed expected values."""

from dataclasses import replace
from datetime import date
from itertools import product

import numpy as np
import pytest

from quaytally.operators.search import Search
from quaytally.plans.nutrients import schedule_tonnes_by_position
from quaytally.plans.panels import agent_volume_cards, search_breakdowns, sop_grid
from quaytally.plans.reconciliation import (
    agent_reliability_ranking,
    lineup_reconciliation,
    top_discrepancies,
)
from quaytally.plans.reliability import agent_blend_weights
from quaytally.settings import AGENTS, POSITION, Agent
from quaytally.sources.tables import SourceError
from tests.support import run_sql_definition, make_lineup_row, make_lot, collect_rows

ATOL, BRISA = AGENTS[:2]


def test_percentage_difference_edge_cases_and_total_row(spark, tables):
    data_dir = tables(
        official_imports=[
            make_lot("A", 100),
            make_lot("B", 100),
            make_lot("ZERO", 0),
            make_lot(None, 5),
        ],
        lineup_atol=[
            make_lineup_row("A", 120),
            make_lineup_row("B", 80),
            make_lineup_row("TOTAL", 50),
            make_lineup_row(None, 5),
        ],
    )
    assert collect_rows(
        lineup_reconciliation(spark, data_dir, agents=[ATOL]).drop("agent")
    ) == [
        ("A", False, 120.0, 100.0, 20.0, 0.2),
        ("B", False, 80.0, 100.0, -20.0, -0.2),
        ("TOTAL", False, 50.0, 0.0, 50.0, 1.0),
        ("TOTAL", True, 250.0, 200.0, 50.0, 0.45),
        ("ZERO", False, 0.0, 0.0, 0.0, 0.0),
    ]


def test_etb_year_is_ignored_unless_match_year_is_set(spark, tables):
    data_dir = tables(
        lineup_atol=[
            make_lineup_row(tonnes=1),
            make_lineup_row(tonnes=10, etb="2025-05-10"),
        ]
    )
    for match_year, expected_tonnes in ((False, 11.0), (True, 1.0)):
        result_df = lineup_reconciliation(
            spark, data_dir, match_year=match_year, agents=[ATOL]
        )
        assert collect_rows(result_df.filter("is_total"), "volume_lineup") == [
            (expected_tonnes,)
        ]


def test_rankings_break_ties_by_name_and_include_agents_without_data(spark, tables):
    data_dir = tables(
        official_imports=[make_lot("A", 10), make_lot("B", 10)],
        lineup_atol=[make_lineup_row("A", 15), make_lineup_row("B", 5)],
    )
    top_df = top_discrepancies(spark, data_dir, count=3, agents=[BRISA, ATOL])
    assert collect_rows(top_df, "place", "agent", "product") == [
        (1, "BRISA", "A"),
        (2, "BRISA", "B"),
        (3, "ATOL", "A"),
    ]
    ranking_df = agent_reliability_ranking(spark, data_dir, agents=[BRISA, ATOL])
    actual = collect_rows(ranking_df, "place", "agent", "reliability")
    assert actual == [(1, "ATOL", 0.5), (2, "BRISA", 0.0)]


def test_agent_supports_custom_column_names(spark, tables):
    data_dir = tables(lineup_coral=[make_lineup_row(tonnes=5)])
    column_mapping = {"quantity": "Qtd. (t)", "position_date": "DATA POSIÇÃO"}
    renamed_df = spark.read.parquet(
        f"{data_dir}/lineup_coral.parquet"
    ).withColumnsRenamed(column_mapping)
    renamed_df.write.parquet(f"{data_dir}/lineup_new.parquet")
    agent = Agent("D'ÁGUA", "lineup_new", quantity="Qtd. (t)", position="DATA POSIÇÃO")
    result_df = lineup_reconciliation(spark, data_dir, agents=[agent]).filter(
        "is_total"
    )
    assert collect_rows(result_df, "agent", "volume_lineup") == [("D'ÁGUA", 5.0)]


def test_source_error_names_missing_table_or_column(spark, empty_dir):
    with pytest.raises(SourceError, match=r"lineup_atol lacks the columns \['tons'\]"):
        lineup_reconciliation(spark, empty_dir, agents=[replace(ATOL, quantity="tons")])
    with pytest.raises(SourceError, match="lineup_gone was not found"):
        lineup_reconciliation(
            spark, empty_dir, agents=[replace(ATOL, table="lineup_gone")]
        )


def test_each_planning_period_uses_its_own_agents(spark, tables):
    data_dir = tables(
        official_imports=[make_lot(volume=4)],
        lineup_atol=[
            make_lineup_row(tonnes=1),
            make_lineup_row(tonnes=2, etb="2026-06-01"),
        ],
        lineup_brisa=[
            make_lineup_row("UNUSED", 10),
            make_lineup_row(tonnes=20, etb="2026-06-01"),
        ],
    )
    grid_df = sop_grid(
        spark, data_dir, position=POSITION, period_agents=[[ATOL], [ATOL, BRISA]]
    )
    assert collect_rows(grid_df) == [
        ("MOP", False, 1.0, 4.0, -3.0, 22.0, 0.0, 22.0),
        ("TOTAL", True, 1.0, 4.0, -3.0, 22.0, 0.0, 22.0),
    ]
    all_agents_df = sop_grid(
        spark, data_dir, position=POSITION, period_agents=[]
    ).filter("is_total")
    assert collect_rows(all_agents_df, "lineup_1", "lineup_2", "lineup_3") == [
        (11.0, 22.0, 0.0)
    ]


def test_padded_port_names_are_merged_only_when_trim_first_is_set(spark, tables):
    data_dir = tables(
        lineup_atol=[
            make_lineup_row(tonnes=1, port="A"),
            make_lineup_row(tonnes=2, port="A "),
        ]
    )
    for trim_first, expected in (
        (False, [("A", 1.0), ("A", 2.0)]),
        (True, [("A", 3.0)]),
    ):
        scheduled_df = schedule_tonnes_by_position(
            spark, data_dir, trim_first=trim_first
        )
        assert collect_rows(scheduled_df, "port", "tonnes") == expected


def test_filters_ignore_case_and_padding(spark, tables):
    rows = [
        make_lineup_row("mop ", 1, port="a"),
        make_lineup_row("MOP", 2, port="B"),
        make_lineup_row("SAM", 4, etb="x"),
    ]
    data_dir = tables(lineup_atol=rows, lineup_brisa=rows)
    cards_df = agent_volume_cards(
        spark, data_dir, ports=[" a"], badges=1, agents=[ATOL]
    )
    assert collect_rows(cards_df, "tonnes", "top_products", "more_products") == [
        (5.0, ["SAM"], 1)
    ]
    for search, expected_tonnes in (
        (Search(), 14.0),
        (Search(last_etb=date(2026, 5, 10), agents=["brisa"]), 3.0),
    ):
        total_df = search_breakdowns(spark, data_dir, search=search).filter(
            "breakdown = 'total'"
        )
        assert collect_rows(total_df, "tonnes") == [(expected_tonnes,)]


@pytest.mark.parametrize("folder", ["tiny_dir", "awkward_dir"])
def test_blend_weights_minimize_rmse(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    observations = np.array(
        run_sql_definition(
            data_dir, "outlook_cells", "ATOL, BRISA, CORAL, DUNA, official"
        )
    )

    def rmse(weights):
        return np.sqrt(
            np.mean((observations[:, :4] @ weights - observations[:, 4]) ** 2)
        )

    _, weights, counts, agent_rmse, blend_rmse = zip(
        *collect_rows(agent_blend_weights(spark, data_dir))
    )
    assert min(weights) >= 0 and sum(weights) == pytest.approx(1)
    assert set(counts) == {len(observations)}
    assert agent_rmse == pytest.approx([rmse(one_hot) for one_hot in np.eye(4)])
    assert blend_rmse == pytest.approx([rmse(weights)] * 4)
    weight_grid = [
        np.array(steps) / 20
        for steps in product(range(21), repeat=4)
        if sum(steps) == 20
    ]
    assert blend_rmse[0] <= min(map(rmse, weight_grid)) * (1 + 1e-12)
