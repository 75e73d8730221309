"""Main dashboard panels: planning grid, volume by agent, search and overlap."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import combinations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    col,
    collect_list,
    count,
    count_distinct,
    datediff,
    desc,
    expr,
    greatest,
    grouping,
    least,
    lit,
    row_number,
    sort_array,
    struct,
    when,
)

from quaytally.functions.dates import add_months, month_label
from quaytally.functions.numbers import (
    exact_subtract,
    ratio,
    reported_tonnes,
    exact_sum,
)
from quaytally.operators.frames import (
    drop_incomplete,
    literal_frame,
    sum_columns,
    totals,
    union_all,
    with_clean_names,
)
from quaytally.operators.reconcile import with_total_rows
from quaytally.operators.search import Search
from quaytally.session import materialize
from quaytally.settings import AGENTS, MAIN_AGENT, POSITION, Agent, get_agent_names
from quaytally.sources.lineups import read_lineups
from quaytally.sources.official import read_lots

# Default position date and per-period agents for the planning grid.
PLANNING_POSITION = date(2026, 4, 16)
PLANNING_AGENTS = ((MAIN_AGENT,), (MAIN_AGENT,), (MAIN_AGENT,))

WATCHED_PRODUCTS = ("MOP", "MAP", "UREA")
DEFAULT_SEARCH = Search(date(2026, 1, 1), date(2026, 6, 30), WATCHED_PRODUCTS)


def resolve_period_agents(
    period_agents: Sequence[Sequence[Agent]], agents: Sequence[Agent] = AGENTS
) -> Sequence[Sequence[Agent]]:
    """Return the agents for each planning period, defaulting to all agents in three periods."""
    return period_agents or [agents] * len(PLANNING_AGENTS)


def sop_grid(
    spark: SparkSession,
    data_dir: str,
    *,
    position: date = PLANNING_POSITION,
    period_agents: Sequence[Sequence[Agent]] = PLANNING_AGENTS,
) -> DataFrame:
    """Build the weekly planning grid: scheduled vs. official tonnes per product, pivoted by month.

    Periods are consecutive months, starting with the month before the position date. Each period
    sums the schedules of its agents. The last row holds the totals.
    """
    period_agents = resolve_period_agents(period_agents)
    months = [
        add_months(position.replace(day=1), index - 1)
        for index in range(len(period_agents))
    ]
    agents = list(
        dict.fromkeys(agent for agent_group in period_agents for agent in agent_group)
    )
    lineups = read_lineups(spark, data_dir, agents, [position])
    period_filters = [
        (col("month_start") == month) & col("agent").isin(get_agent_names(agent_group))
        for month, agent_group in zip(months, period_agents)
    ]
    source_dfs = [
        drop_incomplete(lineups, "month_start", "product")
        .filter(array_contains(array(*period_filters), True))
        .selectExpr("product", "month_start", "tonnes AS lineup"),
        read_lots(spark, data_dir, months)
        .filter("product IS NOT NULL")
        .selectExpr("product", "month_start", "tonnes AS official"),
        literal_frame(spark, [(None,)], "product string"),
    ]
    periods = dict(enumerate(months, start=1))
    period_sums = [
        exact_sum(source, where=f"month_start = DATE '{month}'").alias(
            f"{source}_{period_no}"
        )
        for period_no, month in periods.items()
        for source in ("lineup", "official")
    ]
    columns = []
    for period_no in periods:
        lineup = col(f"lineup_{period_no}")
        official = col(f"official_{period_no}")
        metrics = {
            "lineup": lineup,
            "official": official,
            "diff": exact_subtract(lineup, official),
        }
        columns += [
            reported_tonnes(metric).alias(f"{name}_{period_no}")
            for name, metric in metrics.items()
        ]
    grid = with_total_rows(union_all(source_dfs), [], "product", period_sums)
    return grid.select("product", "is_total", *columns)


def agent_volume_cards(
    spark: SparkSession,
    data_dir: str,
    *,
    position: date = POSITION,
    products: Sequence[str] = (),
    ports: Sequence[str] = (),
    badges: int = 5,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Return one summary card per agent for a position: tonnes, distinct counts and top products."""
    lineups = Search(products=products, ports=ports).apply(
        read_lineups(spark, data_dir, agents, [position])
    )
    # One row per agent, and one for each of its vessels, ports and products.
    dimensions = ["vessel_id", "port", "product"]
    aggregated_df = materialize(
        with_clean_names(lineups, "port", "product")
        .groupingSets(
            [["agent"], *(["agent", dimension] for dimension in dimensions)],
            "agent",
            *dimensions,
        )
        .agg(
            (sum(map(grouping, dimensions)) == len(dimensions)).alias("is_card"),
            count("*").alias("row_count"),
            reported_tonnes(exact_sum("tonnes")).alias("tonnes"),
        )
    )
    rank_window = Window.partitionBy("agent").orderBy(desc("tonnes"), "product")
    top_products = (
        aggregated_df.filter("product IS NOT NULL")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= badges)
        .select("agent", struct("place", "product").alias("badge"))
    )
    return (
        union_all([aggregated_df, top_products])
        .groupBy("agent")
        .agg(
            expr("max(row_count) FILTER (WHERE is_card) AS row_count"),
            expr("max(tonnes) FILTER (WHERE is_card) AS tonnes"),
            count("vessel_id").alias("vessels"),
            count("port").alias("ports"),
            count("product").alias("products"),
            sort_array(collect_list("badge"))["product"].alias("top_products"),
            (count("product") - count("badge")).alias("more_products"),
        )
    )


def agent_monthly_volume(
    spark: SparkSession,
    data_dir: str,
    *,
    products: Sequence[str] = WATCHED_PRODUCTS,
    ports: Sequence[str] = (),
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Return scheduled tonnes by agent, position and arrival month."""
    lineups = Search(products=products, ports=ports).apply(
        read_lineups(spark, data_dir, agents)
    )
    return (
        drop_incomplete(lineups, "position_date", "month_start")
        .groupBy("agent", "position_date", "month_start")
        .agg(
            count("*").alias("row_count"),
            reported_tonnes(exact_sum("tonnes")).alias("tonnes"),
        )
    )


def search_breakdowns(
    spark: SparkSession,
    data_dir: str,
    *,
    search: Search = DEFAULT_SEARCH,
    agents: Sequence[Agent] = AGENTS,
) -> DataFrame:
    """Aggregate search matches across all positions, overall and by port, product, month and agent.

    Each `breakdown` sums to the total row, and `tonnes_share` is relative to that total.
    """
    lineups = search.apply(
        read_lineups(spark, data_dir, agents, etb_years=search.etb_years)
    )
    matches = with_clean_names(lineups, "port", "product")
    # A cargo repeats across positions, so pre-aggregate before unpivoting each row into five.
    cargoes = matches.groupBy(
        "port", "product", "month_start", "agent", "vessel_id"
    ).agg(count("*").alias("row_count"), *totals("tonnes"))
    unpivoted_df = cargoes.withColumns(
        {"month": month_label(col("month_start")), "total": lit("ALL")}
    ).unpivot(
        ["vessel_id", "row_count", "tonnes"],
        ["port", "product", "month", "agent", "total"],
        "breakdown",
        "label",
    )
    breakdowns = materialize(
        unpivoted_df.groupBy(
            "breakdown", expr("coalesce(label, '(none)') AS label")
        ).agg(
            *sum_columns("row_count"),
            count_distinct("vessel_id").alias("vessels"),
            *totals("tonnes"),
        )
    )
    total_tonnes = breakdowns.filter("breakdown = 'total'").select("tonnes").scalar()
    return breakdowns.withColumns(
        {
            "tonnes": reported_tonnes("tonnes"),
            "tonnes_share": ratio(col("tonnes"), total_tonnes),
        }
    )


def agent_time_overlap(
    spark: SparkSession, data_dir: str, *, agents: Sequence[Agent] = AGENTS
) -> DataFrame:
    """Return the berthing date ranges of each agent pair and their tonnes within the overlap."""
    daily_tonnes = (
        drop_incomplete(read_lineups(spark, data_dir, agents), "etb")
        .groupBy("agent", "etb")
        .agg(*totals("tonnes"))
    )
    # Pairs come from the settings rather than the data; each has at most two rows per day.
    agent_pairs = literal_frame(
        spark,
        [
            (agent, *pair)
            for pair in combinations(sorted(get_agent_names(agents)), 2)
            for agent in pair
        ],
        "agent string, agent_a string, agent_b string",
    )
    pair_window = "OVER (PARTITION BY agent_a, agent_b)"
    date_bounds = {
        f"{bound}_{side}": expr(
            f"{agg_func}(IF(agent = agent_{side}, etb, NULL)) {pair_window}"
        )
        for side in "ab"
        for bound, agg_func in (("first", "min"), ("last", "max"))
    }
    start = greatest("first_a", "first_b")
    end = least("last_a", "last_b")
    in_overlap = "etb BETWEEN greatest(first_a, first_b) AND least(last_a, last_b)"
    overlap_tonnes = [
        reported_tonnes(
            exact_sum("tonnes", f"{in_overlap} AND agent = agent_{side}")
        ).alias(f"tonnes_{side}")
        for side in "ab"
    ]
    return (
        daily_tonnes.join(broadcast(agent_pairs), "agent")
        .withColumns(date_bounds)
        .filter("first_a IS NOT NULL AND first_b IS NOT NULL")
        .groupBy("agent_a", "agent_b", *date_bounds)
        .agg(
            when(start <= end, start).alias("overlap_start"),
            when(start <= end, end).alias("overlap_end"),
            greatest(datediff(end, start) + 1, lit(0)).alias("overlap_days"),
            *overlap_tonnes,
        )
    )
