"""Nutrient dashboard panels filtered by user-selected periods, ports and products."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date
from itertools import count, product, takewhile

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, explode, expr, lit, struct, upper

from quaytally.functions.dates import add_months
from quaytally.functions.numbers import ratio
from quaytally.operators.frames import (
    drop_incomplete,
    literal_frame,
    require_clean_names,
    totals,
    union_all,
)
from quaytally.operators.nutrients import (
    AMOUNT_COLUMNS,
    average_formula,
    graded_masses,
    nutrient_shares,
    official_masses,
    with_grades,
)
from quaytally.operators.search import is_one_of
from quaytally.settings import MAIN_AGENT, Agent
from quaytally.sources.lineups import build_position_calendar, read_lineups
from quaytally.sources.official import read_lots

SELECTION_MODES = ("ports", "products", "both")

_LINE_KEYS = ["pick", "base", "period_no", "ym"]
_SOURCE_KEYS = ["base", "position", "month_start"]


def nutrient_period_kpis_filtered(
    spark: SparkSession,
    data_dir: str,
    *,
    first_months: Sequence[date] = (date(2026, 3, 1), date(2025, 8, 1)),
    last_months: Sequence[date] = (date(2026, 5, 1), date(2025, 11, 1)),
    positions: Sequence[date] = (date(2026, 4, 16), date(2025, 9, 18)),
    ports: Sequence[str] = ("PORTO VUVEÇÁ", "PORTO MÉNUKA"),
    products: Sequence[str] = ("MOP", "MAP", "UREA", "DAP"),
    agent: Agent = MAIN_AGENT,
) -> DataFrame:
    """Return tonnes, nutrient masses, shares and average formula per month and period ('ALL').

    `first_months`, `last_months` and `positions` have one entry per period; the position selects
    the schedule snapshot. Metrics are computed for each selection mode (`pick`): 'ports',
    'products' and 'both'. Filters ignore case and padding, and an empty list disables the filter.
    """
    spine_rows, periods = [], zip(first_months, last_months, positions, strict=True)
    for period_no, (first_month, last_month, position) in enumerate(periods, start=1):
        months = (add_months(first_month.replace(day=1), offset) for offset in count())
        sources = (("official", ""), ("schedule", str(position)))
        for month, mode, source in product(
            takewhile(last_month.__ge__, months), SELECTION_MODES, sources
        ):
            spine_rows += [
                (mode, period_no, ym, *source, month)
                for ym in (f"{month:%Y-%m}", "ALL")
            ]
    schema = "pick string, period_no int, ym string, base string, position string, month_start date"

    lots = read_lots(spark, data_dir, sorted({row[-1] for row in spine_rows}))
    lineups = read_lineups(spark, data_dir, [agent], positions)
    matches_port = is_one_of("port", ports)
    matches_product = is_one_of("product", products)
    match_flags = [matches_port.alias("at_port"), matches_product.alias("of_product")]
    official = (
        official_masses(lots)
        .groupBy("month_start", *match_flags)
        .agg(*totals(*AMOUNT_COLUMNS))
    )
    schedule = (
        with_grades(require_clean_names(lineups, "port", "product"))
        .groupBy(
            col("position_date").cast("string").alias("position"),
            "month_start",
            *match_flags,
        )
        .agg(
            *totals("tonnes"),
            *(mass.alias(name) for name, mass in graded_masses().items()),
        )
    )
    # Small enough to broadcast: at most four rows per position and month.
    amounts = union_all(
        [
            official.selectExpr("*", "'official' AS base", "'' AS position"),
            schedule.selectExpr("*", "'schedule' AS base"),
        ]
    )
    mode_flags_sql = "array(at_port, of_product, at_port AND of_product)"
    matching_modes = F.filter(
        lit(list(SELECTION_MODES)), lambda _, index: expr(mode_flags_sql)[index]
    )
    return (
        literal_frame(spark, spine_rows, schema)
        .join(
            broadcast(amounts.withColumn("pick", explode(matching_modes))),
            ["pick", *_SOURCE_KEYS],
            "left",
        )
        .groupBy(*_LINE_KEYS)
        .agg(*totals(*AMOUNT_COLUMNS))
        .withColumns(nutrient_shares() | average_formula())
    )


def schedule_product_mix(
    spark: SparkSession, data_dir: str, *, agent: Agent = MAIN_AGENT
) -> DataFrame:
    """Return an agent's product mix per position, in tonnes and nutrients, with the official mix.

    Both cover the position's month and the previous month, using normalized names. `grain` is
    'port' for a single port and 'all' for all ports; shares are relative to the matching total.
    """
    calendar = (
        build_position_calendar(spark, data_dir, [agent])
        .select("position_date")
        .collect()
    )
    position_months = [
        (day, add_months(day.replace(day=1), offset))
        for (day,) in calendar
        for offset in (-1, 0)
    ]
    months_df = broadcast(
        literal_frame(spark, position_months, "position_date date, month_start date")
    )

    def sum_by_port_and_product(df: DataFrame, date_col: str) -> DataFrame:
        normalized_df = require_clean_names(df, "port", "product")
        return normalized_df.groupBy(date_col, "port", "product").agg(*totals("tonnes"))

    lineups = drop_incomplete(
        read_lineups(spark, data_dir, [agent]), *months_df.columns
    )
    lots = read_lots(spark, data_dir, sorted({month for _, month in position_months}))
    official = sum_by_port_and_product(lots, "month_start").withColumnRenamed(
        "tonnes", "official_tonnes"
    )
    source_dfs = [
        sum_by_port_and_product(
            lineups.join(months_df, months_df.columns, "left_semi"), "position_date"
        ),
        official.join(months_df, "month_start"),
    ]
    group_keys = ["position_date", "product", "port"]
    grain = expr("IF(grouping(port) = 0, 'port', 'all') AS grain")
    grouped = union_all(source_dfs).groupingSets(
        [group_keys, group_keys[:2]], *group_keys
    )
    mix = grouped.agg(grain, *totals("tonnes", "official_tonnes"))
    mix = with_grades(mix).fillna({"port": "ALL", "mass": 0.0})
    panel_keys = ["position_date", "grain", "port"]
    panel_totals = struct(*totals("tonnes", "mass", "official_tonnes")).alias("whole")
    return mix.join(mix.groupBy(*panel_keys).agg(panel_totals), panel_keys).select(
        *panel_keys,
        "product",
        "tonnes",
        ratio(col("tonnes"), col("whole.tonnes")).alias("tonnes_share"),
        upper("feeds").alias("nutrient"),
        "mass",
        ratio(col("mass"), col("whole.mass")).alias("mass_share"),
        "official_tonnes",
        ratio(col("official_tonnes"), col("whole.official_tonnes")).alias(
            "official_share"
        ),
    )
