"""Convert tonnes of product to tonnes of nitrogen (n), phosphate (p) and potash (k).

Nutrient contents are never averaged directly. Masses are summed before dividing, so every average
is weighted by tonnage.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    add_months,
    array_max,
    array_min,
    bround,
    coalesce,
    col,
    count,
    expr,
    lit,
    trim,
    try_element_at,
)

from quaytally.functions.dates import month_label
from quaytally.functions.numbers import plus, ratio, exact_multiply, exact_sum
from quaytally.operators.frames import (
    drop_incomplete,
    totals,
    union_all,
    with_clean_names,
)

NUTRIENTS = ("n", "p", "k")
AMOUNT_COLUMNS = ("tonnes", "mass_n", "mass_p", "mass_k")

# The column of an official lot that holds each nutrient's content, as a fraction.
CONTENT_COLUMNS = {"n": "n", "p": "p2o5", "k": "k2o"}

# Schedules don't report nutrient content, so each product maps to one nutrient at its usual grade.
PRODUCT_GRADES = {
    "SAM": ("n", 0.21),
    "UREA": ("n", 0.46),
    "MAP": ("p", 0.52),
    "NP": ("p", 0.42),
    "SSP": ("p", 0.20),
    "TSP": ("p", 0.45),
    "MOP": ("k", 0.60),
}

# Number of most recent official months that the dashboard shows by default.
DEFAULT_MONTHS = 5


def nutrient_sums(lots: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute the number of `lots`, exact `tonnes` and exact mass of each nutrient per key."""
    masses = {
        f"mass_{nutrient}": exact_multiply("tonnes", column)
        for nutrient, column in CONTENT_COLUMNS.items()
    }
    groups = lots.withColumns(masses).groupBy(*keys)
    return groups.agg(count("*").alias("lots"), *totals(*AMOUNT_COLUMNS))


def official_masses(lots: DataFrame) -> DataFrame:
    """Sum official amounts by month and raw port and product names, rounded to 2 decimals.

    Groups whose amounts all net to zero are dropped.
    """
    keys = ["month_start", "port", "product"]
    return (
        nutrient_sums(lots.filter("port IS NOT NULL AND product IS NOT NULL"), keys)
        .filter(" OR ".join(f"{amount} <> 0" for amount in AMOUNT_COLUMNS))
        .select(*keys, *(bround(amount, 2).alias(amount) for amount in AMOUNT_COLUMNS))
    )


def scheduled_tonnes(lineups: DataFrame) -> DataFrame:
    """Sum exact scheduled tonnes by position date, arrival month and raw port and product names."""
    filtered_df = lineups.filter("port IS NOT NULL AND product IS NOT NULL")
    valid_df = drop_incomplete(filtered_df, "position_date", "month_start")
    return valid_df.groupBy("position_date", "month_start", "port", "product").agg(
        *totals("tonnes")
    )


def dashboard_schedule(schedule: DataFrame) -> DataFrame:
    """Prepare `scheduled_tonnes` for the dashboard: drop zero-tonne rows and trim port names."""
    return schedule.filter("tonnes <> 0").withColumn("port", trim("port"))


def scheduled_masses(lineups: DataFrame) -> DataFrame:
    """Sum scheduled amounts by position date, arrival month and normalized port, to 2 decimals.

    Accepts line-up rows or the output of `scheduled_tonnes`. Products without a grade count only
    towards `tonnes` and `unrated_tonnes`.
    """
    keys = ["position_date", "month_start", "port"]
    valid_df = drop_incomplete(
        with_clean_names(lineups, "port", "product"), *keys, "product"
    )
    amounts = {
        "tonnes": exact_sum("tonnes"),
        **graded_masses(),
        "unrated_tonnes": exact_sum("tonnes", where="feeds IS NULL"),
    }
    rounded = (bround(amount, 2).alias(name) for name, amount in amounts.items())
    return with_grades(valid_df).groupBy(*keys).agg(*rounded)


def with_grades(df: DataFrame) -> DataFrame:
    """Add the nutrient (`feeds`) and its `mass` for each normalized `product`; null if ungraded."""
    grade_entries = ", ".join(
        f"'{product}', struct('{nutrient}' AS feeds, {grade}D AS grade)"
        for product, (nutrient, grade) in PRODUCT_GRADES.items()
    )
    graded_df = df.withColumn(
        "rating", expr(f"try_element_at(map({grade_entries}), product)")
    )
    new_cols = {
        "feeds": col("rating.feeds"),
        "mass": exact_multiply("tonnes", "rating.grade"),
    }
    return graded_df.withColumns(new_cols).drop("rating")


def graded_masses() -> dict[str, Column]:
    """Return the `mass_n`, `mass_p` and `mass_k` aggregates for the output of `with_grades`."""
    return {
        f"mass_{nutrient}": exact_sum("mass", where=f"feeds = '{nutrient}'")
        for nutrient in NUTRIENTS
    }


def average_formula() -> dict[str, Column]:
    """Return `avg_n`, `avg_p` and `avg_k`: each nutrient's mass divided by product tonnes."""
    return {
        f"avg_{nutrient}": ratio(col(f"mass_{nutrient}"), col("tonnes"))
        for nutrient in NUTRIENTS
    }


def nutrient_shares() -> dict[str, Column]:
    """Return `share_n`, `share_p` and `share_k`: each nutrient's share of total nutrient mass."""
    total_mass = reduce(plus, (col(f"mass_{nutrient}") for nutrient in NUTRIENTS))
    return {
        f"share_{nutrient}": ratio(col(f"mass_{nutrient}"), total_mass)
        for nutrient in NUTRIENTS
    }


def build_filter_metadata(official: DataFrame, schedule: DataFrame) -> DataFrame:
    """Build a row of filter options and defaults for `official_masses` and `dashboard_schedule`."""

    def select_options(df: DataFrame, prefix: str, **extra_cols: Column) -> DataFrame:
        option_cols = {
            **extra_cols,
            "months": month_label(col("month_start")),
            "ports": col("port"),
            "products": col("product"),
        }
        return df.select(
            *(value.alias(f"{prefix}_{name}") for name, value in option_cols.items())
        )

    official_options = select_options(official, "official")
    schedule_options = select_options(
        schedule, "schedule", positions=expr("string(position_date)")
    )
    options = union_all([official_options, schedule_options])
    distinct_options = options.selectExpr(
        *(
            f"sort_array(collect_set(nullif({name}, ''))) AS {name}"
            for name in options.columns
        )
    )
    latest_position = array_max("schedule_positions")
    return distinct_options.select(
        *official_options.columns,
        coalesce(
            try_element_at("official_months", lit(-DEFAULT_MONTHS)),
            array_min("official_months"),
        ).alias("official_from"),
        array_max("official_months").alias("official_to"),
        *schedule_options.columns,
        latest_position.alias("default_position"),
        month_label(add_months(latest_position.cast("date"), -1)).alias(
            "schedule_from"
        ),
        month_label(latest_position).alias("schedule_to"),
    )
