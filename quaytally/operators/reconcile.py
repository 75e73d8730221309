"""Reconcile announced line-up tonnage against official tonnage."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    broadcast,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    expr,
    grouping,
    lit,
    row_number,
    sort_array,
    trunc,
    when,
)

from quaytally.functions.numbers import (
    exact_subtract,
    plus,
    ratio,
    reported_tonnes,
    rounded,
    exact_sum,
)
from quaytally.operators.frames import drop_incomplete, literal_frame, totals, union_all
from quaytally.session import materialize

TOTAL = "TOTAL"


def compare_volumes(
    announced: DataFrame,
    official: DataFrame,
    keys: Sequence[str],
    measure: str = "tonnes",
) -> DataFrame:
    """Sum `measure` by `keys` on both sides, as `volume_lineup` and `volume_official`.

    Keys from either side are kept, with 0 for the missing side; `is_announced` flags keys present
    in `announced`. A union followed by one aggregation gives the equivalent of a full outer join
    with a single, pre-aggregated shuffle.
    """
    volume_dfs = [
        announced.select(*keys, col(measure).alias("volume_lineup")),
        official.select(*keys, coalesce(measure, lit(0)).alias("volume_official")),
    ]
    is_announced = expr("count_if(volume_official IS NULL) > 0 AS is_announced")
    return union_all(volume_dfs).groupBy(*keys).agg(*volume_totals(), is_announced)


def compare_agents(
    lineups: DataFrame,
    official: DataFrame,
    agents: Sequence[str],
    keys: Sequence[str],
    measure: str = "tonnes",
) -> DataFrame:
    """Compare each agent's volumes with the full official totals using `compare_volumes`."""
    official_totals = official.groupBy(*keys).agg(*totals(measure))
    official_per_agent = official_totals.withColumn("agent", explode(lit(list(agents))))
    return compare_volumes(lineups, official_per_agent, ["agent", *keys], measure)


def volume_totals() -> list[Column]:
    """Return aggregate expressions that sum the line-up and official volumes."""
    return totals("volume_lineup", "volume_official")


def discrepancy() -> Column:
    """Return announced minus official tonnes."""
    return exact_subtract(col("volume_lineup"), col("volume_official"))


def share_of_official(tonnes: Column) -> Column:
    """Divide `tonnes` by the official volume, to 4 decimals; 0 unless that volume is positive.

    Applied to summed absolute discrepancies, this is the weighted absolute percentage error (WAPE).
    """
    official = col("volume_official")
    return when(official > 0, rounded(ratio(tonnes, official), 4)).otherwise(0.0)


def relative_discrepancy() -> Column:
    """Return the discrepancy as a share of the official volume, or 1 for announced-only cargo."""
    is_announced_only = expr("volume_official <= 0 AND volume_lineup > 0")
    return when(is_announced_only, 1.0).otherwise(share_of_official(discrepancy()))


def comparison_columns(pct_disc: Column | None = None) -> list[Column]:
    """Return the report columns: both volumes, their discrepancy and the relative discrepancy."""
    return [
        reported_tonnes("volume_lineup").alias("volume_lineup"),
        reported_tonnes("volume_official").alias("volume_official"),
        reported_tonnes(discrepancy()).alias("discrepancy"),
        (relative_discrepancy() if pct_disc is None else pct_disc).alias("pct_disc"),
    ]


def with_total_rows(
    df: DataFrame,
    group_cols: Sequence[str],
    label_col: str,
    aggregates: Sequence[Column],
) -> DataFrame:
    """Aggregate by `group_cols` and `label_col`, adding a subtotal row labelled TOTAL per group.

    `is_total` flags the subtotals, since a real label may also be TOTAL. Rows with a null label
    count only towards the subtotal, so a caller can add one to guarantee a group's subtotal row.
    """
    grouping_sets = [[*group_cols, label_col], list(group_cols)]
    is_total = (grouping(label_col) == 1).alias("is_total")
    grouped = df.groupingSets(grouping_sets, *group_cols, label_col).agg(
        is_total, *aggregates
    )
    labelled = grouped.withColumn(
        label_col, when(col("is_total"), TOTAL).otherwise(col(label_col))
    )
    return labelled.filter(col(label_col).isNotNull())


def reconcile(
    lineups: DataFrame,
    official: DataFrame,
    agents: Sequence[str],
    key: str = "product",
    measure: str = "tonnes",
) -> DataFrame:
    """Reconcile each agent's tonnage with official tonnage by `key`, with a total row per agent.

    Rows with a null key are excluded. The total's `pct_disc` is the WAPE, so errors of opposite
    sign don't cancel. An agent with no rows still gets a total row.
    """
    has_key = col(key).isNotNull()
    comparison = compare_agents(
        lineups.filter(has_key), official.filter(has_key), agents, [key], measure
    )
    agents_df = literal_frame(
        comparison.sparkSession, [(name,) for name in agents], "agent string"
    )
    comparison = comparison.withColumn("abs_error", F.abs(discrepancy()))
    aggregates = [*volume_totals(), *totals("abs_error")]
    aggregated = with_total_rows(
        union_all([comparison, agents_df]), ["agent"], key, aggregates
    )
    wape = share_of_official(col("abs_error"))
    pct_disc = when(col("is_total"), wape).otherwise(relative_discrepancy())
    return aggregated.select("agent", key, "is_total", *comparison_columns(pct_disc))


def largest_discrepancies(
    reconciled: DataFrame, top_n: int, key: str = "product"
) -> DataFrame:
    """Return the `top_n` rows of `reconcile` by absolute discrepancy, with the rank in `place`."""
    sort_cols = [F.abs("discrepancy").desc(), "agent", key]
    top_rows = (
        reconciled.filter("NOT is_total AND discrepancy <> 0")
        .orderBy(*sort_cols)
        .limit(top_n)
    )
    rank = row_number().over(Window.orderBy(*sort_cols))
    return top_rows.select(rank.alias("place"), "*").drop("is_total")


def rank_agents(reconciled: DataFrame) -> DataFrame:
    """Rank the agents in the output of `reconcile` by WAPE, most reliable first."""
    rank_window = Window.orderBy("pct_disc", "agent")
    unbounded_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return reconciled.filter("is_total").select(
        "agent",
        row_number().over(rank_window).alias("place"),
        col("pct_disc").alias("wape"),
        rounded(1 - col("pct_disc"), 4).alias("reliability"),
        "volume_lineup",
        "volume_official",
        sort_array(collect_list("agent").over(unbounded_window)).alias("sources"),
    )


def score_positions(
    lineups: DataFrame, lots: DataFrame, leads: Sequence[int]
) -> DataFrame:
    """Score each agent's positions against official data at each lead time in `leads` (months).

    Returns one row per `agent`, `position_date` and `lead_months` whose target `month_start` has
    official rows, with the number of `products` on either side, both exact volumes, and
    `abs_error`, the sum of absolute per-product discrepancies.

    To avoid replicating official data per position, the error starts from that of an empty
    position (the month's full official volume) and is adjusted for each listed product.
    """
    lineup_totals = lineups.groupBy(
        "agent", "position_date", "month_start", "product"
    ).agg(*totals("tonnes"))
    # Keep rows outside the target month, with a null product, so the position is still scored.
    target_month = add_months(trunc("position_date", "month"), col("lead_months"))
    lineups_by_lead = lineup_totals.withColumn(
        "lead_months", explode(lit(list(leads)))
    ).withColumns(
        {
            "month_start": target_month,
            "product": when(col("month_start") == target_month, col("product")),
        }
    )
    comparison_keys = ["agent", "position_date", "lead_months", "month_start"]
    announced = lineups_by_lead.groupBy(*comparison_keys, "product").agg(
        exact_sum("tonnes", where="product IS NOT NULL").alias("announced")
    )

    official = materialize(
        lots.groupBy("month_start", "product").agg(
            exact_sum("tonnes", where="product IS NOT NULL").alias("cleared")
        )
    )
    monthly_totals = official.groupBy("month_start").agg(
        count("product").alias("official_products"),
        exact_sum("cleared").alias("volume_official"),
        exact_sum("abs(cleared)").alias("error_if_silent"),
    )
    cleared = coalesce("cleared", lit(0))
    corrections = (
        announced.join(official, ["month_start", "product"], "left")
        .withColumn("error", F.abs(exact_subtract(col("announced"), cleared)))
        .withColumn("correction", exact_subtract(col("error"), F.abs(cleared)))
        .groupBy(*comparison_keys)
        .agg(
            count_if(expr("product IS NOT NULL AND cleared IS NULL")).alias(
                "own_products"
            ),
            exact_sum("announced").alias("volume_lineup"),
            *totals("correction"),
        )
    )
    # Safe to broadcast: the totals have one row per month.
    scored = drop_incomplete(corrections, "month_start").join(
        broadcast(monthly_totals), "month_start"
    )
    return scored.select(
        *comparison_keys,
        expr("official_products + own_products AS products"),
        "volume_lineup",
        "volume_official",
        plus(col("error_if_silent"), col("correction")).alias("abs_error"),
    )
