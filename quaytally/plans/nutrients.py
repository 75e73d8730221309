"""Nutrient dashboard: official and scheduled imports of nitrogen, phosphate and potash."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    desc,
    explode,
    expr,
    inline,
    lit,
    struct,
    trim,
)

from quaytally.functions.dates import month_label
from quaytally.functions.numbers import ratio, reported_tonnes, exact_sum
from quaytally.operators.frames import (
    latest_per_key,
    totals,
    union_all,
    with_rounded_tonnes,
)
from quaytally.operators.nutrients import (
    AMOUNT_COLUMNS,
    DEFAULT_MONTHS,
    NUTRIENTS,
    average_formula,
    build_filter_metadata,
    nutrient_shares,
    nutrient_sums,
    official_masses,
    scheduled_masses,
    scheduled_tonnes,
    dashboard_schedule,
)
from quaytally.session import materialize
from quaytally.settings import MAIN_AGENT, Agent
from quaytally.sources.lineups import read_lineups
from quaytally.sources.official import read_lots


def nutrient_mass_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return official product and nutrient tonnes by month and raw port and product name."""
    return to_dashboard_records(
        official_masses(read_lots(spark, data_dir)), *AMOUNT_COLUMNS
    )


def schedule_tonnes_by_position(
    spark: SparkSession,
    data_dir: str,
    *,
    trim_first: bool = False,
    agent: Agent = MAIN_AGENT,
) -> DataFrame:
    """Return an agent's scheduled tonnes by position, arrival month, port and product.

    Rows are grouped by raw name and the port is trimmed afterwards, which can produce duplicate
    keys. Set `trim_first` to trim before grouping and merge those rows.
    """
    lineups = read_lineups(spark, data_dir, [agent])
    if trim_first:
        lineups = lineups.withColumn("port", trim("port"))
    return to_dashboard_records(dashboard_schedule(scheduled_tonnes(lineups)), "tonnes")


def schedule_nutrient_mass(
    spark: SparkSession, data_dir: str, *, agent: Agent = MAIN_AGENT
) -> DataFrame:
    """Return an agent's scheduled nutrient tonnes by position, arrival month and normalized port."""
    masses = scheduled_masses(read_lineups(spark, data_dir, [agent]))
    return to_dashboard_records(masses, *AMOUNT_COLUMNS, "unrated_tonnes")


def nutrient_filter_metadata(
    spark: SparkSession, data_dir: str, *, agent: Agent = MAIN_AGENT
) -> DataFrame:
    """Return the dashboard's filter options and default date ranges as a single row.

    Official data defaults to its last five months. The schedule defaults to the month of the
    agent's latest position and the previous month.
    """
    schedule = dashboard_schedule(
        scheduled_tonnes(read_lineups(spark, data_dir, [agent]))
    )
    return build_filter_metadata(official_masses(read_lots(spark, data_dir)), schedule)


def nutrient_period_kpis(
    spark: SparkSession, data_dir: str, *, agent: Agent = MAIN_AGENT
) -> DataFrame:
    """Return tonnes, nutrient shares and average formula per source for two comparison periods.

    Period 1 is the source's default range and period 2 is the same range a year earlier. The
    schedule uses the latest position as of the end of each period.
    """
    official = materialize(official_masses(read_lots(spark, data_dir)))
    scheduled = materialize(scheduled_tonnes(read_lineups(spark, data_dir, [agent])))
    periods = _build_default_periods(official, dashboard_schedule(scheduled))
    amounts = union_all(
        [
            official.withColumn("base", lit("official")),
            scheduled_masses(scheduled).withColumn("base", lit("schedule")),
        ]
    )
    as_of_amounts = amounts.join(broadcast(periods), "base").filter(
        "position_date IS NULL OR position_date <= last_day(last_month)"
    )
    in_period = "month_start BETWEEN first_month AND last_month"
    # Union in the periods so that a period with no data still gets an output row.
    by_position = (
        union_all([as_of_amounts, periods])
        .groupBy(*periods.columns, "position_date")
        .agg(
            *(
                exact_sum(amount, where=in_period).alias(amount)
                for amount in AMOUNT_COLUMNS
            )
        )
    )
    ratios = {**nutrient_shares(), **average_formula()}
    return latest_per_key(by_position, periods.columns, ["position_date"]).select(
        "base",
        "period_no",
        month_label(col("first_month")).alias("from_ym"),
        month_label(col("last_month")).alias("to_ym"),
        "position_date",
        reported_tonnes("tonnes").alias("tonnes"),
        *_alias_columns(ratios),
    )


def nutrient_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly official tonnes, share and mean content for each nutrient."""
    lots = read_lots(spark, data_dir).filter("port IS NOT NULL AND product IS NOT NULL")
    shares = nutrient_shares()
    mean_contents = average_formula()
    nutrient_structs = [
        struct(
            lit(nutrient.upper()).alias("nutrient"),
            reported_tonnes(f"mass_{nutrient}").alias("mass"),
            shares[f"share_{nutrient}"].alias("mass_share"),
            mean_contents[f"avg_{nutrient}"].alias("mean_content"),
        )
        for nutrient in NUTRIENTS
    ]
    monthly_totals = nutrient_sums(lots, ["month_start"])
    return to_dashboard_records(
        monthly_totals.select("month_start", inline(array(*nutrient_structs)))
    )


def nutrient_mix_by_port(
    spark: SparkSession, data_dir: str, *, months: int = DEFAULT_MONTHS
) -> DataFrame:
    """Return the product mix and average formula per port over the latest official months.

    Rows with `grain` 'port' are subtotals and 'all' is the grand total. `tonnes_share` is relative
    to the port total for product rows, and to the grand total for port rows.
    """
    masses = materialize(official_masses(read_lots(spark, data_dir)))
    latest_months = (
        masses.select("month_start")
        .distinct()
        .orderBy(desc("month_start"))
        .limit(months)
    )
    recent_masses = masses.join(broadcast(latest_months), "month_start", "left_semi")
    product_totals = materialize(
        recent_masses.groupBy("port", "product").agg(*totals(*AMOUNT_COLUMNS))
    )
    port_tonnes = product_totals.groupBy("port").agg(exact_sum("tonnes").alias("whole"))
    subtotals = product_totals.rollup("port").agg(
        *totals(*AMOUNT_COLUMNS), expr("IF(grouping(port) = 0, 'port', 'all') AS grain")
    )
    grain_dfs = [
        product_totals.join(port_tonnes, "port").withColumn("grain", lit("product")),
        subtotals.withColumn("whole", product_totals.agg(exact_sum("tonnes")).scalar()),
    ]
    return union_all(grain_dfs).select(
        "grain",
        expr("coalesce(port, 'ALL') AS port"),
        expr("coalesce(product, 'ALL') AS product"),
        reported_tonnes("tonnes").alias("tonnes"),
        ratio(col("tonnes"), col("whole")).alias("tonnes_share"),
        *_alias_columns(average_formula()),
    )


def to_dashboard_records(df: DataFrame, *amount_cols: str) -> DataFrame:
    """Format rows for the dashboard, with the month as a `ym` string and amounts as doubles."""
    labelled = df.withColumn("month_start", month_label(col("month_start")))
    return with_rounded_tonnes(labelled, *amount_cols).withColumnRenamed(
        "month_start", "ym"
    )


def _build_default_periods(official: DataFrame, schedule: DataFrame) -> DataFrame:
    """Return four rows: each source's default range and the same range a year earlier."""
    months = official.select("month_start").distinct()
    latest_months = months.orderBy(desc("month_start")).limit(DEFAULT_MONTHS)
    position_month = "trunc(max(position_date), 'month')"
    ranges = latest_months.selectExpr(
        "'official'", "min(month_start)", "max(month_start)"
    ).union(
        schedule.selectExpr(
            "'schedule'", f"add_months({position_month}, -1)", position_month
        )
    )
    periods = ranges.toDF("base", "first", "last").withColumn(
        "period_no", explode(lit([1, 2]))
    )
    return periods.selectExpr(
        "base",
        "period_no",
        "add_months(first, 12 - 12 * period_no) AS first_month",
        "add_months(last, 12 - 12 * period_no) AS last_month",
    )


def _alias_columns(columns: dict[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
