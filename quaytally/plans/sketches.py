"""Counts and quantiles computed from mergeable sketches and partial aggregates, without sorting."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    percentile_approx,
    year,
)

from quaytally.functions.dates import month_label
from quaytally.operators.frames import drop_incomplete, sum_columns, with_clean_names
from quaytally.settings import AGENTS, Agent
from quaytally.sources.lineups import read_lineups
from quaytally.sources.official import OFFICIAL_TABLE, read_lots
from quaytally.sources.tables import read_table

# 2^14 registers give a standard error of 0.8%, so a 5% tolerance is six standard errors.
_HLL_LOG2_REGISTERS = 14
# A quantile's rank error is at most the row count divided by this value.
_QUANTILE_ACCURACY = 1000


def approx_distinct_vessels(
    spark: SparkSession, data_dir: str, *, agents: Sequence[Agent] = AGENTS
) -> DataFrame:
    """Estimate distinct vessel counts per port and month, per port, and overall, within 5%.

    HyperLogLog sketches are built once per port and month, then merged for the coarser grains.
    """
    lineups = with_clean_names(read_lineups(spark, data_dir, agents), "port")
    monthly_sketches = (
        drop_incomplete(lineups.filter("vessel_id IS NOT NULL"), "port", "month_start")
        .groupBy("port", "month_start")
        .agg(
            count("*").alias("row_count"),
            hll_sketch_agg("vessel_id", _HLL_LOG2_REGISTERS).alias("sketch"),
        )
    )
    rollup_df = monthly_sketches.rollup("port", "month_start").agg(
        *sum_columns("row_count"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("vessels"),
    )
    grain_expr = """CASE WHEN port IS NULL THEN 'all'
                    WHEN month_start IS NULL THEN 'port' ELSE 'port_month' END"""
    return rollup_df.select(
        expr(grain_expr).alias("grain"),
        coalesce("port", lit("ALL")).alias("port"),
        coalesce(month_label(col("month_start")), lit("ALL")).alias("ym"),
        "row_count",
        "vessels",
    )


def approx_lot_size_quantiles(
    spark: SparkSession, data_dir: str, *, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate lot size percentiles by normalized product and year, within 0.1% rank error.

    Reversals and lots without tonnes are excluded. The count, minimum and maximum are exact.
    """
    lots = with_clean_names(read_lots(spark, data_dir), "product")
    complete_lots = drop_incomplete(lots, "product", "tonnes")
    probabilities = [percentile / 100 for percentile in percentiles]
    return (
        complete_lots.filter("tonnes > 0")
        .groupBy("product", year("month_start").alias("year_no"))
        .agg(
            count("*").alias("lots"),
            F.min("tonnes").alias("min_tonnes"),
            F.max("tonnes").alias("max_tonnes"),
            percentile_approx("tonnes", probabilities, _QUANTILE_ACCURACY).alias(
                "quantiles"
            ),
        )
        .withColumns(
            {
                f"p{percentile}": col("quantiles")[i]
                for i, percentile in enumerate(percentiles)
            }
        )
        .drop("quantiles")
    )


def approx_major_importers(
    spark: SparkSession, data_dir: str, *, share: float = 0.01
) -> DataFrame:
    """Return importers with at least `share` of the official lots that have an importer ID.

    Counts are exact: partial aggregation before the single shuffle makes them cheap enough.
    """
    lots = read_table(spark, data_dir, OFFICIAL_TABLE).filter("importer_id IS NOT NULL")
    importer_counts = lots.groupBy("importer_id").agg(count("*").alias("lots"))
    counts_with_total = importer_counts.withColumn(
        "total_lots", importer_counts.agg(F.sum("lots")).scalar()
    )
    return counts_with_total.filter(
        col("lots") >= col("total_lots") * lit(Decimal(str(share)))
    )
