"""Data quality reports that measure issues in the raw feeds and their impact."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, when

from quaytally.functions.dates import mixed_date, readable_date
from quaytally.functions.numbers import local_number, number, reported_tonnes, exact_sum
from quaytally.functions.text import clean_name, quoted
from quaytally.operators.frames import union_all
from quaytally.settings import AGENTS, Agent
from quaytally.sources.lineups import agent_schema
from quaytally.sources.official import OFFICIAL, OFFICIAL_TABLE, parse_lots
from quaytally.sources.tables import read_table


def source_quality_profile(
    spark: SparkSession, data_dir: str, *, agents: Sequence[Agent] = AGENTS
) -> DataFrame:
    """Profile each source's date range and the rows reconciliation drops, zeroes or double-counts.

    The date is the discharge date for the official dataset and the ETB for a line-up. A row that
    fails several checks is counted under each.
    """
    official = read_table(spark, data_dir, OFFICIAL_TABLE)
    profiles = [
        _profile_source(
            official, OFFICIAL, readable_date("period_date"), "volume", "product"
        )
    ]
    for agent in agents:
        raw_df = read_table(spark, data_dir, agent.table, agent_schema(agent))
        etb_date = mixed_date(agent.etb)
        profiles.append(
            _profile_source(
                raw_df,
                agent.name,
                etb_date,
                agent.quantity,
                agent.product,
                agent.position,
            )
        )
    return union_all(profiles)


def volume_locale_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly official tonnes before and after parsing localized volumes like '1.000,50'.

    Default parsing treats these as 0. Locale parsing applies only when default parsing fails, so
    '1.000' stays 1.
    """
    volumes = (
        parse_lots(read_table(spark, data_dir, OFFICIAL_TABLE))
        .withColumn("plain", number("volume"))
        .withColumn("repaired", when(col("plain").isNull(), local_number("volume")))
    )
    return volumes.groupBy("month_start").agg(
        count("plain").alias("plain_rows"),
        count("repaired").alias("repaired_rows"),
        expr("count_if(plain IS NULL AND repaired IS NULL) AS unreadable_rows"),
        reported_tonnes(exact_sum("plain")).alias("tonnes_before"),
        reported_tonnes(exact_sum("coalesce(plain, repaired)")).alias("tonnes_after"),
    )


def _profile_source(
    raw_df: DataFrame,
    source_name: str,
    date_expr: Column,
    quantity_col: str,
    product_col: str,
    position: str | None = None,
) -> DataFrame:
    """Return one source's profile row, deduplicating first so each distinct row is parsed once."""
    distinct_rows = raw_df.groupBy(*map(quoted, raw_df.columns)).agg(
        count("*").alias("_copies")
    )
    raw_product = col(quoted(product_col))
    failure_conditions = {
        "bad_dates": col("_day").isNull(),
        "bad_positions": readable_date(position).isNull() if position else None,
        "bad_tonnes": number(quantity_col).isNull(),
        "null_products": raw_product.isNull(),
        "unclean_products": ~raw_product.eqNullSafe(clean_name(product_col)),
    }

    def count_rows(condition: Column) -> Column:
        return coalesce(F.sum(when(condition, col("_copies"))), lit(0))

    failure_counts = [
        (
            lit(None).cast("bigint") if is_invalid is None else count_rows(is_invalid)
        ).alias(column)
        for column, is_invalid in failure_conditions.items()
    ]
    return distinct_rows.withColumn("_day", date_expr).agg(
        lit(source_name).alias("source_name"),
        count_rows(lit(True)).alias("row_count"),
        (count_rows(lit(True)) - count("*")).alias("repeated_rows"),
        *failure_counts,
        F.min("_day").alias("first_date"),
        F.max("_day").alias("last_date"),
    )
