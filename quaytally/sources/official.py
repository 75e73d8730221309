"""The official imports dataset: one row per lot that cleared customs."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, to_date, trunc

from quaytally.functions.dates import readable_date
from quaytally.functions.numbers import number_or_zero
from quaytally.operators.frames import drop_incomplete
from quaytally.operators.nutrients import CONTENT_COLUMNS
from quaytally.sources.landed import LANDED_OFFICIAL, read_landed_table
from quaytally.sources.tables import read_table

OFFICIAL_TABLE = "official_imports"
OFFICIAL = "OFFICIAL"


def parse_lots(raw_df: DataFrame) -> DataFrame:
    """Parse `period_date` and the nutrient content columns, and add `month_start` and `tonnes`.

    Rows without a valid date can't be assigned to a month and are dropped. Names are not normalized.
    """
    parsed_df = raw_df.withColumn("period_date", readable_date("period_date"))
    return drop_incomplete(parsed_df, "period_date").withColumns(
        {
            "month_start": trunc("period_date", "month"),
            "tonnes": number_or_zero("volume"),
            **{column: number_or_zero(column) for column in CONTENT_COLUMNS.values()},
        }
    )


def read_lots(
    spark: SparkSession, data_dir: str, months: Sequence[date] = ()
) -> DataFrame:
    """Read typed official lots from the raw or landed table, optionally filtered to `months`."""
    year_months = [month.isoformat()[:7] for month in months]
    if landed_df := read_landed_table(spark, data_dir, LANDED_OFFICIAL, OFFICIAL_TABLE):
        lots_df = landed_df.filter(col("ym").isin(year_months)) if months else landed_df
        return lots_df.withColumn("month_start", to_date("ym")).withColumnRenamed(
            "volume", "tonnes"
        )
    # A substring match is sufficient: a valid date string contains only its own year-month.
    mentions = (
        {"period_date": [f"{year_month}-" for year_month in year_months]}
        if months
        else None
    )
    return parse_lots(read_table(spark, data_dir, OFFICIAL_TABLE, mentions=mentions))


def read_official_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct `month_start` values in the official imports, scanning only the dates."""
    return read_lots(spark, data_dir).select("month_start").distinct()
