"""Queries on crop estimates, which set an upper bound on fertilizer demand."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, max_by

from quaytally.functions.numbers import finite_or_null, ratio
from quaytally.sources.tables import read_table

CROPS_TABLE = "crop_estimates"
SEASON_KEY = ("region_id", "crop", "season_year")


def planted_area_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each season's latest planted area estimate and its relative year-over-year change."""
    latest_estimates = (
        read_table(spark, data_dir, CROPS_TABLE)
        .filter(finite_or_null("planted_area").isNotNull())
        .groupBy(*SEASON_KEY)
        .agg(max_by("planted_area", "survey_no").alias("planted_area"))
    )
    crop_window = Window.partitionBy("region_id", "crop").orderBy("season_year")
    previous_area = F.max("planted_area").over(crop_window.rangeBetween(-1, -1))
    area_change = ratio(col("planted_area"), col("previous_area")) - 1
    return latest_estimates.withColumn("previous_area", previous_area).withColumn(
        "area_change", area_change
    )
