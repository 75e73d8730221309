"""Streaming jobs for weather API responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    inline,
    struct,
    to_date,
    trunc,
)

from quaytally.functions.numbers import exact_sum
from quaytally.operators.frames import drop_incomplete, latest_per_key
from quaytally.operators.linking import with_run_start
from quaytally.session import resolve_output_folder
from quaytally.sinks.merge_table import MergeTable
from quaytally.sources.rain import RAIN_TABLE, rain_records, get_skipped_responses
from quaytally.sources.responses import FETCH_ORDER
from quaytally.sources.tables import stream_table
from quaytally.streaming.runner import run_batches

# Maximum gap between wet hours in the same spell. Cargo hatches stay closed during gaps this short.
SPELL_GAP = "3 HOURS"

_HOUR_KEYS = ["station", "rain_date", "hour_no"]


def stream_rain_hourly_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Upsert the most recently fetched reading per station and hour, regardless of arrival order.

    Invalid responses go to a quarantine table instead of failing the stream. Each response is
    parsed once for both tables.
    """
    output_dir = resolve_output_folder(spark, output_dir)
    path = f"{output_dir}/rain_hourly"
    hourly_table = MergeTable(spark, path, "month_start", sort_by=_HOUR_KEYS)
    quarantine_table = MergeTable(spark, f"{output_dir}/rain_unusable", "batch_no")

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        quarantine_table.append(
            get_skipped_responses(batch_df.select("skipped.*")), batch_no
        )
        readings = drop_incomplete(
            batch_df.select("reading.*"), "rain_date", "hour_no"
        ).select(
            *_HOUR_KEYS,
            *FETCH_ORDER,
            "rain_mm",
            trunc("rain_date", "month").alias("month_start"),
        )
        hourly_table.merge(
            readings, lambda df: latest_per_key(df, _HOUR_KEYS, FETCH_ORDER), batch_no
        )

    responses = stream_table(
        spark, data_dir, RAIN_TABLE, files_per_batch=files_per_batch
    )
    # Cache the batch as one struct per output table: encoding each column separately for the cache
    # costs more than re-parsing the responses.
    reading = struct(*_HOUR_KEYS, *FETCH_ORDER, "rain_mm").alias("reading")
    skipped = expr("IF(problem IS NULL, NULL, struct(*)) AS skipped")
    run_batches(rain_records(responses).select(reading, skipped), path, upsert_batch)
    return hourly_table.read().select(*_HOUR_KEYS, "rain_mm", "response_id")


def stream_rain_spells(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain each station's wet spells, the periods when fertilizer can't be unloaded.

    An hour is wet if any response reports rain for it, and the maximum amount is used. Each spell
    stores its hourly readings, so a late response can extend it or merge it with the next spell.
    """
    path = f"{resolve_output_folder(spark, output_dir)}/rain_spells"
    spells_table = MergeTable(
        spark, path, "month_start", sort_by=["station", "first_hour"]
    )

    def upsert_batch(batch_df: DataFrame, batch_no: int) -> None:
        # Merging takes the maximum per hour, so replaying a batch is idempotent.
        affected_months = _get_affected_months(spells_table, batch_df)
        if affected_months:
            batch_df = batch_df.unionByName(
                spells_table.read(affected_months).select("station", inline("hours"))
            )
        spells_table.replace_partitions(_group_wet_spells(batch_df), affected_months)

    responses = stream_table(
        spark, data_dir, RAIN_TABLE, files_per_batch=files_per_batch
    )
    readings = drop_incomplete(
        rain_records(responses), "rain_mm", "rain_date", "hour_no"
    )
    wet_hours = readings.filter("rain_mm > 0").selectExpr(
        "station",
        "CAST(rain_date AS timestamp_ntz) + make_dt_interval(0, hour_no) AS hour",
        "rain_mm",
    )
    run_batches(wet_hours, path, upsert_batch)
    return spells_table.read().drop("hours", "month_start")


def _group_wet_spells(wet_hours: DataFrame) -> DataFrame:
    """Deduplicate wet hours and sessionize them into spells, with start month as the partition key."""
    deduplicated = wet_hours.groupBy("station", "hour").agg(
        F.max("rain_mm").alias("rain_mm")
    )
    return (
        with_run_start(deduplicated, ["station"], "hour", SPELL_GAP)
        .groupBy("station", col("run_start").alias("first_hour"))
        .agg(
            F.max("hour").alias("last_hour"),
            count("*").alias("wet_hours"),
            exact_sum("rain_mm").alias("rain_mm"),
            collect_list(struct("hour", "rain_mm")).alias("hours"),
        )
        .withColumn("month_start", trunc(to_date("first_hour"), "month"))
    )


def _get_affected_months(spells_table: MergeTable, wet_hours: DataFrame) -> set[str]:
    """Return the month partitions to recompute for a batch of wet hours.

    Includes the batch's months and the start months of stored spells within `SPELL_GAP` of them.
    """
    if not spells_table.partitions():
        return set()
    months = spells_table.partitions_of(
        wet_hours.selectExpr("trunc(date(hour), 'month') AS month_start")
    )
    if not months:
        return set()
    overlap_filters = [
        f"""last_hour >= TIMESTAMP_NTZ '{month}' - INTERVAL {SPELL_GAP}
            AND first_hour < TIMESTAMP_NTZ '{month}' + INTERVAL 1 MONTH + INTERVAL {SPELL_GAP}"""
        for month in months
    ]
    return months | spells_table.partitions_of(
        spells_table.read().filter(" OR ".join(overlap_filters))
    )
