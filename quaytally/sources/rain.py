"""Weather API responses: hourly rainfall, requested per station and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank, when

from quaytally.functions.dates import readable_date
from quaytally.functions.numbers import number_or_zero, exact_sum
from quaytally.sources.responses import unpack_responses

RAIN_TABLE = "rain_responses"

# API field names for a record's date, hour and rainfall in millimetres.
DAY_FIELD = "DT_MEDICAO"
HOUR_FIELD = "HR_MEDICAO"
RAIN_FIELD = "CHUVA"

_RESPONSE_COLUMNS = [
    "response_id",
    "station",
    "port",
    "start_day",
    "end_day",
    "fetched_at",
    "http_status",
]


def rain_records(responses_df: DataFrame) -> DataFrame:
    """Parse responses into one row per record, with `rain_date`, `hour_no` and `rain_mm`.

    Invalid dates and hours become null, and invalid rainfall defaults to 0. An invalid response
    produces a single row with `problem` set.
    """
    fields = [DAY_FIELD, HOUR_FIELD, RAIN_FIELD]
    valid_hours = [f"{hour:02d}00" for hour in range(24)]
    hour = col(HOUR_FIELD)
    parsed_columns = {
        "rain_date": readable_date(DAY_FIELD),
        "hour_no": when(hour.isin(valid_hours), hour.substr(1, 2).try_cast("int")),
        "rain_mm": number_or_zero(RAIN_FIELD),
    }
    return (
        unpack_responses(responses_df, fields).withColumns(parsed_columns).drop(*fields)
    )


def aggregate_responses_by_day(responses_df: DataFrame) -> DataFrame:
    """Aggregate to one row per response and `rain_date`, with `readings`, `rain_mm` and `peak_mm`.

    Every response produces at least one row, which may have a null `rain_date`.
    """
    return (
        rain_records(responses_df)
        .groupBy(*_RESPONSE_COLUMNS, "problem", "excerpt", "rain_date")
        .agg(
            count("*").alias("readings"),
            exact_sum("rain_mm").alias("rain_mm"),
            F.max("rain_mm").alias("peak_mm"),
        )
    )


def get_latest_valid_days(daily_df: DataFrame) -> DataFrame:
    """Return the rows with a non-null date from each request's latest valid response.

    Expects the output of `aggregate_responses_by_day`. Failed retries never replace valid data.
    """
    request_window = Window.partitionBy("station", "start_day").orderBy(
        desc("fetched_at"), desc("response_id")
    )
    # Spark also applies the rank limit before the shuffle, so heavy retries don't cause skew.
    ranked_df = daily_df.filter("problem IS NULL").withColumn(
        "rank", rank().over(request_window)
    )
    return ranked_df.filter("rank = 1 AND rain_date IS NOT NULL").drop(
        "rank", "problem", "excerpt"
    )


def get_skipped_responses(records_df: DataFrame) -> DataFrame:
    """Return the invalid responses with a rejection reason and a payload excerpt.

    Expects the output of `rain_records` or `aggregate_responses_by_day`.
    """
    skipped_df = records_df.filter("problem IS NOT NULL")
    return skipped_df.select(
        *_RESPONSE_COLUMNS, col("problem").alias("reason"), "excerpt"
    )
