"""Market series that may drive imports: freight, exchange rate, ENSO index and prices."""

from __future__ import annotations

import logging
from collections.abc import Callable, Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    min_by,
    regexp_extract_all,
    size,
    struct,
    to_date,
    when,
)

from quaytally.functions.dates import (
    day_first_date,
    period_code_month,
    season_month,
    wall_time,
)
from quaytally.functions.numbers import finite_or_null, number
from quaytally.functions.text import split_csv_line, quoted
from quaytally.operators.frames import (
    with_pushdown_barrier,
    drop_incomplete,
    latest_per_key,
    literal_frame,
    union_all,
)
from quaytally.sources.responses import FETCH_ORDER, unpack_responses
from quaytally.sources.tables import SourceError, read_table

log = logging.getLogger(__name__)

FREIGHT_START_DATE = date(2020, 1, 1)
ENSO_FILE = "enso.txt"
PRICE_FILE = "prices.csv"

# The price sheet has four title lines, then its header, then a line of units.
PRICE_HEADER_LINE = 5
# Accepted date column headers, in order of preference.
DATE_HEADERS = ("Data", "data", "Date", "DATE")
# Maps each fertilizer price column to its header in the sheet.
PRICE_HEADERS = {
    "urea": "Urea",
    "dap": "DAP",
    "tsp": "TSP",
    "potash": "Potassium chloride **",
}


def freight_series(quotes: DataFrame, since: date = FREIGHT_START_DATE) -> DataFrame:
    """Return freight index closing prices in local wall-clock time, so quote dates don't shift."""
    series_df = quotes.select(
        wall_time("quote_time").alias("quoted_at"),
        finite_or_null("close_price").alias("freight"),
    )
    return drop_incomplete(series_df, "quoted_at").filter(to_date("quoted_at") >= since)


def parse_fx_records(responses: DataFrame) -> DataFrame:
    """Parse exchange rate API responses, flagging invalid responses and records in `problem`."""
    parsed_df = unpack_responses(responses, ["data", "valor"]).withColumns(
        {"rate_date": day_first_date("data"), "fx_rate": number("valor")}
    )
    problem_expr = """CASE WHEN problem IS NOT NULL THEN problem
                      WHEN rate_date IS NULL THEN 'unreadable day'
                      WHEN fx_rate IS NULL THEN 'unreadable rate' END"""
    return parsed_df.withColumn("problem", expr(problem_expr))


def filter_valid_rates(records_df: DataFrame) -> DataFrame:
    """Filter the output of `parse_fx_records` to rows with a non-null date and rate."""
    rates_df = records_df.select("rate_date", "fx_rate", *FETCH_ORDER)
    return drop_incomplete(rates_df, "rate_date", "fx_rate")


def latest_rates(rates: DataFrame) -> DataFrame:
    """Return the most recently fetched rate per day from the output of `filter_valid_rates`.

    Later responses supersede earlier ones.
    """
    return latest_per_key(rates, ["rate_date"], FETCH_ORDER)


def fx_series(responses: DataFrame) -> DataFrame:
    """Deduplicate overlapping API responses into one exchange rate per day."""
    return latest_rates(filter_valid_rates(parse_fx_records(responses)))


def parse_enso_lines(lines: DataFrame) -> DataFrame:
    """Parse the ENSO index file. `month_start` is null for non-data lines."""
    fields = regexp_extract_all("line_text", lit(r"[^ \t]+"), 0)
    fields_df = (
        lines.filter(col("file_name") == ENSO_FILE)
        .select("line_no", when(size(fields) == 4, fields).alias("fields"))
        .selectExpr(
            "line_no",
            "fields[0] AS season",
            "fields[1] AS year",
            "fields[3] AS anomaly",
        )
    )
    return fields_df.select(
        "line_no",
        season_month(col("season"), col("year")).alias("month_start"),
        "season",
        number("anomaly").alias("enso"),
    )


def enso_index(lines: DataFrame) -> DataFrame:
    """Return the monthly ocean temperature anomaly, keeping the first line of duplicate seasons."""
    first_record = min_by(struct("season", "enso"), "line_no").alias("first")
    monthly_df = (
        drop_incomplete(parse_enso_lines(lines), "month_start")
        .groupBy("month_start")
        .agg(first_record)
    )
    return monthly_df.select("month_start", "first.*")


def fertilizer_prices(
    lines: DataFrame, headers: Mapping[str, str] = PRICE_HEADERS
) -> DataFrame:
    """Parse the requested commodity price columns, keeping rows with a date and at least one price.

    Only the header line is collected, to resolve columns by name. Missing columns are null.
    """
    sheet_df = lines.filter(col("file_name") == PRICE_FILE)
    sheet_df = sheet_df.select(
        "line_no", split_csv_line(col("line_text")).alias("cells")
    )
    header_row = sheet_df.filter(col("line_no") == PRICE_HEADER_LINE).first()
    if header_row is None and not sheet_df.isEmpty():
        raise SourceError(f"{PRICE_FILE} has no header in line {PRICE_HEADER_LINE}.")
    columns = [name.strip() for name in header_row.cells] if header_row else [""]
    date_index = _find_date_column(columns)
    if missing_columns := [name for name in headers.values() if name not in columns]:
        log.warning(
            "%s lacks the columns %s; their prices are null.",
            PRICE_FILE,
            missing_columns,
        )

    indices = {
        date_index,
        *(columns.index(name) for name in headers.values() if name in columns),
    }
    cells_df = sheet_df.filter(col("line_no") > PRICE_HEADER_LINE + 1).selectExpr(
        "line_no",
        "string(NULL) AS no_cell",
        *(f"get(cells, {i}) AS cell_{i}" for i in indices),
    )
    prices_df = cells_df.select(
        "line_no",
        period_code_month(f"cell_{date_index}").alias("month_start"),
        *(
            number(
                f"cell_{columns.index(name)}" if name in columns else "no_cell"
            ).alias(price_column)
            for price_column, name in headers.items()
        ),
    )
    has_date_and_price = f"month_start IS NOT NULL AND coalesce({', '.join(map(quoted, headers))}) IS NOT NULL"
    return with_pushdown_barrier(prices_df, *prices_df.columns, keep=has_date_and_price)


def _find_date_column(columns: list[str]) -> int:
    for candidate in DATE_HEADERS:
        if candidate in columns:
            return columns.index(candidate)
    if columns[:1] == [""]:
        return 0
    raise SourceError(f"{PRICE_FILE} has no date column among {columns}.")


@dataclass(frozen=True)
class MarketFeed:
    """A raw table, the loader that parses it, and the time and driver columns of the result."""

    table: str
    load: Callable[[DataFrame], DataFrame]
    time: str
    drivers: tuple[str, ...]


MARKET_FEEDS = (
    MarketFeed("freight_quotes", freight_series, "quoted_at", ("freight",)),
    MarketFeed("fx_responses", fx_series, "rate_date", ("fx_rate",)),
    MarketFeed("market_lines", enso_index, "month_start", ("enso",)),
    MarketFeed("market_lines", fertilizer_prices, "month_start", tuple(PRICE_HEADERS)),
)
MARKET_DRIVERS = tuple(name for feed in MARKET_FEEDS for name in feed.drivers)


def load_market_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all market series in long format, with `day`, `driver` and `value` columns.

    All feeds are optional: a missing or unreadable feed is skipped with a warning.
    """
    reading_dfs = [literal_frame(spark, [], "day date, driver string, value double")]
    for feed in MARKET_FEEDS:
        try:
            series_df = feed.load(read_table(spark, data_dir, feed.table))
        except SourceError as error:
            log.warning("Going on without %s: %s", ", ".join(feed.drivers), error)
            continue
        day = to_date(feed.time).alias("day")
        reading_dfs.append(
            series_df.unpivot([day], list(feed.drivers), "driver", "value")
        )
    return union_all(reading_dfs)
