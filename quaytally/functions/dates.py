"""Date parsing for string columns, and calendar arithmetic.

Parsers are strict: invalid dates and unsupported formats return null. None of them depends on the
session time zone.
"""

from __future__ import annotations

import calendar
from datetime import date, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    expr,
    lit,
    make_date,
    regexp_extract,
    substring,
    when,
)

from quaytally.functions.text import quoted

# Three-month season codes (month initials), ordered by middle month starting with January.
SEASON_CODES = (
    "DJF",
    "JFM",
    "FMA",
    "MAM",
    "AMJ",
    "MJJ",
    "JJA",
    "JAS",
    "ASO",
    "SON",
    "OND",
    "NDJ",
)

_YEAR_PATTERN = r"(?!0000)\d\d\d\d"
_DATE_PATTERN = rf"{_YEAR_PATTERN}-\d\d-\d\d"
_TIME_PATTERN = r"(?:[01]\d|2[0-3]):[0-5]\d:[0-5]\d"


def _iso_date_sql(col_sql: str) -> str:
    return rf"IF({col_sql} RLIKE r'^ *+{_DATE_PATTERN}(?: {_TIME_PATTERN})?+ *+\z', try_cast({col_sql} AS DATE), NULL)"


def readable_date(column: str) -> Column:
    """Parse 'yyyy-MM-dd' as a date, allowing surrounding spaces and an optional time of day."""
    return expr(_iso_date_sql(quoted(column)))


def mixed_date(column: str) -> Column:
    """Like `readable_date`, but also parse 'M/d/yyyy', falling back to 'd/M/yyyy'."""
    col_sql = quoted(column)
    first_part = f"substring_index(ltrim({col_sql}), '/', 1)"
    second_part = f"substring_index(substring_index({col_sql}, '/', 2), '/', -1)"
    year = f"substring_index(rtrim({col_sql}), '/', -1)"
    return expr(rf"""CASE
            WHEN NOT contains({col_sql}, '/') THEN {_iso_date_sql(col_sql)}
            WHEN {col_sql} RLIKE r'^ *+\d\d?+/\d\d?+/{_YEAR_PATTERN} *+\z' THEN try_cast(
                IF(try_cast({first_part} AS INT) <= 12,
                   concat_ws('-', {year}, {first_part}, {second_part}),
                   concat_ws('-', {year}, {second_part}, {first_part})) AS DATE)
        END""")


def day_first_date(column: str) -> Column:
    """Parse 'dd/MM/yyyy' as a date."""
    return _parse_date_with_pattern(
        column, rf"^ *(\d\d)/(\d\d)/({_YEAR_PATTERN}) *\z", "$3-$2-$1"
    )


def period_code_month(column: str) -> Column:
    """Parse a month code such as '2020M01' as the first day of that month."""
    return _parse_date_with_pattern(
        column, rf"^ *({_YEAR_PATTERN})M(\d\d) *\z", "$1-$2-01"
    )


def _parse_date_with_pattern(column: str, pattern: str, iso_replacement: str) -> Column:
    col_sql = quoted(column)
    iso_sql = f"regexp_replace({col_sql}, r'{pattern}', '{iso_replacement}')"
    return expr(f"IF({col_sql} RLIKE r'{pattern}', try_cast({iso_sql} AS DATE), NULL)")


def season_month(season: Column, year: Column) -> Column:
    """Return the first day of a season's middle month from its code and four-digit year string."""
    month_no = array_position(lit(list(SEASON_CODES)), season).cast("int")
    is_valid = (month_no > 0) & year.rlike(rf"^{_YEAR_PATTERN}\z")
    return when(is_valid, make_date(year.try_cast("int"), month_no, lit(1)))


def wall_time(column: str) -> Column:
    """Parse 'yyyy-MM-dd HH:mm:ss' as a local `timestamp_ntz`, discarding any UTC offset."""
    pattern = rf"^ *({_DATE_PATTERN} {_TIME_PATTERN})(?:[+-]\d\d:\d\d)? *\z"
    return regexp_extract(quoted(column), pattern, 1).try_cast("timestamp_ntz")


def month_label(date_col: Column) -> Column:
    """Format a date as 'yyyy-MM'."""
    return substring(date_col.cast("string"), 1, 7)


def month_index(date_col: Column | str) -> Column:
    """Convert a date to a sequential month index, for computing differences in months."""
    return F.year(date_col) * 12 + F.month(date_col)


def add_months(day: date, months: int) -> date:
    """Add `months` to a date, clamping to the last day of the target month."""
    year, month = divmod(day.year * 12 + day.month - 1 + months, 12)
    return date(year, month + 1, min(day.day, calendar.monthrange(year, month + 1)[1]))


def week_position_date(day: date) -> date:
    """Return the Thursday of the date's ISO week, when agents report their cargoes."""
    year, week, _ = day.isocalendar()
    return date.fromisocalendar(year, week, 4)


def week_stamp(day: date) -> str:
    """Return the label for the date's week: its Thursday formatted as 'dd-MM-yyyy'."""
    return f"{week_position_date(day):%d-%m-%Y}"


def split_date_range(
    start: date, end: date, months: int, inclusive_end: bool = False
) -> list[tuple[date, date]]:
    """Split a date range into contiguous (first day, last day) chunks of `months` months.

    A trailing chunk containing only the end date is omitted unless `inclusive_end` is set.
    """
    if months < 1 or start > end:
        raise ValueError(f"Cannot cut {start} to {end} into pieces of {months} months.")
    one_day = timedelta(days=1)
    latest_start = end if inclusive_end else end - one_day
    starts = [start]
    while (next_start := add_months(starts[-1], months)) <= latest_start:
        starts.append(next_start)
    return [
        (first_day, min(add_months(first_day, months) - one_day, end))
        for first_day in starts
    ]
