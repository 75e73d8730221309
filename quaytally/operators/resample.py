"""Resample irregular time series to a regular frequency.

Raw rows only pass through a `groupBy` with partial aggregation. Later per-series sorts and
collections see one row per period, so their size is bounded by the date range, not the data volume.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    array_append,
    array_max,
    arrays_zip,
    avg,
    broadcast,
    coalesce,
    col,
    collect_list,
    date_add,
    datediff,
    explode,
    first,
    inline,
    last,
    last_day,
    lead,
    lit,
    month,
    sequence,
    size,
    sort_array,
    struct,
    to_date,
    trunc,
    when,
    year,
)

from quaytally.functions.numbers import ratio
from quaytally.operators.frames import drop_incomplete, repartition_for_parallelism


@dataclass(frozen=True)
class Frequency:
    """A calendar frequency defined by a whole number of either months or days."""

    unit: str
    months: int = 0
    days: int = 0

    def start(self, time_col: Column | str) -> Column:
        """Truncate a date or timestamp to the first day of its period."""
        day = to_date(time_col)
        return day if self.unit == "day" else trunc(day, self.unit)

    def shift(self, start: Column, periods: Column) -> Column:
        """Shift a period start date forward by the given number of periods."""
        if self.months:
            return add_months(start, periods * self.months)
        return date_add(start, periods * self.days)

    def between(self, start: Column, end: Column) -> Column:
        """Return the number of periods between two period start dates."""
        if self.months:
            months = (year(end) - year(start)) * 12 + month(end) - month(start)
            return (months / self.months).cast("int")
        return (datediff(end, start) / self.days).cast("int")


DAILY = Frequency("day", days=1)
WEEKLY = Frequency("week", days=7)
MONTHLY = Frequency("month", months=1)
QUARTERLY = Frequency("quarter", months=3)
YEARLY = Frequency("year", months=12)
FREQUENCIES = {freq.unit: freq for freq in (DAILY, WEEKLY, MONTHLY, QUARTERLY, YEARLY)}


def collect_series_points(
    df: DataFrame, keys: Sequence[str], time_col: str
) -> DataFrame:
    """Collect each series into one row with a time-ordered `points` array."""
    measures = [column for column in df.columns if column not in (*keys, time_col)]
    points = sort_array(collect_list(struct(time_col, *measures)))
    return df.groupBy(*keys).agg(points.alias("points"))


def fill_gaps(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    zero: Sequence[str] = (),
    frequency: Frequency = MONTHLY,
    end_together: bool = False,
) -> DataFrame:
    """Insert each series' missing periods, with 0 in the `zero` columns and null in the rest.

    `df` must have at most one row per series and period. Each series spans its own first to last
    period or, with `end_together`, extends to the latest period across all series.
    """
    measures = [column for column in df.columns if column not in (*keys, time_col)]
    series = collect_series_points(
        repartition_for_parallelism(df, keys), keys, time_col
    )
    period_starts = col("points")[time_col]
    last_period = array_max(period_starts)
    if end_together:
        # This subquery reuses the main plan's shuffles, so the source is scanned once.
        last_period = series.select(F.max(last_period)).scalar()
    # Each point expands to the periods from its own up to, but excluding, the next point's.
    span_ends = array_append(
        F.slice(period_starts, 2, size(period_starts)),
        frequency.shift(last_period, lit(1)),
    )
    points_with_ends = series.select(
        *keys, col("points").alias("point"), span_ends.alias("until")
    )
    spans = points_with_ends.select(*keys, inline(arrays_zip("point", "until")))
    start = col("point")[time_col]
    offset = col("step")
    offsets = sequence(lit(0), frequency.between(start, col("until")) - 1)
    filled_cols = [
        when(offset == 0, col("point")[name])
        .otherwise(0 if name in zero else None)
        .alias(name)
        for name in measures
    ]
    return spans.select(*keys, "point", explode(offsets).alias("step")).select(
        *keys, frequency.shift(start, offset).alias(time_col), *filled_cols
    )


def resample(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    aggregates: Mapping[str, Column],
    zero: Sequence[str] = (),
    frequency: Frequency = MONTHLY,
) -> DataFrame:
    """Aggregate each series by period and fill gaps; `time_col` becomes the period start date.

    List sums and counts in `zero`: they should be 0 in an empty period, whereas means stay null.
    """
    grouped = drop_incomplete(df, time_col).groupBy(
        *keys, frequency.start(time_col).alias(time_col)
    )
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return fill_gaps(grouped.agg(*agg_exprs), keys, time_col, zero, frequency)


def forward_backward_fill(
    df: DataFrame, keys: Sequence[str], time_col: str, columns: Sequence[str]
) -> DataFrame:
    """Forward-fill nulls within each series, then backfill any leading nulls."""
    series_window = Window.partitionBy(*keys).orderBy(time_col)
    expanding_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    # Only leading nulls remain after a forward fill, so backfill with the first non-null value.
    unbounded_window = series_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {
            column: coalesce(
                last(column, True).over(expanding_window),
                first(column, True).over(unbounded_window),
            )
            for column in columns
        }
    )


def expand_monthly_to_periods(
    monthly: DataFrame, frequency: Frequency, first_month_only: Column
) -> DataFrame:
    """Repeat monthly readings (`day` is the month start) for every period overlapping the month.

    Rows where `first_month_only` is true are repeated only for periods that start in that month.
    """
    first_period = frequency.start("day")
    last_period = frequency.start(last_day("day"))
    exploded = monthly.select(
        "*", explode(sequence(lit(0), frequency.between(first_period, last_period)))
    )
    period_start = frequency.shift(first_period, col("col"))
    filtered = exploded.filter(~first_month_only | (period_start >= col("day")))
    return filtered.withColumn("day", period_start).drop("col")


def align_drivers(
    base: DataFrame,
    readings: DataFrame,
    time_col: str,
    driver_names: Sequence[str],
    ratios: Mapping[str, tuple[str, str]] | None = None,
    frequency: Frequency = MONTHLY,
) -> DataFrame:
    """Left-join per-period means of market drivers of any frequency to one gapless base series.

    `readings` has the columns `day`, `driver` and `value`; each of `driver_names` is pivoted to a
    column. `ratios` adds ratios of driver pairs, computed before nulls are filled. The output has
    only the periods in `base`, and nulls are filled from those periods only.
    """
    driver_means = readings.groupBy(frequency.start("day").alias(time_col)).agg(
        *(
            avg(when(col("driver") == name, col("value"))).alias(name)
            for name in driver_names
        )
    )
    ratio_cols = {
        name: ratio(col(a), col(b)) for name, (a, b) in (ratios or {}).items()
    }
    # Safe to broadcast: the means have one row per period.
    joined = base.join(broadcast(driver_means), time_col, "left").withColumns(
        ratio_cols
    )
    return forward_backward_fill(joined, [], time_col, [*driver_names, *ratio_cols])


def extend_calendar(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    periods: int,
    hold: Sequence[str] = (),
    frequency: Frequency = MONTHLY,
) -> DataFrame:
    """Append future periods to each series, numbered by `horizon` (0 for historical rows).

    Columns in `hold` carry the series' last value forward; other measures are null in the new rows.
    """
    is_last = lead(time_col).over(Window.partitionBy(*keys).orderBy(time_col)).isNull()
    with_max_horizon = df.withColumn("horizon", when(is_last, periods).otherwise(0))
    exploded = with_max_horizon.withColumn(
        "horizon", explode(sequence(lit(0), "horizon"))
    )
    horizon = col("horizon")
    history_only_cols = {
        column: when(horizon == 0, col(column))
        for column in df.columns
        if column not in (*keys, time_col, *hold)
    }
    return exploded.withColumns(
        {time_col: frequency.shift(col(time_col), horizon), **history_only_cols}
    )
