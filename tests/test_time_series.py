"""Tests for resampling, gap filling, feature engineering and train/test splits."""

from datetime import date

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col

from quaytally.functions.dates import add_months
from quaytally.operators import features, resample, splits
from quaytally.operators.frames import literal_frame
from quaytally.plans.market import market_feature_names, market_feature_table
from tests.support import collect_rows


@pytest.fixture
def series(spark):
    def make_series(*values):
        rows = [
            ("k", add_months(date(2020, 1, 1), offset), value)
            for offset, value in enumerate(values)
        ]
        return literal_frame(spark, rows, "key string, month date, y double")

    return make_series


def collect_column(df, column):
    return [value for _, value in collect_rows(df, "month", column)]


@pytest.mark.parametrize(
    ("frequency", "periods", "first"),
    [
        (resample.DAILY, 187, date(2023, 9, 30)),
        (resample.WEEKLY, 28, date(2023, 9, 25)),
        (resample.MONTHLY, 8, date(2023, 9, 1)),
        (resample.QUARTERLY, 4, date(2023, 7, 1)),
        (resample.YEARLY, 2, date(2023, 1, 1)),
    ],
)
def test_empty_period_has_zero_sum_and_null_mean(spark, frequency, periods, first):
    rows = [
        (date(2023, 9, 30), 1.0),
        (date(2023, 9, 30), 3.0),
        (date(2024, 4, 3), 5.0),
        (None, 9.0),
    ]
    daily_df = literal_frame(spark, rows, "day date, y double")
    aggregates = {"sum": F.sum("y"), "mean": avg("y")}
    result = collect_rows(
        resample.resample(daily_df, [], "day", aggregates, ["sum"], frequency)
    )
    assert result[0][0] == first and len({row[0] for row in result}) == periods
    assert [row[1:] for row in result] == [
        (4.0, 2.0),
        *[(0.0, None)] * (periods - 2),
        (5.0, 5.0),
    ]


def test_nulls_are_forward_filled_then_backward_filled(series):
    filled_df = resample.forward_backward_fill(
        series(None, 1, None, 3, None), ["key"], "month", ["y"]
    )
    assert collect_column(filled_df, "y") == [1, 1, 1, 3, 3]


def test_extend_calendar_forward_fills_only_hold_columns(series):
    history_df = series(1, 2).withColumn("driver", col("y") * 10)
    extended_df = resample.extend_calendar(
        history_df, ["key"], "month", 2, hold=["driver"]
    )
    assert collect_rows(extended_df, "month", "y", "driver", "horizon")[1:] == [
        (date(2020, 2, 1), 2, 20, 0),
        (date(2020, 3, 1), None, 20, 1),
        (date(2020, 4, 1), None, 20, 2),
    ]


def test_rolling_mean_requires_full_window(series):
    features_df = features.with_lag_features(
        series(1, 2, 3, None, 5, 6, 7), ["key"], "month", "y"
    )
    assert collect_column(features_df, "mean_3") == [
        None,
        None,
        None,
        2,
        None,
        None,
        None,
    ]


def test_lag_features_do_not_leak_current_or_future_values(series):
    def collect_initial_features(*values):
        features_df = features.with_lag_features(series(*values), ["key"], "month", "y")
        return collect_rows(features_df, "month", *features.lag_feature_names())[:15]

    assert collect_initial_features(*range(14), 14, 15) == collect_initial_features(
        *range(14), 999, -999
    )


def test_high_season_respects_fit_cutoff(series):
    monthly_df = series(*[9] * 6, *[1] * 6, *[0] * 6, *[99] * 6)
    for fit_until, expected_flags in (
        (None, [0] * 6 + [1] * 6),
        (date(2020, 12, 1), [1] * 6 + [0] * 6),
    ):
        flagged_df = features.with_high_season(
            monthly_df, ["key"], "month", "y", fit_until
        )
        assert collect_column(flagged_df, "high_season") == expected_flags * 2


def test_feature_names_match_table_columns_except_month_and_target(spark, empty_dir):
    columns = market_feature_table(spark, empty_dir).columns
    excluded_columns = ["month_start", "volume_total", "month_no"]
    assert market_feature_names() == [
        name for name in columns if name not in excluded_columns
    ]


def test_train_fraction_is_interpreted_as_exact_decimal(series):
    train_df, test_df = splits.train_test_split(
        series(*range(100)), ["key"], "month", 0.29
    )
    assert (collect_column(train_df, "y"), collect_column(test_df, "y")) == (
        list(range(29)),
        list(range(29, 100)),
    )
    with pytest.raises(ValueError, match="training share"):
        splits.with_split(series(1), ["key"], "month", 80)


def test_folds_are_equal_sized_and_aligned_to_series_end(series):
    folds_df = splits.compute_fold_bounds(series(*range(11)), ["key"], "month", folds=3)
    assert collect_column(folds_df, "fold_no") == [0, 0, 0, 0, 0, 1, 1, 2, 2, 3, 3]
    assert splits.compute_fold_bounds(
        series(1, 2, 3), ["key"], "month", folds=3
    ).isEmpty()
