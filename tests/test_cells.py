"""Tests for parsing and formatting individual cell values."""

from datetime import date, datetime
from decimal import Decimal

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col

from quaytally.functions import dates, numbers, text
from quaytally.operators.frames import literal_frame

# Includes spaces, a dot, an accent and a backtick, all of which occur in spreadsheet headers.
COLUMN = "% DISC. `É`"


@pytest.fixture
def check(spark):
    def assert_outputs(column_fn, expected, input_type="string"):
        df = literal_frame(spark, [(cell,) for cell in expected], f"cell {input_type}")
        assert (
            dict(df.toDF(COLUMN).select("*", column_fn(COLUMN)).collect()) == expected
        )

    return assert_outputs


def on_column(func, *args):
    return lambda name: func(col(text.quoted(name)), *args)


def test_number(check):
    valid = {
        " 7 ": 7.0,
        "-2.5": -2.5,
        "1e3": 1000.0,
        "+.5": 0.5,
        "5.": 5.0,
        "1.000": 1.0,
    }
    invalid = [
        None,
        "",
        "NaN",
        "Infinity",
        "1e999",
        "7 MT",
        "1.000,50",
        "1d",
        "0x10",
        "7\n",
        "٧",
        ".",
    ]
    check(numbers.number, valid | dict.fromkeys(invalid))


def test_number_or_zero(check):
    check(
        numbers.number_or_zero,
        {"0.1": 0.1, "1e300": 1e300, "1e-30": 1e-30, "TBC": 0, None: 0},
    )


def test_exact_sum_preserves_precision_and_extreme_values(spark):
    cases = {
        (0.1, 0.2, -0.3): 0.0,
        (1e-10, 2e-10, -3e-10): 0.0,
        (123456789012.34, 0.01, -123456789012.35): 0.0,
        (1e15, 0.1, -1e15): 0.1,
        (1e15, 2.5): 1000000000000002.5,
        (1e300, 1.0): 1e300,
        (1e-30, 1e-30): 2e-30,
        (None,): 0.0,
    }
    rows = [(case, amount) for case, amounts in enumerate(cases) for amount in amounts]
    amounts_df = literal_frame(spark, rows, "case int, amount double")
    actual = sorted(
        amounts_df.groupBy("case").agg(numbers.exact_sum("amount")).collect()
    )
    assert [value for _, value in actual] == list(cases.values())


def test_exact_subtract_and_multiply_avoid_floating_point_error(spark):
    rows = [(100.005, 50.0), (0.1, 0.3), (2e20, 1e20), (3e-30, 0.0)]
    pairs_df = literal_frame(spark, rows, "a double, b double")
    actual = pairs_df.select(
        numbers.exact_subtract(col("a"), col("b")), numbers.exact_multiply("a", "b")
    ).collect()
    assert actual == [(50.005, 5000.25), (-0.2, 0.03), (1e20, 2e40), (3e-30, 0.0)]


def test_local_number(check):
    check(
        numbers.local_number,
        {"1.000,50": 1000.5, "1,5": 1.5, "1.000": 1000.0, "12,5%": None},
    )


def test_rounding_is_half_to_even(check):
    check(
        on_column(numbers.rounded, 2),
        {0.125: 0.12, -0.125: -0.12, 2.675: 2.68},
        "double",
    )
    check(
        on_column(numbers.rounded, 4), {3 / 20000: 0.0002, 5 / 20000: 0.0002}, "double"
    )
    ties = {Decimal("0.125"): 0.12, Decimal("0.135"): 0.14}
    check(on_column(numbers.reported_tonnes), ties, "decimal(4,3)")


def test_number_formats(check):
    check(on_column(numbers.percent_text), {0.12341: "12.34%", 0.0: "0.00%"}, "double")
    check(on_column(numbers.dotted_text), {1234.561: "1.234.56", 5.0: "5.00"}, "double")


def test_readable_date(check):
    valid = dict.fromkeys(["2026-05-01", " 2026-05-01 23:59:59 "], date(2026, 5, 1))
    invalid = [
        "2026-02-30",
        "2026-5-1",
        "2026-05-01 24:00:00",
        "05/01/2026",
        "0000-01-01",
        "2026",
        None,
    ]
    check(dates.readable_date, valid | dict.fromkeys(invalid))


def test_mixed_date_parses_month_first_with_day_first_fallback(check):
    valid = {
        "05/06/2026": date(2026, 5, 6),
        " 5/13/2026 ": date(2026, 5, 13),
        "13/05/2026": date(2026, 5, 13),
        "2026-05-01 00:00:00": date(2026, 5, 1),
    }
    check(
        dates.mixed_date,
        valid | dict.fromkeys(["2/30/2026", "30/2/2026", "5/6/26", "x", None]),
    )


def test_day_first_and_period_code_formats(check):
    check(
        dates.day_first_date,
        {"01/02/2024": date(2024, 2, 1), "30/02/2024": None, "1/2/24": None},
    )
    check(
        dates.period_code_month,
        {"1960M01": date(1960, 1, 1), "2025M13": None, "2025": None},
    )


def test_wall_time_drops_utc_offset(check):
    expected = datetime(2020, 1, 31, 21)
    check(
        dates.wall_time,
        {"2020-01-31 21:00:00-05:00": expected, "2020-01-31": None, "NaT": None},
    )


def test_name_and_text_normalization(check):
    check(
        text.clean_name, {" são brás ": "SÃO BRÁS", " ": None, "\ta": "\tA", None: None}
    )
    check(on_column(text.tidy), {" a\u00a0\r\n b\u2003": "a b", "\n": ""})
    check(on_column(text.stripped), {"\n a  b\u00a0": "a  b", " ": ""})
    check(
        on_column(text.safe_file_name),
        {"GRANÉIS (31.05/26) - _ ": "GRANÉIS 310526 - _"},
    )


def test_week_stamp_uses_thursday_of_iso_week():
    assert {dates.week_stamp(date(2026, 6, day)) for day in range(8, 15)} == {
        "11-06-2026"
    }
    assert dates.week_stamp(date(2027, 1, 2)) == "31-12-2026"


def test_trailing_single_day_chunk_requires_inclusive_end():
    january = (date(2026, 1, 1), date(2026, 1, 31))
    start, end = date(2026, 1, 1), date(2026, 2, 1)
    assert dates.split_date_range(start, end, 1) == [january]
    assert dates.split_date_range(start, end, 1, inclusive_end=True) == [
        january,
        (end, end),
    ]


@given(
    st.lists(st.dates(date(2020, 1, 1), date(2030, 1, 1)), min_size=2),
    st.sampled_from([1, 6]),
)
def test_date_chunks_cover_range_without_gaps_or_overlaps(days, months):
    chunks = dates.split_date_range(min(days), max(days), months, inclusive_end=True)
    assert (chunks[0][0], chunks[-1][1]) == (min(days), max(days))
    assert all((curr[0] - prev[1]).days == 1 for prev, curr in zip(chunks, chunks[1:]))
