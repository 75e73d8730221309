"""Tests for time series and market driver queries, using small inputs with hand-computed results."""

import json
from datetime import date, datetime
from pathlib import Path

import pytest

from quaytally.jobs.features import market_features_by_frequency, market_features_job
from quaytally.plans import backtests, forecasts, lag_models, market, series, signals
from quaytally.sinks.outputs import Output
from tests.support import (
    make_market_lines,
    make_fx_response,
    make_lineup_row,
    make_lot,
    make_monthly_lots,
    make_price_sheet,
    collect_rows,
)


def make_quote(day, close_price):
    return {"quote_time": f"{day} 21:00:00-05:00", "close_price": close_price}


def test_monthly_mean_is_null_for_months_without_values(spark, tables):
    quotes = [
        make_quote("2020-01-02", 1.0),
        make_quote("2020-01-02", 1.0),
        make_quote("2020-01-31", 4.0),
    ]
    data_dir = tables(freight_quotes=[*quotes, make_quote("2020-03-01", None)])
    assert collect_rows(market.driver_monthly_means(spark, data_dir)) == [
        ("freight", date(2020, 1, 1), 3, 2.0),
        ("freight", date(2020, 2, 1), 0, None),
        ("freight", date(2020, 3, 1), 0, None),
    ]


def test_monthly_drivers_are_resampled_to_weeks_before_computing_relative_prices(
    spark, tables
):
    data_dir = tables(
        official_imports=[
            make_lot(volume=1, day="2020-01-22"),
            make_lot(volume=2, day="2020-02-09"),
        ],
        fx_responses=[
            make_fx_response(("20/01/2020", 2), ("27/01/2020", 4), ("03/02/2020", 5))
        ],
        market_lines=make_price_sheet(",Urea", "2020M01,100", "2020M02,200")
        + make_market_lines("enso.txt", "DJF 2020 0 0.5", "JFM 2020 0 -1"),
    )
    result_df = market.weekly_market_drivers(spark, data_dir)
    assert collect_rows(
        result_df, "week_start", "volume_total", "enso", "urea", "urea_rel"
    ) == [
        (date(2020, 1, 20), 1.0, 0.5, 100.0, 50.0),
        (date(2020, 1, 27), 0.0, 0.5, 150.0, 37.5),
        (date(2020, 2, 3), 2.0, -1.0, 200.0, 40.0),
    ]


def test_quarterly_features_with_custom_lags_and_windows(spark, tables, out, caplog):
    data_dir = tables(
        official_imports=[
            make_lot(volume=3, day="2020-02-01"),
            make_lot(volume=7, day="2020-07-01"),
        ],
        market_lines=make_price_sheet(",Urea", "2020M04,1", "2020M06,2", "2020M06,2")
        + make_market_lines(
            "enso.txt", "DJF 2020 0 0.5", "JFM 2020 0 9", "JJA 2020 0 -1"
        ),
    )
    result_df = market_features_job(
        spark, data_dir, out, frequency="quarter", lags=[1], windows=[2]
    )
    values = {}
    for *_, variable, feature, value in collect_rows(result_df):
        values.setdefault(f"{variable} {feature}", []).append(value)
    assert len(values) == 12 + 4 * 2
    assert values["volume_total lag_1"] == [None, 3.0, 0.0]
    assert values["volume_total mean_2"] == [None, None, 1.5]
    assert values["enso value"] == [0.5, 0.5, -1.0]
    assert values["urea value"] == [1.666667] * 3
    assert values["freight lag_1"] == values["urea_rel value"] == [None] * 3
    assert "without values of freight, fx_rate, dap" in caplog.text

    output_dir = Path(
        Output(spark, f"{out}/market_features/frequency=quarter").current().folder
    )
    feature_names = json.loads((output_dir / "features.json").read_text())
    assert len(feature_names) == 8 and feature_names[:2] == [
        "volume_total_lag_1",
        "volume_total_mean_2",
    ]
    assert (
        spark.read.csv(str(output_dir / "aligned"), header=True)
        .select("urea_rel")
        .count()
        == 3
    )
    with pytest.raises(ValueError, match="lags and windows from 1"):
        market_features_job(spark, data_dir, out, lags=[0])


def test_features_by_frequency_cover_every_day_quarter_and_year(spark, tables):
    lots = [make_lot(volume=30, day="2019-12-31"), make_lot(day="2020-03-01")]
    result_df = market_features_by_frequency(spark, tables(official_imports=lots))
    volume_features_df = result_df.filter(
        "variable = 'volume_total' AND feature <> 'value' AND feature_value > 0"
    )
    assert collect_rows(volume_features_df.drop("variable")) == [
        ("day", date(2020, 1, 30), "mean_30", 1.0),
        ("day", date(2020, 2, 29), "lag_60", 30.0),
        ("quarter", date(2020, 1, 1), "lag_1", 30.0),
        ("year", date(2020, 1, 1), "lag_1", 30.0),
    ]


def test_month_equal_to_median_is_high_season(spark, tables):
    lots = make_monthly_lots([1, None, 5, 2]) + make_monthly_lots(
        [None, 3, 3, 1], "SAM"
    )
    result_df = series.high_season_months(spark, tables(official_imports=lots))
    assert collect_rows(
        result_df, "product", "month_no", "mean_tonnes", "median_tonnes", "high_season"
    ) == [
        *(("MOP", 1, 1.0, 1.5, 0), ("MOP", 2, 0.0, 1.5, 0)),
        *(("MOP", 3, 5.0, 1.5, 1), ("MOP", 4, 2.0, 1.5, 1)),
        *(("SAM", 2, 3.0, 3.0, 1), ("SAM", 3, 3.0, 3.0, 1), ("SAM", 4, 1.0, 3.0, 0)),
    ]


def test_lagged_correlations_require_two_years_and_nonzero_variance(spark, tables):
    lots = make_monthly_lots([1, 3] * 12) + make_monthly_lots([5] * 24, "FLAT")
    lots += make_monthly_lots([None, *range(23)], "SHORT")
    quotes = [
        make_quote(f"{2020 + i // 12}-{i % 12 + 1:02d}-02", 1.0 + i % 2)
        for i in range(24)
    ]
    data_dir = tables(official_imports=lots, freight_quotes=quotes)
    rows = series.series_driver_correlation(spark, data_dir).collect()
    correlations = {row[1:4]: row[4:] for row in rows}
    assert len(correlations) == 2 * 3 * 4
    by_lag = [correlations["MOP", "freight", lag] for lag in (0, 1, 2, 12)]
    assert by_lag == list(map(pytest.approx, [(24, 1), (23, -1), (22, 1), (12, 1)]))
    assert (correlations["FLAT", "freight", 0], correlations["MOP", "enso", 0]) == (
        (24, None),
        (0, None),
    )


def test_baseline_is_linear_trend_plus_mean_calendar_month_residual(spark, tables):
    # Three Januaries: the trend is 10 + t, and the residuals 1, -2 and 1 have a standard deviation of sqrt(3).
    lots = make_monthly_lots(
        [11, *[None] * 11, 20, *[None] * 11, 35]
    ) + make_monthly_lots([9], "ONCE")
    result_rows = collect_rows(
        forecasts.trend_season_forecast(spark, tables(official_imports=lots))
    )
    assert len(result_rows) == 3 + 7
    assert result_rows[1] == ("A", "MOP", date(2021, 1, 1), 20.0, 22.0, 19.78, 24.22)
    assert result_rows[-1] == ("A", "MOP", date(2022, 8, 1), None, 41.0, 38.78, 43.22)


def test_model_selection_breaks_ties_by_name_and_clips_forecasts_at_zero(spark, tables):
    lots = make_monthly_lots([-4] * 6, "FLAT") + make_monthly_lots(
        [2, 4, 2, 4, 2, 4], "SWINGS"
    )
    result_rows = collect_rows(
        backtests.best_model_per_series(spark, tables(official_imports=lots))
    )
    # The training means 2, 3, 8/3, 3 and 14/5 have relative errors of 1/2, 1/2, 1/3, 1/2 and 3/10.
    assert result_rows == [
        ("A", "FLAT", "last", 5, 0.0, date(2020, 7, 1), 0.0),
        (
            "A",
            "SWINGS",
            "mean",
            5,
            pytest.approx(64 / 150, abs=1e-6),
            date(2020, 7, 1),
            3.0,
        ),
    ]


def test_declining_port_forecast_is_clipped_at_zero(spark, tables):
    data_dir = tables(official_imports=make_monthly_lots(range(3_500, -1, -100)))
    forecast_df = forecasts.port_market_forecast(spark, data_dir).filter(
        "actual IS NULL"
    )
    assert collect_rows(forecast_df, "month_start", "predicted", "lower_bound")[-1][
        1:
    ] == (0.0, 0.0)


def test_pooled_model_logs_and_falls_back_to_naive_without_training_data(
    spark, tables, caplog
):
    result_df = lag_models.pooled_lag_model(
        spark, tables(official_imports=make_monthly_lots(range(13)))
    )
    assert collect_rows(result_df, "naive", "predicted") == [(11.0, 11.0)]
    assert "no month to train on" in caplog.text


def test_signal_features_use_only_data_available_at_month_start(spark, tables):
    def make_cargo(position, received_date, product, tonnes, **overrides):
        received_at = datetime.fromisoformat(received_date)
        return make_lineup_row(
            product,
            tonnes,
            "2026-06-09",
            position,
            received_at=received_at,
            **overrides,
        )

    def make_estimate(region_id, season_year, survey_no, published_on, planted_area):
        values = (
            region_id,
            "SOJA",
            season_year,
            survey_no,
            date.fromisoformat(published_on),
            planted_area,
        )
        columns = "region_id crop season_year survey_no published_on planted_area"
        return dict(zip(columns.split(), values))

    rows = [
        make_cargo("2026-04-30", "2026-05-01", "MOP", 99),
        make_cargo("2026-05-21", "2026-05-21", "MOP", 99),
        make_cargo("2026-05-21", "2026-05-22", "mop", 1, stage="expected", vessel_id=1),
        make_cargo("2026-05-21", "2026-05-22", "MOP", 2, stage="EXPECTED"),
        *[make_cargo("2026-05-21", "2026-05-22", None, 4, stage="WAITING", vessel_id=2)]
        * 2,
        make_cargo("2026-05-28", "2026-06-01", "MOP", 99),
    ]
    estimates = [
        make_estimate(1, 2025, 1, "2026-04-30", 10.0),
        make_estimate(1, 2024, 9, "2026-05-02", 99.0),
        make_estimate(1, 2025, 2, "2026-05-03", None),
        make_estimate(2, 2025, 1, "2026-05-01", 5.0),
        make_estimate(2, 2025, 2, "2026-06-01", 99.0),
    ]
    data_dir = tables(
        official_imports=[make_lot(volume=6, day="2026-04-01"), make_lot(volume=7)],
        lineup_atol=rows,
        fx_responses=[
            make_fx_response(("02/03/2026", 3), ("03/03/2026", 4), ("03/04/2026", 99))
        ],
        crop_estimates=estimates,
    )
    result_df = signals.import_signal_features(
        spark, data_dir, planting_day=date(2000, 5, 3)
    )
    assert collect_rows(result_df.drop("port", "product")) == [
        (date(2026, 5, 1), 7.0, 0.0, 0.0, 0, 3.0, None, 10.0, 2),
        (date(2026, 6, 1), None, 3.0, 1.0, 1, 4.0, 4.0, 15.0, 336),
    ]
