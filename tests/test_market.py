"""Tests for the market feeds, the multivariate model and the forecast publishing jobs."""

import logging
from datetime import date
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import expr, lit

from quaytally.functions.dates import add_months
from quaytally.jobs.features import market_features_by_frequency
from quaytally.jobs.market import (
    forecast_chart_job,
    market_forecast_job,
    read_market_forecast,
)
from quaytally.plans.market import ALIGNED_DRIVERS, aligned_market_drivers
from quaytally.plans.market_model import model_comparison_card, train_market_model
from quaytally.session import materialize
from quaytally.sinks.outputs import MissingOutputError, Output, read_published
from quaytally.sources.market import fertilizer_prices
from quaytally.sources.tables import SourceError, read_table
from tests.support import (
    assert_same_rows,
    run_sql_definition,
    make_market_lines,
    write_raw_tables,
    make_monthly_lots,
    collect_rows,
)

TITLE_LINES = ["title"] * 4


@pytest.fixture(scope="module")
def aligned(spark, sample_dir):
    return materialize(aligned_market_drivers(spark, sample_dir))


@pytest.fixture(scope="module")
def model(aligned):
    return train_market_model(aligned)


def test_price_columns_are_resolved_by_name(spark, tables, caplog):
    lines = make_market_lines(
        "prices.csv", *TITLE_LINES, 'DAP," Date ",Urea', "units", "5,2020M02,6"
    )
    prices_df = fertilizer_prices(
        read_table(spark, tables(market_lines=lines), "market_lines")
    )
    assert collect_rows(prices_df) == [(7, date(2020, 2, 1), 6.0, 5.0, None, None)]
    assert "['TSP', 'Potassium chloride **']" in caplog.text


def test_price_sheet_requires_date_column(spark, tables):
    data_dir = tables(
        market_lines=make_market_lines("prices.csv", *TITLE_LINES, "Month,Urea")
    )
    with pytest.raises(SourceError, match="no date column"):
        fertilizer_prices(read_table(spark, data_dir, "market_lines"))


def test_comparison_card_scores_three_models_on_holdout(spark, sample_dir, model):
    holdout_pdf = model.holdout().toPandas().sort_values("month_start")
    train_size = len(holdout_pdf) * 4 // 5
    assert list(holdout_pdf.split_name) == ["train"] * train_size + ["test"] * (
        len(holdout_pdf) - train_size
    )
    holdout_pdf["month_no"] = [month.month for month in holdout_pdf.month_start]
    train = holdout_pdf[:train_size]
    test = holdout_pdf[train_size:]
    forecasts = {
        "market": test.predicted,
        "mean": train.actual.mean(),
        "seasonal": test.month_no.map(train.groupby("month_no").actual.mean()),
    }
    card = {
        row.model: row for row in model_comparison_card(spark, sample_dir).collect()
    }
    for name, forecast in forecasts.items():
        mape = np.mean(abs(test.actual - forecast) / test.actual)
        rmse = np.sqrt(np.mean((test.actual - forecast) ** 2))
        formatted_metrics = f"{mape:.2%}", f"{rmse:_.2f}".replace("_", ".")
        assert_same_rows(
            [card[name][1:6]], [(len(test), mape, rmse, *formatted_metrics)]
        )
    assert card["market"].rmse < min(card["mean"].rmse, card["seasonal"].rmse)
    assert [name for name, row in card.items() if row.is_best] == ["market"]


def test_holdout_months_do_not_leak_into_training(aligned, model):
    perturbed_df = aligned.withColumn(
        "volume_total", expr("IF(year(month_start) > 2024, 1, volume_total)")
    )
    predictions = [
        collect_rows(m.holdout().drop("actual"))
        for m in (model, train_market_model(perturbed_df))
    ]
    assert predictions[0] == predictions[1]


def test_driver_effect_is_per_standard_deviation_and_scale_invariant(aligned, model):
    importance = {row.driver: row for row in model.importance().collect()}
    assert importance.keys() == set(ALIGNED_DRIVERS)
    assert sum(row.weight for row in importance.values()) == pytest.approx(1)
    assert sum(row.in_top_five for row in importance.values()) == 5

    freight = importance["freight"]
    shifted_cents = expr(
        f"100 * (freight + IF(year(month_start) = 2026, {freight.train_sd}, 0))"
    )
    rescaled_model = train_market_model(aligned.withColumn("freight", shifted_cents))
    assert_same_rows(
        *(
            collect_rows(m.importance(), "driver", "weight")
            for m in (model, rescaled_model)
        ),
        1e-9,
    )
    before, after = (collect_rows(m.holdout())[-1][-1] for m in (model, rescaled_model))
    assert after - before == pytest.approx(freight.effect_tonnes)


def test_constant_drivers_have_no_effect_and_all_null_drivers_are_dropped(aligned):
    degenerate_df = aligned.withColumns(
        {"enso": lit(0.1), "freight": lit(None).cast("double")}
    )
    importance = {
        row.driver: row
        for row in train_market_model(degenerate_df).importance().collect()
    }
    assert "freight" not in importance
    assert importance["enso"][2:6] == (0, 0, 0, 10)


def test_forecast_and_chart_jobs_publish_consistent_outputs(
    spark, sample_dir, out, aligned, caplog
):
    caplog.set_level(logging.INFO, "quaytally")
    forecast = collect_rows(market_forecast_job(spark, sample_dir, out))
    history = collect_rows(aligned)
    assert "test MAPE" in caplog.text and len(forecast) == 6
    for horizon, row in enumerate(forecast, start=1):
        assert row[:5] == (
            add_months(history[-1][0], horizon),
            horizon,
            *history[-1][2:5],
        )
        assert 0.5 <= row[5] / history[horizon - 13][1] <= 2

    stored_df, _, results_df = read_market_forecast(spark, out)
    results = results_df.first()
    assert collect_rows(stored_df) == history
    assert tuple(results.metrics["market"]) == forecast[0][6:]
    assert [month.volume_forecast for month in results.forecast] == [
        row[5] for row in forecast
    ]
    assert results.run_time and sum(results.driver_weights.values()) == pytest.approx(1)

    chart = collect_rows(forecast_chart_job(spark, sample_dir, out))
    card = read_published(spark, f"{out}/chart_card").first()
    top_drivers = sorted(results.driver_weights.items(), key=lambda item: -item[1])[:5]
    assert (card.best_model, card.models[0].mape) == ("market", f"{forecast[0][6]:.2%}")
    assert card.leading_drivers == [
        (name, f"{weight:.1%}") for name, weight in top_drivers
    ]
    assert [row[1] for row in chart] == list(range(1, len(history) + 7))
    assert [row[2:] for row in chart] == [
        *(("history", month[1], None) for month in history[:-1]),
        ("joint", history[-1][1], history[-1][1]),
        *(("forecast", None, row[5]) for row in forecast),
    ]


def test_forecast_job_tolerates_missing_market_feeds_but_requires_imports(
    spark, tmp_path, out, caplog
):
    with pytest.raises(SourceError, match="official_imports was not found"):
        market_forecast_job(spark, str(tmp_path), out)
    data_dir = write_raw_tables(
        tmp_path, official_imports=make_monthly_lots([900, 600, 300, 0, -9000])
    )
    forecast_df = market_forecast_job(spark, data_dir, out, train_share=1, horizon=1)
    assert collect_rows(forecast_df) == [
        (date(2020, 6, 1), 1, None, None, None, 0.0, None, None)
    ]
    assert "Going on without freight" in caplog.text


def test_chart_job_error_lists_missing_files(spark, empty_dir, out):
    with Output(spark, f"{out}/market_forecast").new_run() as run:
        Path(run.folder, "aligned").mkdir()
    with pytest.raises(MissingOutputError, match=r"/forecast', '.*results\.json"):
        forecast_chart_job(spark, empty_dir, out)


def test_chart_job_raises_when_explicit_output_dir_has_no_forecast(
    spark, sample_dir, out
):
    with pytest.raises(MissingOutputError, match="market_forecast"):
        forecast_chart_job(spark, sample_dir, out)


def test_features_at_all_frequencies_match_sql_definition_to_six_decimals(
    spark, tiny_dir
):
    actual = collect_rows(market_features_by_frequency(spark, tiny_dir))
    expected = run_sql_definition(tiny_dir, "period_feature_values")
    assert [row[:4] for row in actual] == [row[:4] for row in expected]
    assert [row[4] for row in actual] == pytest.approx(
        [row[4] for row in expected], abs=6e-7
    )
