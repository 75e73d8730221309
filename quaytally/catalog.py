"""Registry of the queries, jobs and streams that can be run by name."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame

from quaytally.jobs import (
    consolidation,
    features,
    feeds,
    incremental,
    ingest,
    landing,
    payloads,
    reports,
    weekly,
)
from quaytally.jobs import forecasts as forecast_jobs
from quaytally.jobs import market as market_jobs
from quaytally.jobs import publications as publication_jobs
from quaytally.jobs import signals as signal_jobs
from quaytally.plans import (
    backtests,
    berths,
    calls,
    clearance,
    crops,
    forecasts,
    lag_models,
    market,
    market_model,
    nutrient_choices,
    nutrients,
    panels,
    publications,
    quality,
    reconciliation,
    reliability,
    series,
    signals,
    sketches,
    weather,
)
from quaytally.streaming import deliveries, manoeuvres, rain

QUERIES = (
    reconciliation.lineup_reconciliation,
    reconciliation.top_discrepancies,
    reconciliation.agent_reliability_ranking,
    reconciliation.official_product_totals,
    reconciliation.port_reconciliation,
    clearance.cargo_clearance_matching,
    berths.berth_lineup_vs_schedule,
    reliability.reliability_by_lead_time,
    reliability.schedule_revisions,
    reliability.agent_blend_weights,
    quality.source_quality_profile,
    quality.volume_locale_repair,
    nutrients.nutrient_mass_monthly,
    nutrients.schedule_tonnes_by_position,
    nutrients.schedule_nutrient_mass,
    nutrients.nutrient_filter_metadata,
    nutrients.nutrient_period_kpis,
    nutrients.nutrient_timeline,
    nutrients.nutrient_mix_by_port,
    nutrient_choices.nutrient_period_kpis_filtered,
    nutrient_choices.schedule_product_mix,
    panels.sop_grid,
    panels.agent_volume_cards,
    panels.agent_monthly_volume,
    panels.search_breakdowns,
    panels.agent_time_overlap,
    calls.port_waiting_time,
    calls.tonnes_in_transit,
    calls.cross_agent_call_linking,
    sketches.approx_distinct_vessels,
    sketches.approx_lot_size_quantiles,
    sketches.approx_major_importers,
    market.driver_monthly_means,
    market.aligned_market_drivers,
    market.weekly_market_drivers,
    market.market_feature_table,
    market_model.market_model_holdout,
    market_model.driver_importance,
    market_model.model_comparison_card,
    series.series_monthly_volume,
    series.series_lag_features,
    series.high_season_months,
    series.chronological_split,
    series.expanding_folds,
    series.series_driver_correlation,
    signals.import_signal_features,
    forecasts.trend_season_forecast,
    forecasts.port_market_forecast,
    backtests.forecast_backtest,
    backtests.additive_backtest,
    backtests.best_model_per_series,
    lag_models.pooled_lag_model,
    lag_models.recursive_lag_forecast,
    publications.report_link_harvest,
    publications.port_statistics_wide,
    publications.report_extraction_audit,
    publications.port_statistics_vs_official,
    weather.rain_request_plan,
    weather.port_rain_vs_imports,
    crops.planted_area_change,
)

JOBS = (
    weekly.weekly_refresh_job,
    reports.reconciliation_report_job,
    reports.reliability_backfill,
    payloads.dashboard_payload_job,
    payloads.nutrient_payload_job,
    payloads.search_export,
    forecast_jobs.product_forecast_job,
    forecast_jobs.series_additive_forecast,
    market_jobs.market_forecast_job,
    market_jobs.forecast_chart_job,
    features.market_features_job,
    features.market_features_by_frequency,
    signal_jobs.import_signal_forecast_job,
    consolidation.consolidated_lineup_job,
    ingest.workbook_folder_job,
    ingest.pdf_folder_job,
    ingest.market_folder_job,
    landing.official_imports_landing,
    landing.lineups_landing,
    incremental.lineup_delivery_upsert,
    incremental.official_monthly_merge,
    feeds.freight_series_load,
    feeds.fx_series_load,
    feeds.enso_index_load,
    feeds.fertilizer_prices_load,
    feeds.port_rain_daily_job,
    feeds.crop_estimates_load,
    publication_jobs.port_statistics_job,
    publication_jobs.port_lineup_reports_job,
    publication_jobs.pilot_manoeuvres_job,
)

STREAMS = (
    deliveries.stream_lineup_reconciliation,
    deliveries.stream_nutrient_formula,
    deliveries.stream_late_deliveries,
    deliveries.stream_call_tracker,
    rain.stream_rain_hourly_upsert,
    rain.stream_rain_spells,
    manoeuvres.stream_manoeuvre_board,
)

CATALOG: dict[str, Callable[..., DataFrame]] = {
    entry.__name__: entry for entry in (*QUERIES, *JOBS, *STREAMS)
}
