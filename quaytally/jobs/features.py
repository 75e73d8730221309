"""Feature tables of imports and market drivers, with configurable frequency, lags and windows."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from quaytally import files
from quaytally.functions.numbers import rounded
from quaytally.operators.features import (
    LAGS,
    MEAN_SPANS,
    lag_feature_names,
    with_lag_features,
)
from quaytally.operators.frames import totals, union_all
from quaytally.operators.resample import FREQUENCIES
from quaytally.plans.market import (
    ALIGNED_DRIVERS,
    LAGGED_COLUMNS,
    TARGET,
    align_lots_with_market,
)
from quaytally.session import materialize, resolve_output_folder
from quaytally.sinks import formats
from quaytally.sinks.outputs import Output
from quaytally.sources.market import MARKET_DRIVERS, load_market_readings
from quaytally.sources.official import read_lots

log = logging.getLogger(__name__)

# (lags, windows) by frequency for the tables maintained in addition to the monthly one.
STANDARD_RUNS = {
    "day": ((60, 90), (30,)),
    "quarter": ((1, 4), (2, 4)),
    "year": ((1,), (2,)),
}


def market_features_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    frequency: str = "month",
    lags: Sequence[int] = LAGS,
    windows: Sequence[int] = MEAN_SPANS,
) -> DataFrame:
    """Align imports and market drivers by day, week, month, quarter or year, and derive features.

    Returns one row per period, variable and feature. Every variable has a 'value' feature; tonnes,
    freight, exchange rate and ENSO index also have 'lag_k' and 'mean_k' (the rolling mean of the
    previous k periods). Writes the aligned table as CSV and the lag feature names as a JSON list.
    """
    return _FeatureBuilder(spark, data_dir, output_dir).run(frequency, lags, windows)


def market_features_by_frequency(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run `market_features_job` by day, quarter and year, scanning the sources only once."""
    builder = _FeatureBuilder(spark, data_dir, output_dir)
    return union_all(
        [builder.run(freq, *params) for freq, params in STANDARD_RUNS.items()]
    )


class _FeatureBuilder:
    """Build feature tables at any frequency from materialized daily tonnes and market readings."""

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None
    ) -> None:
        self._spark = spark
        self._output_dir = resolve_output_folder(spark, output_dir)
        lots_by_day = read_lots(spark, data_dir).groupBy(
            col("period_date").alias("period_start")
        )
        self._tonnes = materialize(lots_by_day.agg(*totals("tonnes")))
        self._readings = materialize(
            load_market_readings(spark, data_dir).filter("value IS NOT NULL")
        )
        available_drivers = {
            name for (name,) in self._readings.select("driver").distinct().collect()
        }
        if missing_drivers := [
            name for name in MARKET_DRIVERS if name not in available_drivers
        ]:
            log.warning("Going on without values of %s.", ", ".join(missing_drivers))

    def run(
        self, frequency: str, lags: Sequence[int], windows: Sequence[int]
    ) -> DataFrame:
        if frequency not in FREQUENCIES or min([1, *lags, *windows]) < 1:
            raise ValueError(
                f"Take one of {list(FREQUENCIES)}, and lags and windows from 1."
            )
        lags = sorted(set(lags))
        windows = sorted(set(windows))
        time_col = "period_start"
        time_unit = FREQUENCIES[frequency]
        aligned_df = materialize(
            align_lots_with_market(self._tonnes, self._readings, time_col, time_unit)
        )
        lag_features = lag_feature_names("", lags, windows)
        feature_names = [
            f"{variable}_{feature}"
            for variable in LAGGED_COLUMNS
            for feature in lag_features
        ]
        output = Output(
            self._spark, f"{self._output_dir}/market_features/frequency={frequency}"
        )
        with output.new_run() as run:
            formats.write_csv(aligned_df, f"{run.folder}/aligned")
            files.write_text_atomic(
                self._spark, f"{run.folder}/features.json", json.dumps(feature_names)
            )

        long_df = aligned_df.unpivot(
            time_col, [TARGET, *ALIGNED_DRIVERS], "variable", "value"
        )
        return (
            with_lag_features(
                long_df, ["variable"], time_col, "value", "", lags, windows
            )
            .unpivot(
                [time_col, "variable"],
                ["value", *lag_features],
                "feature",
                "feature_value",
            )
            .filter((col("feature") == "value") | col("variable").isin(*LAGGED_COLUMNS))
            .withColumn("feature_value", rounded(col("feature_value"), 6))
            .select(lit(frequency).alias("frequency"), "*")
        )
