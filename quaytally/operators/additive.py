"""Additive forecast model: piecewise linear trend, yearly seasonality and linear market regressors.

The model follows Taylor and Letham, "Forecasting at Scale" (2018). Every coefficient has a normal
prior, so the fit is a closed-form ridge regression that needs no sampling and is deterministic.
Spark aggregates the data to one row per series, and tasks fit those rows in Arrow batches.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrays_zip, col, expr, flatten, inline

from quaytally.functions.dates import month_index
from quaytally.functions.python import make_row_udf
from quaytally.functions.text import quoted
from quaytally.operators.baselines import Z_SCORE_80
from quaytally.operators.resample import collect_series_points

TOO_SHORT_REASON = "fewer than two months to fit"

# Maximum number of trend changepoints, and the leading fraction of the history they span.
MAX_CHANGEPOINTS = 25
CHANGEPOINT_RANGE = 0.8

# Prior standard deviations, as fractions of the series' mean absolute value.
SLOPE_PRIOR_SCALE = 0.2
SLOPE_DRIFT_PRIOR_SCALE = 0.05
SEASONALITY_PRIOR_SCALE = 0.2
REGRESSOR_PRIOR_SCALE = 0.05

# Monthly data resolves at most six yearly harmonics (the Nyquist limit).
_HARMONICS = np.arange(1, 7)
_NOISE_VARIANCES = np.geomspace(0.01, 10.0, 121)[:, None] ** 2

_FIT_SCHEMA = "predicted array<double>, margin array<double>, effects array<double>, problem string"


def fit_additive(
    df: DataFrame,
    keys: Sequence[str],
    time_col: str,
    value_col: str,
    regressors: Sequence[str] = (),
) -> DataFrame:
    """Fit each series independently; `df` must have at most one row per series and month.

    Months with a null `value_col` are predicted but not trained on. Returns one row per series: its
    `points`, the aligned arrays `predicted` and `margin` (half-width of the 80% interval), the
    `effects` of one standard deviation of each regressor, and a `problem` if there is no fit.
    """
    regressor_values = ", ".join(f"double({quoted(column)})" for column in regressors)
    inputs = df.withColumns(
        {
            "_month": month_index(time_col),
            "_value": col(value_col).cast("double"),
            "_regressors": expr(f"CAST(array({regressor_values}) AS array<double>)"),
        }
    )
    fit = make_row_udf(_fit_or_explain, _FIT_SCHEMA)(
        col("points._month"), col("points._value"), flatten("points._regressors")
    )
    series = collect_series_points(inputs, keys, time_col).withColumn("fit", fit)
    return series.select(*keys, "points", "fit.*")


def fitted_points(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the input rows of `fit_additive` with `predicted` and `margin`, where a fit exists."""
    zipped = arrays_zip("points", "predicted", "margin")
    exploded_df = fits.select(*keys, inline(zipped)).select(
        *keys, "points.*", "predicted", "margin"
    )
    return exploded_df.drop("_month", "_value", "_regressors")


def get_fit_failures(fits: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the series that `fit_additive` skipped or failed to fit, with the `reason`."""
    return fits.filter("problem IS NOT NULL").select(
        *keys, col("problem").alias("reason")
    )


def _fit_or_explain(months: list[int], values: list, regressors: list) -> dict:
    """Fit one series or return the failure reason, so that a bad series doesn't fail the job."""
    actual = np.array(values, dtype=float)
    if np.count_nonzero(~np.isnan(actual)) < 2:
        return {"problem": TOO_SHORT_REASON}
    regressor_matrix = np.array(regressors, dtype=float).reshape(len(months), -1)
    try:
        with np.errstate(all="raise", under="ignore"):
            return _fit_series(np.array(months) / 12, actual, regressor_matrix)
    except (FloatingPointError, np.linalg.LinAlgError) as error:
        return {"problem": f"the fit failed: {error}"}


def _fit_series(years: np.ndarray, actual: np.ndarray, regressors: np.ndarray) -> dict:
    """Compute the posterior mean at the noise variance that maximizes the marginal likelihood."""
    train_mask = ~np.isnan(actual)
    level = actual[train_mask].mean()
    scale = np.abs(actual[train_mask]).mean()
    target = (actual[train_mask] - level) / (scale or 1.0)
    z_scores = _standardize_regressors(regressors, train_mask)
    design = np.hstack(
        [REGRESSOR_PRIOR_SCALE * z_scores, _trend_and_seasonal_terms(years, train_mask)]
    )
    design -= design[train_mask].mean(axis=0)

    u, singular_values, vt = np.linalg.svd(design[train_mask], full_matrices=False)
    projection = u.T @ target
    residual_ss = max(target @ target - projection @ projection, 0.0)
    variances = singular_values**2 + _NOISE_VARIANCES
    residual_dof = len(target) - 1 - len(singular_values)
    deviance = (np.log(variances) + projection**2 / variances).sum(
        axis=1, keepdims=True
    )
    deviance += residual_dof * np.log(_NOISE_VARIANCES) + residual_ss / _NOISE_VARIANCES
    noise_var = _NOISE_VARIANCES[deviance.argmin(), 0]
    coefficients = vt.T @ (
        projection * singular_values / (singular_values**2 + noise_var)
    )

    # Out of sample, coefficient uncertainty and future changepoints add to the noise variance.
    var_reduction = (design @ vt.T) ** 2 @ (
        singular_values**2 / (singular_values**2 + noise_var)
    )
    years_ahead = np.maximum(years - years[train_mask].max(), 0.0)
    model_var = (design**2).sum(axis=1) - var_reduction + noise_var / len(target)
    model_var += SLOPE_DRIFT_PRIOR_SCALE**2 * years_ahead**3 / 3
    effects = scale * REGRESSOR_PRIOR_SCALE * coefficients[: z_scores.shape[1]]
    return {
        "predicted": level + scale * design @ coefficients,
        "margin": Z_SCORE_80
        * scale
        * np.sqrt(noise_var + np.where(train_mask, 0.0, model_var)),
        "effects": np.where(z_scores.any(axis=0), effects, 0.0),
    }


def _trend_and_seasonal_terms(years: np.ndarray, train_mask: np.ndarray) -> np.ndarray:
    """Build the trend and seasonality columns, each scaled by its prior standard deviation."""
    train_years = years[train_mask]
    candidates = train_years[1 : int(len(train_years) * CHANGEPOINT_RANGE)]
    changepoints = candidates[:: len(candidates) // MAX_CHANGEPOINTS + 1]
    changepoint_scales = SLOPE_DRIFT_PRIOR_SCALE * np.sqrt(
        np.diff(changepoints, prepend=train_years[0])
    )
    angles = 2 * np.pi * np.outer(years % 1, _HARMONICS)
    return np.column_stack(
        [
            SLOPE_PRIOR_SCALE * (years - train_years[0]),
            changepoint_scales * np.maximum(years[:, None] - changepoints, 0.0),
            SEASONALITY_PRIOR_SCALE / _HARMONICS * np.sin(angles),
            SEASONALITY_PRIOR_SCALE / _HARMONICS * np.cos(angles),
        ]
    )


def _standardize_regressors(
    regressors: np.ndarray, train_mask: np.ndarray
) -> np.ndarray:
    """Return z-scores based on the training months; 0 for constant or incomplete regressors."""
    usable = np.isfinite(regressors).all(axis=0) & (
        regressors[train_mask] != regressors[train_mask][0]
    ).any(axis=0)
    train = regressors[train_mask][:, usable]
    z_scores = np.zeros_like(regressors)
    z_scores[:, usable] = (regressors[:, usable] - train.mean(axis=0)) / train.std(
        axis=0, ddof=1
    )
    return z_scores
