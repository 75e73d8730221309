"""Distributed least squares.

Spark aggregates the rows into a Gram matrix in a single pass. That matrix has one row and column
per variable, and is the only data needed to solve the system on the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from quaytally.functions.text import quoted

# Eigenvalues below this fraction of the largest are treated as floating-point summation error.
_RANK_TOLERANCE = 1e-12


def compute_gram_matrices(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> dict[tuple, np.ndarray]:
    """Compute the Gram matrix of an intercept term and `columns` for each group.

    Entry [0, 0] is the row count. `by` must have low cardinality, such as months.
    """
    terms = ["1D", *(f"double({quoted(column)})" for column in columns)]
    upper_indices = np.triu_indices(len(terms))
    entries = ", ".join(f"sum({terms[i]} * {terms[j]})" for i, j in zip(*upper_indices))
    aggregated_df = df.groupBy(*by).agg(expr(f"array({entries}) AS entries"))
    matrices = {}
    for *group_key, values in aggregated_df.filter("entries[0] > 0").collect():
        matrix = np.zeros((len(terms), len(terms)))
        matrix[upper_indices] = matrix.T[upper_indices] = values
        matrices[tuple(group_key)] = matrix
    return matrices


def regression_coefficients(augmented_gram: np.ndarray) -> np.ndarray:
    """Regress the last variable of a `compute_gram_matrices` matrix on the others.

    The intercept comes first. Returns the minimum-norm solution if the system is rank-deficient.
    """
    gram = augmented_gram[:-1, :-1]
    xty = augmented_gram[:-1, -1]
    scale = np.sqrt(np.diag(gram))
    scale[scale == 0] = 1.0
    eigvals, eigvecs = np.linalg.eigh(gram / np.outer(scale, scale))
    eigvecs = eigvecs / scale[:, None]
    is_nonzero = eigvals > _RANK_TOLERANCE * eigvals.max()
    solution = eigvecs[:, is_nonzero] @ (
        eigvecs[:, is_nonzero].T @ xty / eigvals[is_nonzero]
    )
    null_space = eigvecs[:, ~is_nonzero]
    return solution - null_space @ np.linalg.lstsq(null_space, solution, rcond=None)[0]


def linear_sql(coefficients: Sequence[float], terms: Sequence[str]) -> str:
    """Build SQL for a linear combination of SQL `terms`; the first coefficient is the intercept."""
    parts = (
        f"{weight:.17e} * {term}" for weight, term in zip(coefficients, ["1", *terms])
    )
    return " + ".join(parts)


def fit_ensemble_weights(error_gram: np.ndarray) -> np.ndarray:
    """Find the non-negative weights, summing to 1, that minimize an ensemble's squared error.

    `error_gram` is the Gram matrix of the forecast errors. The solution is the sum-to-one optimum
    for some subset of the models; as there are only a few, all subsets are searched.
    """
    model_count = len(error_gram)
    scaled_gram = error_gram / (np.abs(error_gram).max() or 1.0)
    candidates = list(np.eye(model_count))
    for size in range(2, model_count + 1):
        for subset in map(list, combinations(range(model_count), size)):
            ones = np.ones((size, 1))
            kkt_matrix = np.block(
                [[scaled_gram[np.ix_(subset, subset)], ones], [ones.T, 0.0]]
            )
            subset_weights = np.linalg.lstsq(
                kkt_matrix, np.eye(size + 1)[-1], rcond=None
            )[0][:-1]
            if subset_weights.min() > 0:
                candidates.append(
                    np.eye(model_count)[:, subset]
                    @ subset_weights
                    / subset_weights.sum()
                )
    return min(candidates, key=lambda weights: weights @ scaled_gram @ weights)
