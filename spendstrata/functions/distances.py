"""Approximate the mean distance from a point to a set of points using a fixed-size summary of the set.

A squared distance is a dot product of two lifted vectors: |x - y|^2 = dot((|x|^2, -2x, 1), (1, y, |y|^2)).
The summed products of the members' lifted coordinates therefore give the exact mean and variance of
their squared distances from any x. The mean distance follows from those two by a second-order
expansion of the square root, which is exact when all members are equidistant from x.
"""

import math

import numpy as np

from spendstrata.functions.centres import point_moments

# Replaces a squared distance of zero; its square is still a normal float32 value.
_EPSILON = 1e-18


def summary_width(n_dims: int) -> int:
    return (n_dims + 2) * (n_dims + 3) // 2


def summary_dimensions(summaries: np.ndarray) -> int:
    return math.isqrt(2 * summaries.shape[1]) - 2


def member_terms(y: np.ndarray) -> np.ndarray:
    """Return each member's contribution to its set's summary. The first term counts the members."""
    return _pairwise_products(point_moments(y).T).T


def query_terms(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the coefficients, one column per point, that map ``set_terms`` to means and variances."""
    lifted = np.vstack([(x**2).sum(axis=1), -2 * x.T, np.ones(len(x))])
    return lifted, _pairwise_products(lifted[1:])


def set_terms(summaries: np.ndarray, n_dims: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean and covariances of each set's lifted members, one row per set."""
    means, mean_products = np.split(summaries / summaries[:, :1], [n_dims + 2], axis=1)
    rows, cols = np.triu_indices(n_dims + 1)
    return means, (mean_products - _pairwise_products(means.T[1:]).T) * np.where(
        rows == cols, 1.0, 2.0
    )


def mean_distance(mean: np.ndarray, variance: np.ndarray) -> np.ndarray:
    """Compute sqrt(mean^3 / (mean^2 + variance / 4)) from squared-distance statistics, overwriting both inputs."""
    clear_rounding_errors(mean, variance)
    variance *= 0.25
    return mean_distance_unchecked(mean, variance)


def clear_rounding_errors(mean: np.ndarray, variance: np.ndarray) -> None:
    """Correct both inputs in place, as rounding can make either slightly negative for points close to a set."""
    np.maximum(mean, _EPSILON, out=mean)
    np.abs(variance, out=variance)


def mean_distance_unchecked(
    mean: np.ndarray, quarter_variance: np.ndarray
) -> np.ndarray:
    """Compute ``mean_distance`` assuming positive means, overwriting ``quarter_variance``."""
    result = np.divide(quarter_variance, mean, out=quarter_variance)
    result += mean
    return np.divide(mean, np.sqrt(result, out=result), out=result)


def mean_distance_bounds(
    mean: np.ndarray, variance: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return lower and upper bounds on the true mean distance, from Hoelder's and Jensen's inequalities."""
    mean = np.maximum(mean, _EPSILON)
    return np.sqrt(mean / (1 + np.abs(variance) / mean**2)), np.sqrt(mean)


def mean_distance_error(mean: np.ndarray, variance: np.ndarray) -> np.ndarray:
    """Estimate the approximation error of ``mean_distance``.

    For a set that surrounds the point, this is the full difference between the bounds. For a distant set, it is
    the magnitude of the expansion's next term, allowing for a skewness of 4.
    """
    lower, upper = mean_distance_bounds(mean, variance)
    return (upper - lower) * np.minimum(np.sqrt(np.abs(variance)) / (2 * upper**2), 1)


def _pairwise_products(rows: np.ndarray) -> np.ndarray:
    """Return the element-wise product of every pair of rows, including each row with itself."""
    return np.vstack([row * rows[index:] for index, row in enumerate(rows)])
