"""A full-covariance Gaussian mixture, used to check the K-Means assumption of spherical clusters.

It is initialized from a K-Means fit and takes one pass over the rows per expectation-maximization (EM) step.
Spark ML's implementation supports neither custom initialization nor a variance floor.
"""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from spendstrata.functions.centres import nearest
from spendstrata.operators.clustering.kmeans import KMeansModel
from spendstrata.operators.clustering.points import UNGROUPED, Block, Points
from spendstrata.sources.small import create_small_df

VARIANCE_FLOOR = 1e-6
CONVERGENCE_TOLERANCE = 1e-3

# Avoids division by zero for a component with no assigned rows.
_MIN_MASS = 1e-15

MIXTURE_SCHEMA = (
    "component int, weight double, centre array<double>, covariance array<double>, "
    "n_accounts bigint, mean_log_likelihood double"
)


@dataclass(frozen=True)
class GaussianMixture:
    weights: np.ndarray
    means: np.ndarray
    covariances: np.ndarray

    def memberships(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the responsibilities, with shape (components, rows), and each row's log density."""
        log_joint = np.empty((len(self.weights), len(x)))
        for component_log_joint, weight, mean, covariance in zip(
            log_joint, self.weights, self.means, self.covariances
        ):
            cholesky = np.linalg.cholesky(covariance)
            whitened = np.linalg.inv(cholesky) @ (x - mean).T
            component_log_joint[:] = (
                np.log(weight)
                - np.log(np.diag(cholesky) * np.sqrt(2 * np.pi)).sum()
                - (whitened**2).sum(axis=0) / 2
            )
        max_log_joint = log_joint.max(axis=0)
        scaled_joint = np.exp(log_joint - max_log_joint)
        return scaled_joint / scaled_joint.sum(axis=0), max_log_joint + np.log(
            scaled_joint.sum(axis=0)
        )


@dataclass(frozen=True)
class _EMStep:
    """Result of one EM step: statistics for the input memberships, and the mixture refitted from them."""

    sizes: np.ndarray
    mean_log_likelihood: float
    refitted: GaussianMixture


def fit_mixture(points: Points, initial_model: KMeansModel) -> DataFrame:
    """Return the first mixture that another EM step would improve by less than ``CONVERGENCE_TOLERANCE``."""
    centres = initial_model.centres

    def assign_hard_memberships(x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return np.eye(len(centres))[:, nearest(x, centres)], np.zeros(len(x))

    mixture = _step(points, len(centres), assign_hard_memberships).refitted
    current_step = _step(points, len(centres), mixture.memberships)
    # The variance floor bounds the likelihood, so this loop is guaranteed to terminate.
    while True:
        next_step = _step(points, len(centres), current_step.refitted.memberships)
        if (
            next_step.mean_log_likelihood - current_step.mean_log_likelihood
            < CONVERGENCE_TOLERANCE
        ):
            break
        mixture, current_step = current_step.refitted, next_step
    rows = [
        (
            rank,
            mixture.weights[component],
            mixture.means[component].tolist(),
            mixture.covariances[component].ravel().tolist(),
            round(current_step.sizes[component]),
            current_step.mean_log_likelihood,
        )
        for rank, component in enumerate(np.argsort(-mixture.weights, kind="stable"))
    ]
    return create_small_df(points.spark, rows, MIXTURE_SCHEMA)


def _step(
    points: Points,
    k: int,
    membership_fn: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]],
) -> _EMStep:
    augmented_dim = points.dimensions + 1

    def compute_sufficient_stats(block: Block) -> np.ndarray:
        responsibilities, log_density = membership_fn(block.x)
        augmented_x = np.column_stack([np.ones(len(block.x)), block.x])
        products = np.array(
            [
                ((augmented_x.T * row_weights) @ augmented_x).ravel()
                for row_weights in responsibilities
            ]
        )
        return np.column_stack(
            [
                np.bincount(responsibilities.argmax(axis=0), minlength=k),
                responsibilities @ log_density,
                products,
            ]
        )

    totals = points.sum_blocks(
        compute_sufficient_stats, {UNGROUPED: (k, 2 + augmented_dim * augmented_dim)}
    )[UNGROUPED]
    products = totals[:, 2:].reshape(k, augmented_dim, augmented_dim)
    mass = np.maximum(products[:, 0, 0], _MIN_MASS)
    moments = (products + products.transpose(0, 2, 1)) / (2 * mass[:, None, None])
    means = moments[:, 0, 1:]
    covariances = (
        moments[:, 1:, 1:]
        - means[:, :, None] * means[:, None, :]
        + VARIANCE_FLOOR * np.eye(augmented_dim - 1)
    )
    return _EMStep(
        totals[:, 0],
        totals[:, 1].sum() / totals[:, 0].sum(),
        GaussianMixture(mass / mass.sum(), means, covariances),
    )
