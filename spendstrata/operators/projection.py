"""Principal component analysis (PCA) of the scaled features, for visualizing segments in two dimensions."""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, expr

from spendstrata.config import FEATURES
from spendstrata.functions.columns import channel_name, double_sql
from spendstrata.functions.statistics import POPULATION_STD
from spendstrata.operators.distributions import with_bins
from spendstrata.operators.profiles import SEGMENT_COLUMNS
from spendstrata.operators.reshape import aggregate_features
from spendstrata.operators.scaling import log_transform
from spendstrata.sources.small import collect_small, create_small_df

COMPONENTS = ("pc1", "pc2")
LOADINGS_SCHEMA = "component int, feature string, loading double, explained_variance_ratio double, is_strongest boolean"


@dataclass(frozen=True)
class Projection:
    """The leading principal axes, each oriented so that its largest-magnitude loading is positive."""

    features: tuple[str, ...]
    axes: np.ndarray
    variance_ratios: tuple[float | None, ...]

    def with_scores(self, scaled: DataFrame) -> DataFrame:
        """Add each row's principal component scores as the ``COMPONENTS`` columns."""
        score_exprs = {
            component: " + ".join(
                f"{name} * {double_sql(loading)}"
                for name, loading in zip(self.features, axis)
            )
            for component, axis in zip(COMPONENTS, self.axes)
        }
        return scaled.withColumns(
            {name: expr(sql) for name, sql in score_exprs.items()}
        )

    def loadings(self, spark: SparkSession) -> DataFrame:
        rows = [
            (
                component_no,
                name,
                axis[index],
                ratio,
                index == _strongest_loading_index(axis),
            )
            for component_no, (axis, ratio) in enumerate(
                zip(self.axes, self.variance_ratios), start=1
            )
            for index, name in enumerate(self.features)
        ]
        return create_small_df(spark, rows, LOADINGS_SCHEMA)


def fit_projection(
    accounts: DataFrame, features: Sequence[str] = FEATURES
) -> Projection:
    """Fit PCA from raw spend in one pass: the scaled features' covariance equals the correlation of log spend."""
    corr_matrix = _correlations(log_transform(accounts, features), features)
    eigenvalues, eigenvectors = np.linalg.eigh(corr_matrix)
    top_indices = np.argsort(-eigenvalues, kind="stable")[: len(COMPONENTS)]
    axes = np.array(
        [
            axis * np.sign(axis[_strongest_loading_index(axis)])
            for axis in eigenvectors.T[top_indices]
        ]
    )
    total = np.trace(corr_matrix)
    ratios = tuple(
        float(max(variance, 0.0) / total) if total else None
        for variance in eigenvalues[top_indices]
    )
    return Projection(tuple(features), axes, ratios)


def with_score_bins(scores: DataFrame) -> DataFrame:
    """Assign each score to an equal-width bin between its component's minimum and maximum."""
    bounds = collect_small(
        aggregate_features(scores, COMPONENTS, low="min({0})", high="max({0})")
    )
    return with_bins(scores, {row.feature: (row.low, row.high) for row in bounds})


def count_score_bins(members: DataFrame) -> DataFrame:
    """Count members by segment, channel and bin pair, for a scatter plot that scales to any number of rows."""
    group_columns = [
        *SEGMENT_COLUMNS,
        "channel_code",
        *(f"{name}_bin" for name in COMPONENTS),
    ]
    counts = members.groupBy(*group_columns).agg(count("*").alias("n_accounts"))
    return counts.select(
        *group_columns, channel_name().alias("channel_name"), "n_accounts"
    )


def _correlations(df: DataFrame, features: Sequence[str]) -> np.ndarray:
    """Compute the correlation matrix, with zeros in the row and column of any constant feature."""
    covariances, stds = df.selectExpr(
        f"array({', '.join(f'coalesce(covar_pop({a}, {b}), 0)' for a, b in combinations(features, 2))})",
        f"array({', '.join(f'coalesce({POPULATION_STD.format(name)}, 0)' for name in features)})",
    ).first()
    upper = np.zeros((len(features), len(features)))
    upper[np.triu_indices(len(features), 1)] = covariances
    inverse_stds = [1 / std if std else 0.0 for std in stds]
    return (upper + upper.T) * np.outer(inverse_stds, inverse_stds) + np.diag(
        np.sign(stds)
    )


def _strongest_loading_index(axis: np.ndarray) -> int:
    """Return the index of the largest-magnitude loading; ties within rounding error go to the lowest index."""
    return int(np.argmax(np.abs(axis) >= np.abs(axis).max() - 1e-12))
