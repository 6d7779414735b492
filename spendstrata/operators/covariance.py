"""Correlation and collinearity statistics derived from the covariance of raw spend.

A single aggregation reduces the rows to exact sums of products. The resulting feature-by-feature
matrix is processed with rational arithmetic, so nearly collinear features lose no precision.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import combinations, combinations_with_replacement

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from spendstrata.config import FEATURES, STRONG_CORRELATION, VIF_LEVELS
from spendstrata.errors import DataError
from spendstrata.functions.columns import classify_level
from spendstrata.sources.small import create_small_df

# A fit is treated as perfect if its fraction of unexplained variance is at most this value.
COLLINEARITY_TOLERANCE = 1e-12

# Sum each 64-bit product in three parts. This supports four trillion rows and is faster than using decimals.
_PART_BITS = 21
_LOW_BITS_MASK = 2**_PART_BITS - 1
_SPLIT_SUM_SQL = f"""array(sum({{0}} & {_LOW_BITS_MASK}), sum(shiftright({{0}}, {_PART_BITS}) & {_LOW_BITS_MASK}),
                          sum(shiftright({{0}}, {2 * _PART_BITS})))"""


@dataclass(frozen=True)
class Covariance:
    """Population covariance matrix of ``Fraction`` values, ordered by ``features``."""

    features: tuple[str, ...]
    matrix: np.ndarray

    def correlation(self, a: int, b: int) -> float | None:
        """Return Pearson's r, or ``None`` if either feature is constant."""
        covariance = self.matrix[a, b]
        variance_product = self.matrix[a, a] * self.matrix[b, b]
        return (
            math.copysign(math.sqrt(covariance**2 / variance_product), covariance)
            if variance_product
            else None
        )

    def unexplained(self, target: int) -> float:
        """Return 1 - R^2 for the least-squares regression of ``target`` on all other features, or 0 if it is constant."""
        residual = self.matrix
        for predictor in range(len(residual)):
            if predictor != target and residual[predictor, predictor]:
                residual = (
                    residual
                    - np.outer(residual[predictor], residual[predictor])
                    / residual[predictor, predictor]
                )
        return float(residual[target, target] / (self.matrix[target, target] or 1))


def compute_covariance(df: DataFrame, features: Sequence[str] = FEATURES) -> Covariance:
    """Compute the covariance of non-null columns, exactly for 32-bit integers and in double precision otherwise."""
    if any(dtype != "int" for name, dtype in df.dtypes if name in features):
        return _covariance_of_doubles(df, features)
    factors = ("1", *features)
    product_exprs = {
        f"p{i}": f"bigint({a}) * {b}"
        for i, (a, b) in enumerate(combinations_with_replacement(factors, 2))
    }
    products_df = df.selectExpr(
        *(f"coalesce({sql}, 0) AS {name}" for name, sql in product_exprs.items())
    )
    split_sums = products_df.selectExpr(
        *map(_SPLIT_SUM_SQL.format, product_exprs)
    ).first()
    sums = [
        sum((part or 0) << (_PART_BITS * i) for i, part in enumerate(parts))
        for parts in split_sums
    ]
    upper = np.triu_indices(len(factors))
    means = np.empty((len(factors), len(factors)), dtype=object)
    means[upper] = means.T[upper] = [Fraction(total, sums[0] or 1) for total in sums]
    return Covariance(
        tuple(features), means[1:, 1:] - np.outer(means[0, 1:], means[0, 1:])
    )


def _covariance_of_doubles(df: DataFrame, features: Sequence[str]) -> Covariance:
    covariance_exprs = (
        f"if(min({a}) < max({a}) AND min({b}) < max({b}), covar_pop({a}, {b}), 0)"
        for a, b in combinations_with_replacement(features, 2)
    )
    covariances = df.selectExpr(*covariance_exprs).first()
    if not all(map(math.isfinite, covariances)):
        raise DataError("Some spends are so large that their squares overflow.")
    upper = np.triu_indices(len(features))
    matrix = np.empty((len(features), len(features)), dtype=object)
    matrix[upper] = matrix.T[upper] = list(map(Fraction, covariances))
    return Covariance(tuple(features), matrix)


def correlation_pairs(spark: SparkSession, covariance: Covariance) -> DataFrame:
    """Return the correlation of every feature pair, flagging strong correlations."""
    pairs = combinations(enumerate(covariance.features), 2)
    rows = [
        (feature_a, feature_b, covariance.correlation(a, b))
        for (a, feature_a), (b, feature_b) in pairs
    ]
    is_strong = coalesce(F.abs("r") >= STRONG_CORRELATION, lit(False))
    return create_small_df(
        spark, rows, "feature_a string, feature_b string, r double"
    ).withColumn("is_strong", is_strong)


def most_correlated_features(spark: SparkSession, covariance: Covariance) -> DataFrame:
    """For each feature, find the other feature with the highest absolute correlation, breaking ties by feature order."""
    rows = []
    for a, name in enumerate(covariance.features):
        correlations = [
            (other, covariance.correlation(a, b))
            for b, other in enumerate(covariance.features)
            if b != a
        ]
        valid_correlations = [(other, r) for other, r in correlations if r is not None]
        rows.append(
            (
                name,
                *max(
                    valid_correlations,
                    key=lambda entry: abs(entry[1]),
                    default=(None, None),
                ),
            )
        )
    return create_small_df(
        spark, rows, "feature string, closest_feature string, closest_r double"
    )


def compute_vif(spark: SparkSession, covariance: Covariance) -> DataFrame:
    """Compute each feature's variance inflation factor (VIF): 1 / (1 - R^2) of its regression on the other features."""
    unexplained_ratios = map(covariance.unexplained, range(len(covariance.features)))
    vifs = {
        name: 1 / ratio if ratio > COLLINEARITY_TOLERANCE else math.inf
        for name, ratio in zip(covariance.features, unexplained_ratios)
    }
    max_vif_feature = max(vifs, key=vifs.get)
    return create_small_df(
        spark, vifs.items(), "feature string, vif double"
    ).withColumns(
        {
            "vif_level": classify_level(col("vif"), VIF_LEVELS),
            "is_highest_vif": col("feature") == max_vif_feature,
        }
    )
