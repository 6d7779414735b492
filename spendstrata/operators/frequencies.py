"""Per-feature statistics that share a single scan of the accounts.

The scan counts accounts by feature and spend value. The resulting frequency table preserves each feature's
full distribution, is far smaller than the accounts table, and has no hot keys. It stays distributed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, explode, expr, lit

from spendstrata.config import FEATURES
from spendstrata.functions.columns import select_by_feature
from spendstrata.operators.covariance import compute_covariance
from spendstrata.operators.ordering import (
    QUARTILES,
    Scale,
    interpolate_quantiles,
    order_statistics,
    unchanged,
)
from spendstrata.operators.reshape import value_counts
from spendstrata.session import checkpoint_frame, memoize
from spendstrata.sources.small import collect_small, create_small_df

# Spend is analyzed on two scales: raw and ln(1 + spend).
STAGES = ("raw", "log")

MOMENTS_SCHEMA = "stage string, feature_no int, n_accounts bigint, low double, high double, mean double, std double, skewness double"


class SpendStatistics:
    """Shared inputs for the descriptive tables. Each is computed lazily and memoized.

    - ``counts()``: the frequency table, ``(feature_no, value, n)``.
    - ``moments()``: one ``MOMENTS_SCHEMA`` row per stage and feature, plus the ``feature`` name.
    - ``covariance()``: the covariance of raw spend, which requires a separate scan.
    """

    def __init__(self, accounts: DataFrame, features: Sequence[str] = FEATURES):
        self.accounts = accounts
        self.features = tuple(features)
        self.counts = memoize(
            lambda: checkpoint_frame(value_counts(accounts, features))
        )
        self.moments = memoize(self._measure_moments)
        self.covariance = memoize(lambda: compute_covariance(accounts, features))
        self._around_quartiles = memoize(
            lambda: checkpoint_frame(
                order_statistics(self.counts(), QUARTILES.values())
            )
        )

    def quartiles(self, scale: Scale = unchanged) -> DataFrame:
        """Return exact spend quartiles on a monotonically increasing ``scale``, one row per non-empty feature."""
        return interpolate_quantiles(
            self._around_quartiles(), self.features, QUARTILES, scale=scale
        )

    def _measure_moments(self) -> DataFrame:
        keys = ["stage", "feature_no"]
        stage_counts = (
            self.counts()
            .withColumn("stage", explode(lit(list(STAGES))))
            .withColumn("x", stage_value())
        )
        base_stats = stage_counts.groupBy(*keys).agg(
            F.sum("n").alias("n_accounts"),
            F.min("x").alias("low"),
            F.max("x").alias("high"),
            expr("if(min(x) = max(x), min(x), sum(n * x) / sum(n)) AS mean"),
        )
        # Sample standard deviation and bias-adjusted sample skewness (G1).
        std_sql = "sqrt(try_divide(sum(n * gap * gap), n_accounts - 1))"
        skewness_sql = f"""CASE WHEN n_accounts < 3 THEN NULL WHEN low = high THEN 0D
            ELSE sum(n * gap * gap * gap) / pow({std_sql}, 3) * n_accounts / (n_accounts - 1) / (n_accounts - 2) END"""
        moments = (
            stage_counts.join(broadcast(base_stats), keys)
            .withColumn("gap", expr("x - mean"))
            .groupBy(*base_stats.columns)
            .agg(expr(std_sql), expr(skewness_sql))
        )
        rows = collect_small(moments) or [
            (stage, feature_no, 0, *[None] * 5)
            for stage in STAGES
            for feature_no in range(1, len(self.features) + 1)
        ]
        result_df = create_small_df(self.accounts.sparkSession, rows, MOMENTS_SCHEMA)
        return result_df.withColumn("feature", select_by_feature(self.features))


def stage_value() -> Column:
    """Return ``value`` on the raw or log scale, according to the row's ``stage``."""
    return expr("if(stage = 'log', log1p(value), double(value))")
