"""Outlier detection using the interquartile range (IQR) rule. Outliers are counted and listed, never removed.

A *fences* table has one row per feature, with its quartiles and the Tukey fences derived from them.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit

from spendstrata.config import FEATURES, OUTLIER_IQR_MULTIPLIER
from spendstrata.functions.columns import double_sql, percentage
from spendstrata.operators.frequencies import SpendStatistics
from spendstrata.operators.ordering import QUARTILES, Scale, unchanged
from spendstrata.operators.reshape import melt, aggregate_features
from spendstrata.operators.scaling import Scaler
from spendstrata.sources.small import collect_small, create_small_df

# A KLL sketch of this size (about 200 kB) has a rank error under 0.04% at 99% confidence.
QUANTILE_SKETCH_SIZE = 8192

ESTIMATED_FENCES_SCHEMA = (
    "feature string, n_accounts bigint, q1 double, median double, q3 double, "
    "lower_bound double, upper_bound double, n_outliers bigint"
)


def with_fences(quartiles: DataFrame) -> DataFrame:
    margin = OUTLIER_IQR_MULTIPLIER * (col("q3") - col("q1"))
    return quartiles.withColumns(
        {"lower_bound": col("q1") - margin, "upper_bound": col("q3") + margin}
    )


def exact_fences(statistics: SpendStatistics) -> list[Row]:
    return collect_small(with_fences(statistics.quartiles()))


def any_outlier_sql(fences: Sequence[Row]) -> str:
    """Build a SQL predicate that matches accounts with an outlier in at least one feature."""
    return " OR ".join(map(_is_outlier_sql, fences)) or "false"


def box_plot_statistics(
    statistics: SpendStatistics, scaler: Scaler | None = None
) -> DataFrame:
    """Compute box plot statistics for each feature's raw spend, or scaled spend if a ``scaler`` is given."""
    fence_stats = _fence_statistics(
        statistics, scaler.scale_value if scaler else unchanged
    )
    stage = lit("scaled" if scaler else "raw").alias("stage")
    return fence_stats.select(
        stage,
        "feature",
        *QUARTILES,
        "whisker_low",
        "whisker_high",
        "n_below",
        "n_above",
    )


def outlier_summary(statistics: SpendStatistics) -> DataFrame:
    """Return each feature's fences and outlier count, plus the number of accounts with an outlier in any feature."""
    n_flagged = statistics.accounts.where(
        any_outlier_sql(exact_fences(statistics))
    ).count()
    n_outliers = col("n_below") + col("n_above")
    return _fence_statistics(statistics).select(
        "feature",
        "q1",
        "q3",
        expr("q3 - q1 AS iqr"),
        "lower_bound",
        "upper_bound",
        n_outliers.alias("n_outliers"),
        percentage(n_outliers, col("n_accounts")).alias("pct_outliers"),
        lit(n_flagged).cast("bigint").alias("n_accounts_flagged"),
    )


def find_outliers(statistics: SpendStatistics) -> DataFrame:
    """Return one row per account and outlying feature, with the fence it crosses."""
    fences = exact_fences(statistics)
    outlier_count_sql = (
        " + ".join(f"int({_is_outlier_sql(row)})" for row in fences) or "0"
    )
    stack_args = ", ".join(
        f"{feature_no}, {name}"
        for feature_no, name in enumerate(statistics.features, start=1)
    )
    return (
        statistics.accounts.where(any_outlier_sql(fences))
        .selectExpr(
            "account_id",
            f"{outlier_count_sql} AS n_outlying_features",
            f"stack({len(statistics.features)}, {stack_args}) AS (feature_no, spend)",
        )
        .join(broadcast(with_fences(statistics.quartiles())), "feature_no")
        .where("spend NOT BETWEEN lower_bound AND upper_bound")
        .selectExpr(
            "account_id",
            "feature",
            "spend",
            "if(spend < lower_bound, 'low', 'high') AS side",
            "if(spend < lower_bound, lower_bound, upper_bound) AS fence",
            "n_outlying_features",
        )
    )


def find_scaled_outliers(statistics: SpendStatistics, scaler: Scaler) -> DataFrame:
    """Return the outliers in scaled spend, flagging those that are also outliers in raw spend."""
    bounds = ["feature_no", "lower_bound", "upper_bound"]
    raw_fences = (
        with_fences(statistics.quartiles())
        .select(bounds)
        .toDF("feature_no", "raw_lower", "raw_upper")
    )
    fences = (
        with_fences(statistics.quartiles(scaler.scale_value))
        .select("feature", *bounds)
        .join(raw_fences, "feature_no")
    )
    return (
        melt(statistics.accounts, statistics.features, ["account_id"])
        .withColumn("z", scaler.scale_value(col("value").cast("double")))
        .join(broadcast(fences), "feature_no")
        .where("z NOT BETWEEN lower_bound AND upper_bound")
        .selectExpr(
            "account_id",
            "feature",
            "value AS spend",
            "z",
            "if(z < lower_bound, 'low', 'high') AS side",
            "if(z < lower_bound, lower_bound, upper_bound) AS fence",
            "value NOT BETWEEN raw_lower AND raw_upper AS is_raw_outlier",
        )
    )


def quartile_sketch(
    df: DataFrame, features: Sequence[str] = FEATURES, by: Sequence[str] = ()
) -> DataFrame:
    """Estimate quartiles in one pass with a mergeable, randomized KLL sketch per group and feature."""
    sketch_sql = f"kll_sketch_agg_bigint({{0}}, {QUANTILE_SKETCH_SIZE})"
    sketches = aggregate_features(
        df, features, by, n_accounts="count(*)", sketch=sketch_sql
    ).where("n_accounts > 0")
    estimates = (
        f"double(kll_sketch_get_quantile_bigint(sketch, {p}D)) AS {name}"
        for name, p in QUARTILES.items()
    )
    return sketches.selectExpr(*by, "feature", "n_accounts", *estimates)


def estimated_fences(
    accounts: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute fences from approximate quartiles, with an exact count of the values outside them."""
    fences = collect_small(with_fences(quartile_sketch(accounts, features)))
    n_outliers = (
        accounts.selectExpr(
            *(f"count_if({_is_outlier_sql(row)})" for row in fences)
        ).first()
        if fences
        else ()
    )
    rows = [(*row, count) for row, count in zip(fences, n_outliers)]
    return create_small_df(accounts.sparkSession, rows, ESTIMATED_FENCES_SCHEMA)


def _is_outlier_sql(fences: Row) -> str:
    return f"({fences.feature} NOT BETWEEN {double_sql(fences.lower_bound)} AND {double_sql(fences.upper_bound)})"


def _fence_statistics(
    statistics: SpendStatistics, scale: Scale = unchanged
) -> DataFrame:
    """Compute fences, outlier counts and whiskers (the extreme values within the fences) on the given ``scale``."""
    fences = with_fences(statistics.quartiles(scale))
    inlier_sql = "if(x BETWEEN lower_bound AND upper_bound, x, NULL)"
    return (
        statistics.counts()
        .withColumn("x", scale(col("value").cast("double")))
        .join(broadcast(fences), "feature_no")
        .groupBy(*fences.columns)
        .agg(
            F.sum("n").alias("n_accounts"),
            expr(f"min({inlier_sql}) AS whisker_low"),
            expr(f"max({inlier_sql}) AS whisker_high"),
            expr("sum(if(x < lower_bound, n, 0)) AS n_below"),
            expr("sum(if(x > upper_bound, n, 0)) AS n_above"),
        )
    )
