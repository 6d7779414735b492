"""Summary statistics and chart data for each feature's distribution.

The size of every result and broadcast table depends on the number of features, not the number of rows.
"""

import math
from collections.abc import Mapping
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    bround,
    col,
    desc,
    explode,
    expr,
    lit,
    log1p,
    row_number,
)

from spendstrata.config import CHANNEL_NAMES, CHART_BINS, DENSITY_POINTS, SKEW_LEVELS
from spendstrata.functions.columns import (
    channel_name,
    equal_width_bin_sql,
    classify_level,
)
from spendstrata.functions.statistics import zero_if_negligible
from spendstrata.operators.covariance import most_correlated_features
from spendstrata.operators.frequencies import SpendStatistics, stage_value
from spendstrata.sources.small import collect_small

# Beyond this many bandwidths from its centre, a Gaussian kernel is below 1e-170 of its peak.
KERNEL_CUTOFF = 28

# Means below this magnitude are rounding error and treated as zero.
MEAN_RESOLUTION = 1e-9


def feature_summary(statistics: SpendStatistics) -> DataFrame:
    """Return summary statistics of each feature's raw spend, along with its most correlated feature."""
    most_correlated = most_correlated_features(
        statistics.accounts.sparkSession, statistics.covariance()
    )
    spend_type = statistics.accounts.schema[statistics.features[0]].dataType
    low = col("low").cast(spend_type)
    high = col("high").cast(spend_type)
    return (
        statistics.moments()
        .where("stage = 'raw'")
        .join(statistics.quartiles(), "feature", "left")
        .select(
            "feature",
            "n_accounts",
            "mean",
            "std",
            low.alias("min_value"),
            "median",
            high.alias("max_value"),
        )
        .join(most_correlated, "feature")
    )


def describe_stages(statistics: SpendStatistics) -> DataFrame:
    """Return count, mean, sample standard deviation, min, max and exact quartiles of log and standardized spend."""
    log_stats = (
        statistics.moments()
        .where("stage = 'log'")
        .join(statistics.quartiles(log1p), "feature", "left")
    )
    # Standardization is linear in the log values, so it can be applied directly to their statistics.
    scale_sql = "if(low = high, 1D, std * sqrt(1 - try_divide(1, n_accounts)))"
    stage_stats = log_stats.selectExpr(
        "* EXCEPT (stage)",
        f"stack(2, 'log', 0D, 1D, 'scaled', mean, {scale_sql}) AS (stage, origin, unit)",
    )
    quantile_columns = {
        "min_value": "low",
        "p25": "q1",
        "p50": "median",
        "p75": "q3",
        "max_value": "high",
    }
    return stage_stats.selectExpr(
        "stage",
        "feature",
        "n_accounts",
        f"if(abs(mean - origin) < {MEAN_RESOLUTION}D, 0D, mean) AS mean",
        "std / unit AS std",
        *(
            f"({source} - origin) / unit AS {name}"
            for name, source in quantile_columns.items()
        ),
    )


def skewness(statistics: SpendStatistics) -> DataFrame:
    """Return each feature's adjusted skewness, skew level and rank (most right-skewed first)."""
    rank_window = Window.partitionBy("stage").orderBy(
        desc(F.round("skewness", 10)), "feature_no"
    )
    return (
        statistics.moments()
        .where("stage = 'raw'")
        .select(
            "feature",
            "skewness",
            classify_level(F.abs("skewness"), SKEW_LEVELS).alias("skew_level"),
            row_number().over(rank_window).alias("skew_rank"),
        )
    )


def skew_reduction(statistics: SpendStatistics) -> DataFrame:
    """Compare skewness before and after the log transform, flagging features that remain highly skewed."""
    raw_skew, log_skew = (
        expr(f"max(if(stage = '{stage}', skewness, NULL))") for stage in ("raw", "log")
    )
    return (
        statistics.moments()
        .groupBy("feature")
        .agg(
            bround(raw_skew, 2).alias("skew_before"),
            bround(log_skew, 2).alias("skew_after"),
            bround(raw_skew - log_skew, 2).alias("improvement"),
        )
        .withColumn("still_skewed", F.abs("skew_after") > SKEW_LEVELS[1])
    )


def histograms(statistics: SpendStatistics, bins: int = CHART_BINS) -> DataFrame:
    """Compute equal-width histograms from min to max for the raw and log stages, including empty bins."""

    def edge_sql(bin_expr: str) -> str:
        return (
            f"if({bin_expr} = {bins}, high, low + (high - low) * ({bin_expr}) / {bins})"
        )

    padding_sql = "if(low = high, 0.5D, 0D)"
    ranges = statistics.moments().selectExpr(
        "stage",
        "feature",
        "feature_no",
        f"low - {padding_sql} AS low",
        f"high + {padding_sql} AS high",
    )
    # Division can round a value across a bin edge, so correct the estimated bin against the reported edges.
    corrected_bin_sql = f"guess - int(x < {edge_sql('guess')}) + int(guess < {bins - 1} AND x >= {edge_sql('guess + 1')})"
    binned_counts = (
        statistics.counts()
        .join(broadcast(ranges), "feature_no")
        .withColumn("x", stage_value())
        .withColumn(
            "guess", expr(f"least(int({bins} * (x - low) / (high - low)), {bins - 1})")
        )
        .selectExpr(
            "stage", "feature", "low", "high", f"{corrected_bin_sql} AS bin", "n"
        )
    )
    empty_bins = ranges.selectExpr(
        "stage",
        "feature",
        "low",
        "high",
        f"explode(sequence(0, {bins - 1})) AS bin",
        "0L AS n",
    )
    return (
        binned_counts.unionByName(empty_bins)
        .groupBy("stage", "feature", "low", "high", "bin")
        .agg(F.sum("n").alias("n_accounts"))
        .selectExpr(
            "stage",
            "feature",
            "bin",
            f"{edge_sql('bin')} AS lower_edge",
            f"{edge_sql('bin + 1')} AS upper_edge",
            "n_accounts",
        )
    )


def density_curves(
    statistics: SpendStatistics, n_points: int = DENSITY_POINTS
) -> DataFrame:
    """Compute Gaussian kernel density estimates with Scott's bandwidth on a uniform grid for the raw and log stages.

    Each distinct value contributes one kernel, weighted by its count, to the grid points within the cutoff.
    """
    last_idx = n_points - 1
    counts = statistics.counts()
    grid_params = (
        statistics.moments()
        .where("low < high")
        .withColumn("bandwidth", expr("std * pow(n_accounts, -0.2D)"))
        .withColumn("step", expr(f"(high - low) / {last_idx}"))
        .withColumn("curve", expr("2 * feature_no + int(stage = 'log')"))
    )
    position_sql = f"if(point_no = {last_idx}, high, low + point_no * step)"
    kernel_support_sql = f"""sequence(int(greatest(floor((centre - low - {KERNEL_CUTOFF} * bandwidth) / step), 0)),
                           int(least(ceil((centre - low + {KERNEL_CUTOFF} * bandwidth) / step), {last_idx})))"""
    kernel_sums = (
        counts.repartition(counts.sparkSession.sparkContext.defaultParallelism, "value")
        .join(broadcast(grid_params), "feature_no")
        .withColumn("centre", stage_value())
        .withColumn("point_no", explode(expr(kernel_support_sql)))
        .withColumn("distance", expr(f"({position_sql} - centre) / bandwidth"))
        .groupBy("curve", "point_no")
        .agg(expr("sum(n * exp(-0.5D * distance * distance)) AS height"))
    )
    density = expr("coalesce(height, 0) / (n_accounts * bandwidth)") / math.sqrt(
        2 * math.pi
    )
    return (
        grid_params.withColumn("point_no", expr(f"explode(sequence(0, {last_idx}))"))
        .join(broadcast(kernel_sums), ["curve", "point_no"], "left")
        .select(
            "stage",
            "feature",
            "point_no",
            expr(position_sql).alias("x"),
            "bandwidth",
            zero_if_negligible(density).alias("density"),
        )
    )


def with_bins(
    df: DataFrame, bounds: Mapping[str, tuple[float, float]], bins: int = CHART_BINS
) -> DataFrame:
    """Add ``<column>_bin``, the equal-width bin index within each column's (min, max) ``bounds``."""
    return df.withColumns(
        {
            f"{name}_bin": expr(equal_width_bin_sql(name, low, high, bins))
            for name, (low, high) in bounds.items()
        }
    )


def pair_bins(statistics: SpendStatistics) -> DataFrame:
    """Compute 2D histogram counts per named channel for every feature pair, including self-pairs."""
    bounds = {
        row.feature: (row.low, row.high)
        for row in collect_small(statistics.moments().where("stage = 'raw'"))
    }
    pairs = list(combinations_with_replacement(statistics.features, 2))
    cells_sql = ", ".join(f"{a}_bin * {CHART_BINS} + {b}_bin" for a, b in pairs)
    # Skewed spend is concentrated in a few bins, so pre-aggregate accounts with identical bins before exploding.
    counts = (
        with_bins(statistics.accounts, bounds)
        .where(col("channel_code").isin(*CHANNEL_NAMES))
        .groupBy("channel_code", *(f"{name}_bin" for name in statistics.features))
        .count()
        .selectExpr(
            "channel_code",
            "count",
            f"posexplode(array({cells_sql})) AS (pair_no, cell)",
        )
        .groupBy("pair_no", "channel_code", "cell")
        .agg(F.sum("count").alias("n_accounts"))
    )
    feature_a_names, feature_b_names = (lit(list(names)) for names in zip(*pairs))
    return counts.select(
        feature_a_names[col("pair_no")].alias("feature_a"),
        feature_b_names[col("pair_no")].alias("feature_b"),
        channel_name().alias("channel_name"),
        expr(f"int(cell div {CHART_BINS}) AS bin_a"),
        expr(f"cell % {CHART_BINS} AS bin_b"),
        "n_accounts",
    )
