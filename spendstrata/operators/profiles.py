"""Segment profiles: spend statistics and breakdowns by channel and region.

These operators take *members*: account rows with ``k`` and ``segment`` columns, one row per account
and segmentation. This long format lets all segmentations be profiled in a single pass.
"""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bround,
    col,
    count,
    desc,
    desc_nulls_last,
    expr,
    lit,
    pmod,
    row_number,
    xxhash64,
)

from spendstrata.config import (
    ALIGNED_MAJORITY_PCT,
    CHANNEL_NAMES,
    CODE_COLUMNS,
    FEATURES,
)
from spendstrata.functions.columns import double_sql, percentage
from spendstrata.functions.statistics import SUM_OF_SQUARES, f_upper_tail
from spendstrata.operators.ordering import grouped_quantiles, with_cumulative_shares
from spendstrata.operators.reshape import aggregate_features
from spendstrata.session import checkpoint_frame

SEGMENT_COLUMNS = ["k", "segment"]

# Mean spend from ``segment_sums``, cast to a decimal with scale 1 so that sums of means are exact.
MEAN_SPEND_SQL = "cast(bround(sum({0}) / sum(n), 1) AS decimal(28, 1))"


def unpivot_labels(labelled: DataFrame, label_columns: Mapping[int, str]) -> DataFrame:
    """Unpivot the label columns into ``k`` and ``segment``, keeping null labels."""
    id_columns = [
        name for name in labelled.columns if name not in label_columns.values()
    ]
    stack_args = ", ".join(f"{k}, {name}" for k, name in label_columns.items())
    return labelled.selectExpr(
        *id_columns, f"stack({len(label_columns)}, {stack_args}) AS (k, segment)"
    )


def to_segment_members(
    labelled: DataFrame, label_columns: Mapping[int, str]
) -> DataFrame:
    return unpivot_labels(labelled, label_columns).where("segment IS NOT NULL")


def segment_sums(members: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Aggregate the member count ``n`` and spend by segment, channel and region.

    Sizes, means, crosstabs and names are all derived from this table without rescanning the accounts.
    """
    spend_sums = (F.sum(name).alias(name) for name in features)
    return members.groupBy(*SEGMENT_COLUMNS, *CODE_COLUMNS).agg(
        count("*").alias("n"), *spend_sums
    )


def segment_sizes(sums: DataFrame) -> DataFrame:
    return (
        sums.groupBy(*SEGMENT_COLUMNS)
        .agg(F.sum("n").alias("n_accounts"))
        .withColumn("pct", percent_within("k"))
    )


def segment_means(sums: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    return aggregate_features(
        sums, features, SEGMENT_COLUMNS, mean_spend=MEAN_SPEND_SQL
    )


def percent_within(*partition_columns: str) -> Column:
    """Return ``n_accounts`` as a percentage of its total within the row's window partition."""
    return percentage(
        col("n_accounts"),
        F.sum("n_accounts").over(Window.partitionBy(*partition_columns)),
    )


def segment_medians(
    members: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    medians = grouped_quantiles(members, features, {"median": 0.5}, SEGMENT_COLUMNS)
    return medians.select(
        *SEGMENT_COLUMNS, "feature", bround("median", 1).alias("median_spend")
    )


def feature_separation(
    members: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Rank the features by their one-way ANOVA F-statistic across segments.

    If the segments were fitted on these features, the results are descriptive, not a valid significance test.
    """
    moments = aggregate_features(
        members,
        features,
        SEGMENT_COLUMNS,
        n_accounts="count(*)",
        total="sum({0})",
        low="min({0})",
        high="max({0})",
        within_squares=SUM_OF_SQUARES,
    )
    window = Window.partitionBy("k", "feature", "feature_no")
    mean_diff = col("total") / col("n_accounts") - F.sum("total").over(window) / F.sum(
        "n_accounts"
    ).over(window)
    anova_terms = (
        moments.withColumn("above_overall", mean_diff)
        .groupBy("k", "feature", "feature_no")
        .agg(
            expr("count(*) - 1D AS between_df"),
            expr("sum(n_accounts - 1D) AS within_df"),
            expr("sum(n_accounts * above_overall * above_overall) AS between_squares"),
            F.sum("within_squares").alias("within_squares"),
            expr("min(low) = max(high) AS is_constant"),
        )
    )
    statistic = """CASE WHEN is_constant OR between_df = 0 OR within_df = 0 THEN NULL
                        WHEN within_squares = 0 THEN double('inf')
                        ELSE (between_squares / between_df) / (within_squares / within_df) END"""
    rank_window = Window.partitionBy("k").orderBy(
        desc_nulls_last("f_statistic"), "feature_no"
    )
    return anova_terms.withColumn("f_statistic", expr(statistic)).select(
        "k",
        "feature",
        "f_statistic",
        expr(
            "if(is_constant, 0D, between_squares / (between_squares + within_squares)) AS eta_squared"
        ),
        f_upper_tail(col("f_statistic"), col("between_df"), col("within_df")).alias(
            "p_value"
        ),
        row_number().over(rank_window).alias("separation_rank"),
    )


def high_low_gaps(means: DataFrame) -> DataFrame:
    """For each k, compute the per-feature gap between the segments with the highest and lowest total mean spend."""
    with_totals = means.withColumn(
        "total", F.sum("mean_spend").over(Window.partitionBy(*SEGMENT_COLUMNS))
    )
    extremes = with_totals.groupBy("k", "feature", "feature_no").agg(
        expr(
            "max_by(struct(segment, total, mean_spend), struct(total, -bigint(segment))) AS high"
        ),
        expr(
            "min_by(struct(segment, total, mean_spend), struct(total, segment)) AS low"
        ),
    )
    gap = expr("high.mean_spend - low.mean_spend")
    return extremes.select(
        "k",
        "feature",
        col("high.segment").alias("high_segment"),
        col("low.segment").alias("low_segment"),
        col("high.total").cast("double").alias("high_total"),
        col("low.total").cast("double").alias("low_total"),
        gap.cast("double").alias("gap"),
        row_number()
        .over(Window.partitionBy("k").orderBy(gap.desc(), "feature_no"))
        .alias("gap_rank"),
    )


def channel_crosstab(sums: DataFrame) -> DataFrame:
    """Cross-tabulate segments by named channel; ``is_aligned`` is true if every segment has a dominant channel."""
    stack_args = ", ".join(
        f"'{name}', if(channel_code = {code}, n, 0)"
        for code, name in CHANNEL_NAMES.items()
    )
    counts = (
        sums.where(col("channel_code").isin(*CHANNEL_NAMES))
        .selectExpr(
            *SEGMENT_COLUMNS,
            f"stack({len(CHANNEL_NAMES)}, {stack_args}) AS (channel_name, n)",
        )
        .groupBy(*SEGMENT_COLUMNS, "channel_name")
        .agg(F.sum("n").alias("n_accounts"))
    )
    return (
        counts.withColumn("row_pct", percent_within(*SEGMENT_COLUMNS))
        .withColumn(
            "majority_pct", F.max("row_pct").over(Window.partitionBy(*SEGMENT_COLUMNS))
        )
        .withColumn(
            "is_aligned",
            F.min("majority_pct").over(Window.partitionBy("k")) > ALIGNED_MAJORITY_PCT,
        )
    )


def region_crosstab(sums: DataFrame) -> DataFrame:
    """Cross-tabulate segments by region for each k, filling missing combinations with zero."""
    counts = sums.groupBy(*SEGMENT_COLUMNS, "region_code").agg(
        F.sum("n").alias("n_accounts")
    )
    grid = (
        counts.select(*SEGMENT_COLUMNS)
        .distinct()
        .join(counts.select("k", "region_code").distinct(), "k")
    )
    crosstab = grid.join(counts, [*SEGMENT_COLUMNS, "region_code"], "left").fillna(
        0, ["n_accounts"]
    )
    return crosstab.withColumn("row_pct", percent_within(*SEGMENT_COLUMNS))


def segment_breakdown(
    labelled: DataFrame,
    primary_col: str,
    secondary_col: str,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Break down each ``primary_col`` segment by ``secondary_col``, with each subgroup's size and mean spend."""
    subgroups = checkpoint_frame(
        labelled.dropna(subset=[primary_col, secondary_col])
        .groupBy(primary_col, secondary_col)
        .agg(
            count("*").alias("n_accounts"),
            *(
                expr(f"bround(sum({name}) / count(*), 1) AS {name}")
                for name in features
            ),
        )
    )
    pct_of_all = percentage(
        col("n_accounts"), subgroups.agg(F.sum("n_accounts")).scalar()
    ).alias("pct_of_all")
    pct_of_primary = percent_within(primary_col).alias("pct_of_primary")
    return subgroups.select(
        primary_col, secondary_col, "n_accounts", pct_of_all, pct_of_primary, *features
    )


def top_accounts(
    labelled: DataFrame,
    label_columns: Mapping[int, str],
    n: int,
    features: Sequence[str] = FEATURES,
) -> DataFrame:
    """Return the ``n`` highest-spending accounts per segment, with their share of the segment's spend."""
    spend = labelled.select(
        "account_id",
        *label_columns.values(),
        _total_spend(features).alias("total_spend"),
    )
    totals = (
        to_segment_members(spend, label_columns)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(F.sum("total_spend").alias("segment_spend"))
    )
    top_spenders = _top_n_per_segment(spend, label_columns, n, desc("total_spend"))
    return top_spenders.join(totals, SEGMENT_COLUMNS).selectExpr(
        *SEGMENT_COLUMNS,
        "place AS spend_rank",
        "account_id",
        "total_spend",
        "try_divide(total_spend, segment_spend) AS segment_share",
    )


def spend_concentration(
    members: DataFrame, top_fraction: float, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Compute each segment's Gini coefficient of total spend and the spend share of its top spenders."""
    counts = members.groupBy(
        *SEGMENT_COLUMNS, _total_spend(features).alias("value")
    ).agg(count("*").alias("n"))
    cumulative = with_cumulative_shares(checkpoint_frame(counts), SEGMENT_COLUMNS, "n")
    # An account or group of tied accounts that straddles the cutoff is prorated by the fraction above it.
    above_cutoff_sql = (
        f"greatest(n_through - greatest(n_below, {double_sql(1 - top_fraction)}), 0)"
    )
    spend_sql = "sum(double(value) * n)"
    return cumulative.groupBy(*SEGMENT_COLUMNS).agg(
        F.sum("n").alias("n_accounts"),
        expr(
            f"try_divide(sum(double(value) * n * (n_below + n_through - 1)), {spend_sql}) AS gini"
        ),
        expr(
            f"try_divide(sum(n) * sum(value * {above_cutoff_sql}), {spend_sql}) AS top_share"
        ),
    )


def sample_segments(
    labelled: DataFrame, label_columns: Mapping[int, str], n: int, seed: int
) -> DataFrame:
    """Sample up to ``n`` members per segment by account id hash; ``weight`` is the inverse sampling fraction."""
    weight = expr(f"count(*) / least(count(*), {n}) AS weight")
    weights = (
        to_segment_members(labelled, label_columns)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(weight)
    )
    hashed = labelled.withColumn("lot", xxhash64(lit(seed), "account_id"))
    return (
        _top_n_per_segment(hashed, label_columns, n, col("lot"))
        .join(weights, SEGMENT_COLUMNS)
        .drop("lot", "place")
    )


def silhouette_summary(scored: DataFrame) -> DataFrame:
    """Compute each segment's mean silhouette and share of negative scores, plus the overall mean for its k."""
    k_window = Window.partitionBy("k")
    return (
        scored.groupBy(*SEGMENT_COLUMNS)
        .agg(
            count("*").alias("n_accounts"),
            F.sum("silhouette").alias("total"),
            expr("avg(int(silhouette < 0)) AS negative_share"),
        )
        .select(
            *SEGMENT_COLUMNS,
            "n_accounts",
            expr("total / n_accounts AS mean_silhouette"),
            (F.sum("total").over(k_window) / F.sum("n_accounts").over(k_window)).alias(
                "overall_silhouette"
            ),
            "negative_share",
        )
    )


def _total_spend(features: Sequence[str]) -> Column:
    return expr(" + ".join(f"bigint({name})" for name in features))


def _top_n_per_segment(
    labelled: DataFrame, label_columns: Mapping[int, str], n: int, order_by: Column
) -> DataFrame:
    """Return the top ``n`` members of each segment, with their rank in ``place``.

    A segment's top members are also in the top ``n`` of their label combination, so the full table is
    sorted once rather than once per k. Spark applies a small limit within each task before the shuffle.
    For a larger limit, the first ranking is salted with a hash of the account id.
    """

    def take_top_n(df: DataFrame, partition_by: Iterable[Column | str]) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*partition_by).orderBy(order_by, "account_id")
        )
        return df.withColumn("place", rank).where(f"place <= {n}")

    spark, salt = labelled.sparkSession, []
    if n > int(spark.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")):
        salt = [
            pmod(xxhash64("account_id"), lit(spark.sparkContext.defaultParallelism))
        ]
    return take_top_n(
        to_segment_members(
            take_top_n(labelled, [*label_columns.values(), *salt]), label_columns
        ),
        SEGMENT_COLUMNS,
    )
