"""Exact quantiles, running totals and row positions, without sorting any group in a single task.

Integer values are bucketed by their square root, which bounds both the number of buckets and the
distinct values per bucket. Cumulative bucket sizes give each bucket's row offset, so only the value
counts of a few buckets are ever sorted together, however many rows share a group or value.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    try_divide,
    xxhash64,
)

from spendstrata.functions.columns import select_by_feature, double_sql
from spendstrata.operators.joins import join_lookup
from spendstrata.operators.reshape import melt
from spendstrata.session import checkpoint_frame
from spendstrata.sources.small import can_broadcast

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}

# A monotonically increasing transform, such as a logarithm.
Scale = Callable[[Column], Column]


def unchanged(value: Column) -> Column:
    return value


def order_statistics(counts: DataFrame, probabilities: Iterable[float]) -> DataFrame:
    """Find the two values that bracket position ``p * (n - 1)`` in each feature's ``value_counts``.

    Returns ``(feature_no, p, lower, upper, fraction)``. Nulls are skipped.
    """
    keys = ["feature_no"]
    bucketed = _with_bucket(counts.where("value IS NOT NULL"))
    # Safe to broadcast: there are at most two target buckets per feature and probability.
    target_buckets = _select_quantile_buckets(
        _bucket_ranges(bucketed, keys, F.sum("n")), probabilities
    )
    return _extract_order_statistics(
        bucketed.join(broadcast(target_buckets), [*keys, "bucket"]), keys
    )


def interpolate_quantiles(
    order_stats: DataFrame,
    features: Sequence[str],
    quantiles: Mapping[str, float],
    by: Sequence[str] = (),
    scale: Scale = unchanged,
) -> DataFrame:
    """Interpolate order statistics into one column per named quantile.

    A monotonically increasing ``scale`` preserves sort order, so quantiles of log-transformed or
    standardized spend need no additional scan.
    """
    lower, upper = (scale(col(name).cast("double")) for name in ("lower", "upper"))
    return (
        order_stats.withColumn("quantile", lower + (upper - lower) * col("fraction"))
        .groupBy(*by, "feature_no")
        .agg(
            *(
                expr(f"max(if(p = {double_sql(p)}, quantile, NULL)) AS {name}")
                for name, p in quantiles.items()
            )
        )
        .withColumn("feature", select_by_feature(features))
    )


def grouped_quantiles(
    df: DataFrame,
    features: Sequence[str],
    quantiles: Mapping[str, float],
    by: Sequence[str],
) -> DataFrame:
    """Compute linearly interpolated quantiles of integer features, one row per group and feature.

    The first pass counts rows per bucket. The second counts values in the buckets that contain a target position.
    """
    keys = [*by, "feature_no"]
    bucket_keys = [*keys, "bucket"]
    bucketed = _with_bucket(melt(df, features, by).where("value IS NOT NULL"))
    target_buckets = checkpoint_frame(
        _select_quantile_buckets(
            _bucket_ranges(bucketed, keys, count("*")), quantiles.values()
        )
    )
    if can_broadcast(target_buckets):
        # Prefiltering on one hash is much faster than on a composite key. The join below resolves hash collisions.
        hashes = broadcast(target_buckets.select(xxhash64(*bucket_keys).alias("hash")))
        bucketed = bucketed.join(
            hashes, xxhash64(*bucket_keys) == col("hash"), "left_semi"
        )
    counts = (
        bucketed.groupBy(*bucket_keys, "value")
        .agg(count("*").alias("n"))
        .join(target_buckets, bucket_keys)
    )
    return interpolate_quantiles(
        _extract_order_statistics(counts.repartition(*keys), keys),
        features,
        quantiles,
        by,
    )


def with_cumulative_shares(
    counts: DataFrame, keys: Sequence[str], weight_col: str
) -> DataFrame:
    """Add the cumulative share of a group's ``weight_col`` below, and at or below, each integer ``value``.

    The new columns are ``<weight_col>_below`` and ``<weight_col>_through``.
    """
    bucketed = _with_bucket(counts)
    bucket_window = Window.partitionBy(*keys, "bucket").orderBy("value")

    def cumulative_share(frame_end: int) -> Column:
        running_total = F.sum(weight_col).over(
            bucket_window.rangeBetween(Window.unboundedPreceding, frame_end)
        )
        return try_divide(
            col("bucket_start") + coalesce(running_total, lit(0)), "total"
        )

    return bucketed.join(
        _bucket_ranges(bucketed, keys, F.sum(weight_col)), [*keys, "bucket"]
    ).select(
        *counts.columns,
        cumulative_share(-1).alias(f"{weight_col}_below"),
        cumulative_share(0).alias(f"{weight_col}_through"),
    )


def with_position(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    prefix_col: str | None = None,
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group. ``order_by`` must define a total order.

    Range partitioning spreads each group over many tasks, and a running total of partition sizes gives
    each partition's offset. The sorted rows are checkpointed because the range bounds are sampled
    and could change on recomputation.

    Spark sorts fastest on its first sort key. ``prefix_col`` may name a high-cardinality column to sort on first,
    which must be non-decreasing along ``by`` and ``order_by``. It is dropped from the result.
    """
    sort_keys = [*([prefix_col] if prefix_col else []), *by, *order_by]
    columns = [c for c in df.columns if c != prefix_col]
    sorted_df = (
        df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .select(*columns)
    )
    sorted_df = checkpoint_frame(
        sorted_df.withColumns(
            {"range_no": spark_partition_id(), "serial": monotonically_increasing_id()}
        )
    )
    return with_position_from_offsets(sorted_df, by, "range_no").select(
        *columns, "position"
    )


def with_position_from_offsets(
    df: DataFrame, by: Sequence[str], partition_col: str
) -> DataFrame:
    """Add each row's zero-based ``position`` in its group, given a gapless ``serial`` within each ordered partition."""
    cumulative_rows = F.sum("n_rows").over(
        Window.partitionBy(*by).orderBy(partition_col)
    )
    offsets = (
        df.groupBy(*by, partition_col)
        .agg(count("*").alias("n_rows"), F.max("serial").alias("last_serial"))
        .select(
            *by,
            partition_col,
            "n_rows",
            (cumulative_rows - col("last_serial") - 1).alias("shift"),
        )
    )
    joined = join_lookup(
        df, checkpoint_frame(offsets), [*by, partition_col], n_rows="n_rows"
    )
    return joined.select(*df.columns, expr("serial + shift AS position"))


def _with_bucket(df: DataFrame) -> DataFrame:
    return df.withColumn(
        "bucket", expr("coalesce(bigint(signum(value) * sqrt(abs(double(value)))), 0)")
    )


def _bucket_ranges(
    bucketed: DataFrame, keys: Sequence[str], size_expr: Column
) -> DataFrame:
    """Compute each bucket's weight, the cumulative weight before it, and its group's total."""
    group_window = Window.partitionBy(*keys)
    bucket_sizes = bucketed.groupBy(*keys, "bucket").agg(size_expr.alias("bucket_size"))
    cumulative_size = F.sum("bucket_size").over(group_window.orderBy("bucket"))
    return bucket_sizes.withColumns(
        {
            "bucket_start": cumulative_size - col("bucket_size"),
            "total": F.sum("bucket_size").over(group_window),
        }
    )


def _select_quantile_buckets(
    ranges: DataFrame, probabilities: Iterable[float]
) -> DataFrame:
    """Select the buckets containing the values that bracket the ``position`` of each probability ``p``."""
    return (
        ranges.withColumn("p", explode(lit(list(probabilities))))
        .withColumn("position", expr("p * (total - 1)"))
        .where(
            "ceil(position) >= bucket_start AND floor(position) < bucket_start + bucket_size"
        )
    )


def _extract_order_statistics(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Extract the order statistics from the value counts of the target buckets."""
    bucket_window = Window.partitionBy(*keys, "bucket", "p").orderBy("value")
    return (
        counts.withColumn(
            "rank_end", col("bucket_start") + F.sum("n").over(bucket_window)
        )
        .where("ceil(position) >= rank_end - n AND floor(position) < rank_end")
        .groupBy(*keys, "p")
        .agg(
            F.min("value").alias("lower"),
            F.max("value").alias("upper"),
            expr("max(position - floor(position)) AS fraction"),
        )
    )
