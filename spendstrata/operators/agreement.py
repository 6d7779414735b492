"""Agreement between labelings of the same rows, measured by the adjusted Rand index (ARI)."""

import math
from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    expr,
    median,
    percentile,
    posexplode,
    stddev_samp,
)

from spendstrata.functions.columns import double_sql
from spendstrata.operators.clustering.points import Block, Labeler, Points
from spendstrata.sources.small import collect_small


def cross_counts(
    df: DataFrame, left: str, right: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count the rows per pair of non-null labels: ``(*by, left, right, n)``."""
    labels_df = df.select(*by, col(left).alias("left"), col(right).alias("right"))
    return (
        labels_df.dropna(subset=["left", "right"])
        .groupBy(*by, "left", "right")
        .agg(F.count("*").alias("n"))
    )


def adjusted_rand_index(counts: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute ``(*by, n_accounts, ari)`` from ``cross_counts`` output. Identical clusterings score exactly 1."""
    margins = [["left", "right"], ["left"], ["right"]]
    sizes = counts.groupingSets(
        [[*by, *margin] for margin in margins], *by, "left", "right"
    ).agg(expr("cast(sum(n) AS decimal(18, 0)) AS size"))
    pair_count_sql = "sum(size * (size - 1)) FILTER (WHERE {})"
    pair_counts = sizes.groupBy(*by).agg(
        expr("bigint(sum(size) FILTER (WHERE right IS NULL)) AS n_accounts"),
        expr(pair_count_sql.format("left IS NOT NULL AND right IS NOT NULL")).alias(
            "in_both"
        ),
        expr(pair_count_sql.format("right IS NULL")).alias("in_left"),
        expr(pair_count_sql.format("left IS NULL")).alias("in_right"),
    )
    expected_sql = "double(in_left) * in_right / (n_accounts * (n_accounts - 1D))"
    ari_sql = f"(in_both - {expected_sql}) / ((double(in_left) + in_right) / 2 - {expected_sql})"
    return pair_counts.select(
        *by,
        "n_accounts",
        expr(f"if(in_both = in_left AND in_both = in_right, 1D, {ari_sql}) AS ari"),
    )


def best_matching(contingency: np.ndarray) -> list[int]:
    """Assign a distinct row to each column of a square contingency table, maximizing the total count.

    Uses dynamic programming over the columns, keeping only the best assignment for each set of used rows.
    """
    best: dict[frozenset[int], tuple[int, list[int]]] = {frozenset(): (0, [])}
    for column in contingency.T.tolist():
        candidates = [
            (cost - count, [*rows, row])
            for used_rows, (cost, rows) in best.items()
            for row, count in enumerate(column)
            if row not in used_rows
        ]
        best = {
            frozenset(rows): (cost, rows)
            for cost, rows in sorted(candidates, reverse=True)
        }
    return best[frozenset(range(len(contingency)))][1]


def compare_labelings(
    points: Points, labeler: Labeler, pairs: Sequence[tuple[int, int]]
) -> dict[tuple[int, int], Row]:
    """Compute ``n_accounts`` and ``ari`` for ``pairs`` of cluster labelings in a single pass.

    Labels start at 0, and -1 excludes a row. Pairs with no labelled rows in common are omitted.
    """

    def count_label_pairs(block: Block) -> Iterator[Sequence]:
        bitmaps = [_membership_bitmaps(labels) for labels in labeler(block)]
        results = []
        for pair_index, (first, second) in enumerate(pairs):
            counts = np.array(
                [
                    np.bitwise_count(bitmap & bitmaps[second]).sum(axis=1)
                    for bitmap in bitmaps[first]
                ],
                np.int64,
            )
            left, right = counts.nonzero()
            results.append(
                np.stack(
                    [np.full(len(left), pair_index), left, right, counts[left, right]]
                )
            )
        if results:
            yield tuple(np.hstack(results))

    partial_counts = points.map_blocks(
        count_label_pairs, "pair bigint, left bigint, right bigint, n bigint"
    )
    rows = collect_small(adjusted_rand_index(partial_counts, ["pair"]))
    return {pairs[row.pair]: row for row in rows}


def _membership_bitmaps(labels: np.ndarray) -> np.ndarray:
    """Return a membership bitmap for each cluster, with one bit per row."""
    bitmaps = np.zeros(
        (max(int(labels.max()), 0) + 1, math.ceil(len(labels) / 64)), np.uint64
    )
    for cluster, bitmap in enumerate(bitmaps.view(np.uint8)):
        bitmap[: math.ceil(len(labels) / 8)] = np.packbits(labels == cluster)
    return bitmaps


def pairwise_agreement(
    labels_df: DataFrame, by: str, labeling_col: str, label_col: str
) -> DataFrame:
    """Compare every pair of labelings in a long-format table: ``(by, first, second, n_accounts, ari)``.

    Each account is aggregated to its label pattern, with at most one label per labeling, and identical
    patterns are counted. Labelings are then paired once per pattern rather than once per account.
    """
    patterns = (
        labels_df.dropna(subset=[label_col])
        .groupBy(by, "account_id")
        .agg(
            expr(
                f"sort_array(collect_set(struct({labeling_col} AS labeling, {label_col} AS label))) AS pattern"
            )
        )
        .groupBy(by, "pattern")
        .agg(F.count("*").alias("n"))
    )
    label_pairs = (
        patterns.select("*", posexplode("pattern").alias("place", "a"))
        .withColumn("b", expr("explode(slice(pattern, place + 2, size(pattern)))"))
        .selectExpr(
            by,
            "a.labeling AS first",
            "b.labeling AS second",
            "a.label AS left",
            "b.label AS right",
            "n",
        )
    )
    return adjusted_rand_index(label_pairs, [by, "first", "second"])


def summarize_agreement(
    ari_df: DataFrame, by: Sequence[str], threshold: float
) -> DataFrame:
    """Summarize each group's ``ari`` values, one per comparison, including the fraction meeting ``threshold``."""
    return ari_df.groupBy(*by).agg(
        F.count("ari").alias("n_indexes"),
        avg("ari").alias("mean_ari"),
        median("ari").alias("median_ari"),
        stddev_samp("ari").alias("std_ari"),
        F.min("ari").alias("min_ari"),
        F.max("ari").alias("max_ari"),
        percentile("ari", 0.25).alias("p25_ari"),
        percentile("ari", 0.75).alias("p75_ari"),
        expr(f"avg(int(ari >= {double_sql(threshold)})) AS pass_rate"),
    )
