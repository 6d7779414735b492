"""Evaluate K-Means and Ward clustering over a range of cluster counts (k)."""

import math
from collections.abc import Mapping, Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit

from spendstrata.functions.centres import nearest, sum_squared_distances
from spendstrata.operators.agreement import compare_labelings
from spendstrata.operators.clustering.cells import Cells
from spendstrata.operators.clustering.kmeans import FitSpec, KMeansModel, model_labeler
from spendstrata.operators.clustering.points import UNGROUPED, Points
from spendstrata.operators.clustering.silhouette import (
    compute_mean_silhouettes,
    compute_silhouettes,
)
from spendstrata.operators.clustering.ward import Hierarchy
from spendstrata.operators.ordering import with_position
from spendstrata.session import cached
from spendstrata.sources.small import collect_small, create_small_df

KMEANS_SCORES_SCHEMA = "k int, inertia double, silhouette double, silhouette_rank int, centroids array<array<double>>"
WARD_SCORES_SCHEMA = (
    "k int, sizes array<bigint>, inertia double, silhouette double, is_best boolean"
)

# Number of empty positions before each cluster's band in a silhouette plot.
PLOT_GAP = 10


def score_kmeans(
    points: Points, cells: Mapping[int, Cells], models: Mapping[FitSpec, KMeansModel]
) -> DataFrame:
    """Compute the elbow and silhouette curves from fitted ``models``, one model per k."""
    silhouette_by_k, ranked_ks = _rank_by_silhouette(
        [fit.k for fit in models],
        compute_mean_silhouettes(points, cells, model_labeler(models)),
    )
    rows = [
        (
            fit.k,
            model.inertia,
            silhouette_by_k.get(fit.k),
            ranked_ks.index(fit.k) + 1,
            model.centres.tolist(),
        )
        for fit, model in models.items()
    ]
    return create_small_df(points.spark, rows, KMEANS_SCORES_SCHEMA)


def score_ward(points: Points, hierarchy: Hierarchy, ks: Sequence[int]) -> DataFrame:
    """Compute the cluster sizes, inertia and mean silhouette for each cut of the hierarchy."""
    ks = hierarchy.possible(ks)
    finest_labeler = hierarchy.labeler(sorted(ks)[-1:])
    unions = [hierarchy.unions(max(ks), k) for k in ks]
    silhouette_by_k, ranked_ks = _rank_by_silhouette(
        ks,
        compute_mean_silhouettes(
            points, {UNGROUPED: hierarchy.cells}, finest_labeler, unions
        ),
    )
    moments_by_k = {k: hierarchy.cut_moments(k) for k in ks}
    rows = [
        (
            k,
            [round(size) for size in moments[:, 0]],
            sum_squared_distances(moments).sum(),
            silhouette_by_k.get(k),
            k == ranked_ks[0],
        )
        for k, moments in moments_by_k.items()
    ]
    return create_small_df(points.spark, rows, WARD_SCORES_SCHEMA)


def compare_methods(
    points: Points,
    hierarchy: Hierarchy,
    kmeans_scores: DataFrame,
    ward_scores: DataFrame,
) -> DataFrame:
    """Join the K-Means and Ward scores on k and add the adjusted Rand index between their clusterings."""
    centres = _centres_by_k(kmeans_scores)
    ks = hierarchy.possible(list(centres))
    ward_labeler = hierarchy.labeler(ks)
    pairs = {k: (i, len(ks) + i) for i, k in enumerate(ks)}
    agreements = compare_labelings(
        points,
        lambda block: [
            *(nearest(block.x, centres[k]) for k in ks),
            *ward_labeler(block),
        ],
        list(pairs.values()),
    )
    ari_scores = create_small_df(
        points.spark,
        [(k, agreements[pair].ari) for k, pair in pairs.items()],
        "k int, ari double",
    )
    return (
        kmeans_scores.alias("kmeans")
        .join(ward_scores.alias("ward"), "k")
        .join(ari_scores, "k")
        .selectExpr(
            "k",
            "kmeans.inertia AS inertia_kmeans",
            "ward.inertia AS inertia_ward",
            "kmeans.silhouette AS silhouette_kmeans",
            "ward.silhouette AS silhouette_ward",
            "ari",
            "if(ward.silhouette > kmeans.silhouette, 'ward', 'kmeans') AS better_method",
        )
    )


def silhouette_profile(
    points: Points,
    cells: Mapping[int, Cells],
    kmeans_scores: DataFrame,
    n_best: int = 2,
) -> DataFrame:
    """Return each account's score and position in a stacked silhouette plot for the top ``n_best`` values of k."""
    centres = _centres_by_k(kmeans_scores.where(col("silhouette_rank") <= n_best))
    scores = compute_silhouettes(
        points,
        cells,
        lambda block: [
            nearest(block.x, model_centres) for model_centres in centres.values()
        ],
    )
    with cached(
        map_labelings_to_k(scores, list(centres)).withColumnRenamed(
            "segment", "cluster"
        )
    ) as clustered_df:
        # Since cluster < k and silhouette is in [-1, 1], this sort key preserves (k, cluster, silhouette) order.
        keyed_df = clustered_df.withColumn(
            "lead", expr("4 * (double(k) * k + cluster) + silhouette")
        )
        ranked_df = with_position(
            keyed_df, ["k"], ["cluster", "silhouette", "account_id"], "lead"
        )
    return ranked_df.withColumn(
        "plot_position", expr(f"position + {PLOT_GAP} * (cluster + 1)")
    ).drop("position")


def map_labelings_to_k(scores: DataFrame, ks: Sequence[int]) -> DataFrame:
    """Convert ``compute_silhouettes`` output to ``(k, account_id, segment, silhouette)``, where k is ``ks[labeling]``."""
    return scores.select(
        lit(list(ks))[col("labeling")].alias("k"),
        col("id").alias("account_id"),
        col("segment").cast("int"),
        "silhouette",
    )


def _centres_by_k(kmeans_scores: DataFrame) -> dict[int, np.ndarray]:
    return {
        k: np.array(centroids)
        for k, centroids in collect_small(kmeans_scores.select("k", "centroids"))
    }


def _rank_by_silhouette(
    ks: Sequence[int], mean_scores: Mapping[tuple[int, int], float]
) -> tuple[dict[int, float], list[int]]:
    """Return the available ``compute_mean_silhouettes`` results keyed by k, and all ``ks`` sorted from best to worst."""
    silhouette_by_k = {
        ks[labeling]: mean for (_, labeling), mean in mean_scores.items()
    }
    return silhouette_by_k, sorted(
        ks, key=lambda k: (-silhouette_by_k.get(k, -math.inf), k)
    )
