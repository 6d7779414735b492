"""Cluster each group of accounts independently, regardless of group count or size skew."""

from collections.abc import Iterator, Sequence

import numpy as np
from pyspark.sql import DataFrame

from spendstrata.config import DEFAULTS, FEATURES, Settings
from spendstrata.functions.centres import nearest
from spendstrata.operators.clustering.cells import build_cells
from spendstrata.operators.clustering.kmeans import FitSpec, fit_kmeans, model_labeler
from spendstrata.operators.clustering.points import Block, Points, apply_per_group
from spendstrata.operators.clustering.silhouette import compute_mean_silhouettes


def cluster_groups(
    scaled_df: DataFrame,
    group_col: str,
    k: int,
    features: Sequence[str] = FEATURES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return ``(account_id, group_col, cluster, inertia)``. Groups with under ``k`` distinct rows get one cluster."""
    schema = f"account_id bigint, {group_col} {dict(scaled_df.dtypes)[group_col]}, cluster int, inertia double"

    def label_groups(points: Points) -> DataFrame:
        cells = build_cells(points, settings.seed)
        specs = [
            FitSpec(k if len(group_cells) >= k else 1, settings.seed, group=key)
            for key, group_cells in cells.items()
        ]
        models = {
            spec.group: model
            for spec, model in fit_kmeans(points, specs, settings, cells).items()
        }

        def label_block(block: Block) -> Iterator[Sequence]:
            model = models[block.group]
            yield block.ids, block.group, nearest(
                block.x, model.centres
            ), model.inertia_about_means

        return points.map_blocks(label_block, schema)

    return apply_per_group(scaled_df, features, group_col, label_groups, schema)


def split_groups(
    scaled_df: DataFrame,
    group_col: str,
    features: Sequence[str] = FEATURES,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Split each group into subclusters, using the candidate k with the best within-group silhouette score.

    Returns ``(account_id, group_col, sub_k, sub_cluster, mean_silhouette)``. A group with too few
    distinct rows for any candidate is not split and has no silhouette score.
    """
    schema = f"account_id bigint, {group_col} {dict(scaled_df.dtypes)[group_col]}, sub_k int, sub_cluster int, mean_silhouette double"

    def assign_subclusters(points: Points) -> DataFrame:
        cells = build_cells(points, settings.seed)
        specs_by_group = {
            key: [
                FitSpec(k, settings.seed, group=key)
                for k in sorted(settings.candidate_ks)
                if k < len(group_cells)
            ]
            for key, group_cells in cells.items()
        }
        models = fit_kmeans(
            points,
            [spec for specs in specs_by_group.values() for spec in specs],
            settings,
            cells,
        )
        silhouettes = compute_mean_silhouettes(points, cells, model_labeler(models))
        best_by_group = {}
        fallback = (np.zeros((1, len(features))), np.nan)
        for key, specs in specs_by_group.items():
            scored = [
                (models[spec].centres, silhouettes[key, index])
                for index, spec in enumerate(specs)
            ]
            best_by_group[key] = max(
                scored, key=lambda entry: entry[1], default=fallback
            )

        def label_block(block: Block) -> Iterator[Sequence]:
            centres, mean_silhouette = best_by_group[block.group]
            yield block.ids, block.group, len(centres), nearest(
                block.x, centres
            ), mean_silhouette

        return points.map_blocks(label_block, schema)

    return apply_per_group(scaled_df, features, group_col, assign_subclusters, schema)
