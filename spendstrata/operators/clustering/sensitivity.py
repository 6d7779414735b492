"""Measure the sensitivity of the segments to changes in feature preprocessing."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame

from spendstrata.config import DEFAULTS, FEATURES, Settings
from spendstrata.functions.centres import nearest
from spendstrata.functions.columns import double_sql
from spendstrata.functions.statistics import MEAN, POPULATION_STD
from spendstrata.operators.agreement import compare_labelings
from spendstrata.operators.clustering.kmeans import FitSpec, fit_kmeans
from spendstrata.operators.clustering.points import Block, Points
from spendstrata.operators.frequencies import SpendStatistics
from spendstrata.operators.outliers import any_outlier_sql, exact_fences
from spendstrata.operators.reshape import aggregate_features
from spendstrata.operators.scaling import fit_scaler
from spendstrata.session import run_concurrently
from spendstrata.sources.small import collect_small, create_small_df

VARIANTS_SCHEMA = "variant string, n_accounts bigint, inertia double, ari double, centroids array<array<double>>"


@dataclass(frozen=True)
class Variant:
    """A preprocessing variant: SQL expressions for the coordinates and a SQL predicate that filters the accounts."""

    coordinates: Sequence[str]
    condition: str = "true"


def feature_ablation_variants(features: Sequence[str] = FEATURES) -> dict[str, Variant]:
    """Build variants of the scaled features: the full set (keyed ``none``), then each leave-one-out subset."""
    return {
        dropped: Variant([name for name in features if name != dropped])
        for dropped in ("none", *features)
    }


def preparation_variants(
    accounts: DataFrame, features: Sequence[str] = FEATURES
) -> dict[str, Variant]:
    """Build preprocessing variants for raw spend: baseline, no log transform, and outliers removed."""

    def build_baseline() -> Variant:
        return Variant(list(fit_scaler(accounts, features).expressions().values()))

    def build_no_log() -> Variant:
        rows = collect_small(
            aggregate_features(accounts, features, mean=MEAN, std=POPULATION_STD)
        )
        return Variant(
            [
                f"({row.feature} - {double_sql(row.mean or 0)}) / {double_sql(row.std or 1)}"
                for row in rows
            ]
        )

    def build_no_outliers() -> Variant:
        inlier_sql = f"NOT ({any_outlier_sql(exact_fences(SpendStatistics(accounts, features)))})"
        return Variant(
            list(
                fit_scaler(accounts.where(inlier_sql), features).expressions().values()
            ),
            inlier_sql,
        )

    variants = run_concurrently(
        accounts.sparkSession, build_baseline, build_no_log, build_no_outliers
    )
    return dict(zip(("baseline", "no_log", "no_outliers"), variants))


def compare_variants(
    accounts: DataFrame,
    variants: Mapping[str, Variant],
    k: int,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Fit ``k`` clusters for every variant, in shared passes, and compare each with the first.

    The first variant must include all accounts. A variant that matches no accounts gets null metrics.
    """
    # Cache each distinct coordinate once. Variants with fewer dimensions are padded with the zero column at index 0.
    exprs = list(
        dict.fromkeys(
            [
                "0",
                *(sql for variant in variants.values() for sql in variant.coordinates),
            ]
        )
    )
    col_indices = [
        [exprs.index(sql) for sql in variant.coordinates]
        for variant in variants.values()
    ]
    dimensions = max(map(len, col_indices))
    col_indices = [
        indices + [0] * (dimensions - len(indices)) for indices in col_indices
    ]

    def expand_by_variant(block: Block) -> Iterator[Block]:
        for variant_idx, is_included in enumerate(block.labels.astype(bool)):
            if is_included.any():
                x = block.x.T[col_indices[variant_idx]].compress(is_included, axis=1).T
                yield Block(variant_idx, block.ids[is_included], x, block.labels[:0])

    with Points.of(
        accounts, exprs, labels=[variant.condition for variant in variants.values()]
    ) as points:
        variant_points = points.regrouped(
            expand_by_variant, range(len(variants)), dimensions
        )
        fits = [
            FitSpec(k, settings.seed, group=variant_idx)
            for variant_idx in (0, *variant_points.sizes)
        ]
        models = {
            fit.group: model
            for fit, model in fit_kmeans(variant_points, fits, settings).items()
        }

        def assign_labels(block: Block) -> list[np.ndarray]:
            return [
                np.where(
                    block.labels[variant_idx],
                    nearest(block.x.T[col_indices[variant_idx]].T, model.centres),
                    -1,
                )
                for variant_idx, model in models.items()
            ]

        comparisons = compare_labelings(
            points, assign_labels, [(0, labeling) for labeling in range(len(models))]
        )
    ari_by_variant = {
        variant_idx: comparisons[0, labeling].ari
        for labeling, variant_idx in enumerate(models)
    }

    rows = []
    for variant_idx, (name, variant) in enumerate(variants.items()):
        if model := models.get(variant_idx):
            centroids = model.centres[:, : len(variant.coordinates)].tolist()
            rows.append(
                (
                    name,
                    sum(model.sizes),
                    model.inertia,
                    ari_by_variant[variant_idx],
                    centroids,
                )
            )
        else:
            rows.append((name, 0, None, None, None))
    return create_small_df(accounts.sparkSession, rows, VARIANTS_SCHEMA)
