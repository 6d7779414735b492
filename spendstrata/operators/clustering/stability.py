"""Cluster stability checks across random seeds and bootstrap resamples of the accounts."""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import arrow_udf, col, count_if, expr, lit, when

from spendstrata.config import DEFAULTS, Settings
from spendstrata.errors import DataError
from spendstrata.functions.centres import nearest, nearest_in_sets
from spendstrata.functions.resampling import bootstrap_counts, bootstrap_count_matrix
from spendstrata.operators.agreement import compare_labelings, summarize_agreement
from spendstrata.operators.clustering.kmeans import (
    FitSpec,
    KMeansModel,
    stack_centres_by_k,
)
from spendstrata.operators.clustering.points import Block, Points
from spendstrata.sources.small import collect_small, create_small_df

SEED_CHECK = "Seed-variation"
BOOTSTRAP_CHECK = "Bootstrap"
CHECKS = (SEED_CHECK, BOOTSTRAP_CHECK)

# A bootstrap run is included only if it has at least this many out-of-bag accounts per cluster.
MIN_OUT_OF_BAG_PER_CLUSTER = 2

SEED_SCHEMA = (
    "k int, seed_a int, seed_b int, inertia_a double, inertia_b double, ari double"
)
BOOTSTRAP_SCHEMA = "k int, bootstrap_run int, n_oob bigint, ari_vs_baseline double, baseline_inertia double"
SUMMARY_SCHEMA = (
    "k int, validation string, mean_ari double, median_ari double, std_ari double, min_ari double, "
    "max_ari double, p25_ari double, p75_ari double, pass_rate double, threshold double, n_runs int, verdict string"
)


@dataclass(frozen=True)
class StabilityRuns:
    """Adjusted Rand index (ARI) for each seed pair and each bootstrap run."""

    seeds: DataFrame
    bootstraps: DataFrame


def seed_pairs(settings: Settings = DEFAULTS) -> list[tuple[FitSpec, FitSpec]]:
    """Return the fit specs for every pair of seeds, for each candidate k."""
    seeds = list(combinations(settings.stability_seeds, 2))
    return [
        (FitSpec(k, seed_a), FitSpec(k, seed_b))
        for k in settings.candidate_ks
        for seed_a, seed_b in seeds
    ]


def bootstrap_pairs(settings: Settings = DEFAULTS) -> list[tuple[FitSpec, FitSpec]]:
    """Pair the baseline fit on all accounts with each bootstrap refit, for each candidate k."""
    return [
        (FitSpec(k, settings.seed), FitSpec(k, settings.seed, resample))
        for k in settings.candidate_ks
        for resample in range(settings.n_bootstraps)
    ]


def distinct_fits(pairs: list[tuple[FitSpec, FitSpec]]) -> list[FitSpec]:
    return list(dict.fromkeys(fit for pair in pairs for fit in pair))


def measure_stability(
    points: Points,
    models: Mapping[FitSpec, KMeansModel],
    pairs: list[tuple[FitSpec, FitSpec]],
) -> StabilityRuns:
    """Compute the ARI of all ``pairs`` in one pass. Bootstrap refits are evaluated on out-of-bag accounts only."""
    fit_index = {
        fit: i
        for i, fit in enumerate(sorted(distinct_fits(pairs), key=lambda fit: fit.k))
    }
    stacked_centres = stack_centres_by_k(
        (fit, models[fit].centres) for fit in fit_index
    )
    resamples = list({fit.resample for fit in fit_index} - {None})

    def label_block(block: Block) -> list[np.ndarray]:
        eval_masks = {None: True} | dict(
            zip(resamples, bootstrap_count_matrix(block.ids, resamples) == 0)
        )
        return [
            (labels + 1) * eval_masks[fit.resample] - 1
            for fits, centres in stacked_centres
            for fit, labels in zip(fits, nearest_in_sets(block.x, centres))
        ]

    agreements = compare_labelings(
        points,
        label_block,
        [(fit_index[fit_a], fit_index[fit_b]) for fit_a, fit_b in pairs],
    )
    seed_rows, bootstrap_rows = [], []
    for fit_a, fit_b in pairs:
        agreement = agreements.get((fit_index[fit_a], fit_index[fit_b]))
        inertia = models[fit_a].inertia
        if fit_b.resample is None:
            seed_rows.append(
                (
                    fit_a.k,
                    fit_a.seed,
                    fit_b.seed,
                    inertia,
                    models[fit_b].inertia,
                    agreement.ari,
                )
            )
        elif agreement and agreement.n_accounts >= MIN_OUT_OF_BAG_PER_CLUSTER * fit_a.k:
            bootstrap_rows.append(
                (fit_a.k, fit_b.resample, agreement.n_accounts, agreement.ari, inertia)
            )
    return StabilityRuns(
        create_small_df(points.spark, seed_rows, SEED_SCHEMA),
        create_small_df(points.spark, bootstrap_rows, BOOTSTRAP_SCHEMA),
    )


def summarize_stability(
    runs: StabilityRuns, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the ARI for each k and check that has runs. A k is stable if both mean ARIs meet the threshold."""
    ari_scores = runs.seeds.select(
        "k", lit(SEED_CHECK).alias("validation"), "ari"
    ).union(runs.bootstraps.select("k", lit(BOOTSTRAP_CHECK), "ari_vs_baseline"))
    threshold = settings.stability_threshold
    is_stable = count_if(col("mean_ari") >= threshold).over(
        Window.partitionBy("k")
    ) == len(CHECKS)
    summary = summarize_agreement(
        ari_scores.coalesce(1), ["k", "validation"], threshold
    ).withColumns(
        {
            "threshold": lit(threshold),
            "n_runs": col("n_indexes"),
            "verdict": when(is_stable, "STABLE").otherwise("NOT STABLE"),
        }
    )
    return create_small_df(
        ari_scores.sparkSession,
        collect_small(summary.drop("n_indexes")),
        SUMMARY_SCHEMA,
    )


def require_complete_summary(
    summary: DataFrame, candidate_ks: Sequence[int]
) -> DataFrame:
    """Return ``summary`` if it has both checks for every k with no nulls; otherwise raise ``DataError``."""
    complete = {
        (row.k, row.validation)
        for row in collect_small(summary)
        if None not in tuple(row)
    }
    if missing := {(k, check) for k in candidate_ks for check in CHECKS} - complete:
        raise DataError(
            f"These stability checks have no runs, or too few runs, to summarize: {sorted(missing)}."
        )
    return summary


def membership_confidence(
    points: Points, models: Mapping[FitSpec, KMeansModel], settings: Settings = DEFAULTS
) -> DataFrame:
    """For each account and k, compute the fraction of out-of-bag assignments that match the baseline cluster.

    Each refit cluster is mapped to the baseline cluster with the nearest centre.
    """
    resamples = range(settings.n_bootstraps)
    comparisons = []
    for k in settings.candidate_ks:
        baseline_centres = models[FitSpec(k, settings.seed)].centres
        refit_centres = np.stack(
            [
                models[FitSpec(k, settings.seed, resample)].centres
                for resample in resamples
            ]
        )
        comparisons.append(
            (
                baseline_centres,
                refit_centres,
                np.array(
                    [nearest(centres, baseline_centres) for centres in refit_centres],
                    dtype=np.int16,
                ),
            )
        )

    def count_votes(block: Block) -> Iterator[Sequence]:
        is_oob = np.stack(
            [bootstrap_counts(block.ids, resample) == 0 for resample in resamples]
        )
        for baseline_centres, refit_centres, label_maps in comparisons:
            clusters = nearest(block.x, baseline_centres)
            matches_baseline = (
                np.take_along_axis(
                    label_maps, nearest_in_sets(block.x, refit_centres), axis=1
                )
                == clusters
            )
            yield block.ids, len(baseline_centres), clusters, is_oob.sum(axis=0), (
                matches_baseline & is_oob
            ).sum(axis=0)

    votes = points.map_blocks(
        count_votes,
        "account_id bigint, k int, cluster int, n_oob_runs int, n_agreeing int",
    )
    return votes.selectExpr(
        "* EXCEPT (n_agreeing)", "try_divide(n_agreeing, n_oob_runs) AS confidence"
    )


def bootstrap_draws(
    accounts: DataFrame, n_resamples: int = DEFAULTS.n_bootstraps
) -> DataFrame:
    """Return the number of times each account is drawn in each bootstrap resample."""

    @arrow_udf("array<int>")
    def count_draws(ids: pa.Array) -> pa.Array:
        counts = np.column_stack(
            [
                bootstrap_counts(ids.to_numpy(), resample)
                for resample in range(n_resamples)
            ]
        )
        return pa.ListArray.from_arrays(
            np.arange(len(ids) + 1) * n_resamples, counts.ravel().astype(np.int32)
        )

    return accounts.select(
        "account_id", count_draws("account_id").alias("draws")
    ).withColumn("n_oob_runs", expr("size(draws) - size(array_remove(draws, 0))"))
