"""Tests for bootstrap resampling and cluster stability across seeds and resamples."""

from itertools import combinations

import numpy as np
import pandas as pd
import pytest

from spendstrata.config import DEFAULTS, Settings
from spendstrata.errors import DataError
from spendstrata.plans.modelling import stability
from spendstrata.plans.modelling.labelling import kmeans_final_models
from tests import brute_force, made_up
from tests.brute_force import SPEND_COLUMNS
from tests.compare import assert_same_rows, result_of, to_pandas


def test_resamples_are_uniform_independent_and_deterministic(
    spark, medium_dir, tmp_path
):
    result = stability.bootstrap_resamples(spark, medium_dir)
    resamples = to_pandas(result, "account_id")
    draws = np.vstack(resamples.draws)
    n = len(resamples)
    assert (
        resamples.account_id.tolist()
        == brute_force.valid_accounts(medium_dir).account_id.tolist()
    )
    assert draws.shape == (n, 50) and draws.min() == 0
    assert resamples.n_oob_runs.tolist() == (draws == 0).sum(axis=1).tolist()
    assert draws.sum(axis=0) == pytest.approx(n, abs=5 * np.sqrt(n))
    assert (draws == 0).sum(axis=0) == pytest.approx(n / np.e, abs=3 * np.sqrt(n))
    assert np.corrcoef(draws.T) == pytest.approx(np.eye(50), abs=6 / np.sqrt(n))
    shuffled_dir = made_up.write_shuffled_copy(
        medium_dir, "account_spend", tmp_path, n_files=3
    )
    assert_same_rows(stability.bootstrap_resamples(spark, shuffled_dir), result)


def test_seed_stability_compares_all_seed_pairs(spark, small_dir):
    x = brute_force.scaled(small_dir)
    # Use a single initialisation per seed so that the seeds produce different fits.
    pairs = to_pandas(
        stability.seed_stability(spark, small_dir, settings=Settings(n_starts=1)), "k"
    )
    assert sorted(zip(pairs.seed_a, pairs.seed_b)) == sorted(
        [*combinations(DEFAULTS.stability_seeds, 2)] * 3
    )
    centroids = {}
    for seed in DEFAULTS.stability_seeds:
        models = to_pandas(
            kmeans_final_models(
                spark, small_dir, settings=Settings(seed=seed, n_starts=1)
            ),
            "cluster",
        )
        centroids |= {
            (k, seed): model[SPEND_COLUMNS].to_numpy()
            for k, model in models.groupby("k")
        }
    for row in pairs.itertuples():
        fits = centroids[row.k, row.seed_a], centroids[row.k, row.seed_b]
        assert [row.inertia_a, row.inertia_b] == pytest.approx(
            [brute_force.compute_inertia(x, fit) for fit in fits]
        )
        assert row.ari == pytest.approx(
            brute_force.adjusted_rand_index(
                *(brute_force.nearest(x, fit) for fit in fits)
            )
        )
    assert pairs.ari.min() < 1


def test_every_seed_finds_a_near_optimal_fit(spark, data_dir):
    for row in to_pandas(
        result_of(stability.seed_stability, spark, data_dir)
    ).itertuples():
        assert max(row.inertia_a, row.inertia_b) <= 1.01 * brute_force.least_inertia(
            data_dir, row.k
        )


def test_bootstrap_stability_matches_refits_on_the_same_resamples(spark, medium_dir):
    x = brute_force.scaled(medium_dir)
    settings = Settings(n_bootstraps=8)
    draws = to_pandas(
        stability.bootstrap_resamples(spark, medium_dir, settings=settings),
        "account_id",
    ).draws
    runs = to_pandas(
        stability.bootstrap_stability(spark, medium_dir, settings=settings),
        "k",
        "bootstrap_run",
    )
    for k in (2, 3, 4):
        k_runs = runs[runs.k == k]
        baseline = brute_force.nearest(x, brute_force.kmeans(x, k))
        expected = []
        for counts in np.vstack(draws).T:
            refit_labels = brute_force.nearest(
                x, brute_force.kmeans(np.repeat(x, counts, axis=0), k)
            )
            expected.append(
                brute_force.adjusted_rand_index(
                    baseline[counts == 0], refit_labels[counts == 0]
                )
            )
        assert k_runs.n_oob.tolist() == (np.vstack(draws) == 0).sum(axis=0).tolist()
        assert k_runs.ari_vs_baseline.mean() == pytest.approx(
            np.mean(expected), abs=0.03
        )
        assert k_runs.baseline_inertia.max() <= 1.01 * brute_force.least_inertia(
            medium_dir, k
        )


@pytest.mark.parametrize(
    ("tables", "has_doubts"),
    [("odd_dir", False), ("small_dir", True), ("medium_dir", True)],
)
def test_confidence_is_the_out_of_bag_agreement_rate(
    spark, request, tables, has_doubts
):
    data_dir = request.getfixturevalue(tables)
    x = brute_force.scaled(data_dir)
    settings = Settings(candidate_ks=(3,), n_bootstraps=8)
    draws = to_pandas(
        stability.bootstrap_resamples(spark, data_dir, settings=settings), "account_id"
    ).draws
    actual = to_pandas(
        stability.account_label_confidence(spark, data_dir, settings=settings),
        "account_id",
    )
    baseline = to_pandas(
        kmeans_final_models(spark, data_dir, settings=settings), "cluster"
    )[SPEND_COLUMNS].to_numpy()
    votes = []
    for counts in np.vstack(draws).T:
        refit = brute_force.kmeans(np.repeat(x, counts, axis=0), 3)
        agrees = (
            brute_force.nearest(refit, baseline)[brute_force.nearest(x, refit)]
            == actual.cluster
        )
        votes.append(agrees.astype(float).where(counts == 0))
    expected = pd.concat(votes, axis=1)
    assert actual.cluster.tolist() == brute_force.nearest(x, baseline).tolist()
    assert actual.n_oob_runs.tolist() == expected.count(axis=1).tolist()
    # Independent fits converge to slightly different centroids, reassigning a few accounts near cluster boundaries.
    assert (
        np.isclose(actual.confidence, expected.mean(axis=1), equal_nan=True).mean()
        >= 0.98
    )
    assert (
        (actual.confidence.min() < 1) == (expected.mean(axis=1).min() < 1) == has_doubts
    )


def test_summary_aggregates_seed_and_bootstrap_stability(spark, data_dir):
    seeds = to_pandas(result_of(stability.seed_stability, spark, data_dir), "k")
    bootstraps = to_pandas(stability.bootstrap_stability(spark, data_dir), "k")
    summary = to_pandas(result_of(stability.stability_summary, spark, data_dir))
    assert len(summary) == 6
    for row in summary.itertuples(index=False):
        ari_by_check = {
            "Seed-variation": seeds.ari[seeds.k == row.k],
            "Bootstrap": bootstraps.ari_vs_baseline[bootstraps.k == row.k],
        }
        scores = ari_by_check[row.validation]
        stats = scores.describe()[["mean", "50%", "std", "min", "max", "25%", "75%"]]
        assert row[2:-1] == pytest.approx(
            (*stats, (scores >= 0.75).mean(), 0.75, len(scores))
        )
        assert row.verdict == (
            "STABLE"
            if min(ari.mean() for ari in ari_by_check.values()) >= 0.75
            else "NOT STABLE"
        )


def test_summary_raises_when_no_bootstrap_has_enough_out_of_bag_accounts(
    spark, tmp_path
):
    accounts = made_up.make_account_rows(made_up.generate_three_cluster_spends(7))
    with pytest.raises(DataError, match="no runs"):
        stability.stability_summary(
            spark, made_up.write_tables(tmp_path, {"account_spend": accounts})
        )
