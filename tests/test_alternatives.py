"""Tests for segmentations with alternative features, populations and models."""

import numpy as np
import pandas as pd
import pytest

from spendstrata.plans.feeds.invoices import (
    annual_spend_from_invoices,
    invoice_year_clusters,
)
from spendstrata.plans.modelling import alternatives
from tests import brute_force, made_up
from tests.brute_force import SPEND_COLUMNS
from tests.compare import to_pandas


def assert_three_clusters_or_one(x: np.ndarray, labels: pd.Series) -> None:
    k = 3 if len(np.unique(x, axis=0)) >= 3 else 1
    brute_force.assert_good_clusters(
        x,
        labels,
        k,
        brute_force.compute_inertia(x, brute_force.kmeans(x, k)),
        excess=0.02,
    )


def validate_fit_and_get_labels(x: np.ndarray, fit: pd.Series) -> np.ndarray:
    """Assert that a row's ``centroids`` and ``inertia`` are a near-optimal fit of ``x`` and return the labels."""
    labels = brute_force.nearest(x, fit.centroids)
    assert fit.inertia == pytest.approx(brute_force.compute_inertia(x, fit.centroids))
    brute_force.assert_good_clusters(
        x,
        labels,
        3,
        brute_force.compute_inertia(x, brute_force.kmeans(x, 3)),
        excess=0.01,
    )
    return labels


def test_feature_drop_sensitivity_refits_without_each_feature(spark, data_dir):
    x = brute_force.scaled(data_dir)
    fits = to_pandas(alternatives.feature_drop_sensitivity(spark, data_dir)).set_index(
        "dropped_feature"
    )
    assert sorted(fits.index) == sorted(["none", *SPEND_COLUMNS])
    baseline = validate_fit_and_get_labels(x, fits.loc["none"])
    for dropped, fit in fits.iterrows():
        labels = validate_fit_and_get_labels(
            x[:, [name != dropped for name in SPEND_COLUMNS]], fit
        )
        assert fit.ari_vs_all == pytest.approx(
            brute_force.adjusted_rand_index(baseline, labels)
        )


def test_preparation_sensitivity_fits_each_preprocessing_variant(spark, data_dir):
    spends = brute_force.spends(data_dir)
    q1, q3 = np.quantile(spends, [0.25, 0.75], axis=0)
    is_inlier = (
        (spends >= q1 - 1.5 * (q3 - q1)) & (spends <= q3 + 1.5 * (q3 - q1))
    ).all(axis=1)
    all_rows = np.full(len(spends), True)
    log_spends = np.log1p(spends)
    variants = {
        "baseline": (log_spends, all_rows),
        "no_log": (spends, all_rows),
        "no_outliers": (log_spends, is_inlier),
    }
    fits = to_pandas(alternatives.preparation_sensitivity(spark, data_dir)).set_index(
        "variant"
    )
    baseline = brute_force.nearest(
        brute_force.scaled(data_dir), fits.centroids["baseline"]
    )
    for name, (values, mask) in variants.items():
        labels = validate_fit_and_get_labels(
            brute_force.standardize(values[mask]), fits.loc[name]
        )
        assert fits.n_accounts[name] == mask.sum()
        assert fits.ari_vs_baseline[name] == pytest.approx(
            brute_force.adjusted_rand_index(baseline[mask], labels)
        )


def test_regions_are_scaled_and_clustered_independently(spark, data_dir):
    accounts = brute_force.valid_accounts(data_dir)
    labelled = to_pandas(
        alternatives.clusters_per_region(spark, data_dir), "account_id"
    )
    assert labelled.account_id.tolist() == accounts.account_id.tolist()
    assert labelled.region_code.tolist() == accounts.region_code.tolist()
    for _, group in labelled.groupby("region_code"):
        x = brute_force.standardize(np.log1p(brute_force.spends(data_dir)[group.index]))
        assert_three_clusters_or_one(x, group.cluster)
        assert group.region_inertia.to_numpy() == pytest.approx(
            brute_force.inertia(x, group.cluster.to_numpy()), abs=1e-6
        )


def test_many_small_regions_each_get_near_optimal_clusters(spark, tmp_path):
    accounts = made_up.make_account_rows(
        made_up.generate_three_cluster_spends(3000, spread=1.5)
    )
    small_region_rows = [
        (account_id, 1, i // 10, *spends)
        for i, (account_id, _, _, *spends) in enumerate(accounts)
    ]
    data_dir = made_up.write_tables(tmp_path, {"account_spend": small_region_rows})
    labelled = to_pandas(
        alternatives.clusters_per_region(spark, data_dir), "account_id"
    )
    assert len(labelled) == 3000
    for _, group in labelled.groupby("region_code"):
        x = brute_force.standardize(np.log1p(brute_force.spends(data_dir)[group.index]))
        assert_three_clusters_or_one(x, group.cluster)


def test_sub_segments_use_k_with_best_silhouette(spark, data_dir):
    assigned, segments = brute_force.load_predefined_segments(data_dir, 2)
    result = to_pandas(alternatives.sub_segments(spark, data_dir), "account_id")
    assert result.segment.tolist() == segments.tolist()
    for (_, k, score), group in result.groupby(
        ["segment", "sub_k", "mean_silhouette"], dropna=False
    ):
        x = brute_force.scaled(data_dir)[assigned][group.index]
        fits = {
            sub_k: brute_force.kmeans(x, sub_k)
            for sub_k in (2, 3, 4)
            if sub_k < len(np.unique(x, axis=0))
        }
        if not fits:
            assert (k, set(group.sub_cluster)) == (1, {0}) and np.isnan(score)
            continue
        brute_force.assert_good_clusters(
            x,
            group.sub_cluster,
            k,
            brute_force.compute_inertia(x, fits[k]),
            excess=0.02,
        )
        candidate_labels = [
            brute_force.nearest(x, centres) for centres in fits.values()
        ]
        exact, *others = (
            scores.mean()
            for scores in brute_force.silhouette_scores(
                x, group.sub_cluster, *candidate_labels
            )
        )
        assert score == pytest.approx(exact, abs=0.003)
        assert score >= max(others) - 0.02


def test_invoice_years_are_clustered_and_compared_with_previous_year(spark, data_dir):
    annual_spend = to_pandas(
        annual_spend_from_invoices(spark, data_dir).where("is_valid"),
        "invoice_year",
        "account_id",
    )
    labelled = to_pandas(
        invoice_year_clusters(spark, data_dir), "invoice_year", "account_id"
    )
    assert labelled[["invoice_year", "account_id"]].equals(
        annual_spend[["invoice_year", "account_id"]]
    )
    for year, group in labelled.groupby("invoice_year"):
        cents = annual_spend.loc[group.index].filter(like="_cents").to_numpy()
        assert_three_clusters_or_one(
            brute_force.standardize(np.log1p(cents / 100)), group.cluster
        )
        joined = group.merge(
            labelled[labelled.invoice_year == year - 1], on="account_id"
        )
        expected = (
            brute_force.adjusted_rand_index(joined.cluster_x, joined.cluster_y)
            if len(joined) > 1
            else np.nan
        )
        assert group.persistence_ari.to_numpy() == pytest.approx(expected, nan_ok=True)


def test_mixture_converges_and_improves_on_kmeans(spark, data_dir):
    x = brute_force.scaled(data_dir)

    def joint_log_density(weights, means, covariances) -> np.ndarray:
        residuals = x[:, None] - means
        mahalanobis_sq = np.einsum(
            "nci,cij,ncj->nc", residuals, np.linalg.inv(covariances), residuals
        )
        return (
            np.log(weights)
            - (mahalanobis_sq + np.linalg.slogdet(2 * np.pi * covariances)[1]) / 2
        )

    def log_likelihood_after_m_step(posteriors: np.ndarray) -> float:
        means = np.array(
            [np.average(x, axis=0, weights=probs) for probs in posteriors.T]
        )
        covariances = np.array(
            [
                np.cov(x.T, aweights=probs, bias=True) + 1e-6 * np.eye(6)
                for probs in posteriors.T
            ]
        )
        return np.logaddexp.reduce(
            joint_log_density(posteriors.mean(axis=0), means, covariances), axis=1
        ).mean()

    mixture = to_pandas(alternatives.mixture_cross_check(spark, data_dir), "component")
    covariances = np.vstack(mixture.covariance).reshape(3, 6, 6)
    assert (
        mixture.weight.is_monotonic_decreasing
        and mixture.weight.sum() == pytest.approx(1)
    )
    assert (covariances == covariances.transpose(0, 2, 1)).all() and np.linalg.eigvalsh(
        covariances
    ).min() > 0
    joint = joint_log_density(
        mixture.weight.to_numpy(), np.vstack(mixture.centre), covariances
    )
    log_density = np.logaddexp.reduce(joint, axis=1)
    assert (
        mixture.n_accounts.tolist()
        == np.bincount(joint.argmax(axis=1), minlength=3).tolist()
    )
    assert mixture.mean_log_likelihood.to_numpy() == pytest.approx(log_density.mean())
    assert (
        log_likelihood_after_m_step(np.exp(joint - log_density[:, None]))
        < log_density.mean() + 0.002
    )
    assert (
        log_likelihood_after_m_step(
            np.eye(3)[brute_force.nearest(x, brute_force.kmeans(x, 3))]
        )
        <= log_density.mean() + 1e-9
    )


def test_valid_embeddings_are_clustered_without_scaling(spark, data_dir):
    rows = (
        brute_force.read(data_dir, "embeddings")
        .dropna(subset="embedding")
        .sort_values("vec_id")
    )
    valid_rows = rows[
        [len(vector) == 64 and np.isfinite(vector).all() for vector in rows.embedding]
    ]
    x = np.vstack(valid_rows.embedding).astype(float)
    result = to_pandas(alternatives.embedding_clusters(spark, data_dir), "vec_id")
    assert result.vec_id.tolist() == valid_rows.vec_id.tolist()
    assert result.label.fillna(-1).tolist() == valid_rows.label.fillna(-1).tolist()
    brute_force.assert_good_clusters(
        x,
        result.cluster,
        10,
        brute_force.compute_inertia(x, brute_force.kmeans(x, 10)),
        excess=0.01,
    )
    assert result.inertia.to_numpy() == pytest.approx(
        brute_force.inertia(x, result.cluster.to_numpy())
    )
    labelled = result.dropna(subset="label")
    assert result.ari.to_numpy() == pytest.approx(
        brute_force.adjusted_rand_index(labelled.cluster, labelled.label)
    )
