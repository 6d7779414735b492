"""Tests comparing K-Means fits with a reference implementation."""

import numpy as np
import pytest

from spendstrata.errors import DataError
from spendstrata.plans.intake.loading import ingest_spend_files
from spendstrata.plans.modelling.assignment import kmeans_from_prototypes
from spendstrata.plans.modelling.labelling import (
    FinalModels,
    fitted_versus_assigned,
    kmeans_final_models,
    label_accounts,
    label_exported_accounts,
)
from spendstrata.plans.modelling.sweeps import kmeans_k_sweep
from spendstrata.sources.workspace import Workspace
from tests import brute_force, made_up
from tests.brute_force import SPEND_COLUMNS
from tests.compare import assert_same_rows, result_of, to_pandas


def test_final_models_are_converged_and_near_optimal(spark, data_dir, tmp_path):
    x = brute_force.scaled(data_dir)
    result = kmeans_final_models(spark, data_dir, tmp_path)
    models = to_pandas(result, "k", "cluster")
    assert models.k.unique().tolist() == [2, 3, 4]
    for k, model in models.groupby("k"):
        centres = model[SPEND_COLUMNS].to_numpy()
        labels = brute_force.nearest(x, centres)
        brute_force.assert_good_clusters(
            x, labels, k, brute_force.least_inertia(data_dir, k), excess=0.01
        )
        assert model.n_accounts.tolist() == np.bincount(labels).tolist()
        assert model.inertia.sum() == pytest.approx(
            brute_force.compute_inertia(x, centres)
        )
        assert centres == pytest.approx(brute_force.cluster_means(x, labels), abs=0.02)
    saved = FinalModels.load(Workspace(spark, tmp_path))
    log_spends = np.log1p(brute_force.spends(data_dir))
    assert_same_rows(saved.centroids, result)
    assert saved.scaler.means == pytest.approx(log_spends.mean(axis=0))
    assert saved.scaler.deviations == pytest.approx(log_spends.std(axis=0))


def test_exported_accounts_are_labelled_with_saved_models(
    spark, small_dir, odd_dir, tmp_path
):
    models = to_pandas(kmeans_final_models(spark, odd_dir, tmp_path), "k", "cluster")
    result = label_exported_accounts(spark, small_dir, tmp_path)
    assert_same_rows(
        result.drop("cluster_k2", "cluster_k3", "cluster_k4"),
        ingest_spend_files(spark, small_dir),
    )
    labelled = to_pandas(result)
    for k, model in models.groupby("k"):
        expected = brute_force.nearest(
            brute_force.scaled(odd_dir, labelled), model[SPEND_COLUMNS].to_numpy()
        )
        assert labelled[f"cluster_k{k}"].tolist() == expected.tolist()


def test_label_accounts_adds_clusters_and_preserves_input_rows(spark, data_dir):
    accounts = brute_force.valid_accounts(data_dir)
    x = brute_force.scaled(data_dir)
    labelled = to_pandas(result_of(label_accounts, spark, data_dir), "account_id")
    assert (
        labelled[accounts.columns].to_numpy().tolist() == accounts.to_numpy().tolist()
    )
    for k in (2, 3, 4):
        min_inertia = brute_force.least_inertia(data_dir, k)
        brute_force.assert_good_clusters(
            x, labelled[f"cluster_k{k}"], k, min_inertia, excess=0.01
        )
        assert labelled.groupby(SPEND_COLUMNS)[f"cluster_k{k}"].nunique().max() == 1


def test_sweep_reports_inertia_and_silhouette_of_its_centroids(spark, data_dir):
    x = brute_force.scaled(data_dir)
    sweep = to_pandas(result_of(kmeans_k_sweep, spark, data_dir), "k")
    assert (
        sweep.k.tolist()
        == [len(centres) for centres in sweep.centroids]
        == list(range(2, 11))
    )
    exact = brute_force.silhouette_scores(
        x, *(brute_force.nearest(x, centres) for centres in sweep.centroids)
    )
    for row, scores in zip(sweep.itertuples(), exact):
        assert row.inertia == pytest.approx(
            brute_force.compute_inertia(x, row.centroids)
        )
        assert row.inertia <= 1.02 * brute_force.least_inertia(data_dir, row.k)
        assert row.silhouette == pytest.approx(scores.mean(), abs=0.003)
    assert sweep.sort_values(
        "silhouette", ascending=False
    ).silhouette_rank.tolist() == list(range(1, 10))


def test_prototypes_are_refined_by_standard_lloyd_iterations(spark, data_dir):
    x = brute_force.scaled(data_dir)
    prototypes = brute_force.read(data_dir, "segment_prototypes").sort_values(
        ["k", "segment"]
    )
    fitted = to_pandas(kmeans_from_prototypes(spark, data_dir), "k", "segment")
    assert (
        fitted[["k", "segment"]].to_numpy().tolist()
        == prototypes[["k", "segment"]].to_numpy().tolist()
    )
    for k, model in fitted.groupby("k"):
        centres, n_iterations = brute_force.run_lloyd(
            x, brute_force.scaled(data_dir, prototypes[prototypes.k == k])
        )
        sq_distances = brute_force.squared_distances(x, centres)
        assert set(model.n_rounds) == {n_iterations}
        assert model[SPEND_COLUMNS].to_numpy() == pytest.approx(centres)
        assert (
            model.n_accounts.tolist()
            == np.bincount(sq_distances.argmin(axis=1), minlength=len(centres)).tolist()
        )
        inertias = np.bincount(
            sq_distances.argmin(axis=1), sq_distances.min(axis=1), len(centres)
        )
        assert model.inertia.to_numpy() == pytest.approx(inertias, abs=1e-6)


def test_fitted_clusters_are_cross_tabulated_with_predefined_segments(spark, data_dir):
    labelled = to_pandas(result_of(label_accounts, spark, data_dir), "account_id")
    crosstab = to_pandas(
        fitted_versus_assigned(spark, data_dir), "k", "cluster", "segment"
    )
    for k in (2, 3, 4):
        k_rows = crosstab[crosstab.k == k]
        clusters = labelled[f"cluster_k{k}"].to_numpy()
        assigned, segments = brute_force.load_predefined_segments(data_dir, k)
        cells, counts = np.unique(
            np.column_stack([clusters[assigned], segments]), axis=0, return_counts=True
        )
        assert k_rows[["cluster", "segment"]].to_numpy().tolist() == cells.tolist()
        assert k_rows.n_accounts.tolist() == counts.tolist()
        assert k_rows.ari.to_numpy() == pytest.approx(
            brute_force.adjusted_rand_index(clusters[assigned], segments)
        )
        inertia = brute_force.inertia(brute_force.scaled(data_dir), clusters)
        assert k_rows.inertia.to_numpy() == pytest.approx(inertia, rel=1e-4)


def test_models_do_not_depend_on_row_order_or_file_layout(spark, medium_dir, tmp_path):
    shuffled_dir = made_up.write_shuffled_copy(
        medium_dir, "account_spend", tmp_path, n_files=11
    )
    assert_same_rows(
        kmeans_final_models(spark, shuffled_dir), kmeans_final_models(spark, medium_dir)
    )


def test_rare_accounts_get_separate_clusters_among_many_duplicates(spark, tmp_path):
    spends = [[500] * 6] * 20_000 + made_up.generate_three_cluster_spends(3)
    data_dir = made_up.write_tables(
        tmp_path, {"account_spend": made_up.make_account_rows(spends)}
    )
    sizes = to_pandas(
        label_accounts(spark, data_dir).groupBy("cluster_k4").count(), "cluster_k4"
    )
    assert sizes["count"].tolist() == [20_000, 1, 1, 1]


def test_fewer_distinct_accounts_than_clusters(spark, tmp_path):
    spends = [[500] * 6] * 3 + [[7] * 6] * 2
    data_dir = made_up.write_tables(
        tmp_path, {"account_spend": made_up.make_account_rows(spends)}
    )
    labelled = to_pandas(label_accounts(spark, data_dir), "account_id")
    assert (
        labelled.cluster_k2.tolist() == labelled.cluster_k4.tolist() == [0, 0, 0, 1, 1]
    )


def test_fit_raises_without_valid_accounts(spark, tmp_path):
    with pytest.raises(DataError, match="no usable rows"):
        kmeans_final_models(
            spark,
            made_up.write_tables(
                tmp_path, {"account_spend": made_up.make_account_rows([[-1] * 6])}
            ),
        )
