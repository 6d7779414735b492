"""Tests for reporting on, auditing and retraining a saved run."""

import shutil
from itertools import permutations
from pathlib import Path

import numpy as np
import pytest

from spendstrata.config import Settings
from spendstrata.errors import DataError, MissingOutputError
from spendstrata.operators.clustering import selection
from spendstrata.plans.feeds.retraining import (
    RETRAINED_ACCOUNTS,
    RETRAINED_MODELS,
    retrain_and_match_segments,
)
from spendstrata.plans.modelling.labelling import LABELLED_OUTPUT, FinalModels
from spendstrata.plans.profiling.interpretation import interpret_segments
from spendstrata.plans.reporting import saved_run
from spendstrata.plans.reporting.full_run import segmentation_full_run
from spendstrata.plans.reporting.manifest import load_manifest, rebuild_report_bundle
from spendstrata.sources.workspace import Workspace
from spendstrata.statements import load_sql_statements
from tests import brute_force
from tests.brute_force import SPEND_COLUMNS
from tests.compare import assert_same_rows, run_sql, to_pandas

SETTINGS = Settings(sweep_ks=(2, 4), n_bootstraps=6, stability_seeds=(42, 7, 123))


@pytest.fixture(scope="module")
def first_run(spark, odd_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("run")
    return (
        output_dir,
        segmentation_full_run(spark, odd_dir, output_dir, settings=SETTINGS).toArrow(),
    )


@pytest.fixture
def run_dir(first_run, tmp_path) -> Path:
    return shutil.copytree(first_run[0], tmp_path / "run")


def test_report_is_rebuilt_without_refitting_after_other_writes(
    spark, odd_dir, first_run, run_dir, monkeypatch
):
    monkeypatch.delattr(selection, "gather_evidence")
    interpret_segments(spark, odd_dir, run_dir)
    assert_same_rows(
        segmentation_full_run(spark, odd_dir, run_dir, settings=SETTINGS), first_run[1]
    )

    report = to_pandas(
        saved_run.report_saved_run(spark.newSession(), odd_dir, run_dir), "cluster"
    )
    assignments = to_pandas(first_run[1], "account_id")
    accounts = brute_force.valid_accounts(odd_dir)
    x = brute_force.scaled(odd_dir)
    by_cluster = accounts[SPEND_COLUMNS].groupby(assignments.cluster)
    pca_scores = x @ brute_force.principal_axes(x)[0].T

    def pivot_by_cluster(column: str) -> np.ndarray:
        return report.pivot(index="cluster", columns="feature", values=column)[
            SPEND_COLUMNS
        ].to_numpy()

    assert (
        brute_force.nearest(x, pivot_by_cluster("centroid")).tolist()
        == assignments.cluster.tolist()
    )
    assert pivot_by_cluster("mean_spend") == pytest.approx(
        by_cluster.mean().to_numpy(), abs=0.0501
    )
    assert pivot_by_cluster("median_spend") == pytest.approx(
        by_cluster.median().to_numpy()
    )
    eta_squared = by_cluster.transform("mean").var() / accounts[SPEND_COLUMNS].var()
    assert pivot_by_cluster("eta_squared")[0] == pytest.approx(
        eta_squared.round(3).to_numpy()
    )
    mean_scores = brute_force.cluster_means(pca_scores, assignments.cluster.to_numpy())
    assert report.groupby("cluster")[
        ["mean_pc1", "mean_pc2"]
    ].first().to_numpy() == pytest.approx(mean_scores)
    sizes = report.groupby(["selected_k", "cluster", "segment_name"]).n_accounts.first()
    assert (
        sizes.to_dict()
        == assignments.groupby(["selected_k", "cluster", "segment_name"])
        .size()
        .to_dict()
    )

    manifest = load_manifest(Workspace(spark, run_dir))
    assert (
        manifest["conclusion"]["k"]
        == manifest["selection"]["decision"]["selected_k"]
        != 3
    )
    assert len(manifest["segmentation"]["secondary_summary"]) == 3 * len(SPEND_COLUMNS)


def test_each_stage_runs_standalone_on_new_label_version(
    spark, odd_dir, first_run, run_dir
):
    workspace = Workspace(spark, run_dir)
    assignments = to_pandas(first_run[1], "account_id")
    workspace.write(LABELLED_OUTPUT, workspace.read(LABELLED_OUTPUT))
    assert to_pandas(
        saved_run.project_saved_run(spark, odd_dir, run_dir), "account_id"
    ).cluster.equals(assignments.cluster)
    segment_names = saved_run.name_saved_run(spark, odd_dir, run_dir).collect()
    assert {row[:2] for row in segment_names} == set(
        zip(assignments.cluster, assignments.segment_name)
    )
    profiles = (
        saved_run.profile_saved_run(spark, odd_dir, run_dir)
        .where(f"k = {assignments.selected_k[0]}")
        .collect()
    )
    assert {
        row.segment: row.n_accounts for row in profiles
    } == assignments.cluster.value_counts().to_dict()
    assert [
        len(workspace.versions(name))
        for name in ("k_decision", "segment_means", "projection_scores")
    ] == [1, 2, 2]


def test_audit_counts_changed_labels_and_is_read_only(spark, odd_dir, run_dir):
    workspace = Workspace(spark, run_dir)
    flip_label_expr = "if(account_id = 14, 1 - cluster_k2, cluster_k2) AS cluster_k2"
    workspace.write(
        LABELLED_OUTPUT,
        workspace.read(LABELLED_OUTPUT).selectExpr(
            "* EXCEPT (cluster_k2)", flip_label_expr
        ),
    )
    paths_before = sorted(run_dir.rglob("*"))
    audit = to_pandas(saved_run.audit_saved_run(spark, odd_dir, run_dir), "k")
    assert sorted(run_dir.rglob("*")) == paths_before
    assert audit.n_changed.tolist() == [1, 0] and set(audit.n_labelled) == {
        len(brute_force.valid_accounts(odd_dir))
    }
    assert (
        audit.stable_candidates[0].tolist()
        == audit.k[audit.seed_pass & audit.bootstrap_pass].tolist()
    )
    assert (audit.random_seed[0], audit.n_starts[0]) == (
        42,
        20,
    ) and f"PySpark {spark.version}" in audit.environment[0]


def test_missing_or_inconsistent_outputs_are_rejected(
    spark, odd_dir, run_dir, tmp_path
):
    shutil.copytree(run_dir / "k_decision", tmp_path / "partial" / "k_decision")
    with pytest.raises(MissingOutputError):
        saved_run.audit_saved_run(spark, odd_dir, tmp_path / "partial")
    rebuild_report_bundle(spark, odd_dir, run_dir)
    with pytest.raises(DataError, match="saved report"):
        saved_run.audit_saved_run(spark, odd_dir, run_dir)
    workspace = Workspace(spark, run_dir)
    workspace.write(
        LABELLED_OUTPUT, workspace.read(LABELLED_OUTPUT).where("account_id != 14")
    )
    with pytest.raises(DataError, match="14 is only in the saved features"):
        saved_run.report_saved_run(spark, odd_dir, run_dir)


def test_retrained_cluster_ids_maximize_overlap_with_previous_labels(
    spark, odd_dir, run_dir
):
    transitions = to_pandas(
        retrain_and_match_segments(spark, odd_dir, run_dir), "account_id"
    )
    workspace = Workspace(spark, run_dir)
    merged = run_sql(
        load_sql_statements()["merge_spend_restatements"], odd_dir
    ).drop_columns("restatement_id")
    restated = (
        to_pandas(merged, "account_id")
        .dropna()
        .query(" and ".join(f"{name} >= 0" for name in SPEND_COLUMNS))
    )
    x = brute_force.standardize(np.log1p(restated[SPEND_COLUMNS].to_numpy(float)))
    old_labels, new_labels = (
        to_pandas(workspace.read(name), "account_id")
        for name in (LABELLED_OUTPUT, RETRAINED_ACCOUNTS)
    )
    centroids = to_pandas(
        FinalModels.load(workspace, RETRAINED_MODELS).centroids, "cluster"
    )
    assert new_labels.account_id.tolist() == restated.account_id.tolist()
    for k, k_transitions in transitions.groupby("k"):
        centres = centroids[centroids.k == k][SPEND_COLUMNS].to_numpy()
        common_accounts = k_transitions.dropna()
        assert (
            k_transitions.old_cluster.dropna().tolist()
            == old_labels[f"cluster_k{k}"].tolist()
        )
        assert (
            k_transitions.new_cluster.dropna().tolist()
            == new_labels[f"cluster_k{k}"].tolist()
        )
        assert (
            new_labels[f"cluster_k{k}"].tolist()
            == brute_force.nearest(x, centres).tolist()
        )
        assert brute_force.compute_inertia(
            x, centres
        ) <= 1.01 * brute_force.compute_inertia(x, brute_force.kmeans(x, k))
        before, after = common_accounts.old_cluster.to_numpy(
            int
        ), common_accounts.new_cluster.to_numpy(int)
        max_overlap = max(
            (np.take(label_map, after) == before).sum()
            for label_map in permutations(range(k))
        )
        assert (k_transitions.change_kind == "same").sum() == max_overlap
        assert k_transitions.persistence_ari.to_numpy() == pytest.approx(
            brute_force.adjusted_rand_index(before, after)
        )
        assert (k_transitions.change_kind == "added").equals(
            k_transitions.old_cluster.isna()
        )
        assert (k_transitions.change_kind == "removed").equals(
            k_transitions.new_cluster.isna()
        )
