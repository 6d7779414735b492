"""Tests for selecting the number of segments and persisting the decision."""

import json
from dataclasses import replace
from operator import itemgetter
from pathlib import Path

import pytest

from spendstrata.config import Settings
from spendstrata.errors import DataError, MissingOutputError
from spendstrata.operators.clustering import selection
from spendstrata.plans.inputs import valid_accounts
from spendstrata.plans.modelling.decision import (
    decide_segment_count,
    model_selection_table,
    select_segment_count,
)
from spendstrata.plans.modelling.preparation import load_or_prepare_features
from spendstrata.plans.modelling.stability import stability_summary
from spendstrata.plans.modelling.sweeps import kmeans_k_sweep, ward_k_sweep
from spendstrata.sources.small import create_small_df
from spendstrata.sources.workspace import Workspace
from tests import made_up
from tests.compare import assert_same_rows, result_of, to_pandas

FAST_SETTINGS = Settings(sweep_ks=(2, 3), candidate_ks=(2, 3), n_bootstraps=4)


def decide(
    spark, silhouettes: dict[int, float], agreement: dict[int, tuple[float, float]]
) -> dict:
    checks = [
        (k, *check)
        for k, means in agreement.items()
        for check in zip(("Seed-variation", "Bootstrap"), means)
    ]
    scores = [(k, silhouette, 100 / k) for k, silhouette in silhouettes.items()]
    return selection.decide(
        create_small_df(spark, scores, "k int, silhouette double, inertia double"),
        create_small_df(
            spark, [(5, 0.2, True)], "k int, silhouette double, is_best boolean"
        ),
        create_small_df(
            spark, checks, "k int, validation string, mean_ari double"
        ).selectExpr("*", "0.1D AS std_ari", "25 AS n_runs"),
    )


@pytest.mark.parametrize(
    ("agreement", "selected_k", "strengths"),
    [
        (
            {2: (1.0, 0.9), 3: (0.9, 0.8), 4: (1.0, 0.6)},
            2,
            ["Strong", "Moderate", "Weak"],
        ),
        (
            {2: (1.0, 0.7499), 3: (0.7499, 1.0), 4: (0.75, 0.75)},
            4,
            ["Weak", "Weak", "Strong"],
        ),
        (
            {2: (0.1, 0.1), 3: (1.0, 0.8), 4: (1.0, 1.0)},
            3,
            ["Weak", "Strong", "Moderate"],
        ),
        ({2: (0.1, 0.1), 3: (0.7, 0.7), 4: (0.7, 0.7)}, 2, ["Weak", "Weak", "Weak"]),
    ],
)
def test_candidates_are_ranked_by_stability_then_silhouette_then_smallest_k(
    spark, agreement, selected_k, strengths
):
    decision = decide(spark, {2: 0.4, 3: 0.3, 4: 0.3, 9: 0.8}, agreement)
    table = to_pandas(selection.build_selection_table(spark, decision), "k")
    assert (decision["selected_k"], decision["is_fallback"]) == (
        selected_k,
        "Strong" not in strengths,
    )
    assert table.strength.tolist() == strengths
    assert table.k[table.decision == "Selected"].tolist() == [selected_k]
    checks = list(
        map(
            itemgetter("seed_pass", "bootstrap_pass", "bootstrap_standard_error"),
            decision["candidates"],
        )
    )
    assert checks == [
        (seed_ari >= 0.75, bootstrap_ari >= 0.75, 0.02)
        for seed_ari, bootstrap_ari in agreement.values()
    ]
    assert decision["stable_candidates"] == [
        k for k, means in agreement.items() if min(means) >= 0.75
    ]


def test_candidate_requires_silhouette_and_stability_results(spark):
    with pytest.raises(DataError, match="No candidate"):
        decide(spark, {2: None, 5: 0.3}, {2: (1.0, 1.0), 3: (1.0, 1.0)})


def test_candidate_without_bootstrap_runs_is_excluded(spark, tmp_path):
    data_dir = made_up.write_tables(
        tmp_path,
        {
            "account_spend": made_up.make_account_rows(
                made_up.generate_three_cluster_spends(9)
            )
        },
    )
    candidates = to_pandas(select_segment_count(spark, data_dir), "k")
    assert candidates.k.tolist() == [2, 3] and candidates.selected.sum() == 1


def test_decision_matches_sweep_and_stability_results(spark, data_dir, tmp_path):
    candidates = to_pandas(select_segment_count(spark, data_dir, tmp_path), "k")
    workspace = Workspace(spark, tmp_path)
    jobs = {
        "kmeans_scores": kmeans_k_sweep,
        "ward_scores": ward_k_sweep,
        "stability_summary": stability_summary,
    }
    for name, job in jobs.items():
        assert_same_rows(
            workspace.read(name), result_of(job, spark, data_dir), tolerance=1e-6
        )

    kmeans, ward, stability = (to_pandas(workspace.read(name), "k") for name in jobs)
    means = stability.pivot(index="k", columns="validation", values="mean_ari")
    assert candidates[["k", "inertia", "silhouette"]].equals(
        kmeans[["k", "inertia", "silhouette"]][:3]
    )
    assert candidates.seed_mean_ari.tolist() == means["Seed-variation"].tolist()
    assert candidates.bootstrap_mean_ari.tolist() == means["Bootstrap"].tolist()
    assert candidates.index[candidates.selected].tolist() == [
        candidates.silhouette[candidates.stable].idxmax()
    ]
    assert set(candidates.ward_best_k) == set(ward.k[ward.is_best])

    table = to_pandas(model_selection_table(spark, data_dir, tmp_path), "k")
    assert (
        len(workspace.versions("k_decision"))
        == len(workspace.versions("scaled_features"))
        == 1
    )
    assert table.silhouette.tolist() == candidates.silhouette.round(3).tolist()
    assert (
        table.bootstrap_mean_ari.tolist()
        == candidates.bootstrap_mean_ari.round(2).tolist()
    )


def test_decision_is_reused_unless_forced_or_accounts_or_settings_change(
    spark, odd_dir, tmp_path
):
    def run_selection(accounts, settings=FAST_SETTINGS, force=False):
        workspace = Workspace(spark, tmp_path)
        return decide_segment_count(
            workspace, load_or_prepare_features(accounts, workspace), settings, force
        )

    accounts = valid_accounts(spark, odd_dir)
    with pytest.raises(MissingOutputError):
        decide_segment_count(Workspace(spark, tmp_path))
    first_run = run_selection(accounts)
    assert first_run.outcome == "computed"
    assert run_selection(accounts.repartition(3)) == ("reused", first_run.decision)
    assert run_selection(accounts, force=True).outcome == "computed"
    assert run_selection(accounts, replace(FAST_SETTINGS, seed=1)).outcome == "computed"

    subset_run = run_selection(
        accounts.where("account_id != 1"), replace(FAST_SETTINGS, seed=1)
    )
    assert subset_run.outcome == "computed"
    assert subset_run.decision["features"]["n_accounts"] == accounts.count() - 1
    reopened = Workspace(spark.newSession(), tmp_path)
    assert decide_segment_count(reopened) == ("loaded", subset_run.decision)
    assert (
        json.loads(Path(reopened.location("k_decision"), "decision.json").read_text())
        == subset_run.decision
    )


def test_decision_is_recomputed_after_interrupted_run_replaces_its_tables(
    spark, odd_dir, tmp_path, monkeypatch
):
    def raise_interrupted(*_):
        raise InterruptedError

    workspace = Workspace(spark, tmp_path)
    features = load_or_prepare_features(valid_accounts(spark, odd_dir), workspace)
    decide_segment_count(workspace, features, FAST_SETTINGS)
    with monkeypatch.context() as patched, pytest.raises(InterruptedError):
        patched.setattr(selection, "decide", raise_interrupted)
        decide_segment_count(
            workspace, features, replace(FAST_SETTINGS, candidate_ks=(2,))
        )
    assert (
        decide_segment_count(workspace, features, FAST_SETTINGS).outcome == "computed"
    )
    assert workspace.read("candidate_centroids").count() == sum(
        FAST_SETTINGS.candidate_ks
    )
