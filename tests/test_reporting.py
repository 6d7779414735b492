"""Tests for the end-to-end pipeline from raw spend to report, and for standalone report generation."""

import json
from pathlib import Path

import numpy as np
import pytest

from spendstrata.config import FEATURE_TITLES, Settings
from spendstrata.errors import DataError
from spendstrata.plans.intake.loading import ingest_spend_files
from spendstrata.plans.modelling.decision import select_segment_count
from spendstrata.plans.reporting import fitted, full_run
from spendstrata.plans.reporting.manifest import rebuild_report_bundle
from spendstrata.sources.workspace import Workspace
from tests import brute_force, made_up
from tests.brute_force import SPEND_COLUMNS
from tests.compare import to_pandas

STAGE_TABLES = """
    rejected_accounts data_quality code_counts feature_summary histograms box_statistics correlations pair_bins
    raw_features skewness outliers collinearity scaled_features feature_scaler skew_reduction density_curves
    feature_statistics scaled_box_statistics kmeans_scores ward_scores method_comparison dendrogram
    silhouette_profile seed_agreement bootstrap_agreement stability_summary models labelled_accounts segment_sizes
    segment_means segment_medians feature_separation high_low_gaps channel_crosstab region_crosstab named_segments
    segment_narratives projection_scores projection_loadings projection_bins
""".split()


def read_manifest(workspace: Workspace) -> dict:
    return json.loads(
        Path(workspace.location("report_manifest"), "manifest.json").read_text()
    )


def test_interrupted_run_resumes_from_saved_stages_and_names_segments(
    spark, small_dir, tmp_path, monkeypatch
):
    def interrupt(*_):
        raise InterruptedError

    select_segment_count(spark, small_dir, tmp_path)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(fitted, "saved_profiles", interrupt)
        full_run.segmentation_full_run(spark, small_dir, tmp_path)
    result = to_pandas(
        full_run.segmentation_full_run(spark, small_dir, tmp_path), "account_id"
    )

    workspace = Workspace(spark, tmp_path)
    assert all(workspace.read(name).first() for name in STAGE_TABLES)
    version_counts = {
        name: len(workspace.versions(name))
        for name in ("histograms", "k_decision", "models", "segment_means")
    }
    assert version_counts == {
        "histograms": 1,
        "k_decision": 1,
        "models": 1,
        "segment_means": 2,
    }

    accounts, (k,) = brute_force.valid_accounts(small_dir), set(result.selected_k)
    assert result.account_id.tolist() == accounts.account_id.tolist()
    min_inertia = brute_force.least_inertia(small_dir, k)
    brute_force.assert_good_clusters(
        brute_force.scaled(small_dir), result.cluster, k, min_inertia, excess=0.01
    )
    for (_, name), members in accounts.groupby([result.cluster, result.segment_name]):
        channel, categories, _ = name.split()
        assert channel == (
            "Horeca"
            if (members.channel_code == 1).sum() >= (members.channel_code == 2).sum()
            else "Retail"
        )
        assert set(categories.split("/")) == {
            FEATURE_TITLES[i] for i in np.argsort(members[SPEND_COLUMNS].mean())[-2:]
        }

    manifest = read_manifest(workspace)
    assert (
        manifest["segmentation"]["k"]
        == manifest["selection"]["decision"]["selected_k"]
        == k
    )
    assert len(manifest["selection"]["stability_summary"]) == 6
    reported_sizes = {
        (entry["segment"], entry["name"]): entry["size"]
        for entry in manifest["segmentation"]["segments"]
    }
    assert (
        reported_sizes == result.groupby(["cluster", "segment_name"]).size().to_dict()
    )

    rebuild_report_bundle(spark, small_dir, tmp_path)
    rebuilt = read_manifest(workspace)
    assert (
        rebuilt["selection"] == manifest["selection"]
        and rebuilt["segmentation"] != manifest["segmentation"]
    )


def test_strict_run_fails_on_invalid_rows(spark, odd_dir, tmp_path):
    with pytest.raises(DataError, match="6 rows were rejected"):
        full_run.segmentation_full_run(spark, odd_dir, tmp_path, strict=True)
    assert [path.name for path in tmp_path.iterdir()] == ["rejected_accounts"]


def test_every_accepted_export_line_is_assigned_a_segment(spark, small_dir):
    settings = Settings(sweep_ks=(2, 3), candidate_ks=(3,), n_bootstraps=4)
    result = to_pandas(
        full_run.segment_spend_files(spark, small_dir, settings=settings),
        "file_name",
        "line_no",
    )
    lines = to_pandas(ingest_spend_files(spark, small_dir), "file_name", "line_no")
    assert result[["file_name", "line_no"]].equals(lines[["file_name", "line_no"]])
    assert result.account_id.tolist() == list(range(len(lines)))
    x = brute_force.standardize(np.log1p(lines[SPEND_COLUMNS].to_numpy(float)))
    brute_force.assert_good_clusters(
        x,
        result.cluster,
        3,
        brute_force.compute_inertia(x, brute_force.kmeans(x, 3)),
        excess=0.01,
    )


def test_manifest_metrics_match_reference_after_round_trip(spark, data_dir):
    raw = brute_force.read(data_dir, "account_spend")
    accounts = brute_force.valid_accounts(data_dir)[SPEND_COLUMNS]
    has_segment, segments = brute_force.load_predefined_segments(data_dir, 2)
    by_segment = accounts[has_segment].groupby(segments.astype(str))
    sections = {
        "overview": {
            "rows": len(raw),
            "missing_total": raw.isna().sum().sum(),
            "negative_spend_total": (raw[SPEND_COLUMNS] < 0).sum().sum(),
            "zero_spend_total": (raw[SPEND_COLUMNS] == 0).sum().sum(),
        },
        "vif": dict(
            zip(
                SPEND_COLUMNS,
                brute_force.variance_inflation(accounts.to_numpy(float)).round(2),
            )
        ),
        "skew_before": accounts.skew().round(2),
        "skew_after": np.log1p(accounts).skew().round(2),
        "explained_variance": dict(
            zip(
                ("pc1", "pc2"),
                brute_force.principal_axes(brute_force.scaled(data_dir))[1],
            )
        ),
        "size": by_segment.size(),
        "pct": (100 * by_segment.size() / len(segments)).round(1),
        "mean": {
            "/".join(key): value
            for key, value in by_segment.mean().round(1).stack().items()
        },
        "median": {
            "/".join(key): value for key, value in by_segment.median().stack().items()
        },
    }
    expected = {
        (section, item): value
        for section, metrics in sections.items()
        for item, value in metrics.items()
    }
    assert {
        row[:2]: row.value for row in rebuild_report_bundle(spark, data_dir).collect()
    } == pytest.approx(expected)


def test_undefined_metrics_are_null_in_manifest(spark, tmp_path):
    tables = {
        "account_spend": made_up.make_account_rows([[5] * 6] * 2),
        "account_segments": [],
    }
    metrics = to_pandas(
        rebuild_report_bundle(spark, made_up.write_tables(tmp_path, tables))
    )
    assert len(metrics) == 4 + 3 * len(SPEND_COLUMNS) + 2
    assert metrics.value.notna().tolist() == (metrics.section == "overview").tolist()
