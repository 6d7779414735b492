"""Tests for the command-line interface."""

import json

import numpy as np
import pytest

from spendstrata.cli import main
from spendstrata.jobs import jobs
from spendstrata.sources.exports import EXPORT_HEADER
from spendstrata.sources.workspace import Workspace
from tests import made_up
from tests.compare import to_pandas


def test_segment_csv_handles_decimals_and_reordered_columns(spark, tmp_path):
    accounts = made_up.make_account_rows(made_up.generate_three_cluster_spends(150))
    rows = [
        EXPORT_HEADER.split(","),
        *((*row[1:3], *(spend + 0.25 for spend in row[3:])) for row in accounts),
    ]
    (tmp_path / "spend.csv").write_text(
        "\n".join(",".join(map(str, row[::-1])) for row in rows)
    )
    assert (
        main(
            [
                "segment_csv",
                str(tmp_path / "spend.csv"),
                str(tmp_path / "out"),
                "--strict",
            ]
        )
        == 0
    )
    result = to_pandas(
        Workspace(spark, tmp_path / "out").read("results/segment_csv"), "line_no"
    )
    names = [
        "Horeca Fresh/Frozen Buyers",
        "Retail Grocery/Milk Buyers",
        "Horeca Fresh/Grocery Buyers",
    ]
    assert result.segment_name.tolist() == names * 50

    workspace = Workspace(spark, tmp_path / "out")
    spends = np.array(accounts)[:, 3:] + 0.25
    fresh_stats = workspace.read("feature_summary").where("feature = 'fresh'").first()
    assert (fresh_stats.min_value, fresh_stats.median) == (
        spends[:, 0].min(),
        np.median(spends[:, 0]),
    )
    assert workspace.read("correlations").first().r == pytest.approx(
        np.corrcoef(spends.T)[0, 1]
    )


def test_options_override_default_settings(spark, odd_dir, tmp_path, capsys):
    options = "--sweep-ks 2 5 --candidate-ks 5 --n-bootstraps 3 --stability-threshold 0.5".split()
    assert main(["select_segment_count", odd_dir, str(tmp_path), *options]) == 0
    assert "bootstrap_mean_ari" in capsys.readouterr().out
    (decision,) = (
        json.loads(path.read_text())
        for path in tmp_path.glob("k_decision/*/decision.json")
    )
    assert (decision["selected_k"], decision["settings"]["stability_threshold"]) == (
        5,
        0.5,
    )


def test_invalid_data_prints_error_and_exits_nonzero(spark, odd_dir, tmp_path, capsys):
    assert main(["validate_spend_table", odd_dir, str(tmp_path), "--strict"]) == 1
    assert "6 rows were rejected" in capsys.readouterr().err


def test_missing_table_prints_error_and_exits_nonzero(spark, tmp_path, capsys):
    assert main(["column_profile", str(tmp_path), str(tmp_path)]) == 1
    assert "account_spend.parquet" in capsys.readouterr().err


def test_invalid_settings_are_rejected(capsys):
    with pytest.raises(SystemExit):
        main(["kmeans_k_sweep", "in", "out", "--sweep-ks", "1", "2"])
    assert "at least 2" in capsys.readouterr().err


def test_help_lists_all_jobs(capsys):
    with pytest.raises(SystemExit):
        main(["--help"])
    assert set(jobs()) <= set(capsys.readouterr().out.split())
