"""Tests for silhouette scores against an exact pairwise-distance reference."""

from functools import cache

import numpy as np
import pytest

from spendstrata.plans.modelling.assignment import (
    silhouette_by_segment,
    silhouette_per_account,
)
from spendstrata.plans.modelling.sweeps import (
    kmeans_k_sweep,
    silhouette_profile_best_two,
)
from spendstrata.sources import small
from tests import brute_force, made_up
from tests.compare import result_of, to_pandas


@cache
def exact_scores(data_dir: str, k: int) -> tuple[np.ndarray, np.ndarray]:
    has_segment, segments = brute_force.load_predefined_segments(data_dir, k)
    return (
        segments,
        brute_force.silhouette_scores(
            brute_force.scaled(data_dir)[has_segment], segments
        )[0],
    )


def write_segmented_accounts(
    data_dir, spends: list[list[int]], labels: list[tuple]
) -> str:
    accounts = made_up.make_account_rows(spends)
    segments = [
        (account[0], *account_labels)
        for account, account_labels in zip(accounts, labels)
    ]
    return made_up.write_tables(
        data_dir, {"account_spend": accounts, "account_segments": segments}
    )


@pytest.mark.parametrize(
    ("tables", "tolerance"),
    [("odd_dir", 1e-6), ("small_dir", 1e-6), ("medium_dir", 0.02)],
)
def test_per_account_scores_match_reference(spark, request, tables, tolerance):
    data_dir = request.getfixturevalue(tables)
    scores = to_pandas(silhouette_per_account(spark, data_dir), "k", "account_id")
    for k in (2, 3, 4):
        k_scores, (segments, expected) = scores[scores.k == k], exact_scores(
            data_dir, k
        )
        has_segment, _ = brute_force.load_predefined_segments(data_dir, k)
        assert (
            k_scores.account_id.tolist()
            == brute_force.valid_accounts(data_dir).account_id[has_segment].tolist()
        )
        assert k_scores.segment.tolist() == segments.tolist()
        assert k_scores.silhouette.to_numpy() == pytest.approx(expected, abs=tolerance)


def test_segment_summary_matches_reference(spark, data_dir):
    summary = to_pandas(silhouette_by_segment(spark, data_dir), "k", "segment")
    for k in (2, 3, 4):
        segments, expected = exact_scores(data_dir, k)
        assert summary.segment[summary.k == k].tolist() == np.unique(segments).tolist()
        for row in summary[summary.k == k].itertuples():
            segment_scores = expected[segments == row.segment]
            assert row.n_accounts == len(segment_scores)
            assert row.mean_silhouette == pytest.approx(
                segment_scores.mean(), abs=0.005
            )
            assert row.overall_silhouette == pytest.approx(expected.mean(), abs=0.003)
            assert (
                (segment_scores < -0.02).mean()
                <= row.negative_share
                <= (segment_scores < 0.02).mean()
            )


def test_scores_are_accurate_when_a_third_of_accounts_are_duplicates(spark, tmp_path):
    spends = (
        made_up.generate_three_cluster_spends(6000)
        + [[800, 400, 500, 200, 60, 90]] * 3000
    )
    data_dir = write_segmented_accounts(
        tmp_path, spends, [(int(i >= 5990), i % 3, i % 4) for i in range(len(spends))]
    )
    scores = to_pandas(silhouette_per_account(spark, data_dir), "k", "account_id")
    for k in (2, 3, 4):
        assert scores.silhouette[scores.k == k].to_numpy() == pytest.approx(
            exact_scores(data_dir, k)[1], abs=0.02
        )


@pytest.mark.parametrize("page_rows", [small.PAGE_ROWS, 100])
def test_scores_are_accurate_for_tiny_compact_segments_in_large_table(
    spark, tmp_path, monkeypatch, page_rows
):
    monkeypatch.setattr(small, "PAGE_ROWS", page_rows)
    spends = made_up.generate_three_cluster_spends(6000, spread=1.5)
    x = brute_force.standardize(np.log1p(spends))
    labels = np.zeros((len(spends), 3), int)
    for column, size in enumerate((2, 3, 10)):
        for segment in range(1, 9):
            neighbours = np.argsort(((x - x[segment]) ** 2).sum(axis=1))
            labels[neighbours[: 300 : 300 // size], column] = segment
    data_dir = write_segmented_accounts(tmp_path, spends, labels.tolist())
    scores = to_pandas(silhouette_per_account(spark, data_dir), "k", "account_id")
    for k in (2, 3, 4):
        assert scores.silhouette[scores.k == k].to_numpy() == pytest.approx(
            exact_scores(data_dir, k)[1], abs=0.02
        )


def test_single_segment_has_no_scores_and_identical_accounts_score_zero(
    spark, tmp_path
):
    data_dir = write_segmented_accounts(
        tmp_path,
        [[40] * 6] * 4,
        [(0, 0, None), (0, 0, None), (0, 1, None), (0, 1, None)],
    )
    scores = to_pandas(silhouette_per_account(spark, data_dir), "account_id")
    assert scores[["k", "silhouette"]].to_numpy().tolist() == [[3, 0]] * 4


def test_summary_is_empty_without_labelled_accounts(spark, tmp_path):
    assert (
        silhouette_by_segment(
            spark, write_segmented_accounts(tmp_path, [[40] * 6], [])
        ).count()
        == 0
    )


def test_profile_scores_and_orders_accounts_for_top_two_k_values(spark, data_dir):
    x = brute_force.scaled(data_dir)
    sweep = to_pandas(result_of(kmeans_k_sweep, spark, data_dir), "silhouette_rank")
    profile = to_pandas(silhouette_profile_best_two(spark, data_dir), "k", "account_id")
    assert set(profile.k) == set(sweep.k[:2])
    for k, k_profile in profile.groupby("k"):
        assert (
            k_profile.account_id.tolist()
            == brute_force.valid_accounts(data_dir).account_id.tolist()
        )
        brute_force.assert_good_clusters(
            x, k_profile.cluster, k, brute_force.least_inertia(data_dir, k), excess=0.02
        )
        assert k_profile.silhouette.to_numpy() == pytest.approx(
            brute_force.silhouette_scores(x, k_profile.cluster)[0], abs=0.02
        )
        ordered = k_profile.sort_values(["cluster", "silhouette", "account_id"])
        assert (
            ordered.plot_position.tolist()
            == (np.arange(len(x)) + 10 * (ordered.cluster + 1)).tolist()
        )


@pytest.mark.parametrize("n_accounts", [2000, 9000])
def test_error_is_bounded_for_small_compact_heavy_tailed_segments(
    spark, tmp_path, n_accounts
):
    rng = np.random.default_rng(n_accounts)
    labels = np.zeros((n_accounts, 3), int)
    log_spends = np.log1p(made_up.generate_three_cluster_spends(n_accounts, spread=1.0))
    for segment, row_indices in enumerate(
        np.split(np.arange(600), [5, 15, 45, 100, 300]), start=1
    ):
        log_spends[row_indices] = 9 + 0.01 * (
            segment + rng.standard_t(1.5, (len(row_indices), 6)).clip(-300, 300)
        )
        labels[row_indices] = segment % 2, segment, 1 + segment // 2
    data_dir = write_segmented_accounts(
        tmp_path, np.expm1(log_spends).round().astype(int).tolist(), labels.tolist()
    )
    scores = to_pandas(silhouette_per_account(spark, data_dir), "k", "account_id")
    scores["error"] = scores.silhouette - np.concatenate(
        [exact_scores(data_dir, k)[1] for k in (2, 3, 4)]
    )
    assert scores.error.abs().max() <= 0.025
    assert scores.groupby(["k", "segment"]).error.mean().abs().max() <= 0.008
