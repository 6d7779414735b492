"""Check Ward hierarchical clustering against exact agglomerative clustering of individual accounts."""

from functools import cache
from itertools import combinations

import numpy as np
import pytest

from spendstrata.plans.modelling import sweeps
from tests import brute_force, made_up
from tests.compare import result_of, to_pandas

KS = list(range(2, 11))


@cache
def exact_cuts(data_dir: str) -> dict[int, np.ndarray]:
    return brute_force.ward_cuts(brute_force.scaled(data_dir), [*KS, 30])


@cache
def cuts(spark, data_dir: str) -> dict[int, np.ndarray]:
    labels = to_pandas(sweeps.ward_account_labels(spark, data_dir), "k", "account_id")
    return {k: group.cluster.to_numpy() for k, group in labels.groupby("k")}


@pytest.mark.parametrize("tables", ["odd_dir", "small_dir"])
def test_hierarchy_is_exact_for_small_tables(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    for k in KS:
        assert (
            brute_force.adjusted_rand_index(
                cuts(spark, data_dir)[k], exact_cuts(data_dir)[k]
            )
            == 1
        )


def test_cuts_are_nested_by_minimum_cost_merges_with_near_exact_inertia(
    spark, data_dir
):
    x = brute_force.scaled(data_dir)
    labels_by_k = cuts(spark, data_dir)
    for k in KS:
        sizes = np.bincount(labels_by_k[k]).tolist()
        assert len(sizes) == k and sizes == sorted(sizes, reverse=True)
        assert brute_force.inertia(x, labels_by_k[k]) <= 1.1 * brute_force.inertia(
            x, exact_cuts(data_dir)[k]
        )
    for k in KS[:-1]:
        finer_cut = labels_by_k[k + 1]
        pairs = combinations(range(k + 1), 2)
        a, b = min(
            pairs,
            key=lambda pair: brute_force.merge_height(
                x[finer_cut == pair[0]], x[finer_cut == pair[1]]
            ),
        )
        assert (
            brute_force.adjusted_rand_index(
                np.where(finer_cut == b, a, finer_cut), labels_by_k[k]
            )
            == 1
        )


def test_sweep_reports_metrics_for_each_cut(spark, data_dir):
    x = brute_force.scaled(data_dir)
    labels_by_k = cuts(spark, data_dir)
    sweep = to_pandas(result_of(sweeps.ward_k_sweep, spark, data_dir), "k")
    assert sweep.k.tolist() == KS
    for row, scores in zip(
        sweep.itertuples(), brute_force.silhouette_scores(x, *labels_by_k.values())
    ):
        assert row.sizes.tolist() == np.bincount(labels_by_k[row.k]).tolist()
        assert row.inertia == pytest.approx(brute_force.inertia(x, labels_by_k[row.k]))
        assert row.silhouette == pytest.approx(scores.mean(), abs=0.003)
    assert np.flatnonzero(sweep.is_best).tolist() == [sweep.silhouette.idxmax()]


def test_dendrogram_always_merges_the_two_nearest_nodes(spark, data_dir):
    x = brute_force.scaled(data_dir)
    nodes = to_pandas(sweeps.ward_dendrogram(spark, data_dir), "node")
    sizes = nodes.n_accounts.to_numpy()
    centroids = np.vstack(nodes.centroid)
    assert nodes.node.tolist() == list(range(59))
    assert nodes[:30][["left_node", "right_node", "height"]].isna().all(axis=None)
    assert sizes[:30].tolist() == sorted(sizes[:30], reverse=True) and sizes[
        :30
    ].sum() == sizes[-1] == len(x)
    leaf_inertia = (x**2).sum() - sizes[:30] @ (centroids[:30] ** 2).sum(axis=1)
    assert leaf_inertia <= 1.1 * brute_force.inertia(x, exact_cuts(data_dir)[30])

    def compute_ward_distance(a: int, b: int) -> float:
        return np.linalg.norm(centroids[a] - centroids[b]) * np.sqrt(
            2 * sizes[a] * sizes[b] / (sizes[a] + sizes[b])
        )

    unmerged = list(range(30))
    for row in nodes[30:].itertuples():
        a, b = min(
            combinations(unmerged, 2), key=lambda pair: compute_ward_distance(*pair)
        )
        assert (row.left_node, row.right_node, row.n_accounts) == (
            a,
            b,
            sizes[a] + sizes[b],
        )
        assert row.height == pytest.approx(compute_ward_distance(a, b))
        assert row.centroid == pytest.approx(
            np.average(centroids[[a, b]], axis=0, weights=sizes[[a, b]]), abs=1e-9
        )
        unmerged = [node for node in unmerged if node not in (a, b)] + [row.node]


def test_kmeans_ward_comparison_matches_both_sweeps_and_reports_ari(spark, data_dir):
    x = brute_force.scaled(data_dir)
    comparison = to_pandas(sweeps.kmeans_ward_comparison(spark, data_dir), "k")
    kmeans = to_pandas(result_of(sweeps.kmeans_k_sweep, spark, data_dir), "k")
    ward = to_pandas(result_of(sweeps.ward_k_sweep, spark, data_dir), "k")
    for metric in ("inertia", "silhouette"):
        assert comparison[f"{metric}_kmeans"].tolist() == pytest.approx(
            kmeans[metric].tolist()
        )
        assert comparison[f"{metric}_ward"].tolist() == pytest.approx(
            ward[metric].tolist()
        )
    for row, centroids in zip(comparison.itertuples(), kmeans.centroids):
        kmeans_labels = brute_force.nearest(x, centroids)
        ward_labels = cuts(spark, data_dir)[row.k]
        assert row.ari == pytest.approx(
            brute_force.adjusted_rand_index(kmeans_labels, ward_labels)
        )
        assert row.better_method == (
            "ward" if row.silhouette_ward > row.silhouette_kmeans else "kmeans"
        )


@pytest.mark.parametrize(("n_distinct", "ks"), [(0, []), (1, []), (3, [2, 3])])
def test_k_never_exceeds_the_number_of_distinct_points(spark, tmp_path, n_distinct, ks):
    accounts = made_up.make_account_rows(
        made_up.generate_three_cluster_spends(n_distinct) * 1500
    )
    data_dir = made_up.write_tables(tmp_path, {"account_spend": accounts})
    assert (
        list(cuts(spark, data_dir))
        == to_pandas(sweeps.ward_k_sweep(spark, data_dir), "k").k.tolist()
        == ks
    )
    assert sweeps.ward_dendrogram(spark, data_dir).count() == 0
