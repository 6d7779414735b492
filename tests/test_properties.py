"""Property tests for the core functions and operators, with a focus on ties and duplicates."""

from itertools import permutations

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from spendstrata.functions import centres, distances, starts
from spendstrata.operators.agreement import (
    adjusted_rand_index,
    best_matching,
    cross_counts,
)
from spendstrata.operators.covariance import compute_covariance
from spendstrata.operators.ordering import grouped_quantiles, with_position
from spendstrata.sources.small import create_small_df
from tests import brute_force
from tests.compare import to_pandas
from tests.made_up import INT_MAX

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def grid_points(max_rows: int, min_rows: int = 1) -> st.SearchStrategy[np.ndarray]:
    """Return a strategy for points on a coarse grid, so duplicates and distance ties are common."""
    return arrays(
        float,
        st.tuples(st.integers(min_rows, max_rows), st.just(3)),
        elements=st.integers(-3, 3),
    )


@deterministic_settings
@given(grid_points(40), grid_points(8, min_rows=8))
def test_batched_centre_sets_match_single_sets_and_break_ties_by_lowest_index(
    x, flat_centres
):
    centre_sets = flat_centres.reshape(2, 4, 3)
    moments = centres.point_moments(x)
    expected = [
        ((x[:, None] - centre_set) ** 2).sum(axis=2).argmin(axis=1)
        for centre_set in centre_sets
    ]
    assert np.array_equal(
        [centres.nearest(x, centre_set) for centre_set in centre_sets], expected
    )
    assert np.array_equal(centres.nearest_in_sets(x, centre_sets), expected)
    assert np.array_equal(
        centres.cluster_moments(x, moments, centre_sets),
        [np.eye(4)[labels].T @ moments for labels in expected],
    )


@deterministic_settings
@given(grid_points(200))
def test_each_anchor_is_assigned_to_its_own_cell(x):
    anchors = np.unique(x, axis=0)
    assert centres.nearest(anchors, anchors).tolist() == list(range(len(anchors)))


@deterministic_settings
@given(grid_points(12), grid_points(4))
def test_hartigan_refinement_never_increases_inertia(x, initial_centres):
    refined_centres = starts.refine_with_hartigan(
        centres.point_moments(x), initial_centres
    )
    assert (
        brute_force.compute_inertia(x, refined_centres)
        <= brute_force.compute_inertia(x, initial_centres) + 1e-9
    )


@deterministic_settings
@given(grid_points(10), grid_points(10))
def test_summary_gives_exact_mean_and_variance_of_squared_distances(x, members):
    summary = distances.member_terms(members).sum(axis=0, keepdims=True)
    mean, variance = (
        set_terms @ query_terms
        for set_terms, query_terms in zip(
            distances.set_terms(summary, 3), distances.query_terms(x)
        )
    )
    sq_distances = brute_force.squared_distances(x, members)
    assert mean[0] == pytest.approx(sq_distances.mean(axis=1), abs=1e-9)
    assert variance[0] == pytest.approx(sq_distances.var(axis=1), abs=1e-9)


@deterministic_settings
@given(arrays(int, (4, 4), elements=st.integers(0, 9)))
def test_best_matching_maximizes_account_overlap(contingency):
    max_overlap = max(
        contingency[list(permutation), range(4)].sum()
        for permutation in permutations(range(4))
    )
    matching = best_matching(contingency)
    assert (
        sorted(matching) == [0, 1, 2, 3]
        and contingency[matching, range(4)].sum() == max_overlap
    )


def test_ari_is_symmetric_invariant_to_relabelling_and_near_zero_for_random_labels(
    spark,
):
    rng = np.random.default_rng(0)
    labels, independent = rng.integers(4, size=(2, 3000))
    noisy = np.where(rng.random(3000) < 0.2, independent, labels)
    cases = {
        "renamed": (labels, 9 - labels),
        "ab": (labels, noisy),
        "ba": (noisy, labels),
        "no": (labels, independent),
    }
    rows = [
        (name, *pair) for name, labellings in cases.items() for pair in zip(*labellings)
    ]
    counts_df = cross_counts(
        create_small_df(spark, rows, "name string, a int, b int"), "a", "b", ["name"]
    )
    ari_by_case = {
        row.name: row.ari for row in adjusted_rand_index(counts_df, ["name"]).collect()
    }
    assert ari_by_case["renamed"] == 1
    assert (
        ari_by_case["ab"]
        == ari_by_case["ba"]
        == pytest.approx(brute_force.adjusted_rand_index(labels, noisy))
    )
    assert ari_by_case["no"] == pytest.approx(0, abs=0.01)


def test_ari_does_not_overflow_for_trillions_of_accounts(spark):
    contingency_rows = [
        (left, right, (9 if left == right else 1) * 10**12)
        for left in (0, 1)
        for right in (0, 1)
    ]
    actual = adjusted_rand_index(
        create_small_df(spark, contingency_rows, "left int, right int, n bigint")
    ).first()
    assert actual == (20 * 10**12, pytest.approx(0.64))


def test_quantiles_are_exact_across_signs_buckets_and_duplicates(spark):
    rng = np.random.default_rng(0)
    groups = [
        [5],
        [-INT_MAX, INT_MAX],
        [0] * 50 + [1],
        rng.integers(-30, 30, 101),
        rng.integers(10**9, size=500),
    ]
    rows = [
        (group_id, value)
        for group_id, values in enumerate(groups)
        for value in (*values, None)
    ]
    quantiles = {"least": 0.0, "third": 1 / 3, "median": 0.5, "high": 0.99, "most": 1.0}
    actual_df = grouped_quantiles(
        create_small_df(spark, rows, "number int, amount int"),
        ["amount"],
        quantiles,
        ["number"],
    )
    expected = np.array(
        [np.quantile(values, list(quantiles.values())) for values in groups]
    )
    assert to_pandas(actual_df, "number")[list(quantiles)].to_numpy() == pytest.approx(
        expected, rel=1e-12
    )


def test_positions_are_consecutive_per_group_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    df = session.range(3000).selectExpr(
        "id", "least(id % 9, 2) AS part", "hash(id) % 5 AS score"
    )
    ranked = to_pandas(
        with_position(df, ["part"], ["score", "id"]), "part", "score", "id"
    )
    assert ranked.position.tolist() == ranked.groupby("part").cumcount().tolist()


def test_covariance_is_exact_near_integer_limits(spark):
    offsets = pd.DataFrame({"a": [0, 1, 1, 5], "b": [2, 0, 7, 1]})
    shifted_rows = zip(INT_MAX - offsets.a, offsets.b - INT_MAX - 1)
    covariance = compute_covariance(
        create_small_df(spark, shifted_rows, "a int, b int"), ["a", "b"]
    )
    assert (
        covariance.matrix.astype(float).tolist()
        == (offsets * [-1, 1]).cov(ddof=0).to_numpy().tolist()
    )
