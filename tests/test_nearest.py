"""Tests for nearest-centre search over a large number of centres."""

import numpy as np

from spendstrata.functions import centres


def test_float32_resolves_unambiguous_points_and_near_ties_fall_back_to_float64():
    rng = np.random.default_rng(0)
    dispersed = rng.normal(0, 1, (3000, 6))
    dense = rng.normal(5, 1e-4, (600, 6))
    x = np.vstack([dispersed[1000:], dense[200:]])
    centroids = np.vstack([dispersed[:1000], dense[:200], dense[:200]])
    expected = [((centroids - point) ** 2).sum(axis=1).argmin() for point in x]
    assert centres.nearest(x, centroids).tolist() == expected
    left, right = centres._score_terms(x, centroids)
    is_resolved = centres._unambiguous_argmin(left, right.T) >= 0
    assert is_resolved[:2000].mean() > 0.99 and not is_resolved[2000:].any()


def test_candidate_pruning_resolves_most_points_and_matches_exact_search():
    rng = np.random.default_rng(0)
    x = rng.standard_t(5, (5000, 4)) @ rng.normal(0, 1, (4, 4))
    centroids = np.vstack([x[:1500], x[:100]])
    expected = np.array(
        [((centroids - point) ** 2).sum(axis=1).argmin() for point in x]
    )
    candidates = centres._nearest_box_candidate(
        x, centroids, centres.centre_terms(centroids).T
    )
    assert (candidates >= 0).mean() > 0.8 and (candidates == expected)[
        candidates >= 0
    ].all()
    assert np.array_equal(centres.nearest(x, centroids), expected)
