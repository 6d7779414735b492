"""Tests for diagnostics, sketches, projections and samples that have no exact SQL equivalent."""

import math

import numpy as np
import pandas as pd
import pytest

from spendstrata.plans.exploration.stages import diagnose_features
from spendstrata.plans.exploration.statistics import approx_iqr_fences
from spendstrata.plans.intake.checks import approx_column_distincts
from spendstrata.plans.profiling import interpretation, profiles, projection
from spendstrata.sources.workspace import Workspace
from tests import brute_force, made_up
from tests.brute_force import SPEND_COLUMNS
from tests.compare import assert_same_rows, to_pandas


def members(data_dir: str) -> pd.DataFrame:
    """Return one row per valid account and predefined segment assignment, indexed by position in the valid accounts."""
    accounts = brute_force.valid_accounts(data_dir)
    assignments = []
    for k in (2, 3, 4):
        is_assigned, segments = brute_force.load_predefined_segments(data_dir, k)
        assignments.append(accounts[is_assigned].assign(k=k, segment=segments))
    return pd.concat(assignments)


def assert_near_quantile(estimate: float, values: np.ndarray, p: float) -> None:
    tolerance = 0.001 + 2 / len(values)
    assert (
        np.quantile(values, max(p - tolerance, 0))
        <= estimate
        <= np.quantile(values, min(p + tolerance, 1))
    )


def count_iqr_outliers(values: np.ndarray, q1: float, q3: float) -> np.ndarray:
    return ((values < q1 - 1.5 * (q3 - q1)) | (values > q3 + 1.5 * (q3 - q1))).sum(
        axis=0
    )


def f_upper_tail(statistic: float, between_df: int, within_df: int) -> float:
    """Compute the F-distribution's upper-tail probability by integrating the beta density with the midpoint rule."""
    a = within_df / 2
    b = between_df / 2
    upper_limit = within_df / (within_df + between_df * statistic)
    t = (np.arange(1_000_000) + 0.5) / 1_000_000 * upper_limit
    log_beta = math.lgamma(a) + math.lgamma(b) - math.lgamma(a + b)
    return (
        upper_limit
        * np.exp((a - 1) * np.log(t) + (b - 1) * np.log1p(-t) - log_beta).mean()
    )


def test_feature_diagnostics_report_skewness_outliers_and_vif(spark, data_dir):
    spends = brute_force.spends(data_dir)
    actual = (
        to_pandas(diagnose_features(spark, data_dir))
        .set_index("feature")
        .loc[SPEND_COLUMNS]
    )
    skews = pd.DataFrame(spends).skew()
    vifs = brute_force.variance_inflation(spends)
    levels = np.array(["LOW", "MODERATE", "HIGH"])
    assert actual.skewness.tolist() == pytest.approx(skews.tolist())
    assert (
        actual.skew_level.tolist()
        == levels[np.searchsorted([0.5, 1], skews.abs())].tolist()
    )
    assert (
        actual.skew_rank.tolist()
        == skews.rank(ascending=False, method="first").tolist()
    )
    assert (
        actual.n_outliers.tolist()
        == count_iqr_outliers(
            spends, *np.quantile(spends, [0.25, 0.75], axis=0)
        ).tolist()
    )
    assert 1 / actual.vif.to_numpy() == pytest.approx(1 / vifs, rel=1e-6)
    assert actual.vif_level.tolist() == levels[np.searchsorted([5, 10], vifs)].tolist()
    assert actual.vif[actual.is_highest_vif].tolist() == [actual.vif.max()]


def test_constant_and_collinear_features_have_infinite_vif(spark, tmp_path):
    spends = [
        [a, 70, c, d, 2 * a + c, f]
        for a, _, c, d, _, f in made_up.generate_three_cluster_spends(40)
    ]
    data_dir = made_up.write_tables(
        tmp_path, {"account_spend": made_up.make_account_rows(spends)}
    )
    actual = (
        to_pandas(diagnose_features(spark, data_dir))
        .set_index("feature")
        .loc[SPEND_COLUMNS]
    )
    assert np.isinf(actual.vif).tolist() == [True, True, True, False, True, False]
    assert actual.index[actual.is_highest_vif].tolist() == ["fresh"]
    assert actual.skewness["milk"] == 0


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir):
    raw = brute_force.read(data_dir, "account_spend")
    scopes = {"all": raw} | {
        str(code): rows for code, rows in raw.groupby("region_code")
    }
    estimates = approx_column_distincts(spark, data_dir).collect()
    assert sorted(row[:2] for row in estimates) == sorted(
        (scope, name) for scope in scopes for name in raw
    )
    for row in estimates:
        values = scopes[row.scope][row.column_name]
        assert row.n_values == values.count()
        assert row.approx_distinct == pytest.approx(values.nunique(), rel=0.05)


def test_iqr_fences_use_approx_quartiles(spark, data_dir):
    accounts = brute_force.valid_accounts(data_dir)
    fences = approx_iqr_fences(spark, data_dir).collect()
    assert sorted(row.feature for row in fences) == sorted(SPEND_COLUMNS)
    for row in fences:
        values = accounts[row.feature].to_numpy()
        margin = 1.5 * (row.q3 - row.q1)
        assert_near_quantile(row.q1, values, 0.25)
        assert_near_quantile(row.q3, values, 0.75)
        assert (row.lower_bound, row.upper_bound) == (row.q1 - margin, row.q3 + margin)
        assert (row.n_accounts, row.n_outliers) == (
            len(values),
            count_iqr_outliers(values, row.q1, row.q3),
        )


def test_approx_segment_quartiles_are_within_tolerance(spark, data_dir):
    segments = members(data_dir).groupby(["k", "segment"])
    estimates = profiles.approx_segment_medians(spark, data_dir).collect()
    assert len(estimates) == segments.ngroups * len(SPEND_COLUMNS)
    for row in estimates:
        values = segments.get_group((row.k, row.segment))[row.feature].to_numpy()
        assert row.n_accounts == len(values)
        for estimate, p in ((row.p25, 0.25), (row.median, 0.5), (row.p75, 0.75)):
            assert_near_quantile(estimate, values, p)


def test_features_are_ranked_by_anova(spark, data_dir):
    actual = to_pandas(profiles.feature_separation(spark, data_dir)).set_index(
        ["k", "feature"]
    )
    for k, accounts in members(data_dir).groupby("k"):
        spends = accounts[SPEND_COLUMNS].astype(float)
        ranked = actual.loc[k].loc[SPEND_COLUMNS]
        segment_means = spends.groupby(accounts.segment).transform("mean")
        between_ss = ((segment_means - spends.mean()) ** 2).sum()
        within_ss = ((spends - segment_means) ** 2).sum()
        between_df, within_df = (
            accounts.segment.nunique() - 1,
            len(accounts) - accounts.segment.nunique(),
        )
        f_statistics = (between_ss / between_df) / (within_ss / within_df)
        p_values = [
            f_upper_tail(statistic, between_df, within_df) for statistic in f_statistics
        ]
        assert ranked.f_statistic.tolist() == pytest.approx(f_statistics.tolist())
        assert ranked.eta_squared.tolist() == pytest.approx(
            (between_ss / (between_ss + within_ss)).tolist()
        )
        assert ranked.p_value.tolist() == pytest.approx(p_values, rel=1e-3, abs=1e-100)
        assert (
            ranked.separation_rank.tolist()
            == f_statistics.rank(ascending=False).tolist()
        )


def test_separation_of_constant_and_perfectly_separating_features(spark, tmp_path):
    accounts = made_up.make_account_rows(
        [[7, 10 * (i % 2), i, i, i, i] for i in range(4)]
    )
    segments = [(row[0], i % 2, 0, i) for i, row in enumerate(accounts)]
    data_dir = made_up.write_tables(
        tmp_path, {"account_spend": accounts, "account_segments": segments}
    )
    actual = {
        row[:2]: row[2:]
        for row in profiles.feature_separation(spark, data_dir).collect()
    }
    assert actual[2, "fresh"] == (None, 0, None, 6)
    assert actual[2, "milk"] == (math.inf, 1, 0, 1)
    assert actual[3, "milk"] == (None, 0, None, 2)
    assert actual[4, "milk"] == (None, 1, None, 2)


def test_scatter_sample_is_uniform_weighted_and_deterministic(spark, data_dir):
    result = profiles.segment_scatter_sample(spark, data_dir)
    samples = to_pandas(result, "account_id").groupby(["k", "segment"])
    for key, population in members(data_dir).groupby(["k", "segment"]):
        sample = samples.get_group(key)
        assert (
            len(sample)
            == sample.merge(population).account_id.nunique()
            == min(200, len(population))
        )
        assert sample.weight.to_numpy() == pytest.approx(len(population) / len(sample))
        for name in ("account_id", *SPEND_COLUMNS):
            values = population[name].to_numpy()
            ecdfs = [
                np.sort(rows[name]).searchsorted(values, "right") / len(rows)
                for rows in (sample, population)
            ]
            assert np.abs(ecdfs[0] - ecdfs[1]).max() <= 0.2
    assert_same_rows(profiles.segment_scatter_sample(spark, data_dir), result)


def test_actions_are_derived_from_top_features_and_channel(spark, data_dir):
    segments = to_pandas(
        interpretation.interpret_segments(spark, data_dir), "k", "segment"
    )
    actions = to_pandas(
        interpretation.segment_action_hypotheses(spark, data_dir), "k", "segment"
    )
    common_columns = segments.columns.intersection(actions.columns)
    action_codes = {
        "Horeca Fresh/Frozen Buyers": "fresh_frozen_bundles",
        "Retail Grocery/Milk Buyers": "grocery_milk_cross_selling",
    }
    assert actions[common_columns].equals(segments[common_columns])
    assert actions.action_code.tolist() == [
        action_codes.get(name, "top_category_offers") for name in segments.segment_name
    ]
    percentages = (
        100 * actions.n_accounts / actions.groupby("k").n_accounts.transform("sum")
    )
    assert actions.pct.tolist() == percentages.round(1).tolist()
    for row in actions.itertuples():
        assert (
            row.first_feature in row.hypothesis.lower()
            and row.second_feature in row.hypothesis.lower()
        )


def test_pca_loadings_are_the_leading_singular_vectors(spark, data_dir):
    axes, variance_ratios = brute_force.principal_axes(brute_force.scaled(data_dir))
    actual = to_pandas(projection.pca_loadings(spark, data_dir)).set_index(
        ["component", "feature"]
    )
    for component, (axis, variance_ratio) in enumerate(
        zip(axes, variance_ratios), start=1
    ):
        loadings = actual.loc[component].loc[SPEND_COLUMNS]
        assert loadings.loading.to_numpy() == pytest.approx(axis)
        assert loadings.explained_variance_ratio.to_numpy() == pytest.approx(
            variance_ratio
        )
        assert np.flatnonzero(loadings.is_strongest).tolist() == [np.abs(axis).argmax()]


def test_every_account_is_projected(spark, data_dir, tmp_path):
    x = brute_force.scaled(data_dir)
    accounts = brute_force.valid_accounts(data_dir)
    labels = brute_force.read(data_dir, "account_segments")
    scores = to_pandas(
        projection.project_segments(spark, data_dir, tmp_path), "account_id"
    )
    assert scores[["pc1", "pc2"]].to_numpy() == pytest.approx(
        x @ brute_force.principal_axes(x)[0].T, abs=1e-9
    )
    assert (
        scores[labels.columns]
        .astype(float)
        .equals(accounts.merge(labels, how="left")[labels.columns].astype(float))
    )
    assert scores.channel_name.tolist() == [
        {1: "Horeca", 2: "Retail"}.get(code) for code in accounts.channel_code
    ]
    unmatched = to_pandas(
        Workspace(spark, tmp_path).read("unmatched_accounts"), "account_id"
    )
    assert unmatched.account_id.tolist() == sorted(
        set(accounts.account_id) ^ set(labels.account_id)
    )


def test_projected_accounts_are_binned(spark, data_dir):
    x = brute_force.scaled(data_dir)
    assignments = members(data_dir)
    scores = x @ brute_force.principal_axes(x)[0].T
    bins = np.minimum(
        30 * (scores - scores.min(axis=0)) / np.ptp(scores, axis=0), 29
    ).astype(int)
    assignments[["pc1_bin", "pc2_bin"]] = bins[assignments.index]
    actual = {
        row[:5]: row.n_accounts
        for row in projection.pca_scatter_bins(spark, data_dir).collect()
    }
    assert (
        actual
        == assignments.groupby(["k", "segment", "channel_code", "pc1_bin", "pc2_bin"])
        .size()
        .to_dict()
    )
