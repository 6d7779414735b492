"""Tests for behaviour at scale: code paths above each size limit, query plans and fault tolerance.

The limits are lowered here so that small tables exercise the large-input code paths.
"""

import io
from contextlib import redirect_stdout

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql import DataFrame

from spendstrata.errors import TooLargeError
from spendstrata.jobs import jobs
from spendstrata.operators import joins, scoring
from spendstrata.operators.clustering import points
from spendstrata.operators.clustering.kmeans import FitSpec, fit_kmeans
from spendstrata.operators.clustering.points import UNGROUPED, Points
from spendstrata.plans.inputs import load_scaled_accounts
from spendstrata.session import checkpoint_frame
from spendstrata.sources import exports, small
from spendstrata.sources.workspace import Workspace
from tests import brute_force
from tests.compare import assert_same_rows

NO_BROADCAST = [
    (small, "MAX_BROADCAST_ROWS", 0),
    (joins, "HOT_KEY_ROWS", 1),
    (joins, "MAX_HOT_KEYS", 1),
]
LOWERED_LIMITS = {
    "duplicate_spend_rows": NO_BROADCAST,
    "ingest_spend_files": NO_BROADCAST,
    "profile_segments": NO_BROADCAST,
    "clusters_per_region": [*NO_BROADCAST, (points, "MAX_GROUPS_AT_ONCE", 4)],
    "assign_nearest_prototype": [(scoring, "MAX_INLINE_CENTRES", 2)],
    "fill_missing_segments": [(small, "PAGE_ROWS", 8)],
    "silhouette_per_account": [(small, "PAGE_ROWS", 100)],
    "kmeans_final_models": [(points, "MAX_UNSUMMED_ROWS", 0)],
}


def get_query_plan(df: DataFrame) -> str:
    with redirect_stdout(io.StringIO()) as stdout:
        df.explain("formatted")
    return stdout.getvalue()


@pytest.mark.parametrize("name", LOWERED_LIMITS)
def test_results_are_unchanged_above_size_limits(spark, odd_dir, monkeypatch, name):
    baseline = jobs()[name](spark, odd_dir).toArrow()
    for limit_override in LOWERED_LIMITS[name]:
        monkeypatch.setattr(*limit_override)
    assert_same_rows(jobs()[name](spark, odd_dir), baseline, tolerance=1e-6)


def test_collect_small_rejects_oversized_table(spark):
    with pytest.raises(TooLargeError):
        small.collect_small(spark.range(11), max_rows=10)


def test_line_numbers_are_preserved_across_file_splits(spark, tmp_path):
    (tmp_path / "long.csv").write_text(
        "".join(f"{line_no}\n" for line_no in range(1, 5001))
    )
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    text_df = exports.read_export_text(session, str(tmp_path))
    assert text_df.rdd.getNumPartitions() > 20
    assert (
        exports.add_line_numbers(text_df).where("string(line_no) = raw_line").count()
        == 5000
    )


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    assert "GreaterThanOrEqual(delicassen,0)" in get_query_plan(
        jobs()["feature_fingerprint"](spark, small_dir)
    )
    seasonality_plan = get_query_plan(jobs()["segment_seasonality"](spark, small_dir))
    assert "IsNotNull(amount_cents)" in seasonality_plan
    assert not any(
        column in seasonality_plan for column in ("memo", "booked_at", "segment_k2")
    )


@pytest.mark.parametrize(
    "name", ["assign_nearest_prototype", "boundary_accounts", "validate_spend_table"]
)
def test_scoring_avoids_shuffles_and_python_udfs(spark, small_dir, name):
    plan = get_query_plan(jobs()[name](spark, small_dir))
    assert not any(node in plan for node in ("Exchange", "Python", "Arrow"))


@pytest.mark.parametrize("name", ["top_accounts_per_segment", "segment_scatter_sample"])
def test_top_n_applies_partial_limit_before_shuffle(spark, small_dir, name):
    assert ", Partial" in get_query_plan(jobs()[name](spark, small_dir))


def test_top_n_uses_salting_above_window_group_limit_threshold(spark, odd_dir):
    session = spark.newSession()
    session.conf.set("spark.sql.optimizer.windowGroupLimitThreshold", 2)
    salted_df = jobs()["top_accounts_per_segment"](session, odd_dir, count=3)
    assert "pmod(xxhash64(account_id" in get_query_plan(salted_df)
    assert_same_rows(
        salted_df, jobs()["top_accounts_per_segment"](spark, odd_dir, count=3)
    )


def test_sums_count_each_row_once_when_tasks_are_retried(spark, medium_dir):
    def count_on_second_attempt(block: points.Block) -> np.ndarray:
        if TaskContext.get().attemptNumber() == 0:
            raise ConnectionError("A failure made up for the test.")
        return np.array([len(block.ids)])

    with Points.of(load_scaled_accounts(spark, medium_dir)) as cached_points:
        row_counts = cached_points.sum_blocks(
            count_on_second_attempt, {UNGROUPED: (1,)}
        )
    assert row_counts[UNGROUPED] == len(brute_force.valid_accounts(medium_dir))


def test_kmeans_fit_is_unchanged_after_cache_eviction(spark, medium_dir):
    with Points.of(load_scaled_accounts(spark, medium_dir)) as cached_points:
        baseline = fit_kmeans(cached_points, [FitSpec(3)])[FitSpec(3)]
        cached_points.blocks.unpersist(blocking=True)
        assert fit_kmeans(cached_points, [FitSpec(3)])[
            FitSpec(3)
        ].centres == pytest.approx(baseline.centres)


def test_checkpoints_and_default_workspace_use_shared_directory(spark, shared_dir):
    checkpoints_before = set(shared_dir.glob("*/rdd-*"))
    assert checkpoint_frame(spark.range(5)).count() == 5
    assert set(shared_dir.glob("*/rdd-*")) > checkpoints_before
    assert Workspace(spark).root.startswith(str(shared_dir))
