"""Tests for silhouette internals: aggregating ``Pieces`` and computing row distances to them."""

import numpy as np
import pytest

from spendstrata.functions.distances import member_terms, query_terms
from spendstrata.operators.clustering import pieces, silhouette
from spendstrata.operators.clustering.points import BLOCK_ROWS, Block, Points


@pytest.mark.parametrize(
    ("precision", "tolerance"), [(np.float64, 1e-8), (np.float32, 2e-6)]
)
def test_distance_sums_match_pairwise_distances_including_dense_distant_segment(
    precision, tolerance
):
    rng = np.random.default_rng(0)
    segments = np.repeat([0, 1, 2], 200)
    x = np.vstack(
        [
            rng.normal(centre, spread, (200, 6))
            for centre, spread in [(0, 1), (1, 1), (5, 0.004)]
        ]
    )
    singleton_pieces = pieces.Pieces(segments, np.arange(len(x)), member_terms(x))
    sums = silhouette._distance_sums(
        *query_terms(x), np.arange(len(x)), singleton_pieces, precision
    )
    distances = np.linalg.norm(x[:, None] - x, axis=2)
    assert sums == pytest.approx(
        distances.reshape(3, 200, -1).sum(axis=1), rel=tolerance
    )


def test_task_emits_one_partial_sum_per_piece_unless_limit_is_exceeded(
    spark, monkeypatch
):
    n_tasks = spark.sparkContext.defaultParallelism
    df = spark.range(3 * BLOCK_ROWS * n_tasks, numPartitions=n_tasks)
    partial_sums = []

    class RecordingPoints(Points):
        def map_tasks(self, *args):
            partial_sums.append(super().map_tasks(*args))
            return partial_sums[-1]

    def collect_totals(points: Points) -> list:
        totals = pieces._aggregate_pieces(
            RecordingPoints(**vars(points)),
            lambda block: [(0, block.ids % 2, block.ids % 5)],
        )
        return sorted(totals.collect())

    with Points.of(df, ["id % 7"], "id") as points:
        expected = collect_totals(points)
        monkeypatch.setattr(pieces, "PIECES_PER_TASK", 9)
        assert (
            collect_totals(points) == expected
            and sum(row[4] for row in expected) == df.count()
        )
        assert [partial.count() for partial in partial_sums] == [
            10 * n_tasks,
            30 * n_tasks,
        ]


def test_block_emits_one_total_per_labeling_for_mean_silhouette():
    rng = np.random.default_rng(0)
    labels = np.repeat([0, 1, 2], [70, 90, 1])
    ids = np.arange(161)
    x = rng.normal(0, 1, (161, 6)) + labels[:, None]
    page = {(0, 0): pieces.Pieces(labels, ids, member_terms(x))}
    block = Block(0, ids, x, labels[None])
    [(_, _, [total], [n])] = silhouette._block_totals(
        lambda _: [(0, labels, ids)], page, (), block
    )

    sums = np.linalg.norm(x[:-1, None] - x, axis=2) @ np.eye(3)[labels]
    sizes = np.bincount(labels)
    is_member = labels[:-1, None] == np.arange(3)
    intra = sums[is_member] / (sizes[labels[:-1]] - 1)
    inter = np.where(is_member, np.inf, sums / sizes).min(axis=1)
    assert n == 161 and total == pytest.approx(
        ((inter - intra) / np.maximum(intra, inter)).sum(), abs=1e-4
    )
