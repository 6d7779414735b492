"""Tests that model selection passes reuse precomputed cell and zone assignments and read blocks in small batches."""

import numpy as np

from spendstrata.config import FEATURES
from spendstrata.functions.centres import nearest
from spendstrata.operators.clustering.pieces import N_ZONES
from spendstrata.operators.clustering.points import UNGROUPED, Block, Points
from spendstrata.operators.clustering.selection import ClusteringInputs
from spendstrata.session import BATCH_BYTES, BATCH_BYTES_SETTING


def test_cell_and_zone_assignments_use_single_cache_and_survive_eviction(spark):
    feature_exprs = (
        f"hash(id, {i}) / 1e9D AS {name}" for i, name in enumerate(FEATURES)
    )
    with ClusteringInputs(
        spark.range(3000).selectExpr("id AS account_id", *feature_exprs)
    ) as inputs:
        assigned_points = inputs.placed_points()
        anchors = inputs.cells()[UNGROUPED].locate.anchors

        def count_matching_assignments(block: Block) -> np.ndarray:
            featureless = block._replace(x=None)
            return np.array(
                [
                    (featureless.nearest(centres) == nearest(block.x, centres)).sum()
                    for centres in (anchors, anchors[:N_ZONES])
                ]
            )

        assert (
            assigned_points.blocks.storageLevel.useMemory
            and not inputs.points().blocks.storageLevel.useMemory
        )
        for _ in range(2):
            assert assigned_points.sum_blocks(
                count_matching_assignments, {UNGROUPED: (2,)}
            )[UNGROUPED].tolist() == [3000, 3000]
            assigned_points.blocks.unpersist(blocking=True)


def test_default_batch_size_limit_applies_unless_already_configured(spark):
    default_session = spark.newSession()
    configured_session = spark.newSession()
    configured_session.conf.set(BATCH_BYTES_SETTING, 12345)
    for session, expected in (
        (default_session, BATCH_BYTES),
        (configured_session, 12345),
    ):
        with Points.of(session.range(10), ["id"], "id"):
            assert session.conf.get(BATCH_BYTES_SETTING) == str(expected)
