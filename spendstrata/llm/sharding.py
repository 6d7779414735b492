"""Size-balanced sharding using longest-processing-time (LPT) scheduling.

Groups that must be co-located are assigned, largest first, to the least-loaded shard using a min-heap.
To avoid running that loop in a single process, groups are hash-partitioned into bounded-size partitions
(lanes) that are scheduled in parallel. Groups too large to balance within a lane are assigned first with
the same algorithm, and each lane starts from a proportional share of the resulting shard loads.
"""

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    lit,
    md5,
    octet_length,
    pmod,
    struct,
    to_json,
    unhex,
    xxhash64,
)

from spendstrata.llm.joins import salted_join, text_digest
from spendstrata.llm.scratch import ScratchDir, scratch_tables
from spendstrata.operators.ordering import with_position

LANE_GROUPS_PER_SHARD = 512

# A group is large if this many groups of its size would exceed a lane's average load per shard.
MIN_GROUPS_TO_BALANCE = 4


def assign_shards(
    documents: DataFrame,
    n_shards: int,
    group_by: Column | None = None,
    **carried: Column
) -> DataFrame:
    """Return ``(doc_id, size, shard, slot)`` for every row, plus the ``carried`` expressions as named columns.

    ``size`` is the text's UTF-8 byte length plus one for a separator. Rows with the same ``group_by`` value
    (the text by default) go to the same shard. ``slot`` is the zero-based row number within a shard, ordered by
    ``doc_id``. A group larger than the average shard is not split, and the other shards divide the rest evenly.

    A null text is treated as empty. Duplicate rows and rows with a null id each get a slot. Size ties are
    broken by group digest, and load ties by lowest shard number. Empty input returns an empty result.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive.")
    group_key = (
        text_digest() if group_by is None else unhex(md5(to_json(array(group_by))))
    )
    size = coalesce(octet_length("text"), lit(0)).cast("long") + 1
    columns = {
        "size": size,
        "group_key": group_key,
        "carried": struct(lit(0), *(c.alias(n) for n, c in carried.items())),
    }
    with scratch_tables(documents) as scratch:
        keyed_docs = scratch.save(
            documents.select(
                "doc_id", *(column.alias(name) for name, column in columns.items())
            )
        )
        groups = keyed_docs.groupBy("group_key").agg(
            F.sum("size").alias("group_size"), count("*").alias("n_rows")
        )
        group_shards = _assign_group_shards(
            scratch.save(groups), n_shards, scratch
        ).drop("group_size")
        assigned = scratch.save(
            salted_join(keyed_docs, group_shards, "group_key").drop("n_rows")
        )
        numbered = with_position(assigned, ["shard"], ["doc_id", "group_key"])
        passthrough_columns = (col("carried")[name].alias(name) for name in carried)
        return scratch.keep(
            numbered.select(
                "doc_id",
                "size",
                "shard",
                col("position").alias("slot"),
                *passthrough_columns
            )
        )


def write_shards(
    documents: DataFrame, n_shards: int, path: str, group_by: Column | None = None
) -> None:
    """Write ``slot``, ``doc_id`` and ``text`` as Parquet under ``path/shard=<number>``, sorted by slot."""
    assigned = assign_shards(documents, n_shards, group_by, text=col("text")).select(
        "shard", "slot", "doc_id", "text"
    )
    ordered = assigned.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    ordered.write.partitionBy("shard").parquet(path)


def assign_largest_first(sizes: np.ndarray, loads: np.ndarray) -> np.ndarray:
    """Assign each group, in descending order of size, to the currently least-loaded shard."""
    heap = sorted((load, shard) for shard, load in enumerate(loads.tolist()))
    shards = np.empty(len(sizes), np.int32)
    for group in np.argsort(-sizes, kind="stable").tolist():
        load, shard = heap[0]
        heapq.heapreplace(heap, (load + int(sizes[group]), shard))
        shards[group] = shard
    return shards


def _assign_group_shards(
    groups: DataFrame, n_shards: int, scratch: ScratchDir
) -> DataFrame:
    """Add each group's ``shard``. Only a small fraction of groups can be large, so the recursion is shallow."""
    n_groups, total_size = groups.agg(
        count("*"), coalesce(F.sum("group_size"), lit(0))
    ).first()
    n_lanes = max(1, math.ceil(n_groups / (LANE_GROUPS_PER_SHARD * n_shards)))
    loads, large_groups = np.zeros(n_shards), None
    if n_lanes > 1:
        is_large = col("group_size") > total_size / (
            n_lanes * n_shards * MIN_GROUPS_TO_BALANCE
        )
        large_groups = _assign_group_shards(groups.where(is_large), n_shards, scratch)
        groups = groups.where(~is_large)
        for shard, load in large_groups.groupBy("shard").sum("group_size").collect():
            loads[shard] = load

    def schedule_lane(lane: pa.Table) -> pa.Table:
        lane = lane.drop_columns("lane").sort_by("group_key")
        sizes = lane["group_size"].to_numpy()
        return lane.append_column(
            "shard",
            pa.array(
                assign_largest_first(
                    sizes, loads * sizes.sum() / (total_size - loads.sum())
                )
            ),
        )

    lanes = groups.withColumn(
        "lane", pmod(xxhash64("group_key"), lit(n_lanes))
    ).groupBy("lane")
    assigned = scratch.save(
        lanes.applyInArrow(
            schedule_lane, "group_key binary, group_size long, n_rows long, shard int"
        )
    )
    return assigned if large_groups is None else assigned.unionByName(large_groups)
