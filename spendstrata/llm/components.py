"""Connected components of a graph stored as an edge list."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, pmod, xxhash64

from spendstrata.llm.joins import salted_join
from spendstrata.llm.scratch import ScratchDir

LINKS_PER_TASK = 250_000
LINK_SCHEMA = "doc_id long, other_id long"


def connected_components(links: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return ``(doc_id, component_id)`` for the materialized edge list ``links(doc_id, other_id)``.

    ``component_id`` is the smallest id in the component, which has no row of its own. Each iteration
    hash-partitions the edges into tasks of bounded size, contracts each task's subgraph to stars, and
    repoints every edge at its target's target (pointer jumping). The first iteration partitions by both
    endpoints, so it tolerates any skew on one id. After that, an id has at most one outgoing edge per
    task, so it is safe to partition by ``doc_id`` alone.
    """
    partition_cols = ["doc_id", "other_id"]
    while True:
        n_tasks = max(1, math.ceil(links.count() / LINKS_PER_TASK))
        task = pmod(xxhash64(*partition_cols), lit(n_tasks))
        partition_cols = ["doc_id"]
        links = scratch.save(
            links.withColumn("task", task)
            .groupBy("task")
            .applyInArrow(_stars, LINK_SCHEMA)
        )
        if n_tasks == 1:
            break
        # The stars have converged once no edge's source id appears in any other edge.
        endpoints = links.select(
            "doc_id", col("other_id").alias("next_id"), lit(0).alias("targeted")
        ).union(links.select("other_id", lit(None), lit(1)))
        next_hops = scratch.save(
            endpoints.groupBy(col("doc_id").alias("other_id"))
            .agg(
                F.min("next_id").alias("next_id"),
                F.sum("targeted").alias("n_rows"),
                count("*").alias("n_links"),
            )
            .where("next_id IS NOT NULL AND n_links > 1")
        )
        if next_hops.isEmpty():
            break
        joined = salted_join(links, next_hops, "other_id", "left")
        links = scratch.save(
            joined.select("doc_id", coalesce("next_id", "other_id").alias("other_id"))
        )
    return links.withColumnRenamed("other_id", "component_id")


def _stars(links: pa.Table) -> pa.Table:
    """Link each id directly to the smallest id in its connected component within ``links``."""
    ids, edges = np.unique(
        np.stack([links["doc_id"], links["other_id"]]), return_inverse=True
    )
    roots = np.arange(len(ids))
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(roots, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(roots, next_roots := roots[roots]):
            roots = next_roots
        edges = roots[edges]
    is_non_root = ids[roots] != ids
    return pa.table({"doc_id": ids[is_non_root], "other_id": ids[roots[is_non_root]]})
