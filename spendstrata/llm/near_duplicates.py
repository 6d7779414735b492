"""Near-duplicate detection using MinHash LSH, sequential Bayesian pruning and exact verification.

Candidate pairs are never materialised as a table:

1. Documents with identical shingle sets are deduplicated, and only one representative is searched.
2. Sets whose signatures match in a band share a *bucket*. Near-duplicates share many buckets, so each set
   can skip its few largest buckets, which is where boilerplate causes collisions.
3. Sets connected through buckets form a *family*. Each family is split into blocks of bounded size, each
   verified in one task along with the family's most central set, its *hub*. Only a spanning forest is emitted.
4. Sets linked to the hub need no further comparison with each other. Every other set is compared with each
   block it shares a bucket with. No candidate is skipped, and the cost for true duplicates stays linear.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    expr,
    first,
    least,
    lit,
    pmod,
    row_number,
    sequence,
    struct,
    substring,
    when,
    xxhash64,
)

from spendstrata.llm.batches import apply_text_udf
from spendstrata.llm.components import LINK_SCHEMA, connected_components
from spendstrata.llm.joins import join_texts, salted_join, anti_join_ids
from spendstrata.llm.minhash import VALUE_TYPE, Similarity
from spendstrata.llm.scratch import ScratchDir, scratch_tables

# Approximate maximum shingles per block. Each set counts as at least MIN_WEIGHT, which also bounds the row count.
BLOCK_SHINGLES = 1 << 20
MIN_WEIGHT = 1 << 10


def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Return ``(doc_id, n_shingles, component_id, kept)`` for every row.

    Texts are ASCII-lowercased and split on ASCII whitespace. Each becomes a set of distinct shingles, or a
    single shingle if it is shorter than the shingle size. Texts are linked if their Jaccard similarity meets
    the threshold. ``component_id`` is the smallest id in the connected component, and that document is ``kept``.

    A text that is null or has no words has an empty set and no links. A row with a null id has no links
    either: it is kept, with a null component. Rows with the same id count as one document. Empty input
    gives an empty result.
    """
    similarity = similarity or Similarity()
    texts = documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
    is_linkable = expr("doc_id IS NOT NULL AND n_shingles > 0")
    with scratch_tables(documents) as scratch:
        features = apply_text_udf(
            similarity.describe, "n_shingles long, fingerprint binary, signature binary"
        )
        rows = scratch.save(
            texts.select("doc_id", features.alias("set")).select("doc_id", "set.*")
        )
        unique_sets = scratch.save(
            rows.where(is_linkable)
            .groupBy("fingerprint", "n_shingles")
            .agg(
                F.min("doc_id").alias("doc_id"),
                count("*").alias("n_rows"),
                first("signature").alias("signature"),
            )
        )
        components = connected_components(
            _find_links(texts, unique_sets, similarity, scratch), scratch
        )
        set_components = unique_sets.join(components, "doc_id", "left").select(
            "fingerprint",
            "n_rows",
            coalesce("component_id", "doc_id").alias("component_id"),
        )
        linkable_rows = salted_join(
            rows.where(is_linkable).drop("signature"), set_components, "fingerprint"
        )
        unlinkable_rows = rows.where(~is_linkable).withColumn(
            "component_id", col("doc_id")
        )
        columns = [
            "doc_id",
            "n_shingles",
            "component_id",
            expr("doc_id <=> component_id AS kept"),
        ]
        return scratch.keep(
            linkable_rows.select(*columns).union(unlinkable_rows.select(*columns))
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity | None = None
) -> DataFrame:
    """Keep the document with the smallest id in each group, with all its columns. Duplicate rows are kept once."""
    groups = near_duplicate_groups(documents, similarity)
    representatives = anti_join_ids(documents, groups.where("NOT kept"))
    duplicate_ids = groups.where("kept").groupBy("doc_id").count().where("count > 1")
    return (
        representatives
        if duplicate_ids.isEmpty()
        else representatives.dropDuplicates(["doc_id", "text"])
    )


def _find_links(
    texts: DataFrame,
    unique_sets: DataFrame,
    similarity: Similarity,
    scratch: ScratchDir,
) -> DataFrame:
    """Return enough verified links to give the same connected components as the full similarity graph."""
    memberships = scratch.save(_bucket_memberships(unique_sets, similarity, scratch))
    assignments = scratch.save(_assign_families(memberships, scratch))
    features = apply_text_udf(
        similarity.describe, "shingles binary, signature binary"
    ).alias("set")
    members = scratch.save(
        join_texts(texts, assignments)
        .select(*assignments.columns, features)
        .select(*assignments.columns, "set.*")
    ).where("length(shingles) > 0")

    def verify_block(block: pa.Table) -> pa.Table:
        block = block.sort_by([("is_hub", "descending"), ("doc_id", "ascending")])
        ids = block["doc_id"].to_numpy()
        return _link_table(ids, ids[similarity.connect(block, np.arange(len(ids)))])

    block_ids = when(col("is_hub"), sequence(lit(0), col("n_blocks") - 1)).otherwise(
        array(_block_id("n_blocks"))
    )
    block_rows = members.withColumn("is_hub", col("doc_id") == col("hub")).withColumn(
        "block", explode(block_ids)
    )
    block_links = scratch.save(
        block_rows.groupBy("family", "block").applyInArrow(verify_block, LINK_SCHEMA)
    )
    multi_block = members.where("n_blocks > 1")
    if multi_block.isEmpty():
        return block_links
    return block_links.unionByName(
        scratch.save(
            _links_across_blocks(
                multi_block, block_links, memberships, similarity, scratch
            )
        )
    )


def _bucket_memberships(
    unique_sets: DataFrame, similarity: Similarity, scratch: ScratchDir
) -> DataFrame:
    """Return one row per set and bucket shared with another set, excluding each set's largest buckets.

    All sets rank buckets in the same order, so both sets of a linked pair keep their smallest shared bucket.
    """
    band_bytes = similarity.band_width * VALUE_TYPE.itemsize
    band = substring("signature", col("band") * band_bytes + 1, band_bytes)
    memberships = unique_sets.withColumn(
        "band", explode(sequence(lit(0), lit(similarity.n_bands - 1)))
    ).select(
        "doc_id",
        col("n_shingles").cast("int").alias("n_shingles"),
        xxhash64("band", band).alias("bucket"),
    )
    buckets = memberships.groupBy("bucket").agg(
        count("*").alias("n_rows"), F.min("doc_id").alias("other_id")
    )
    doc_window = Window.partitionBy("doc_id")
    return (
        salted_join(memberships, scratch.save(buckets.where("n_rows > 1")), "bucket")
        .withColumn(
            "crowding", row_number().over(doc_window.orderBy(desc("n_rows"), "bucket"))
        )
        .withColumn("centrality", F.sum("n_rows").over(doc_window))
        .where(col("crowding") > similarity.spare_bands)
        .drop("crowding")
    )


def _assign_families(memberships: DataFrame, scratch: ScratchDir) -> DataFrame:
    """Return each bucketed set's ``weight`` and ``family``, with the family's ``hub`` and block count."""
    families = connected_components(
        scratch.save(memberships.select("doc_id", "other_id").distinct()), scratch
    )
    members = scratch.save(
        memberships.groupBy("doc_id")
        .agg(
            expr(f"greatest(max(n_shingles), {MIN_WEIGHT}) AS weight"),
            F.max("centrality").alias("centrality"),
        )
        .join(families, "doc_id", "left")
        .select(
            "doc_id",
            "weight",
            "centrality",
            coalesce("component_id", "doc_id").alias("family"),
        )
    )
    totals = members.groupBy("family").agg(
        count("*").alias("n_rows"),
        _required_block_count().alias("n_blocks"),
        F.max(struct("centrality", "doc_id"))["doc_id"].alias("hub"),
    )
    return salted_join(members, totals.where("n_rows > 1"), "family").drop(
        "centrality", "n_rows"
    )


def _links_across_blocks(
    members: DataFrame,
    block_links: DataFrame,
    memberships: DataFrame,
    similarity: Similarity,
    scratch: ScratchDir,
) -> DataFrame:
    """Compare each set that is not linked to its hub with every block it shares a bucket with.

    These unmatched sets are hashed into new blocks, numbered from 0. The rest keep their blocks, with negative ids.
    """
    with_roots = (
        members.select("doc_id", "weight", "family", "hub", "n_blocks")
        .join(block_links, "doc_id", "left")
        .withColumn("root", coalesce("other_id", "doc_id"))
    )
    unmatched = with_roots.where("root != hub")
    totals = unmatched.groupBy("family").agg(
        count("*").alias("n_rows"), _required_block_count().alias("n_stray_blocks")
    )
    block_assignments = scratch.save(
        salted_join(unmatched, totals, "family")
        .select("doc_id", "root", _block_id("n_stray_blocks").alias("block"))
        .union(
            with_roots.where("root = hub").select(
                "doc_id", "root", -1 - _block_id("n_blocks")
            )
        )
    )
    bucket_rows = scratch.save(
        memberships.select("doc_id", "bucket", "n_rows").join(
            block_assignments, "doc_id"
        )
    )
    bucket_blocks = scratch.save(
        bucket_rows.select("bucket", "n_rows", col("block").alias("host")).distinct()
    )
    probe_rows = bucket_rows.drop("n_rows")
    tile_assignments = (
        salted_join(probe_rows.where("block >= 0"), bucket_blocks, "bucket")
        .union(
            salted_join(
                probe_rows.where("block < 0"),
                bucket_blocks.where("host >= 0"),
                "bucket",
            )
        )
        .selectExpr(
            "doc_id",
            "root",
            "block",
            "least(block, host) AS low",
            "greatest(block, host) AS high",
        )
        .distinct()
    )

    def verify_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by([("block", "descending"), ("doc_id", "ascending")])
        roots = tile["root"].to_numpy()
        block_ids = tile["block"].to_numpy()
        n_left = (
            None
            if block_ids[0] == block_ids[-1]
            else int(np.sum(block_ids == block_ids[0]))
        )
        return _link_table(roots, similarity.connect(tile, roots, n_left))

    tiles = tile_assignments.join(
        members.select("doc_id", "family", "shingles", "signature"), "doc_id"
    )
    return tiles.groupBy("family", "low", "high").applyInArrow(verify_tile, LINK_SCHEMA)


def _required_block_count() -> Column:
    return least(ceil(F.sum("weight") / BLOCK_SHINGLES), count("*")).cast("int")


def _block_id(n_blocks_column: str) -> Column:
    return pmod(xxhash64("doc_id"), n_blocks_column).cast("int")


def _link_table(ids: np.ndarray, labels: np.ndarray) -> pa.Table:
    changed = ids != labels
    return pa.table({"doc_id": ids[changed], "other_id": labels[changed]})
