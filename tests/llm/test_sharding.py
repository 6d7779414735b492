"""Tests for sharding: balanced byte sizes, co-located groups and contiguous slots."""

import zlib
from collections import Counter

import numpy as np
from pyspark.sql.functions import col, lit

from spendstrata.llm import joins, queries, sharding
from tests.llm import made_up
from tests.llm.brute_force import sort_rows, read


def validate_and_get_shard_sizes(assignments: list) -> list[int]:
    """Assert that each shard's slots are contiguous from zero, and return shard sizes in ascending order."""
    row_counts = Counter(row.shard for row in assignments)
    shard_sizes = Counter()
    expected_slots = {
        (shard, slot) for shard in row_counts for slot in range(row_counts[shard])
    }
    assert {(row.shard, row.slot) for row in assignments} == expected_slots
    for row in assignments:
        shard_sizes[row.shard] += row.size
    return sorted(shard_sizes.values())


def test_assigns_largest_group_first_to_least_loaded_shard():
    assert sharding.assign_largest_first(
        np.array([2, 7, 3, 3, 5]), np.zeros(2)
    ).tolist() == [1, 0, 1, 0, 1]
    assert sharding.assign_largest_first(
        np.array([4, 4]), np.array([9, 0])
    ).tolist() == [1, 1]


def test_corpus_shards_are_balanced_and_colocate_duplicates(spark, small_dir):
    texts = dict(read(small_dir, "documents", "doc_id", "text"))
    assignments = queries.balanced_shards(spark, small_dir).collect()
    expected = [
        (doc_id, len(text.encode()) + 1, zlib.crc32(text.encode()), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in assignments) == sorted(expected)
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )
    shard_sizes = validate_and_get_shard_sizes(assignments)
    assert len(shard_sizes) == 8 and shard_sizes[-1] < 1.005 * shard_sizes[0]


def test_multiple_lanes_balance_remaining_shards_with_skewed_groups(spark, monkeypatch):
    monkeypatch.setattr(sharding, "LANE_GROUPS_PER_SHARD", 40)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 100)
    sizes = [
        *np.random.default_rng(0).lognormal(4, 1, 1200).astype(int),
        20_000,
        15_000,
        9_000,
    ]
    rows = [(n, f"{n} {'x' * size}") for n, size in enumerate(sizes)] + [
        (-n, "copy " * 30) for n in range(1, 601)
    ]
    assignments = sharding.assign_shards(
        made_up.make_documents_df(spark, rows), 4
    ).collect()
    assert len({row.shard for row in assignments if row.doc_id < 0}) == 1
    *other_shard_sizes, hot_shard_size = validate_and_get_shard_sizes(assignments)
    assert (
        hot_shard_size == 600 * 151
        and other_shard_sizes[-1] < 1.005 * other_shard_sizes[0]
    )


def test_writes_edge_case_rows_to_shards_by_group(
    spark, odd_rows, odd_documents, no_documents, tmp_path
):
    sharding.write_shards(
        odd_documents, 3, str(tmp_path / "shards"), group_by=col("source")
    )
    written_rows = (
        spark.read.parquet(str(tmp_path / "shards"))
        .withColumn("size", lit(1))
        .collect()
    )
    assert sort_rows((row.doc_id, row.text) for row in written_rows) == sort_rows(
        row[:2] for row in odd_rows
    )
    assert validate_and_get_shard_sizes(written_rows) == sorted(
        Counter(row[3] for row in odd_rows).values()
    )
    assert sharding.assign_shards(no_documents, 3).collect() == []
