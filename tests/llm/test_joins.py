"""Tests that ID joins return the same rows with a broadcast, a Bloom filter and a saturated Bloom filter."""

import pytest

from spendstrata.llm import joins
from spendstrata.sources import small
from tests.llm.brute_force import sort_rows


@pytest.mark.parametrize(
    "max_broadcast_rows, max_bitmaps", [(10**6, 1), (0, joins.MAX_BITMAPS), (0, 1)]
)
def test_join_strategies_agree_on_edge_cases(
    spark, odd_documents, monkeypatch, max_broadcast_rows, max_bitmaps
):
    monkeypatch.setattr(small, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    monkeypatch.setattr(joins, "MAX_BITMAPS", max_bitmaps)
    documents = odd_documents.selectExpr(
        "*", "'clash' AS number", "'clash' AS bit", "'clash' AS bitmap"
    )
    rows = documents.collect()
    target_ids = {-7, 0, 7, 2**40 + 15}
    ids = small.create_small_df(
        spark, [(doc_id,) for doc_id in (*target_ids, None)], "doc_id long"
    )
    ids = ids.union(spark.range(1_000, 40_000))
    matched, unmatched = (
        [row for row in rows if (row.doc_id in target_ids) == is_match]
        for is_match in (True, False)
    )
    assert sort_rows(joins.join_texts(documents, ids).collect()) == sort_rows(matched)
    assert sort_rows(
        joins.semi_join_ids(documents, ids.union(ids)).collect()
    ) == sort_rows(matched)
    assert sort_rows(
        joins.anti_join_ids(documents, ids.union(ids)).collect()
    ) == sort_rows(unmatched)


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    df = spark.range(100_000).selectExpr("int(id) AS doc_id")
    candidates, rejected = joins.split_by_bloom_filter(
        df, spark.range(0, 100_000, 20).toDF("doc_id"), "doc_id"
    )
    assert candidates.where("doc_id % 20 = 0").count() == 5_000
    assert (
        candidates.count()
        == 100_000 - rejected.count()
        < 5_000 + 100_000 * 1.1 / joins.BITS_PER_ID
    )


def test_empty_bloom_filter_rejects_all_rows(odd_rows, odd_documents, no_documents):
    candidates, rejected = joins.split_by_bloom_filter(
        odd_documents, no_documents, "doc_id"
    )
    assert (candidates.count(), rejected.count()) == (0, len(odd_rows))
