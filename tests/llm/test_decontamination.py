"""Tests for benchmark leak detection, checked against brute-force pairwise containment."""

import re

import pytest

from spendstrata.llm import joins, queries
from spendstrata.llm.decontamination import find_leaks, flag_leaks
from spendstrata.sources import small
from tests.compare import assert_same_rows, run_sql
from tests.llm import made_up
from tests.llm.brute_force import windows

ITEMS_SCHEMA = "item_id long, text string"


def shingles(text: str | None) -> set[tuple[str, ...]]:
    return set(windows(re.findall(r"\w+", (text or "").lower()), 5))


def test_benchmark_leaks_match_reference_sql(spark, medium_dir):
    expected = run_sql(queries.BENCHMARK_LEAKS_SQL, medium_dir)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(queries.benchmark_leaks(spark, medium_dir), expected)


@pytest.mark.parametrize("max_broadcast_rows", [small.MAX_BROADCAST_ROWS, 0])
def test_finds_leaks_near_threshold_with_edge_cases(
    spark, odd_rows, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr(small, "MAX_BROADCAST_ROWS", max_broadcast_rows)
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 2)
    items = [
        (1, None),
        (2, ""),
        (3, "One"),
        (None, odd_rows[0][1]),
        *[(4, odd_rows[5][1])] * 2,
    ]
    rows = list(odd_rows)
    for n_shingles in (1, 5, 10, 15, 16, 64, 300):
        words = made_up.words(n_shingles + 4, f"item {n_shingles}")
        items.append((10 + n_shingles, " ".join(words)))
        for n_dropped in (0, n_shingles // 5, n_shingles // 5 + 1):
            leak = ", ".join(words[n_dropped:]).upper()
            rows.append(
                (
                    1000 + len(rows),
                    f"{made_up.generate_prose(500, len(rows))}\n({leak}) {leak}",
                )
            )
    expected = {
        (
            row[0],
            item_id,
            len(doc_set & item_set),
            len(item_set),
            len(doc_set & item_set) / len(item_set),
        )
        for row in rows
        for doc_set in [shingles(row[1])]
        for item_id, text in items
        if None not in (row[0], item_id)
        and (item_set := shingles(text))
        and 5 * len(doc_set & item_set) >= 4 * len(item_set)
    }
    actual = find_leaks(
        made_up.make_documents_df(spark, rows),
        small.create_small_df(spark, items, ITEMS_SCHEMA),
    ).collect()
    assert sorted(actual) == sorted(expected) and len(expected) == 15


def test_document_containing_entire_benchmark_leaks_every_item(spark):
    items = [
        (n, f"Which of these is true of {made_up.generate_prose(25, f'question {n}')}")
        for n in range(3_000)
    ]
    documents = made_up.make_documents_df(
        spark, [(1, "\n".join(text for _, text in items))]
    )
    actual = find_leaks(
        documents, small.create_small_df(spark, items, ITEMS_SCHEMA)
    ).collect()
    assert sorted((row.item_id, row.containment) for row in actual) == [
        (n, 1.0) for n, _ in items
    ]


def test_overlap_is_not_combined_across_rows_with_same_doc_id(spark):
    words = made_up.words(44, "shared out")
    parts = [
        (1, words[:30]),
        (1, words[14:]),
        (2, words[:30]),
        (2, words[4:]),
        (2, words[4:]),
    ]
    documents = made_up.make_documents_df(
        spark, [(doc_id, " ".join(part)) for doc_id, part in parts]
    )
    actual = find_leaks(
        documents, small.create_small_df(spark, [(9, " ".join(words))], ITEMS_SCHEMA)
    )
    assert actual.collect() == [(2, 9, 36, 40, 0.9)]


def test_empty_tables_have_no_leaks(spark, odd_rows, odd_documents, no_documents):
    assert (
        flag_leaks(
            no_documents, small.create_small_df(spark, [(1, "a b c d e")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    flagged = flag_leaks(
        odd_documents, small.create_small_df(spark, [], ITEMS_SCHEMA)
    ).collect()
    assert [row[1:] for row in flagged] == [(False, 0, 0, [])] * len(odd_rows)
