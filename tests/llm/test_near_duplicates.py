"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from spendstrata.llm import components, joins, near_duplicates, queries
from spendstrata.llm.minhash import N_HASHES, Similarity
from spendstrata.llm.scratch import scratch_tables
from spendstrata.sources.small import create_small_df
from tests.compare import assert_same_rows, run_sql
from tests.llm import brute_force, made_up
from tests.llm.brute_force import sort_rows


def compute_signatures(texts: list[list[str]]) -> np.ndarray:
    sketches = Similarity().describe(pa.array(map(" ".join, texts)))
    return np.frombuffer(b"".join(sketches["signature"].to_pylist()), "<u2").reshape(
        -1, N_HASHES
    )


def test_minhash_match_counts_have_binomial_mean_and_variance():
    originals = [made_up.words(54, seed) for seed in range(400)]
    copies = [made_up.replace_words(words, [20], 0) for words in originals]
    matches = (compute_signatures(originals) == compute_signatures(copies)).sum(axis=1)
    similarity = 45 / 55
    assert matches.mean() == pytest.approx(N_HASHES * similarity, abs=1)
    assert matches.var() == pytest.approx(
        N_HASHES * similarity * (1 - similarity), rel=0.25
    )


def test_pruning_drops_dissimilar_candidates_and_keeps_those_at_threshold():
    original = made_up.words(189, "original")
    similar = [
        made_up.replace_words(original, [10, 50, 90 + i % 50], i) for i in range(200)
    ]
    dissimilar = [original[:120] + made_up.words(69, seed) for seed in range(200)]
    retained = Similarity(0.85).survivors(
        compute_signatures([original, *similar, *dissimilar]), 0, np.arange(1, 401)
    )
    assert retained.tolist() == list(range(1, 201))


def test_near_duplicate_components_match_reference_sql(spark, medium_dir):
    expected = run_sql(queries.NEAR_DUPLICATE_COMPONENTS_SQL, medium_dir)
    assert not all(expected["kept"].to_pylist())
    assert_same_rows(queries.near_duplicate_components(spark, medium_dir), expected)


def test_handles_edge_cases_and_pairs_at_threshold(spark, odd_rows, no_documents):
    boundary = made_up.words(104, "on")
    below = made_up.words(105, "below")
    rows = odd_rows + [
        (20 + n, " ".join(words))
        for n, words in enumerate([boundary, boundary[:89], below, below[:89]])
    ]
    actual = near_duplicates.near_duplicate_groups(
        made_up.make_documents_df(spark, rows), Similarity(0.85)
    ).collect()
    assert sort_rows(actual) == sort_rows(
        brute_force.near_duplicate_groups(rows, "0.85")
    )
    assert {
        (21, 85, 20, False),
        (23, 85, 23, True),
        (5, 1, 4, False),
        (3, 0, 3, True),
    } <= set(actual)
    assert near_duplicates.near_duplicate_groups(no_documents).collect() == []


def test_groups_spanning_multiple_blocks_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(
        near_duplicates, "BLOCK_SHINGLES", 25 * near_duplicates.MIN_WEIGHT
    )
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 30)
    rng = random.Random(0)
    base = made_up.words(150, "base")
    boilerplate = made_up.words(80, "shared")
    texts = [base] * 60 + [
        made_up.replace_words(base, rng.sample(range(150), 1 + i % 4), i)
        for i in range(120)
    ]
    # Add a chain of successive edits that diverges from the base text, then texts that share only boilerplate.
    for i in range(40):
        texts.append(made_up.replace_words(texts[-1], rng.sample(range(150), 2), -i))
    texts += [
        boilerplate + made_up.words(rng.randint(3, 40), seed) for seed in range(60)
    ]
    rows = list(zip(rng.sample(range(10_000), len(texts)), map(" ".join, texts)))
    actual = near_duplicates.near_duplicate_groups(
        made_up.make_documents_df(spark, rows), Similarity(0.85)
    ).collect()
    assert sorted(actual) == sorted(brute_force.near_duplicate_groups(rows, "0.85"))


def test_finds_connected_components_across_multiple_tasks(
    spark, monkeypatch, shared_dir
):
    monkeypatch.setattr(components, "LINKS_PER_TASK", 40)
    original_stars = components._stars
    ids = random.Random(1).sample(range(-500, 500), 200)
    ids[41] = 999

    def build_stars_with_size_limit(edges: pa.Table) -> pa.Table:
        if len(edges) > 100:
            raise MemoryError
        return original_stars(edges)

    monkeypatch.setattr(components, "_stars", build_stars_with_size_limit)
    edges = [
        *zip(ids[:40], ids[1:41]),
        *((node, ids[41]) for node in ids[41:130]),
        *zip(ids[130::2], ids[131::2]),
    ]
    edges_df = create_small_df(spark, edges * 2, components.LINK_SCHEMA)
    with scratch_tables(edges_df) as scratch:
        actual = components.connected_components(edges_df, scratch).collect()
    assert sorted(actual) == sorted(
        pair
        for pair in brute_force.connected_components(ids, edges).items()
        if pair[0] != pair[1]
    )
    assert not list(shared_dir.glob("scratch-*"))
