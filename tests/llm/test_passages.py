"""Passage deduplication: check chaining against a quadratic search and removal against all exact-match windows."""

import random
from collections import defaultdict
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from spendstrata.llm import chaining, joins, passages, queries, seed_index, witnesses
from spendstrata.llm.chaining import Anchor, PassageRules
from spendstrata.llm.passages import remove_passages
from spendstrata.llm.ragged import mix64, window_hashes
from spendstrata.llm.scratch import scratch_tables
from spendstrata.llm.words import Words
from tests.llm import brute_force, made_up

deterministic_settings = settings(deadline=None, derandomize=True, database=None)


def find_passages(
    words: list[int], source: list[int], rules: PassageRules = PassageRules()
) -> list[chaining.Passage]:
    words, source = (
        mix64(np.array(word_ids, np.uint64) + np.uint64(1))
        for word_ids in (words, source)
    )
    return rules.passages(words, source, rules.index(source))


def removed_words(rows: list[tuple], result: list) -> dict[int, set[int]]:
    """Assert that each text equals the original minus its passages, and return removed word positions by doc_id."""
    texts = {row[0]: row[1] for row in rows}
    removed = defaultdict(set)
    assert sorted(map(repr, (row.doc_id for row in result))) == sorted(
        map(repr, (row[0] for row in rows))
    )
    for row in (row for row in result if row.doc_id is not None):
        positions = removed[row.doc_id] = {
            pos for passage in row.passages for pos in range(passage.start, passage.end)
        }
        remaining = [
            word
            for pos, word in enumerate(brute_force.split_words(texts[row.doc_id]))
            if pos not in positions
        ]
        assert brute_force.split_words(
            row.text
        ) == remaining and row.removed_words == len(positions)
        assert positions or row.text == texts[row.doc_id]
    assert all(
        repeats <= removed[doc_id]
        for doc_id, repeats in brute_force.find_verbatim_repeats(rows, 50).items()
    )
    return removed


def make_padded_rows(words_by_doc: dict[int, list[str]]) -> list[tuple]:
    """Build rows with each document's words padded by 30 unique words on each side."""
    return [
        (
            doc_id,
            " ".join(
                [
                    *(f"a{doc_id}x{n}" for n in range(30)),
                    *words,
                    *(f"z{doc_id}x{n}" for n in range(30)),
                ]
            ),
        )
        for doc_id, words in words_by_doc.items()
    ]


def brute_force_removed_positions(rows: list[tuple]) -> dict[int, set[int]]:
    """Return the word positions to remove by aligning each text with every earlier text that shares a word."""
    vocab = {}
    removed = {doc_id: set() for doc_id, _ in rows}
    texts = {
        doc_id: [vocab.setdefault(word, len(vocab)) for word in text.split()]
        for doc_id, text in rows
    }
    for source_id, doc_id in combinations(sorted(texts), 2):
        if not set(texts[doc_id]).isdisjoint(texts[source_id]):
            for passage in find_passages(texts[doc_id], texts[source_id]):
                removed[doc_id].update(range(passage.start, passage.end))
    return removed


@deterministic_settings
@given(
    st.sets(
        st.builds(Anchor, st.integers(0, 80), st.integers(0, 80), st.integers(3, 12)),
        max_size=25,
    )
)
def test_fenwick_tree_chain_scores_match_brute_force(anchors):
    anchors, expected = sorted(anchors), []
    for start, source_start, length in anchors:
        gaps = [
            (start - pos - n, source_start - source_pos - n)
            for pos, source_pos, n in anchors
        ]
        gains = [
            score - chaining.GAP_COST * sum(gap)
            for score, gap in zip(expected, gaps)
            if min(gap) >= -2
        ]
        expected.append(length + max([0, *gains]))
    assert chaining.chain_scores(anchors, 2)[0] == pytest.approx(expected)


@deterministic_settings
@given(
    st.lists(st.integers(0, 1), min_size=20, max_size=80),
    st.lists(st.integers(0, 1), min_size=20, max_size=80),
)
def test_covers_exact_matches_in_repetitive_text_without_overestimating_identity(
    words, source
):
    matches = find_passages(
        words, source, PassageRules(min_words=8, seed_words=3, seed_window=2, max_gap=4)
    )
    source_windows = set(brute_force.windows(source, 8))
    for pos, window in enumerate(brute_force.windows(words, 8)):
        assert window not in source_windows or any(
            passage.start <= pos and pos + 8 <= passage.end for passage in matches
        )
    for start, end, source_start, source_end, identity in matches:
        edits = chaining.edit_distance(
            np.array(words[start:end]), np.array(source[source_start:source_end])
        )
        assert (
            0.8
            <= identity
            <= 1 - edits / max(end - start, source_end - source_start) + 1e-12
        )


def test_passages_span_small_edits_but_split_at_long_insertions():
    source = list(range(200))
    fuzzy = [
        *range(900, 930),
        *source[20:40],
        999,
        *source[41:60],
        998,
        997,
        *source[60:80],
        *source[83:100],
        996,
    ]
    assert find_passages(fuzzy, source) == [(30, 109, 20, 100, 1 - 6 / 80)]
    with_insertion = [*source[:100], *range(900, 930), *source[100:]]
    assert find_passages(with_insertion, source) == [
        (0, 100, 0, 100, 1),
        (130, 230, 100, 200, 1),
    ]
    assert find_passages(source[:49], source) == []


def test_removes_duplicate_passages_with_edge_case_rows(
    spark, odd_rows, no_documents, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 10)
    common = made_up.words(60, "common")
    scattered = made_up.words(50, "scattered")
    fuzzy = made_up.words(150, "fuzzy")
    words_by_doc = {
        # All of this passage's seeds first occur in two earlier documents, but neither contains all 50 words.
        100: scattered[:49],
        101: scattered[1:],
        102: scattered,
        103: scattered,
        110: fuzzy,
        111: made_up.replace_words(fuzzy, list(range(24, 140, 25)), 0),
        **dict.fromkeys(range(200, 240), common),
    }
    rows = odd_rows + [
        (
            doc_id,
            " ".join(
                [
                    *(f"a{doc_id}x{n}" for n in range(30)),
                    *words,
                    *(f"z{doc_id}x{n}" for n in range(30)),
                ]
            ),
        )
        for doc_id, words in words_by_doc.items()
    ]
    result = remove_passages(made_up.make_documents_df(spark, rows)).collect()
    removed_counts = {
        doc_id: len(positions)
        for doc_id, positions in removed_words(rows, result).items()
        if positions
    }
    assert removed_counts == {
        8: 30_000,
        odd_rows[9][0]: 121,
        103: 50,
        111: 150,
        **dict.fromkeys(range(201, 240), 60),
    }
    source_counts = {
        row.doc_id: row.repeated_words
        for row in result
        if row.repeated_words > row.removed_words
    }
    assert source_counts == {-7: 121, 7: 30_000, 102: 50, 110: 150, 200: 60}
    assert remove_passages(no_documents).collect() == []


def test_short_edited_passages_match_all_pairs_alignment(spark):
    # Synthetic passages with random word substitutions.
    rng, words_by_doc = random.Random(0), {}
    for n, (length, n_edits) in enumerate(
        [(50, 5), (55, 3), (60, 6), (60, 9), (60, 12), (100, 15), (100, 20)] * 50
    ):
        words_by_doc[2 * n] = [f"p{n}x{pos}" for pos in range(length)]
        words_by_doc[2 * n + 1] = made_up.replace_words(
            words_by_doc[2 * n], rng.sample(range(length), n_edits), n
        )
    rows = make_padded_rows(words_by_doc)
    removed = removed_words(
        rows, remove_passages(made_up.make_documents_df(spark, rows)).collect()
    )
    expected = brute_force_removed_positions(rows)
    assert all(
        positions in (set(), expected[doc_id]) for doc_id, positions in removed.items()
    )
    n_found, n_expected = (
        sum(map(bool, positions_by_doc.values()))
        for positions_by_doc in (removed, expected)
    )
    assert n_found >= 0.99 * n_expected > 250


def test_finds_edited_passages_when_earlier_fragments_contain_all_seeds(
    spark, monkeypatch
):
    monkeypatch.setattr(joins, "ROWS_PER_SALT", 1)
    words_by_doc, expected = {}, {}
    # Synthetic passages with a substitution, deletion or insertion in the middle.
    # The fragments in the last cases are long enough to count as passages themselves.
    cases = product([(80, 45), (52, 49), (80, 55)], [["other"], [], ["two", "others"]])
    for n, ((length, fragment_len), replacement) in enumerate(cases):
        words = [f"p{n}x{pos}" for pos in range(length)]
        edited = [*words[: length // 2], *replacement, *words[length // 2 + 1 :]]
        words_by_doc |= dict(
            enumerate(
                [words[:fragment_len], words[-min(fragment_len, 49) :], words, edited],
                10 * n,
            )
        )
        expected[10 * n + 3] = len(edited)
    rows = make_padded_rows(words_by_doc)
    removed = removed_words(
        rows, remove_passages(made_up.make_documents_df(spark, rows)).collect()
    )
    assert {doc_id: len(removed[doc_id]) for doc_id in expected} == expected
    assert removed == brute_force_removed_positions(rows)


def test_boilerplate_just_below_min_length_avoids_all_pairs_comparison(
    spark, monkeypatch
):
    # Synthetic 47-word boilerplate. Two texts continue identically after it, except for one word.
    boilerplate = [f"line{pos}" for pos in range(47)]
    pair_counts = []
    original_fn = passages._promising_pairs
    words_by_doc = {
        **dict.fromkeys(range(60), ["ha"] * 47),
        **dict.fromkeys(range(100, 160), boilerplate),
    }
    words_by_doc |= {
        doc_id: [*["ha"] * 47, f"own{doc_id}", "and", "so", "on"] for doc_id in (40, 50)
    }

    def record_pair_count(hits_df, *args):
        pair_counts.append(hits_df.select(passages.PAIR_KEYS).distinct().count())
        return original_fn(hits_df, *args)

    monkeypatch.setattr(passages, "_promising_pairs", record_pair_count)
    rows = make_padded_rows(words_by_doc)
    removed = removed_words(
        rows, remove_passages(made_up.make_documents_df(spark, rows)).collect()
    )
    assert removed == brute_force_removed_positions(rows) and len(removed[50]) == 51
    assert sum(pair_counts) < 2 * len(rows)


def test_skewed_seed_join_uses_tiles_and_explodes_witnesses_only_if_neither_side_fits(
    spark, monkeypatch
):
    # Synthetic 47-word boilerplate. Three texts continue identically after it, except for one word.
    boilerplate = [f"line{pos}" for pos in range(47)]
    rules = PassageRules()
    calls = []
    texts = {
        n: " ".join([*boilerplate, *(f"own{n}x{pos}" for pos in range(40))])
        for n in range(30)
    }
    texts |= {
        n: " ".join([*boilerplate, f"own{n}", "and", "so", "on"]) for n in (5, 22, 27)
    }
    documents_df = made_up.make_documents_df(spark, list(texts.items()))
    original_fn = witnesses._one_per_phrase
    seed = int(
        window_hashes(Words.of(pa.array([texts[0]])).hashes(), rules.seed_words).view(
            np.int64
        )[0]
    )
    seeds_df = spark.createDataFrame(
        [(n, 1, seed, 0, 40, 40) for n in texts], witnesses.SEED_PAIR_FIELDS
    )
    monkeypatch.setattr(
        witnesses,
        "_one_per_phrase",
        lambda *args: calls.append(1) or original_fn(*args),
    )
    for rows_per_tile, expected_calls in [(1000, 0), (10, 0), (9, 2)]:
        monkeypatch.setattr(witnesses, "ROWS_PER_TILE", rows_per_tile)
        with scratch_tables(documents_df) as scratch:
            join_args = (
                seeds_df.where("doc_id >= 20"),
                seeds_df,
                documents_df.select("doc_id", "text"),
                rules,
                scratch,
            )
            query_rows, source_rows, hits = (
                df.collect() for df in witnesses.split_skewed_seed_join(*join_args)
            )
        pairs = [
            (a.doc_id, b.doc_id)
            for a, b in product(query_rows, source_rows)
            if a.seeds == b.seeds
        ]
        pairs = [pair for pair in pairs if pair[1] < pair[0]] + [
            (hit.doc_id, hit.source_doc_id) for hit in hits
        ]
        assert (
            sorted(pairs) == [(22, 5), (27, 5), (27, 22)]
            and len(calls) == expected_calls
        )


def test_every_passage_seed_has_witness_in_source():
    rng = np.random.default_rng(0)
    rules = PassageRules()
    source = list(range(120))
    n_checked = 0
    for _ in range(600):
        start = rng.integers(30)
        gap_start = rng.integers(120)
        is_equal = (rng.random(120) > 0.06) & np.isin(
            source, range(start, start + rng.integers(50, 120))
        )
        is_equal[gap_start : gap_start + rng.integers(21)] = False
        is_shared = is_equal[:-2] & is_equal[1:-1] & is_equal[2:]
        for passage in find_passages(np.where(is_equal, source, 999).tolist(), source):
            for pos in range(passage.start, passage.end - rules.seed_words + 1):
                assert is_shared[
                    witnesses.witness_positions(rules, is_shared, np.array([pos]))
                ].any()
                n_checked += 1
    assert n_checked > 10_000


def test_rare_and_hot_seeds_map_to_first_occurrence(spark):
    rng = random.Random(0)
    seeds = {
        doc_id: [rng.choice([-7, rng.randrange(900)]) for _ in range(100)]
        for doc_id in range(19, -1, -1)
    }
    seeds[30] = [-9] * 100
    documents_df = made_up.make_documents_df(
        spark,
        [(doc_id, " ".join(map(str, values))) for doc_id, values in seeds.items()],
    )

    def extract_seeds(batch: pa.RecordBatch) -> dict:
        rows = [
            (row["doc_id"], pos, int(n))
            for row in batch.to_pylist()
            for pos, n in enumerate(row["text"].split())
        ]
        return dict(zip(["doc_id", "position", "seed"], zip(*rows)))

    locations = defaultdict(list)
    for doc_id in sorted(seeds):
        for pos, seed in enumerate(seeds[doc_id]):
            locations[seed].append((doc_id, pos))
    expected = [
        (*loc, seed, *locs[0])
        for seed, locs in locations.items()
        if locs[0][0] < locs[-1][0]
        for loc in locs
    ]
    with scratch_tables(documents_df) as scratch:
        assert sorted(
            seed_index.find_shared_seeds(documents_df, extract_seeds, scratch).collect()
        ) == sorted(expected)


def test_removes_later_occurrences_within_document(spark):
    # Synthetic texts with internal repeats: exact, edited, below the minimum length, and periodic.
    exact, fuzzy, short, line = (
        [f"p{n}x{pos}" for pos in range(length)]
        for n, length in enumerate([50, 80, 49, 10])
    )
    rows = make_padded_rows(
        {
            1: exact * 3,
            2: [*fuzzy, "or", *made_up.replace_words(fuzzy, [40], 0)],
            3: [*short, "or", *short],
            4: line * 20,
        }
    )
    removed = removed_words(
        rows, remove_passages(made_up.make_documents_df(spark, rows)).collect()
    )
    assert removed == {
        1: set(range(80, 180)),
        2: set(range(111, 191)),
        3: set(),
        4: set(range(80, 230)),
    }


def test_corpus_dedup_removes_exact_repeats_with_few_false_positives(spark, small_dir):
    rows = brute_force.read(small_dir, "documents", "doc_id", "text")
    removed = removed_words(
        rows, queries.deduplicated_passages(spark, small_dir).collect()
    )
    repeats = brute_force.find_verbatim_repeats(rows, 6)
    assert any(removed.values())
    assert all(
        len(positions & repeats[doc_id]) >= 0.7 * len(positions)
        for doc_id, positions in removed.items()
    )
