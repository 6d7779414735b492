"""Tests for language identification: marginalization over segmentations and accuracy on held-out documents."""

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pytest

from spendstrata.llm import queries
from spendstrata.llm.byte_pairs import vocabulary_file
from spendstrata.llm.language import (
    fit_languages,
    identify_languages,
    filter_identified_languages,
)
from spendstrata.llm.lattice import Lattice, PieceTrie
from tests.llm import made_up
from tests.llm.brute_force import read


def test_lattice_sums_over_all_segmentations(tmp_path):
    vocab = [b"ab", b"ba", b"aba", b"abab", b"bbb", b"aaaaaaaaaaaa"]
    (tmp_path / "ranks").write_bytes(
        b"".join(b"%s %d\n" % (base64.b64encode(p), n) for n, p in enumerate(vocab))
    )
    trie = PieceTrie(tmp_path / "ranks")
    words = [b"abababa", b"a", b"bbbbc", b"ba", b"aaaa"]
    freqs = [3, 1, 2, 5, 1]
    probabilities = np.random.default_rng(0).dirichlet(np.ones(len(trie.pieces)), 2).T

    def iter_segmentations(word: bytes) -> Iterator[list[int]]:
        if not word:
            yield []
        for piece_id, piece in enumerate(trie.pieces):
            if word.startswith(piece):
                yield from (
                    [piece_id, *rest] for rest in iter_segmentations(word[len(piece) :])
                )

    totals = [
        sum(
            probabilities[piece_ids].prod(axis=0)
            for piece_ids in iter_segmentations(word)
        )
        for word in words
    ]
    counts = np.zeros(len(trie.pieces))
    for word, freq, total in zip(words, freqs, totals):
        for piece_ids in iter_segmentations(word):
            np.add.at(
                counts, piece_ids, freq * probabilities[piece_ids, 0].prod() / total[0]
            )
    lattice = Lattice(trie, pa.array(words))
    assert lattice.log_likelihoods(np.log(probabilities)) == pytest.approx(
        np.log(totals)
    )
    assert lattice.expected_counts(
        np.log(probabilities[:, 0]), np.array(freqs)
    ) == pytest.approx(counts)


def test_predicts_language_of_held_out_documents(spark, small_dir):
    labels = dict(read(small_dir, "documents", "doc_id", "lang"))
    predictions = queries.predicted_languages(spark, small_dir).collect()
    is_correct = [
        row.lang_pred == labels[row.doc_id] for row in predictions if row.held_out
    ]
    assert (
        len(predictions) == len(labels)
        and len(labels) / 4 < len(is_correct) < len(labels) / 2
    )
    assert np.mean(is_correct) >= 0.97 and all(
        0 <= row.score <= 1 for row in predictions
    )


def test_handles_edge_cases_and_unknown_script(spark, odd_rows):
    documents = made_up.make_documents_df(spark, [*odd_rows, (50, "ᚠᚢᚦᚨᚱᚲ ᚷᚹᚺ")])
    model = fit_languages(documents, vocabulary_file(queries.LANGUAGE_VOCABULARY))
    predictions = identify_languages(documents, model).collect()
    assert len(predictions) == len(odd_rows) + 1
    assert {(row[0], row[2]) for row in odd_rows[:26]} <= {
        row[:2] for row in predictions
    }
    assert {row.doc_id for row in predictions if row[1:] == ("und", 0)} == {
        0,
        1,
        2,
        3,
        6,
        None,
    }
    filtered = filter_identified_languages(documents, model)
    assert filtered.columns == documents.columns
    assert [row.doc_id for row in filtered.collect()] == [
        row.doc_id for row in predictions if row.score >= 0.65
    ]
    assert predictions[-1].score < 0.65


def test_empty_model_rejects_only_texts_without_letters(
    odd_rows, odd_documents, no_documents
):
    model = fit_languages(no_documents, vocabulary_file(queries.LANGUAGE_VOCABULARY))
    assert identify_languages(no_documents, model).collect() == []
    assert {row[1:] for row in identify_languages(odd_documents, model).collect()} == {
        ("und", 0)
    }
    assert (
        filter_identified_languages(odd_documents, model).count() == len(odd_rows) - 6
    )
