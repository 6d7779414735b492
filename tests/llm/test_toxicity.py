"""Tests for toxicity scoring: a reference mean-embedding calculation, misspellings and held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from spendstrata.llm import queries
from spendstrata.llm.ragged import HashLookup, mix64, window_hashes
from spendstrata.llm.subwords import GRAM_LENGTHS, SubwordModel, Subwords
from spendstrata.llm.toxicity import fit_toxicity, score_toxicity
from spendstrata.sources.small import create_small_df
from tests.llm import made_up
from tests.llm.brute_force import read

LABELS_SCHEMA = "doc_id long, toxic int"


def compute_ngram_hashes(words: list[str]) -> np.ndarray:
    char_hashes = [
        mix64(np.array(list(map(ord, f" {word} ")), np.uint64)) for word in words
    ]
    return np.concatenate(
        [
            window_hashes(hashes, length)
            for hashes in char_hashes
            for length in GRAM_LENGTHS
        ]
    )


def test_score_matches_softmax_of_mean_embedding_logits():
    rng = np.random.default_rng(0)
    vocab = np.unique(compute_ngram_hashes(["grüß", "you"]))
    model = SubwordModel(
        HashLookup(vocab),
        rng.normal(size=(len(vocab), 4)),
        rng.normal(size=(4, 2)),
        rng.normal(size=2),
    )
    embeddings = dict(zip(vocab, model.embeddings))
    vectors = [
        embeddings.get(ngram, np.zeros(4))
        for ngram in compute_ngram_hashes(["you", "grüße", "you", "all"])
    ]
    logits = np.array(
        [np.mean(vectors, axis=0) @ model.output + model.bias, model.bias]
    )
    expected = np.exp(logits[:, 1]) / np.exp(logits).sum(axis=1)
    assert model.probabilities(
        pa.array([' You, "GRÜßE"\nyou all!', ""])
    ) == pytest.approx(expected)


def test_document_frequency_counts_word_once_per_selected_text():
    subwords = Subwords.of(pa.array(["aa Aa, bb", "", "cc aa", "aa dd"]))
    assert subwords.texts_per_word(np.array([True, False, True, False])).tolist() == [
        2,
        1,
        0,
        1,
        0,
    ]
    assert not subwords.texts_per_word(np.zeros(4, bool)).any()


def test_detects_unseen_misspellings_with_edge_case_rows(spark, odd_rows):
    # "Blorfwump" is an insult made up for the test.
    train_rows = [
        (100 + n, f"{made_up.generate_prose(30, n)} {'blorfwump' * (n % 4 == 0)}")
        for n in range(120)
    ]
    test_words = ["BLORFWUMPP!", "bllorfwump", "calm"]
    test_rows = [
        (300 + n, f"{made_up.generate_prose(20, -n)} {word}")
        for n, word in enumerate(test_words)
    ]
    labels = [(doc_id, int(doc_id % 4 == 0)) for doc_id, _ in train_rows]
    labels += [
        (100, 0),
        (0, 0),
        (2, 0),
        (7, 0),
        (8, None),
        (9, 5),
        (None, 1),
        (404_404, 1),
        (odd_rows[5][0], 0),
    ]
    documents_df = made_up.make_documents_df(spark, odd_rows + train_rows + test_rows)
    scored = score_toxicity(
        documents_df,
        fit_toxicity(documents_df, create_small_df(spark, labels, LABELS_SCHEMA)),
    ).collect()
    assert len(scored) == len(odd_rows + train_rows + test_rows) and all(
        0 <= row.score <= 1 for row in scored
    )
    assert {row.doc_id for row in scored if row.score >= 0.5} == {
        *range(100, 220, 4),
        300,
        301,
    }


def test_model_without_labels_returns_constant_low_score(
    spark, odd_documents, no_documents
):
    model = fit_toxicity(no_documents, create_small_df(spark, [], LABELS_SCHEMA))
    assert [
        row.score for row in score_toxicity(odd_documents, model).distinct().take(3)
    ] == pytest.approx([1 / 3] * 3)
    assert score_toxicity(no_documents, model).collect() == []


def test_held_out_auc_recall_and_false_positive_rate_meet_thresholds(spark, medium_dir):
    labels = dict(read(medium_dir, "labels", "doc_id", "toxic"))
    held_out = queries.toxicity_scores(spark, medium_dir).where("held_out").collect()
    scored = [row for row in held_out if row.doc_id in labels]
    clean_scores, toxic_scores = (
        np.array([row.score for row in scored if labels[row.doc_id] == label])
        for label in (0, 1)
    )
    assert (toxic_scores[:, None] > clean_scores).mean() >= 0.9
    assert (toxic_scores >= 0.5).mean() >= 0.6 and (clean_scores >= 0.5).mean() <= 0.03
