"""Tests for document quality filtering. The low-quality examples are synthetic."""

from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from spendstrata.llm import queries, robust
from spendstrata.llm.quality import evaluate_quality
from spendstrata.llm.scratch import scratch_tables
from spendstrata.sources.small import create_small_df
from tests.llm import made_up
from tests.llm.brute_force import sort_rows, read, windows, split_words


def compute_base_metrics(text: str | None) -> tuple:
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    counts = Counter(windows(words, 5))
    n_repeated = len(
        {
            pos + n
            for pos, window in enumerate(windows(words, 5))
            if counts[window] > 1
            for n in range(5)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 10 or 100 * n_repeated > 20 * len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        failed,
    )


def test_best_subset_minimizes_covariance_determinant():
    rng = np.random.default_rng(1)
    estimator = robust.RobustCovariance("xy", [0.01, 0.01], 0.75)
    points = np.vstack([rng.normal(size=(10, 2)), rng.normal(4, 1, (2, 2))])

    def log_determinant(subset: np.ndarray) -> float:
        return np.linalg.slogdet(
            estimator.consistency * np.cov(subset.T, bias=True) + estimator.ridge
        )[1]

    min_log_determinant = min(
        log_determinant(np.array(subset)) for subset in combinations(points, 9)
    )
    assert log_determinant(estimator.best_subset(points)) == pytest.approx(
        min_log_determinant
    )


def test_multi_block_fit_matches_full_group_estimate(spark, monkeypatch):
    monkeypatch.setattr(robust, "BLOCK_ROWS", 60)
    rng = np.random.default_rng(2)
    estimator = robust.RobustCovariance("xy", [0.01, 0.01], 0.75)
    points = np.vstack(
        [
            rng.normal(size=(2400, 2)) @ [[1, 0.8], [0, 0.6]],
            rng.normal([5, -5], 0.5, (600, 2)),
        ]
    )
    rows = [(7, n, *point) for n, point in enumerate(points)] + [(8, -1, 0.0, 0.0)]
    points_df = create_small_df(
        spark, rows, "group long, row_no long, x double, y double"
    )
    with scratch_tables(points_df) as scratch:
        (model,) = estimator.fit(points_df, 10, scratch).collect()
    centre, whitening, log_determinant = estimator.estimate(
        robust.moment_matrix(estimator.best_subset(points))
    )
    assert (
        model.centre == pytest.approx(centre, abs=0.02) and np.abs(centre).max() < 0.1
    )
    assert model.whitening == pytest.approx(whitening.ravel(), abs=0.03)
    assert model.log_determinant == pytest.approx(log_determinant, abs=0.01)


def test_evaluates_quality_per_peer_group_with_edge_case_rows(
    spark, odd_rows, no_documents
):
    def make_pipe_delimited_text(seed: int) -> str:
        return made_up.generate_prose(90, seed).replace(" ", " | ")

    rows = odd_rows + [
        (100 + n, made_up.generate_prose(90, n), "en", "web") for n in range(60)
    ]
    rows += [(200 + n, make_pipe_delimited_text(n), "en", None) for n in range(45)]
    rows += [
        (300, make_pipe_delimited_text(-1), "en", "web"),
        (301, made_up.generate_prose(90, -2).upper(), "en", "web"),
    ]
    rows += [
        (
            302,
            "a b\n \n \na b\na b\r\n"
            + "v w x y z " * 2
            + made_up.generate_prose(34, -3),
            "en",
            "web",
        )
    ]
    result = evaluate_quality(
        made_up.make_documents_df(spark, rows), min_peers=40
    ).collect()
    assert sort_rows((*row[:6], row.base_failed) for row in result) == sort_rows(
        (row[0], *compute_base_metrics(row[1])) for row in rows
    )
    assert not any(
        row.kept for row in result if row.base_failed or row.doc_id in (300, 301)
    )
    assert all(row.kept for row in result if row.doc_id in range(100, 300))
    assert evaluate_quality(no_documents).collect() == []


def test_corpus_filter_keeps_high_quality_and_drops_low_quality_documents(
    spark, medium_dir
):
    texts = dict(read(medium_dir, "documents", "doc_id", "text"))
    labels = dict(read(medium_dir, "labels", "doc_id", "quality"))
    result = queries.quality_verdicts(spark, medium_dir).collect()
    assert sorted(row[:7] for row in result) == sorted(
        (doc_id, *compute_base_metrics(text)) for doc_id, text in texts.items()
    )
    kept_by_label = [
        [
            row.kept
            for row in result
            if labels.get(row.doc_id) == label and not row.base_failed
        ]
        for label in (0, 1)
    ]
    assert np.mean(kept_by_label[0]) <= 0.05 and np.mean(kept_by_label[1]) >= 0.99
