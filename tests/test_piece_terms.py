"""Tests for the per-piece distance terms and lookups that a task reuses across blocks."""

import numpy as np
import pytest

from spendstrata.functions.distances import member_terms, set_terms
from spendstrata.operators.clustering import pieces, silhouette
from spendstrata.operators.clustering.points import NO_LABEL, Block


def test_piece_terms_are_cached_after_first_block(monkeypatch):
    rng = np.random.default_rng(0)
    labels = np.repeat([0, 1], 100)
    ids = np.arange(200)
    calls = []
    x = rng.normal(0, 1, (200, 6)) + labels[:, None]
    page = {(0, 0): pieces.Pieces(labels, ids, member_terms(x))}
    block = Block(0, ids, x, labels[None])
    monkeypatch.setattr(
        pieces, "set_terms", lambda *args: calls.append(1) or set_terms(*args)
    )

    first_totals = list(
        silhouette._block_totals(lambda _: [(0, labels, ids)], page, (), block)
    )
    calls.clear()
    assert (
        list(silhouette._block_totals(lambda _: [(0, labels, ids)], page, (), block))
        == first_totals
    )
    assert not calls


@pytest.mark.parametrize("n_members", [1, 1000])
@pytest.mark.parametrize(("first", "second"), [(0, 1), (-3, 10**12)])
def test_find_returns_piece_index_with_and_without_lookup_table(
    n_members, first, second
):
    piece_set = pieces.Pieces(
        np.array([first, first, second]),
        np.array([0, 7, 4]),
        np.full((3, 6), float(n_members)),
    )
    labels = np.array([first, first, second, second, NO_LABEL, 2, 10**13])
    zones = np.array([7, 0, 4, -1, 0, 99, 4])
    assert piece_set.find(labels, zones).tolist() == [1, 0, 2, -1, -1, -1, -1]
