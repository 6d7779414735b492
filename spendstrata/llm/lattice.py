"""Word segmentation lattices over a fixed subword vocabulary, with forward-backward inference."""

import base64
from pathlib import Path

import numpy as np
import pyarrow as pa

from spendstrata.llm.ragged import (
    HashLookup,
    to_bytes_and_offsets,
    concat_ranges,
    row_numbers,
)

# Sentinel appended to the bytes of each word. It never occurs in a piece.
WORD_END = 256


class PieceTrie:
    """Array-backed trie of the byte strings in a rank file (one base64 piece and its rank per line)."""

    def __init__(self, path: str):
        file_pieces = (
            base64.b64decode(line.split()[0])
            for line in Path(path).read_bytes().splitlines()
        )
        # Include all single bytes so that every word has at least one segmentation.
        self.pieces = list(
            dict.fromkeys(
                [*(bytes([byte]) for byte in range(256)), *filter(None, file_pieces)]
            )
        )
        prefixes = (
            piece[:length] for piece in self.pieces for length in range(1, len(piece))
        )
        nodes = {
            prefix: node
            for node, prefix in enumerate(dict.fromkeys([*self.pieces, *prefixes]))
        }
        self.children = HashLookup(
            np.array(
                [nodes.get(prefix[:-1], -1) << 9 | prefix[-1] for prefix in nodes],
                np.int64,
            )
        )

    def step(self, nodes: np.ndarray, symbols: np.ndarray) -> np.ndarray:
        """Return each node's child for its symbol, or -1. The root is also -1; a piece's node id is its index."""
        return self.children.positions(nodes << 9 | symbols)


class Lattice:
    """Segmentation lattice for a batch of words, with pieces as edges between byte boundaries.

    ``edges`` holds groups of ``(length, start boundaries, pieces)``, ordered by position within the word, so
    one vectorised operation advances all words at once.
    """

    def __init__(self, trie: PieceTrie, words: pa.Array):
        data, offsets = to_bytes_and_offsets(words)
        symbols = np.insert(data.astype(np.int16), offsets[1:], WORD_END)
        self.offsets = offsets + np.arange(len(offsets))
        positions = concat_ranges(0, np.diff(self.offsets))
        starts = np.argsort(
            positions.astype(np.min_scalar_type(positions.max())), kind="stable"
        )
        nodes = np.full(len(starts), -1)
        length = 0
        groups = []
        while len(starts):
            nodes = trie.step(nodes, symbols[starts + length])
            length = length + 1
            starts = starts[nodes >= 0]
            nodes = nodes[nodes >= 0]
            matches = np.flatnonzero(nodes < len(trie.pieces))
            for group in np.split(
                matches, np.flatnonzero(np.diff(positions[starts[matches]], prepend=-1))
            )[1:]:
                groups.append(
                    (positions[starts[group[0]]], length, starts[group], nodes[group])
                )
        self.edges = [
            group[1:] for group in sorted(groups, key=lambda group: group[:2])
        ]

    def log_likelihoods(self, log_probabilities: np.ndarray) -> np.ndarray:
        """Return each word's log-likelihood, marginalised over segmentations, per ``log_probabilities`` column."""
        return self._forward(log_probabilities)[self.offsets[1:] - 1]

    def expected_counts(
        self, log_probabilities: np.ndarray, word_counts: np.ndarray
    ) -> np.ndarray:
        """Return each piece's expected count under one model, weighting segmentations by their probability."""
        forward = self._forward(log_probabilities)
        backward = np.full(len(forward), -np.inf)
        backward[self.offsets[1:] - 1] = 0
        log_weights = (np.log(word_counts) - forward[self.offsets[1:] - 1])[
            row_numbers(self.offsets)
        ]
        counts = np.zeros(len(log_probabilities))
        for length, starts, pieces in reversed(self.edges):
            suffix_scores = log_probabilities[pieces] + backward[starts + length]
            backward[starts] = np.logaddexp(backward[starts], suffix_scores)
            np.add.at(
                counts,
                pieces,
                np.exp(forward[starts] + suffix_scores + log_weights[starts]),
            )
        return counts

    def _forward(self, log_probabilities: np.ndarray) -> np.ndarray:
        forward = np.full((self.offsets[-1], *log_probabilities.shape[1:]), -np.inf)
        forward[self.offsets[:-1]] = 0
        for length, starts, pieces in self.edges:
            prefix_scores = forward.take(starts, axis=0) + log_probabilities.take(
                pieces, axis=0
            )
            forward[starts + length] = np.logaddexp(
                forward.take(starts + length, axis=0), prefix_scores
            )
        return forward
