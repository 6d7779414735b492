"""MinHash signatures of shingle sets, and sequential Bayesian verification of candidates within one task."""

import hashlib
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendstrata.llm.batches import Columns
from spendstrata.llm.probability import binomial_cdf
from spendstrata.llm.ragged import (
    binary_rows,
    to_bytes_and_offsets,
    mix64,
    odd_factors,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    slices_by_size,
    window_hashes,
)
from spendstrata.llm.words import Words

N_HASHES = 256
HASHES_PER_BATCH = 32
VALUE_TYPE = np.dtype("<u2")
MIN_SPARE_BANDS = 4
SHINGLES_IN_CACHE = 1 << 16


class Similarity:
    """Criteria for linking two texts as near-duplicates, and the derived LSH and pruning parameters.

    The false negative rate per pair is at most ``miss_probability``, split evenly between banding and pruning.
    Bands are as wide as possible while a near-duplicate pair still matches in more than ``spare_bands`` of them.
    """

    def __init__(
        self,
        threshold: float = 0.8,
        shingle_words: int = 5,
        miss_probability: float = 1e-6,
    ):
        if not (
            0.2 <= threshold <= 1 and shingle_words >= 1 and 0 < miss_probability < 1
        ):
            raise ValueError(
                "threshold must lie in [0.2, 1], miss_probability in (0, 1), shingle_words above 0."
            )
        self.threshold = Fraction(str(threshold)).limit_denominator(10**6)
        self.shingle_words = shingle_words
        for self.band_width in range(8, 0, -1):
            self.n_bands = N_HASHES // self.band_width
            self.spare_bands = _binomial_lower_cutoff(
                self.n_bands, threshold**self.band_width, miss_probability / 2
            )
            if self.spare_bands >= MIN_SPARE_BANDS:
                break
        # With a flat prior, m matches in n hashes give P(similarity >= t) = P(Binomial(n + 1, t) <= m). Each check
        # prunes a true near-duplicate with probability at most 1 / (1 - t) times the bound on that posterior.
        sample_sizes = range(HASHES_PER_BATCH, N_HASHES + 1, HASHES_PER_BATCH)
        posterior_bound = miss_probability / 2 / len(sample_sizes) * (1 - threshold)
        self.pruned_matches = {
            n: min(n - 1, _binomial_lower_cutoff(n + 1, threshold, posterior_bound))
            for n in sample_sizes
        }

    def describe(self, texts: pa.Array) -> Columns:
        """Return each text's sorted ``shingles``, their count, the set's ``fingerprint`` and its ``signature``."""
        words = Words.of(pc.ascii_lower(texts))
        hashes, width = words.hashes(), self.shingle_words
        windows = window_hashes(hashes, width)
        bounds = words.offsets.tolist()
        sets = [
            (
                _unique_hashes(windows[start : end - width + 1])
                if end - start >= width
                else _whole_text_hash(hashes[start:end])
            )
            for start, end in zip(bounds, bounds[1:])
        ]
        shingles = np.concatenate(sets)
        offsets = lengths_to_offsets([len(shingle_set) for shingle_set in sets])
        return {
            "shingles": binary_rows(shingles, offsets),
            "n_shingles": np.diff(offsets),
            "fingerprint": [
                hashlib.sha256(shingle_set).digest()[:16] for shingle_set in sets
            ],
            "signature": binary_rows(
                _compute_signatures(shingles, offsets),
                np.arange(len(offsets)) * N_HASHES,
            ),
        }

    def connect(
        self, tile: pa.Table, labels: np.ndarray, n_left: int | None = None
    ) -> np.ndarray:
        """Return labels in which connected rows of ``tile`` share the minimum label of their component.

        If ``n_left`` is set, only pairs between the first ``n_left`` rows and the rest are compared. Rows that
        already share a label are skipped, so a group of true duplicates costs one comparison per row.
        """
        signatures = (
            to_bytes_and_offsets(tile["signature"].combine_chunks())[0]
            .view(VALUE_TYPE)
            .reshape(-1, N_HASHES)
        )
        banded = signatures[:, : self.n_bands * self.band_width].reshape(
            len(tile), self.n_bands, -1
        )
        bands = banded @ odd_factors(self.band_width)
        sets = _ShingleSets(tile["shingles"])
        labels = labels.copy()
        for row in range(len(tile) - 1 if n_left is None else n_left):
            start = row + 1 if n_left is None else n_left
            candidates = start + np.flatnonzero(labels[start:] != labels[row])
            candidates = self.survivors(
                signatures,
                row,
                candidates[(bands[candidates] == bands[row]).any(axis=1)],
            )
            if len(candidates):
                intersection = sets.overlaps(row, candidates)
                union = sets.sizes[row] + sets.sizes[candidates] - intersection
                linked = candidates[
                    intersection * self.threshold.denominator
                    >= union * self.threshold.numerator
                ]
                labels_to_merge = np.append(labels[linked], labels[row])
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        return labels

    def survivors(
        self, signatures: np.ndarray, row: int, candidates: np.ndarray
    ) -> np.ndarray:
        """Compare signatures a batch at a time, and prune candidates as soon as the posterior rules them out."""
        matches = np.zeros(len(candidates), np.int64)
        for n_seen, cutoff in self.pruned_matches.items():
            if not len(candidates):
                break
            batch = signatures[:, n_seen - HASHES_PER_BATCH : n_seen]
            matches += np.count_nonzero(batch[candidates] == batch[row], axis=1)
            candidates = candidates[matches > cutoff]
            matches = matches[matches > cutoff]
        return candidates


class _ShingleSets:
    """The full shingle sets of a tile, dictionary-encoded so that a boolean mask can test set membership."""

    def __init__(self, shingles: pa.ChunkedArray):
        data, offsets = to_bytes_and_offsets(shingles.combine_chunks())
        encoded = pc.dictionary_encode(data.view(np.uint64))
        self.members = encoded.indices.to_numpy()
        self.marked = np.zeros(len(encoded.dictionary), bool)
        self.starts = offsets[:-1] // 8
        self.sizes = np.diff(offsets) // 8

    def overlaps(self, row: int, candidates: np.ndarray) -> np.ndarray:
        row_shingles = self.members[self.starts[row] :][: self.sizes[row]]
        self.marked[row_shingles] = True
        hits = self.marked[
            self.members[concat_ranges(self.starts[candidates], self.sizes[candidates])]
        ]
        self.marked[row_shingles] = False
        return row_sums(hits, lengths_to_offsets(self.sizes[candidates]))


def _binomial_lower_cutoff(trials: int, success_prob: float, tail_prob: float) -> int:
    """Return the largest success count whose CDF is at most ``tail_prob``, or -1 if there is none."""
    return (
        next(
            count
            for count in range(trials + 1)
            if binomial_cdf(count, trials, success_prob) > tail_prob
        )
        - 1
    )


def _unique_hashes(hashes: np.ndarray) -> np.ndarray:
    hashes = np.sort(hashes)
    return hashes[np.append(True, hashes[1:] != hashes[:-1])]


def _whole_text_hash(hashes: np.ndarray) -> np.ndarray:
    return window_hashes(hashes, max(1, len(hashes)))


def _compute_signatures(shingles: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Compute MinHash signatures with 16 bits per value. Collisions can add candidates but never drop one."""
    minima = np.zeros((len(offsets) - 1, N_HASHES), np.uint64)
    nonempty_rows = np.flatnonzero(np.diff(offsets))
    factors = odd_factors(N_HASHES).astype(np.uint32)
    for chunk in slices_by_size(np.diff(offsets)[nonempty_rows], SHINGLES_IN_CACHE):
        rows = nonempty_rows[chunk]
        values = shingles[offsets[rows[0]] : offsets[rows[-1] + 1]].astype(np.uint32)
        starts, permuted = offsets[rows] - offsets[rows[0]], np.empty_like(values)
        chunk_minima = [
            np.minimum.reduceat(np.multiply(values, factor, out=permuted), starts)
            for factor in factors
        ]
        minima[rows] = np.transpose(chunk_minima)
    return mix64(minima).astype(VALUE_TYPE)
