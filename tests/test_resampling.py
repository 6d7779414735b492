"""Tests for bootstrap counts against a pure-Python integer implementation of the random number generator."""

import numpy as np

from spendstrata.functions import resampling


def mix_bits(state: int) -> int:
    for shift, multiplier in zip((30, 27), resampling._MULTIPLIERS):
        state = (state ^ state >> shift) * multiplier % 2**64
    return state ^ state >> 31


def test_batched_bootstrap_counts_match_reference_including_high_counts():
    ids = range(-1000, 3000)
    resamples = [0, 49]
    thresholds = resampling._POISSON_THRESHOLDS.tolist()
    states = [
        [
            (mix_bits(row_id % 2**64) + (resample + 1) * resampling._GAMMA) % 2**64
            for row_id in ids
        ]
        for resample in resamples
    ]
    expected = [
        [
            sum(mix_bits(state) >> 32 >= threshold for threshold in thresholds)
            for state in row
        ]
        for row in states
    ]
    actual = resampling.bootstrap_count_matrix(np.array(ids), [None, *resamples])
    assert actual.tolist() == [[1] * len(ids), *expected] and actual.max() > 5
