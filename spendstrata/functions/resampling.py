"""Poisson bootstrap resampling that needs no shuffle, row ordering or stored state.

Sampling n of n rows with replacement draws each row a Poisson(1) number of times, up to an error
that vanishes as n grows. The count is derived from a hash of the row id and the resample id,
so the draws are deterministic across tasks and retries.
"""

import math
from collections.abc import Sequence

import numpy as np

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)

# Poisson(1) cumulative probabilities, scaled to the range of a 32-bit hash.
_POISSON_THRESHOLDS = (
    np.cumsum([math.exp(-1) / math.factorial(n) for n in range(12)]) * 2**32
).astype(np.uint32)

# Only one id in 270 reaches this count, so the higher thresholds are searched only for those ids.
_RARE_DRAW_COUNT = 5


def _mix_in_place(state: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer to ``state`` in place."""
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        state ^= state >> shift
        state *= np.uint64(multiplier)
    state ^= state >> 31
    return state


def uniform_by_id(ids: np.ndarray, seed: int, draw_id: int) -> np.ndarray:
    """Return a uniform value in [0, 1) for each id, independent of other seeds, draws and the resamples."""
    stream_seed = np.random.SeedSequence([seed, draw_id]).generate_state(1, np.uint64)
    return (
        _mix_in_place(_mix_in_place(ids.astype(np.uint64)) + stream_seed) >> 11
    ) / 2**53


def bootstrap_counts(ids: np.ndarray, resample_id: int | None) -> np.ndarray:
    """Return each id's draw count, where 0 means out-of-bag. All counts are 1 if ``resample_id`` is None."""
    return bootstrap_count_matrix(ids, [resample_id])[0]


def bootstrap_count_matrix(
    ids: np.ndarray, resample_ids: Sequence[int | None]
) -> np.ndarray:
    """Compute ``bootstrap_counts`` for several resamples at once, returning shape (resamples, ids)."""
    hashed_ids = _mix_in_place(ids.astype(np.uint64))
    count_matrix = np.ones((len(resample_ids), len(ids)), np.int8)
    for counts, resample_id in zip(count_matrix, resample_ids):
        if resample_id is not None:
            uniform = (
                _mix_in_place(
                    hashed_ids + np.uint64((resample_id + 1) * _GAMMA % 2**64)
                )
                >> 32
            ).astype(np.uint32)
            (uniform >= _POISSON_THRESHOLDS[:_RARE_DRAW_COUNT, None]).view(np.int8).sum(
                axis=0, dtype=np.int8, out=counts
            )
            tail_indices = np.flatnonzero(counts == _RARE_DRAW_COUNT)
            counts[tail_indices] = _POISSON_THRESHOLDS.searchsorted(
                uniform[tail_indices], "right"
            )
    return count_matrix
