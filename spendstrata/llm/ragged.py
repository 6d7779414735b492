"""Ragged array helpers for use within a task. Variable-length rows are stored as a flat array plus row ``offsets``."""

import numpy as np
import pyarrow as pa

GOLDEN_RATIO_FACTOR = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, out=offsets[1:])
    return offsets


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit each run of equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def row_numbers(offsets: np.ndarray) -> np.ndarray:
    """Return the row index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` for each start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def row_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each row, or count its true values for boolean input. An empty row sums to 0."""
    if values.dtype == bool:
        return np.diff(np.searchsorted(np.flatnonzero(values), offsets))
    sums = np.zeros(len(offsets) - 1, values.dtype)
    is_nonempty = np.diff(offsets) > 0
    sums[is_nonempty] = np.add.reduceat(values, offsets[:-1][is_nonempty])
    return sums


def slices_by_size(sizes: np.ndarray, max_size: int) -> list[slice]:
    """Split rows into evenly sized slices of up to roughly ``max_size``. An oversized row is never split."""
    offsets = lengths_to_offsets(sizes)
    n_slices = max(1, -(-offsets[-1] // max_size))
    split_points = np.searchsorted(
        offsets, np.arange(1, n_slices) * offsets[-1] / n_slices
    )
    bounds = np.unique([0, *split_points, len(sizes)]).tolist()
    return [slice(start, stop) for start, stop in zip(bounds, bounds[1:])]


def to_bytes_and_offsets(strings: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """View a string or binary array as bytes and offsets. The array must not contain nulls."""
    strings = strings.cast(pa.large_binary())
    _, offsets, data = strings.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def binary_rows(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return one binary value per row, containing the raw bytes of its elements."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * values.itemsize),
        pa.py_buffer(values.ravel()),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def odd_factors(count: int) -> np.ndarray:
    """Return a deterministic sequence of pseudorandom odd 64-bit integers."""
    return mix64(np.arange(1, count + 1, dtype=np.uint64)) | np.uint64(1)


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of ``width`` consecutive hashes, in order."""
    if len(hashes) < width:
        return hashes[:0]
    return mix64(np.correlate(hashes, odd_factors(width)))


class HashLookup:
    """Static hash table of 64-bit ``keys``. Lookups take one probe, falling back to binary search on a collision."""

    def __init__(self, keys: np.ndarray):
        self.keys, self.firsts = np.unique(keys.view(np.uint64), return_index=True)
        self.bits = len(self.keys).bit_length() + 3
        slots = self._slots(self.keys)
        self.table = np.zeros(1 << self.bits, np.int32)
        self.table[slots] = np.where(
            np.bincount(slots)[slots] > 1, -1, np.arange(len(slots))
        )

    def positions(self, query_keys: np.ndarray, default: int = -1) -> np.ndarray:
        """Return the index of each query key's first occurrence in the original keys, or ``default`` if not found."""
        if not len(self.keys):
            return np.full(len(query_keys), default)
        query_keys = query_keys.view(np.uint64)
        candidates = self.table[self._slots(query_keys)].astype(np.intp)
        collisions = np.flatnonzero(candidates < 0)
        candidates[collisions] = np.searchsorted(self.keys[:-1], query_keys[collisions])
        return np.where(
            self.keys[candidates] == query_keys, self.firsts[candidates], default
        )

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        return (keys * GOLDEN_RATIO_FACTOR >> np.uint64(64 - self.bits)).view(np.int64)
