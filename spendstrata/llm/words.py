"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

from spendstrata.llm.ragged import (
    to_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_sums,
    window_hashes,
)

OTHER, DIGIT, MARK, CAPITAL, SMALL_OR_CASELESS = range(5)


@dataclass(frozen=True)
class Words:
    """The byte ranges of all words in ``data``. Text ``i`` has the words ``offsets[i]`` up to ``offsets[i + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        """Tokenize texts on ASCII whitespace."""
        data, text_offsets = to_bytes_and_offsets(texts)
        return cls.where(~is_space(data), data, text_offsets)

    @classmethod
    def where(
        cls, word_mask: np.ndarray, data: np.ndarray, text_offsets: np.ndarray
    ) -> "Words":
        """Build words from the contiguous runs of bytes selected by ``word_mask``."""
        continues_word = np.zeros(len(data) + 1, bool)
        continues_word[1:-1] = word_mask[:-1] & word_mask[1:]
        continues_word[text_offsets] = False
        starts = np.flatnonzero(word_mask & ~continues_word[:-1])
        ends = np.flatnonzero(word_mask & ~continues_word[1:]) + 1
        return cls(data, starts, ends, np.searchsorted(starts, text_offsets))

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each whole word, reading eight bytes at a time."""
        lengths = self.ends - self.starts
        n_chunks = (lengths + 7) >> 3
        chunk_offsets = concat_ranges(0, n_chunks) << 3
        remaining_bytes = (np.repeat(lengths, n_chunks) - chunk_offsets).view(np.uint64)
        padded = np.append(self.data, np.zeros(8, np.uint8))
        chunks = np.ndarray(len(self.data), "<u8", padded, strides=1)[
            np.repeat(self.starts, n_chunks) + chunk_offsets
        ]
        chunks <<= (8 - np.minimum(remaining_bytes, 8)) << 3
        return row_sums(
            mix64(chunks + mix64(remaining_bytes)), lengths_to_offsets(n_chunks)
        )

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every sliding window of ``width`` words within a text, and per-text offsets."""
        counts = np.maximum(self.counts - width + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def shingles(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the hashes of ``windows`` and their per-text offsets."""
        window_starts, offsets = self.windows(width)
        return window_hashes(self.hashes(), width)[window_starts], offsets


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a mask of ASCII whitespace bytes: space, and tab through carriage return."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def is_continuation(data: np.ndarray) -> np.ndarray:
    """Return a mask of UTF-8 continuation bytes."""
    return (data & 0xC0) == 0x80


def code_points(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().decode().encode("utf-32-le"), "<u4")


def general_kinds(characters: str) -> list[int]:
    """Classify characters by Unicode general category. Letters get the two highest class codes."""
    char_classes = {"L": SMALL_OR_CASELESS, "M": MARK, "N": DIGIT}
    categories = map(unicodedata.category, characters)
    return [
        CAPITAL if category == "Lu" else char_classes.get(category[0], OTHER)
        for category in categories
    ]


def classify_bytes(
    data: np.ndarray, classifier: Callable[[str], Sequence[int]] = general_kinds
) -> np.ndarray:
    """Return the character class of each byte. ``classifier`` receives only distinct characters."""
    non_ascii_indices = np.flatnonzero(data >= 0x80)
    codes = code_points(data[non_ascii_indices])
    distinct_codes = [*range(0x80), *np.flatnonzero(np.bincount(codes)).tolist()]
    lookup = np.zeros(max(distinct_codes[-1] + 1, 0x100), np.uint8)
    lookup[distinct_codes] = classifier("".join(map(chr, distinct_codes)))
    byte_classes = np.frombuffer(
        bytearray(data).translate(lookup[:0x100].tobytes()), np.uint8
    )
    byte_classes[non_ascii_indices] = np.repeat(
        lookup[codes], 2 + (codes >= 0x800) + (codes >= 0x10000)
    )
    return byte_classes
