"""Vectorized byte-pair encoding (BPE) over ragged arrays.

The distinct pre-tokens of a batch are stored in one flat array. Each iteration merges the lowest-ranked
pair of every pre-token in a few array operations, and removes the pre-tokens that have no merges left.
Token ids match those of the ``tokenizers`` library for the same file.
"""

import json
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import normalizers

from spendstrata.llm.pretokens import WORD_STYLE_PATTERN, pre_tokenize
from spendstrata.llm.ragged import (
    HashLookup,
    binary_rows,
    to_bytes_and_offsets,
    row_sums,
)

# Sentinel ranks: for a symbol that cannot merge with the next, and for the last symbol of a sequence.
NO_PAIR, LAST = 2**31 - 2, 2**31 - 1

# The UTF-8 lead byte of U+0100. Text below it is already in NFC, and all implementations lowercase it the same way.
FIRST_NON_LATIN_1_LEAD_BYTE = 0xC4


def vocabulary_file(name: str, directory: str | None = None) -> str:
    """Return the path of a vocabulary file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ["TOKENIZER_DIR"], name)


class BytePairEncoder:
    """BPE encoder that stores the merge table of a ``tokenizers`` JSON file in arrays small enough to broadcast."""

    def __init__(self, path: str):
        tokenizer = json.loads(Path(path).read_text("utf-8"))
        self.word_style = _is_word_style(tokenizer)
        model = tokenizer["model"]
        vocab = model["vocab"]
        suffix = model["end_of_word_suffix"] or ""
        merges = [
            merge.split(" ") if isinstance(merge, str) else merge
            for merge in model["merges"]
        ]
        self.byte_ids = np.array(
            [vocab[symbol] for symbol in _byte_symbols()], np.int32
        )
        self.last_byte_ids = np.array(
            [vocab[symbol + suffix] for symbol in _byte_symbols()], np.int32
        )
        self.pairs = HashLookup(
            np.array(
                [vocab[left] << 32 | vocab[right] for left, right in merges], np.int64
            )
        )
        self.merged_ids = np.array(
            [vocab[left + right] for left, right in merges], np.int32
        )
        self.special_ids = {
            token["content"]: token["id"] for token in tokenizer["added_tokens"]
        }

    def encode(self, texts: pa.Array) -> pa.LargeListArray:
        """Return the token ids of each text. Special tokens in the text are recognized, but none are added."""
        special_pattern = "|".join(
            map(re.escape, sorted(self.special_ids, key=len, reverse=True))
        )
        if (
            not special_pattern
            or not pc.any(pc.match_substring_regex(texts, special_pattern)).as_py()
        ):
            return self._encode_ordinary(texts)
        split = pa.array(
            [re.split(f"({special_pattern})", text) for text in texts.to_pylist()]
        )
        parts = split.flatten()
        special_encodings = pa.array(
            [[token_id] for token_id in self.special_ids.values()],
            pa.large_list(pa.int32()),
        )
        indices = (
            pc.index_in(parts, pa.array(self.special_ids.keys()))
            .fill_null(-1)
            .to_numpy()
        )
        indices = np.where(indices < 0, np.arange(len(parts)), len(parts) + indices)
        encoded = pa.concat_arrays([self._encode_ordinary(parts), special_encodings])
        return _concat_lists(encoded.take(indices), split.offsets.to_numpy())

    def _encode_ordinary(self, texts: pa.Array) -> pa.LargeListArray:
        if not self.word_style:
            return self._encode_normalized(texts)
        split = pc.ascii_split_whitespace(texts)
        words = split.flatten().dictionary_encode()
        encoded = self._encode_normalized(_normalize_and_lowercase(words.dictionary))
        return _concat_lists(encoded.take(words.indices), split.offsets.to_numpy())

    def _encode_normalized(self, texts: pa.Array) -> pa.LargeListArray:
        data, text_offsets = to_bytes_and_offsets(texts)
        offsets, keep_mask = pre_tokenize(data, text_offsets, self.word_style)
        pretokens = binary_rows(data, offsets).filter(keep_mask).dictionary_encode()
        encoded = self._merge(pretokens.dictionary).take(pretokens.indices)
        return _concat_lists(
            encoded, np.searchsorted(offsets[:-1][keep_mask], text_offsets)
        )

    def _merge(self, sequences: pa.Array) -> pa.LargeListArray:
        """Apply BPE merges to all byte sequences at once and return the resulting token ids."""
        data, offsets = to_bytes_and_offsets(sequences)
        last = offsets[1:] - 1
        symbols = self.byte_ids[data]
        symbols[last] = self.last_byte_ids[data[last]]
        ranks = self._ranks(symbols, np.roll(symbols, -1))
        ranks[last] = LAST
        positions = np.arange(len(symbols), dtype=np.int32)
        token_ids = np.full(len(symbols), -1, np.int32)
        while len(symbols):
            ends = np.flatnonzero(ranks == LAST) + 1
            lengths = np.diff(ends, prepend=0)
            min_ranks = np.repeat(np.minimum.reduceat(ranks, ends - lengths), lengths)
            is_active = min_ranks < NO_PAIR
            finished = np.flatnonzero(~is_active)
            token_ids[positions[finished]] = symbols[finished]

            left = _drop_overlapping_pairs(
                np.flatnonzero((ranks == min_ranks) & is_active)
            )
            symbols[left] = self.merged_ids[ranks[left]]
            ranks[left] = ranks[left + 1]
            is_active[left + 1] = False
            is_stale = np.zeros(len(symbols), bool)
            is_stale[left] = is_stale[left - 1] = True

            active = np.flatnonzero(is_active)
            symbols = symbols[active]
            ranks = ranks[active]
            positions = positions[active]
            changed = np.flatnonzero(is_stale[active] & (ranks != LAST))
            ranks[changed] = self._ranks(symbols[changed], symbols[changed + 1])
        token_positions = np.flatnonzero(token_ids >= 0)
        return pa.LargeListArray.from_arrays(
            np.searchsorted(token_positions, offsets), token_ids[token_positions]
        )

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pairs.positions(
            left.astype(np.int64) << 32 | right, NO_PAIR
        ).astype(np.int32)


def _drop_overlapping_pairs(pair_starts: np.ndarray) -> np.ndarray:
    """Keep every other pair in a run of overlapping pairs, as in ``aaaa``, starting with the first."""
    run_start = np.maximum.accumulate(
        np.where(np.diff(pair_starts, prepend=-2) > 1, pair_starts, 0)
    )
    return pair_starts[(pair_starts - run_start) & 1 == 0]


def _concat_lists(lists: pa.LargeListArray, offsets: np.ndarray) -> pa.LargeListArray:
    """Concatenate the lists between consecutive ``offsets``."""
    return pa.LargeListArray.from_arrays(lists.offsets.take(offsets), lists.values)


def _normalize_and_lowercase(words: pa.Array) -> pa.Array:
    data, offsets = to_bytes_and_offsets(words)
    has_non_latin_1 = row_sums(data >= FIRST_NON_LATIN_1_LEAD_BYTE, offsets) > 0
    normalize = normalizers.Sequence(
        [normalizers.NFC(), normalizers.Lowercase()]
    ).normalize_str
    replacements = pa.array(
        map(normalize, words.filter(has_non_latin_1).to_pylist()), words.type
    )
    return pc.replace_with_mask(pc.utf8_lower(words), has_non_latin_1, replacements)


def _byte_symbols() -> list[str]:
    """Return each byte's vocabulary symbol: visible Latin-1 characters unchanged, the rest mapped to U+0100 onwards."""
    substitutes = map(chr, range(0x100, 0x200))
    return [
        char if char.isprintable() and char != " " else next(substitutes)
        for char in map(chr, range(0x100))
    ]


def _is_word_style(tokenizer: dict) -> bool:
    """Detect which of the two ``pretokens`` styles a tokenizer uses; raise ``ValueError`` for any other config."""
    model = tokenizer["model"]
    pre_tokenizer = tokenizer["pre_tokenizer"] or {}
    first, *others = pre_tokenizer.get("pretokenizers", [pre_tokenizer])
    norm_types = [
        step["type"] for step in (tokenizer["normalizer"] or {}).get("normalizers", [])
    ]
    unsupported_options = [
        model.get(name)
        for name in ("dropout", "ignore_merges", "continuing_subword_prefix")
    ]
    unsupported_options += [step.get("add_prefix_space") for step in (first, *others)]
    for token in tokenizer["added_tokens"]:
        unsupported_options += [
            token[name] for name in ("single_word", "lstrip", "rstrip", "normalized")
        ]
    if model["type"] == "BPE" and not any(unsupported_options):
        if (
            first.get("type") == "ByteLevel"
            and first.get("use_regex")
            and not others
            and not tokenizer["normalizer"]
        ):
            return False
        if first.get("pattern") == {"Regex": WORD_STYLE_PATTERN} and norm_types == [
            "NFC",
            "Replace",
            "Lowercase",
        ]:
            return True
    raise ValueError(
        "Only plain byte-level BPE tokenizers, with or without word ends, are supported."
    )
