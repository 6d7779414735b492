"""Pre-tokenization: split texts into the segments within which BPE merges apply.

Both supported styles split at the boundaries between letters, numbers, whitespace and other characters, and
split off English contractions. The *byte* style keeps whitespace and attaches a space to the following
pre-token. The *word* style drops whitespace and splits numbers into individual digits.
"""

import re

import numpy as np
from tokenizers import Regex
from tokenizers.pre_tokenizers import Split

from spendstrata.llm.words import classify_bytes, is_continuation

SIGN, SPACE, LETTER, NUMBER = range(4)

# The contractions used by both styles, and the split pattern that identifies the word style in a tokenizer file.
CONTRACTIONS = "'s|'t|'re|'ve|'m|'ll|'d"
WORD_STYLE_PATTERN = CONTRACTIONS + r"|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"


def pre_tokenize(
    data: np.ndarray, text_offsets: np.ndarray, word_style: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets of the pre-tokens in ``data``, and a mask of those that the style keeps."""
    kinds = classify_bytes(data, _tokenizer_kinds)
    is_text_boundary = np.zeros(len(data) + 1, bool)
    is_text_boundary[text_offsets] = True
    is_split = is_text_boundary.copy()
    is_split[1:-1] |= kinds[1:] != kinds[:-1]
    if word_style:
        is_split[:-1] |= (kinds == NUMBER) & ~is_continuation(data)
    else:
        last_space = np.flatnonzero(
            (kinds[:-1] == SPACE) & (kinds[1:] != SPACE) & ~is_text_boundary[1:-1]
        )
        is_split[last_space + 1] = data[last_space] != ord(" ")
        while (is_mid_character := is_continuation(data[last_space])).any():
            last_space -= is_mid_character
        is_split[last_space] = True

    spans = [match.span() for match in re.finditer(CONTRACTIONS.encode(), data.data)]
    starts, ends = np.array(spans, np.int64).reshape(-1, 2).T
    is_contraction = (
        is_split[starts] & ~is_text_boundary[starts + 1] & ~is_text_boundary[ends - 1]
    )
    is_split[starts[is_contraction] + 1], is_split[ends[is_contraction]] = False, True

    offsets = np.flatnonzero(is_split)
    return offsets, (kinds[offsets[:-1]] != SPACE) | (not word_style)


def _tokenizer_kinds(characters: str) -> list[int]:
    """Classify characters with the ``tokenizers`` library, whose Unicode version differs from Python's."""
    kinds = dict.fromkeys(characters, SIGN)
    for kind, pattern in ((SPACE, r"\s"), (LETTER, r"\p{L}"), (NUMBER, r"\p{N}")):
        matches = Split(Regex(pattern), "removed", invert=True).pre_tokenize_str(
            characters
        )
        kinds.update((character, kind) for character, _ in matches)
    return list(kinds.values())
