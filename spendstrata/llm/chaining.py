"""Find passages shared by two word sequences using seed matching, collinear chaining and alignment."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache
from typing import NamedTuple

import numpy as np

from spendstrata.llm.ragged import HashLookup, window_hashes

# Penalty for each word that a chain skips in either text; a matching word scores 1.
GAP_COST = 0.25
# Penalty for each mismatched word when a passage is extended beyond its outer seeds.
MISMATCH_COST = 2


class Anchor(NamedTuple):
    """An exact match of ``length`` words, at ``start`` in the text and at ``source_start`` in the source."""

    start: int
    source_start: int
    length: int


class Passage(NamedTuple):
    start: int
    end: int
    source_start: int
    source_end: int
    identity: float


class PrefixMaxTree:
    """A Fenwick tree for querying the maximum entry at or before a position."""

    NOTHING = (float("-inf"), -1)

    def __init__(self, size: int):
        self.nodes = [self.NOTHING] * (size + 1)

    def offer(self, position: int, entry: tuple[float, int]) -> None:
        node = position + 1
        while node < len(self.nodes):
            self.nodes[node] = max(self.nodes[node], entry)
            node += node & -node

    def best(self, position: int) -> tuple[float, int]:
        max_entry, node = self.NOTHING, position + 1
        while node > 0:
            max_entry = max(max_entry, self.nodes[node])
            node -= node & -node
        return max_entry


@dataclass(frozen=True)
class PassageRules:
    """Matching rules: a passage needs at least ``min_words`` words and a word-level identity of ``min_identity``.

    Seeds are n-grams of ``seed_words`` words. Of every ``seed_window`` consecutive seeds, the one with the smallest
    hash (the minimizer) is indexed. A passage never spans a gap of more than ``max_gap`` words between anchors.
    """

    min_words: int = 50
    min_identity: float = 0.8
    seed_words: int = 6
    seed_window: int = 4
    max_gap: int = 20

    def __post_init__(self):
        if (
            min(self.seed_words, self.seed_window) < 1
            or self.min_words < self.seed_words - 1 + 3 * self.seed_window
        ):
            raise ValueError("A passage of min_words must span three windows of seeds.")

    def index(self, source: np.ndarray) -> Callable[[int], HashLookup]:
        """Index the first position of each n-gram in ``source``. The index for each width is built on first use."""
        return cache(lambda width: HashLookup(window_hashes(source, width)))

    def own_passages(self, words: np.ndarray) -> list[Passage]:
        """Find passages that duplicate one starting at least ``min_words`` earlier in the same text."""
        seeds = np.sort(window_hashes(words, self.seed_words))
        if not (seeds[1:] == seeds[:-1]).any():
            return []
        return self.passages(words, words, self.index(words), self.min_words)

    def passages(
        self,
        words: np.ndarray,
        source: np.ndarray,
        index: Callable[[int], HashLookup],
        min_shift: int | None = None,
    ) -> list[Passage]:
        """Find non-nested passages of ``words`` that match ``source``. All verbatim passages are covered.

        If ``min_shift`` is set, only use seeds positioned at least that many words later than in the source.
        """
        source_positions = _find_source_positions(
            words, self.seed_words, index, min_shift
        )
        hits = set(_extend_seed_hits(words, source, self.seed_words, source_positions))
        # A span of min_words can occur in the source only if all its seeds do.
        if (
            b"\1" * (self.min_words - self.seed_words + 1)
            in (source_positions >= 0).tobytes()
        ):
            hits.update(
                _extend_seed_hits(
                    words,
                    source,
                    self.min_words,
                    _find_source_positions(words, self.min_words, index, min_shift),
                )
            )
        anchors = sorted(hits)
        chains = [
            part
            for chain in best_chains(anchors, self.seed_words - 1)
            for part in self._split_at_gaps(chain)
        ]
        candidates = [self._align(chain, words, source) for chain in chains]
        candidates += [
            Passage(start, start + n, src_start, src_start + n, 1.0)
            for start, src_start, n in anchors
        ]
        selected: list[Passage] = []
        for passage in sorted(
            candidates,
            key=lambda passage: (passage.start, -passage.end, -passage.identity),
        ):
            meets_thresholds = (
                passage.end - passage.start >= self.min_words
                and passage.identity >= self.min_identity
            )
            if meets_thresholds and (not selected or passage.end > selected[-1].end):
                selected.append(passage)
        return selected

    def _split_at_gaps(self, chain: list[Anchor]) -> Iterator[list[Anchor]]:
        """Trim anchors that overlap their predecessor, and split the chain at gaps longer than ``max_gap``."""
        part = chain[:1]
        for anchor in chain[1:]:
            last = part[-1]
            gaps = (
                anchor.start - last.start - last.length,
                anchor.source_start - last.source_start - last.length,
            )
            if max(gaps) > self.max_gap:
                yield part
                part = [anchor]
            else:
                overlap = max(0, -min(gaps))
                part.append(
                    Anchor(
                        anchor.start + overlap,
                        anchor.source_start + overlap,
                        anchor.length - overlap,
                    )
                )
        yield part

    def _align(
        self, chain: list[Anchor], words: np.ndarray, source: np.ndarray
    ) -> Passage:
        edits = sum(
            edit_distance(
                words[pos + n : next_anchor.start],
                source[source_pos + n : next_anchor.source_start],
            )
            for (pos, source_pos, n), next_anchor in zip(chain, chain[1:])
        )
        (start, source_start, _), last = chain[0], chain[-1]
        end = last.start + last.length
        source_end = last.source_start + last.length
        n_before, edits_before = self._extension(
            words[:start][::-1], source[:source_start][::-1]
        )
        n_after, edits_after = self._extension(words[end:], source[source_end:])
        length = n_before + max(end - start, source_end - source_start) + n_after
        identity = 1 - (edits_before + edits + edits_after) / length
        return Passage(
            start - n_before,
            end + n_after,
            source_start - n_before,
            source_end + n_after,
            identity,
        )

    def _extension(self, words: np.ndarray, source: np.ndarray) -> tuple[int, int]:
        """Return the length and mismatch count of the best-scoring ungapped extension."""
        best, mismatches = (0, 0, 0), 0
        pairs = zip(words[: self.max_gap].tolist(), source[: self.max_gap].tolist())
        for length, (word, source_word) in enumerate(pairs, 1):
            mismatches += word != source_word
            if (score := length - mismatches * (1 + MISMATCH_COST)) > best[0]:
                best = (score, length, mismatches)
        return best[1:]


def chain_scores(
    anchors: list[Anchor], max_overlap: int
) -> tuple[list[float], list[int]]:
    """Return, for each sorted anchor, the score of the best chain ending at it and its predecessor (-1 if none).

    An anchor may follow one that ends at most ``max_overlap`` words after its start, in both texts. The gap cost
    is linear, so it splits into one term per anchor, and finding the best predecessor is a prefix maximum query.
    """
    if len(anchors) < 2:
        return [anchor.length for anchor in anchors], [-1] * len(anchors)
    source_ends = np.array(
        [anchor.source_start + anchor.length - max_overlap for anchor in anchors]
    )
    unique_ends = np.unique(source_ends)
    update_positions = np.searchsorted(unique_ends, source_ends).tolist()
    query_positions = (
        np.searchsorted(
            unique_ends, [anchor.source_start for anchor in anchors], "right"
        )
        - 1
    ).tolist()
    pending = sorted(
        ((a.start + a.length - max_overlap, idx) for idx, a in enumerate(anchors)),
        reverse=True,
    )
    tree = PrefixMaxTree(len(unique_ends))
    scores = []
    predecessors = []
    for anchor, position in zip(anchors, query_positions):
        while pending and pending[-1][0] <= anchor.start:
            idx = pending.pop()[1]
            start, source_start, length = anchors[idx]
            tree.offer(
                update_positions[idx],
                (scores[idx] + GAP_COST * (start + source_start + 2 * length), idx),
            )
        prefix_max, idx = tree.best(position)
        gain = prefix_max - GAP_COST * (anchor.start + anchor.source_start)
        scores.append(anchor.length + max(gain, 0))
        predecessors.append(idx if gain > 0 else -1)
    return scores, predecessors


def best_chains(anchors: list[Anchor], max_overlap: int) -> Iterator[list[Anchor]]:
    """Backtrack chains in descending score order, using each anchor once."""
    scores, predecessors = chain_scores(anchors, max_overlap)
    unused = set(range(len(anchors)))
    for idx in sorted(unused, key=lambda idx: -scores[idx]):
        chain = []
        while idx in unused:
            unused.remove(idx)
            chain.append(anchors[idx])
            idx = predecessors[idx]
        if chain:
            yield chain[::-1]


def edit_distance(left: np.ndarray, right: np.ndarray) -> int:
    right_words = right.tolist()
    if set(right_words).isdisjoint(left.tolist()):
        return max(len(left), len(right_words))
    prev_row = list(range(len(right_words) + 1))
    for left_word in left.tolist():
        row = [prev_row[0] + 1]
        for column, right_word in enumerate(right_words):
            row.append(
                min(
                    prev_row[column] + (left_word != right_word),
                    prev_row[column + 1] + 1,
                    row[-1] + 1,
                )
            )
        prev_row = row
    return prev_row[-1]


def minimizer_positions(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of ``width`` hashes, by upper 32 bits, leftmost on ties."""
    minima = hashes >> np.uint64(32) << np.uint64(32) | np.arange(
        len(hashes), dtype=np.uint64
    )
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return minima.astype(np.uint32).astype(np.int64)


def _find_source_positions(
    words: np.ndarray,
    width: int,
    index: Callable[[int], HashLookup],
    min_shift: int | None,
) -> np.ndarray:
    """Return the first source position of each n-gram of ``width`` words, or -1 if there is no match."""
    positions = index(width).positions(window_hashes(words, width))
    if min_shift is not None:
        positions[np.arange(len(positions)) - positions < min_shift] = -1
    return positions


def _extend_seed_hits(
    words: np.ndarray, source: np.ndarray, width: int, source_starts: np.ndarray
) -> Iterator[Anchor]:
    """Extend seed hits into anchors, skipping hits inside an earlier anchor so repetitive texts yield few anchors."""
    hits = np.flatnonzero(source_starts >= 0)
    next_hit = 0
    while next_hit < len(hits):
        start = int(hits[next_hit])
        source_start = int(source_starts[hits[next_hit]])
        length = _common_prefix_length(words[start:], source[source_start:])
        if length >= width:
            yield Anchor(start, source_start, length)
        next_hit = max(next_hit + 1, hits.searchsorted(start + length - width + 1))


def _common_prefix_length(left: np.ndarray, right: np.ndarray) -> int:
    start, limit = 0, min(len(left), len(right))
    while start < limit:
        end = min(limit, 4 * start + 512)
        mismatches = left[start:end] != right[start:end]
        if mismatches.any():
            return start + int(mismatches.argmax())
        start = end
    return limit
