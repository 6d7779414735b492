"""Brute-force reference implementations that share no code with the operators under test."""

import re
from fractions import Fraction
from itertools import combinations
from pathlib import Path

import pyarrow.parquet as pq


def read(data_dir: str, name: str, *columns: str) -> list[tuple]:
    return list(
        zip(
            *pq.read_table(Path(data_dir) / f"{name}.parquet", columns=list(columns))
            .to_pydict()
            .values()
        )
    )


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def split_lowercase_words(text: str | None) -> list[str]:
    return split_words((text or "").encode().lower().decode())


def windows(words: list[str], width: int) -> list[tuple[str, ...]]:
    return [tuple(words[i : i + width]) for i in range(len(words) - width + 1)]


def shingles(text: str | None) -> set[tuple[str, ...]]:
    words = split_lowercase_words(text)
    return set(windows(words, min(5, len(words)))) if words else set()


def connected_components(
    ids: list[int], edges: list[tuple[int, int]]
) -> dict[int, int]:
    components = {node: {node} for node in ids}
    for left, right in edges:
        if components[left] is not components[right]:
            components.update(
                dict.fromkeys(merged := components[left] | components[right], merged)
            )
    return {node: min(members) for node, members in components.items()}


def near_duplicate_groups(rows: list[tuple], threshold: str) -> list[tuple]:
    sets = {doc_id: shingles(text) for doc_id, text, *_ in rows if doc_id is not None}
    edges = [
        (a, b)
        for a, b in combinations(sets, 2)
        if (shared := len(sets[a] & sets[b]))
        and shared >= Fraction(threshold) * (len(sets[a]) + len(sets[b]) - shared)
    ]
    roots = connected_components(list(sets), edges)
    return [
        (doc_id, len(shingles(text)), roots.get(doc_id), roots.get(doc_id) == doc_id)
        for doc_id, text, *_ in rows
    ]


def find_verbatim_repeats(rows: list[tuple], width: int) -> dict[int, set[int]]:
    """Map each document to the word positions of n-grams seen under a lower ID or 50+ words earlier in its text."""
    seen, repeats = set(), {}
    for doc_id, text in sorted({row[:2] for row in rows if None not in row[:2]}):
        hashes = list(map(hash, windows(split_lowercase_words(text), width)))
        first_position = {
            ngram_hash: i for i, ngram_hash in reversed(list(enumerate(hashes)))
        }
        starts = [
            i
            for i, ngram_hash in enumerate(hashes)
            if ngram_hash in seen or first_position[ngram_hash] + 50 <= i
        ]
        repeats[doc_id] = {
            start + offset for start in starts for offset in range(width)
        }
        seen.update(hashes)
    return repeats


def sort_rows(rows: list) -> list[tuple]:
    return sorted(map(tuple, rows), key=repr)
