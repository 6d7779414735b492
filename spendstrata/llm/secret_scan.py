"""Secret detection and redaction using regex patterns and statistical randomness tests.

Passing the tests is weak evidence for a short token, because benign identifiers often pass too. Thresholds
are therefore calibrated on the corpus, per encoding and length class. Each document contributes a *decoy*: a
synthetic identifier made by concatenating some of its words. A token's empirical p-value is the fraction of
decoys that look at least as random, and the Benjamini-Hochberg procedure turns those p-values into thresholds.
"""

import math
import re
import zlib
from bisect import bisect_right
from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce

from spendstrata.llm.batches import Columns, map_texts, apply_text_udf
from spendstrata.llm.randomness import infer_encoding, randomness_p_value
from spendstrata.sources.small import collect_small

# Secret kind -> (regex whose last group captures the secret, minimum secret length).
PATTERNS = {
    "assign": (
        r"""(?i:password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        12,
    ),
    "access": (r"(AKIA[A-Z0-9]+)", 18),
    "hex": (r"([0-9a-f]{16,})", 16),
}
RANDOM_KIND = "random"

# Lower bound of each length class. Shorter tokens, and plain words of any length, are not tested.
LENGTH_CLASSES = (20, 24, 32, 48, 64)
TOKEN_PATTERN = rf"[A-Za-z0-9+/_-]{{{LENGTH_CLASSES[0]},}}"
PLAIN_WORD_PATTERN = r"[A-Z]?[a-z]+|[A-Z]+"

# A token's grade is -10 * log10 of its p-value, rounded down: 0 is the most random, and p <= 0.001 fails.
GRADES_PER_DECADE = 10
FAILING_GRADE = 3 * GRADES_PER_DECADE

DECOY = "decoy"
SPANS_SCHEMA = "spans array<struct<kind string, start long, end long>>"


class Span(NamedTuple):
    kind: str
    start: int
    end: int


@dataclass(frozen=True)
class SecretScanner:
    """Finds secret spans. ``pass_marks`` maps (encoding, length class) to the maximum grade flagged as a secret."""

    pass_marks: Mapping[tuple[str, int], int]

    def spans(self, texts: pa.Array, whole_matches: bool = False) -> list[list[Span]]:
        spans_by_row: list[list[Span]] = [[] for _ in range(len(texts))]
        for row in _rows_matching(
            texts,
            "|".join([TOKEN_PATTERN, *(pattern for pattern, _ in PATTERNS.values())]),
        ):
            spans_by_row[row] = self._spans_in(texts[row].as_py(), whole_matches)
        return spans_by_row

    def _spans_in(self, text: str, whole_matches: bool) -> list[Span]:
        spans = [
            Span(kind, *match.span(0 if whole_matches else 1))
            for kind, (pattern, min_length) in PATTERNS.items()
            for match in re.finditer(pattern, text, re.ASCII)
            if len(match[1]) >= min_length
        ]
        is_covered = np.zeros(len(text), bool)
        for span in spans:
            is_covered[span.start : span.end] = True
        for start, end, stratum, grade in _iter_graded_tokens(text):
            if (
                grade <= self.pass_marks.get(stratum, -1)
                and not is_covered[start:end].all()
            ):
                spans.append(Span(RANDOM_KIND, start, end))
        return sorted(spans, key=lambda span: span.start)


def fit_scanner(
    documents: DataFrame, false_discovery_rate: float = 0.05
) -> SecretScanner:
    """Calibrate thresholds from all token and decoy grades. Only their histogram is collected to the driver."""
    keys = ["encoding", "length_class", "grade"]
    grade_counts = map_texts(
        documents.select("text"),
        _count_grades,
        "encoding string, length_class int, grade int, n long",
    )
    histograms: dict[tuple[str, int], np.ndarray] = defaultdict(
        lambda: np.zeros(FAILING_GRADE + 1)
    )
    for encoding, length_class, grade, n in collect_small(
        grade_counts.groupBy(keys).sum("n")
    ):
        histograms[encoding, length_class][grade] = n

    thresholds = {}
    for encoding, length_class in [
        stratum for stratum in histograms if stratum[0] != DECOY
    ]:
        token_cumsum = histograms[encoding, length_class].cumsum()
        decoy_cumsum = histograms[DECOY, length_class].cumsum()
        expected_false_positives = (
            token_cumsum[-1] * decoy_cumsum / max(decoy_cumsum[-1], 1)
        )
        grades_within_fdr = np.flatnonzero(
            (expected_false_positives <= false_discovery_rate * token_cumsum)[
                :FAILING_GRADE
            ]
        )
        thresholds[encoding, length_class] = int(grades_within_fdr.max(initial=-1))
    return SecretScanner(thresholds)


def find_secrets(
    documents: DataFrame,
    false_discovery_rate: float = 0.05,
    whole_matches: bool = False,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row. A span has a ``kind``, a ``start`` and an ``end``.

    Offsets are in code points, and the end is exclusive. Spans are sorted by start, then by kind in
    ``PATTERNS`` order, and may overlap. The kind ``random`` marks tokens not fully covered by pattern matches.
    A null or empty text has no spans. Duplicate rows and rows with a null id are scanned normally, and
    empty input returns an empty result.

    For assignments, the span covers only the value. With ``whole_matches`` it starts at the keyword instead.
    """
    scanner = fit_scanner(documents, false_discovery_rate)
    scan_result = apply_text_udf(
        lambda texts: {"spans": scanner.spans(texts, whole_matches)}, SPANS_SCHEMA
    )
    return documents.select("doc_id", scan_result["spans"].alias("spans"))


def redact_secrets(
    documents: DataFrame,
    mask: str = "[REDACTED]",
    false_discovery_rate: float = 0.05,
    length_column: str | None = None,
) -> DataFrame:
    """Replace each secret with ``mask``, merging overlapping spans.

    For redacted rows, ``length_column``, if given, is set to the new character count. All rows and all other
    values, including nulls, are preserved.
    """
    scanner = fit_scanner(documents, false_discovery_rate)

    def redact(texts: pa.Array) -> Columns:
        spans_by_row = enumerate(scanner.spans(texts))
        return {
            "changed": [
                _mask_spans(texts[row].as_py(), spans, mask) if spans else None
                for row, spans in spans_by_row
            ]
        }

    redacted_text = apply_text_udf(redact, "changed string")["changed"]
    length_update = (
        {length_column: coalesce(F.length(redacted_text), length_column)}
        if length_column
        else {}
    )
    return documents.withColumns(
        {"text": coalesce(redacted_text, "text"), **length_update}
    )


def _mask_spans(text: str, spans: list[Span], mask: str) -> str:
    parts, cursor = [], 0
    for span in spans:
        if span.start >= cursor:
            parts += [text[cursor : span.start], mask]
        cursor = max(cursor, span.end)
    return "".join([*parts, text[cursor:]])


def _rows_matching(texts: pa.Array, pattern: str) -> list[int]:
    """Return the indices of matching texts. Used as a prefilter, as Arrow's regex engine is much faster than ``re``."""
    return pc.indices_nonzero(pc.match_substring_regex(texts, pattern)).to_pylist()


def _grade_token(token: str) -> tuple[tuple[str, int], int]:
    encoding = infer_encoding(token)
    grade = int(
        -GRADES_PER_DECADE
        * math.log10(max(randomness_p_value(token, encoding), 1e-300))
    )
    return (encoding, bisect_right(LENGTH_CLASSES, len(token)) - 1), min(
        grade, FAILING_GRADE
    )


def _iter_graded_tokens(text: str) -> Iterator[tuple[int, int, tuple[str, int], int]]:
    for match in re.finditer(f"({TOKEN_PATTERN})={{0,2}}", text):
        if not re.fullmatch(PLAIN_WORD_PATTERN, match[1]):
            yield *match.span(), *_grade_token(match[1])


def _make_decoy(text: bytes) -> str | None:
    """Build a ``CamelCase`` decoy from the text's words. Its checksum determines the offset and length class."""
    offset_hash, length_class = divmod(zlib.crc32(text), len(LENGTH_CLASSES))
    length = LENGTH_CLASSES[length_class]
    start = offset_hash % max(1, len(text) - 3 * length)
    identifier = b"".join(
        re.findall(b"[A-Za-z]+", text[start : start + 3 * length].title())
    )
    return identifier[:length].decode() if len(identifier) >= length else None


def _count_grades(batch: pa.RecordBatch) -> Columns:
    texts, counts = batch["text"], Counter()
    for row in _rows_matching(texts, TOKEN_PATTERN):
        counts.update(
            (*stratum, grade)
            for _, _, stratum, grade in _iter_graded_tokens(texts[row].as_py())
        )
    for decoy in filter(
        None, map(_make_decoy, texts.cast(pa.large_binary()).to_pylist())
    ):
        (_, length_class), grade = _grade_token(decoy)
        counts[DECOY, length_class, grade] += 1
    columns = {
        name: [key[i] for key in counts]
        for i, name in enumerate(["encoding", "length_class", "grade"])
    }
    return {**columns, "n": list(counts.values())}
