"""Language identification using unigram models marginalised over segmentations.

Each language has a probability distribution over the pieces of one fixed public vocabulary. A word's likelihood
is summed over all its segmentations with the forward algorithm, and a text's is the product over its words.
Probabilities are learned by expectation-maximisation, with the expected counts aggregated in Spark.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array_position, col, lit, pmod, xxhash64

from spendstrata.llm.batches import Columns, broadcast, map_texts, apply_text_udf
from spendstrata.llm.lattice import Lattice, PieceTrie
from spendstrata.llm.ragged import (
    binary_rows,
    to_bytes_and_offsets,
    lengths_to_offsets,
    row_numbers,
    row_sums,
    slices_by_size,
)
from spendstrata.llm.scratch import scratch_tables
from spendstrata.llm.words import CAPITAL, MARK, Words, classify_bytes
from spendstrata.sources.small import collect_arrow, collect_small

UNDETERMINED = "und"
MAX_LANGUAGES = 256

# Probability mass spread uniformly over all pieces, so an unseen piece has the same penalty in every language.
SMOOTHING_WEIGHT = 0.01

# Approximate upper bound on the size of a lattice: byte boundaries times languages.
LATTICE_CELLS = 1 << 20


@dataclass(frozen=True)
class LanguageModel:
    """``log_probabilities`` has a row for each piece of the ``trie`` and a column for each of the ``languages``."""

    trie: PieceTrie
    languages: list[str]
    log_probabilities: np.ndarray

    def predict(self, texts: pa.Array) -> Columns:
        words, offsets, has_letter = _extract_letter_words(texts)
        if not self.languages or not has_letter.any():
            return {
                "lang_pred": [UNDETERMINED] * len(texts),
                "score": np.zeros(len(texts)),
            }
        lattices = _iter_lattices(self.trie, words.dictionary, len(self.languages))
        word_scores = np.concatenate(
            [lattice.log_likelihoods(self.log_probabilities) for _, lattice in lattices]
        )
        indices = words.indices.to_numpy()
        text_scores = np.column_stack(
            [row_sums(lang_scores[indices], offsets) for lang_scores in word_scores.T]
        )
        posterior = 1 / np.exp(
            text_scores - text_scores.max(axis=1, keepdims=True)
        ).sum(axis=1)
        best = np.where(has_letter, text_scores.argmax(axis=1), len(self.languages))
        return {
            "lang_pred": pa.array([*self.languages, UNDETERMINED]).take(best),
            "score": posterior * has_letter,
        }


def fit_languages(
    labelled: DataFrame,
    vocabulary_file: str,
    sample_documents: int = 2_000,
    n_rounds: int = 3,
) -> LanguageModel:
    """Fit a model on ``text`` and ``lang``, sampling about ``sample_documents`` whole texts per language.

    Sampling is based on a hash of the text. Rows with a null ``lang`` or ``text`` are ignored. If no rows
    remain, the model has no languages. Raises ``TooLargeError`` if there are more than ``MAX_LANGUAGES``.
    """
    trie = PieceTrie(vocabulary_file)
    valid_rows = labelled.select(
        col("lang").cast("string").alias("lang"), "text"
    ).dropna()
    doc_counts = dict(
        sorted(collect_small(valid_rows.groupBy("lang").count(), MAX_LANGUAGES))
    )
    counts = np.zeros((len(trie.pieces), len(doc_counts)))
    if doc_counts:
        indexed = valid_rows.select(
            (array_position(lit(list(doc_counts)), col("lang")) - 1).alias("language"),
            "text",
        )
        doc_count = lit(list(doc_counts.values()))[col("language")]
        sample = indexed.where(pmod(xxhash64("text"), doc_count) < sample_documents)
        word_counts = map_texts(
            sample, _count_words, "language long, text string, n long"
        )
        with scratch_tables(labelled) as scratch:
            word_counts = scratch.save(
                word_counts.groupBy("language", "text").agg(F.sum("n").alias("n"))
            )
            for _ in range(n_rounds):
                counts = _expected_counts(word_counts, trie, _log_probabilities(counts))
    return LanguageModel(trie, list(doc_counts), _log_probabilities(counts))


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for every row, based only on its text.

    ``score`` is the posterior of the most likely language under a uniform prior; ties go to the first by name.
    A text that is null or has no letters gets ``und`` and 0, as does every text if the model has no languages.
    Duplicate rows and rows with a null id are scored normally. Empty input gives an empty result.
    """
    return documents.select(
        "doc_id", _prediction_column(documents, model).alias("best")
    ).select("doc_id", "best.*")


def filter_identified_languages(
    documents: DataFrame, model: LanguageModel, min_score: float = 0.65
) -> DataFrame:
    """Keep rows whose language is identified with a score of at least ``min_score``, preserving all columns.

    A model with no languages cannot score texts, so every text that contains a letter is kept.
    """
    if not model.languages:
        return documents.where(col("text").rlike(r"\p{L}"))
    return documents.where(
        _prediction_column(documents, model)["score"]
        >= max(min_score, np.nextafter(0, 1).item())
    )


def _prediction_column(documents: DataFrame, model: LanguageModel) -> Column:
    broadcast_model = broadcast(model)
    return apply_text_udf(
        lambda texts: broadcast_model.value.predict(texts),
        "lang_pred string, score double",
    )


def _extract_letter_words(
    texts: pa.Array,
) -> tuple[pa.DictionaryArray, np.ndarray, np.ndarray]:
    """Return the words, each text's offsets into them, and a mask of the texts that contain a letter.

    Words are runs of letters and marks, lowercased and prefixed with a space to match the vocabulary.
    Digits and symbols carry little information about the language and are excluded.
    """
    data, text_offsets = to_bytes_and_offsets(pc.ascii_lower(texts))
    byte_classes = classify_bytes(data)
    in_word = byte_classes >= MARK
    spans = Words.where(in_word, data, text_offsets)
    words = binary_rows(
        data[in_word], lengths_to_offsets(spans.ends - spans.starts)
    ).dictionary_encode()
    normalised = pc.binary_join_element_wise(
        "", pc.utf8_lower(words.dictionary.cast(pa.string())), " "
    )
    has_letter = row_sums(byte_classes < CAPITAL, text_offsets) < np.diff(text_offsets)
    return (
        pa.DictionaryArray.from_arrays(words.indices, normalised),
        spans.offsets,
        has_letter,
    )


def _iter_lattices(
    trie: PieceTrie, words: pa.Array, n_languages: int
) -> Iterator[tuple[slice, Lattice]]:
    for chunk in slices_by_size(
        pc.binary_length(words).to_numpy(), LATTICE_CELLS // max(n_languages, 4)
    ):
        yield chunk, Lattice(trie, words[chunk])


def _count_words(batch: pa.RecordBatch) -> Columns:
    words, offsets, _ = _extract_letter_words(batch["text"])
    rows = pa.table(
        {
            "language": batch["language"].take(row_numbers(offsets)),
            "word": words.indices,
        }
    )
    word_counts = rows.group_by(["language", "word"], use_threads=False).aggregate(
        [([], "count_all")]
    )
    language, word, n = (
        word_counts[name].to_numpy() for name in ("language", "word", "count_all")
    )
    return {"language": language, "text": words.dictionary.take(word), "n": n}


def _log_probabilities(counts: np.ndarray) -> np.ndarray:
    """Return smoothed log probabilities. Zero counts give a uniform model, which favours fewer, longer pieces."""
    pseudocounts = SMOOTHING_WEIGHT * np.maximum(counts.sum(axis=0), 1) / len(counts)
    weights = (1 - SMOOTHING_WEIGHT) * counts + pseudocounts
    return np.log(weights / weights.sum(axis=0)).astype(np.float32)


def _expected_counts(
    word_counts: DataFrame, trie: PieceTrie, log_probabilities: np.ndarray
) -> np.ndarray:
    broadcast_model = broadcast((trie, log_probabilities))

    def run_e_step(batch: pa.RecordBatch) -> Columns:
        trie, log_probabilities = broadcast_model.value
        counts = np.zeros(log_probabilities.shape)
        for language in batch["language"].unique().to_pylist():
            language_rows = batch.filter(pc.equal(batch["language"], language))
            for chunk, lattice in _iter_lattices(trie, language_rows["text"], 1):
                frequencies = language_rows["n"][chunk].to_numpy()
                counts[:, language] += lattice.expected_counts(
                    log_probabilities[:, language], frequencies
                )
        cells = np.flatnonzero(counts)
        return {"cell": cells, "n": counts.flat[cells]}

    totals = (
        map_texts(word_counts, run_e_step, "cell long, n double")
        .groupBy("cell")
        .agg(F.sum("n").alias("n"))
    )
    collected = collect_arrow(totals, log_probabilities.size)
    counts = np.zeros(log_probabilities.shape)
    counts.flat[collected["cell"].to_numpy()] = collected["n"].to_numpy()
    return counts
