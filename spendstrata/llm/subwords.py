"""A binary text classifier over bags of character n-grams: mean-pooled embeddings with a linear softmax layer."""

from dataclasses import dataclass
from string import punctuation
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from spendstrata.llm.ragged import (
    HashLookup,
    to_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    row_sums,
    window_hashes,
)
from spendstrata.llm.words import code_points

GRAM_LENGTHS = (3, 4, 5, 6, 7)


class SubwordBags(NamedTuple):
    """A sparse text-by-subword matrix in coordinate (COO) format, sorted by text."""

    texts: np.ndarray
    subwords: np.ndarray
    amounts: np.ndarray


@dataclass(frozen=True)
class Subwords:
    """The subwords of a batch of texts, stored once per distinct word.

    ``words`` holds the texts as ragged rows of word ids, and ``hashes[i]`` is a subword of word ``owners[i]``.
    """

    words: np.ndarray
    offsets: np.ndarray
    hashes: np.ndarray
    owners: np.ndarray
    n_distinct_words: int

    @classmethod
    def of(cls, texts: pa.Array) -> "Subwords":
        """Extract hashed character n-grams from ``texts``.

        Words are lowercased, stripped of surrounding punctuation and space-padded so n-grams capture word boundaries.
        """
        tokenized = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        words = pc.ascii_trim(tokenized.flatten(), punctuation).dictionary_encode()
        padded_words = pc.binary_join_element_wise(
            "", pc.utf8_lower(words.dictionary).cast(pa.string()), "", " "
        )
        char_hashes = mix64(
            code_points(to_bytes_and_offsets(padded_words)[0]).astype(np.uint64)
        )
        char_word_ids = row_numbers(
            lengths_to_offsets(pc.utf8_length(padded_words).to_numpy())
        ).astype(np.int32)
        hashes, word_ids = [], []
        for length in GRAM_LENGTHS:
            within_word = np.flatnonzero(
                char_word_ids[: 1 - length] == char_word_ids[length - 1 :]
            )
            hashes.append(window_hashes(char_hashes, length)[within_word])
            word_ids.append(char_word_ids[within_word])
        offsets = tokenized.offsets.to_numpy()
        return cls(
            words.indices.to_numpy(),
            offsets,
            np.concatenate(hashes),
            np.concatenate(word_ids),
            len(padded_words),
        )

    def sums(self, values: np.ndarray | None = None) -> np.ndarray:
        """Sum ``values`` (one per hash) over each text's subwords, or count the subwords if ``values`` is omitted."""
        return row_sums(
            np.bincount(self.owners, values, self.n_distinct_words)[self.words],
            self.offsets,
        )

    def texts_per_word(self, text_mask: np.ndarray) -> np.ndarray:
        """Return each distinct word's document frequency among the texts selected by ``text_mask``."""
        text_ids = row_numbers(self.offsets)
        distinct_keys = pc.unique(
            (text_ids << 32 | self.words)[text_mask[text_ids]]
        ).to_numpy()
        return np.bincount(distinct_keys & 0xFFFFFFFF, minlength=self.n_distinct_words)

    def bags(self, vocab_ids: np.ndarray) -> SubwordBags:
        """Count each text's subwords. ``vocab_ids`` holds each hash's vocabulary index, or -1 to exclude it."""
        in_vocab = np.flatnonzero(vocab_ids >= 0)
        ids_by_word = vocab_ids[
            in_vocab[np.argsort(self.owners[in_vocab], kind="stable")]
        ]
        sizes = np.bincount(self.owners[in_vocab], minlength=self.n_distinct_words)
        text_word_keys = row_numbers(self.offsets) << 32 | self.words
        distinct_keys, word_counts = np.unique(
            text_word_keys[sizes[self.words] > 0], return_counts=True
        )
        word_ids = distinct_keys & 0xFFFFFFFF
        cell_keys = (
            np.repeat(distinct_keys - word_ids, sizes[word_ids])
            | ids_by_word[
                concat_ranges(lengths_to_offsets(sizes)[word_ids], sizes[word_ids])
            ]
        )
        encoded = pc.dictionary_encode(cell_keys)
        cell_keys = encoded.dictionary.to_numpy()
        counts = np.bincount(encoded.indices, np.repeat(word_counts, sizes[word_ids]))
        return SubwordBags(cell_keys >> 32, cell_keys & 0xFFFFFFFF, counts)


@dataclass(frozen=True)
class SubwordModel:
    """A trained classifier. Out-of-vocabulary subwords contribute zero vectors to a text's mean embedding."""

    vocabulary: HashLookup
    embeddings: np.ndarray
    output: np.ndarray
    bias: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return each text's probability of class 1. The output layer is linear, so it is applied before pooling."""
        subwords = Subwords.of(texts)
        margins = np.append(
            self.embeddings @ (self.output[:, 1] - self.output[:, 0]), 0
        )
        mean_margins = subwords.sums(
            margins[self.vocabulary.positions(subwords.hashes)]
        ) / np.maximum(subwords.sums(), 1)
        return np.exp(-np.logaddexp(0, self.bias[0] - self.bias[1] - mean_margins))


@dataclass(frozen=True)
class SubwordTrainer:
    """Trains a ``SubwordModel`` with full-batch Adam on a class-balanced cross-entropy loss."""

    dimensions: int = 8
    n_steps: int = 300
    learning_rate: float = 0.1
    penalty: float = 0.02

    def fit(
        self,
        hashes: np.ndarray,
        scales: np.ndarray,
        frequencies: SubwordBags,
        labels: np.ndarray,
    ) -> SubwordModel:
        """Jointly train the embeddings and output layer on each text's relative subword ``frequencies``.

        Embeddings are updated and regularised in units of their ``scales``, so a few discriminative subwords
        can outweigh thousands of others in the mean.
        """
        n_texts = len(labels)
        class_sizes = np.bincount(labels, minlength=2)
        embeddings = np.zeros((len(hashes), self.dimensions))
        output = np.random.default_rng(0).normal(
            0, self.dimensions**-0.5, (self.dimensions, 2)
        )
        bias = np.log(class_sizes + [2.0, 1.0])
        if not (len(hashes) and class_sizes.all()):
            return SubwordModel(HashLookup(hashes), embeddings, output, bias)

        features = frequencies.amounts * scales[frequencies.subwords]
        sample_weights = 0.5 / class_sizes[labels]
        adam_state = [
            (param, np.zeros_like(param), np.zeros_like(param))
            for param in (embeddings, output, bias)
        ]
        for step in range(1, self.n_steps + 1):
            # With two classes only the logit margin matters, so the sparse products need just one column.
            logits = embeddings @ output
            margins = np.bincount(
                frequencies.texts,
                features * np.diff(logits)[frequencies.subwords, 0],
                n_texts,
            ) + np.diff(bias)
            errors = sample_weights * (np.exp(-np.logaddexp(0, -margins)) - labels)
            subword_grads = np.bincount(
                frequencies.subwords, features * errors[frequencies.texts], len(hashes)
            )
            logit_grads = (
                np.outer(subword_grads, [-1, 1]) + self.penalty / n_texts * logits
            )
            gradients = (
                logit_grads @ output.T,
                embeddings.T @ logit_grads,
                errors.sum() * np.array([-1, 1]),
            )
            learning_rate = self.learning_rate * (1 - step / self.n_steps)
            for (param, first_moment, second_moment), gradient in zip(
                adam_state, gradients
            ):
                first_moment += 0.1 * (gradient - first_moment)
                second_moment += 0.01 * (gradient**2 - second_moment)
                param -= (
                    learning_rate
                    * first_moment
                    / (1 - 0.9**step)
                    / (np.sqrt(second_moment / (1 - 0.99**step)) + 1e-9)
                )
        return SubwordModel(
            HashLookup(hashes), embeddings * scales[:, None], output, bias
        )
