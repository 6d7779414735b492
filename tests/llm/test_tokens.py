"""Tests for token IDs, token counts and sequence packing, using the ``tokenizers`` library as the reference."""

import subprocess
import sys
import zlib
from collections import Counter, defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models

from spendstrata.llm import queries
from spendstrata.llm.batches import broadcast
from spendstrata.llm.byte_pairs import BytePairEncoder, vocabulary_file
from spendstrata.llm.packing import HarmonicPacking, assemble_sequences, pack_documents
from spendstrata.llm.queries import COUNTING_TOKENIZER, PACKING_TOKENIZER
from spendstrata.llm.token_counts import count_tokens
from tests.llm.brute_force import sort_rows, read

EDGE_CASE_FRAGMENTS = [
    *"'reAa1٣½!<= \n\t\x00\x1c\x85\xa0　̸́éİΣß漢😀",
    "'s",
    "'ll",
    "aaa",
    "<|endoftext|>",
]


@cache
def encoder(name: str) -> BytePairEncoder:
    return BytePairEncoder(vocabulary_file(name))


@cache
def library(name: str) -> Tokenizer:
    return Tokenizer.from_file(vocabulary_file(name))


def get_reference_token_ids(text: str | None, name: str) -> list[int]:
    return library(name).encode(text or "", add_special_tokens=False).ids


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, PACKING_TOKENIZER])
@settings(deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_FRAGMENTS) | st.text(max_size=3)).map(
            "".join
        ),
        min_size=1,
    )
)
def test_token_ids_match_reference_tokenizer(name, texts):
    assert encoder(name).encode(pa.array(texts)).to_pylist() == [
        get_reference_token_ids(text, name) for text in texts
    ]


def test_rejects_unsupported_tokenizer_type(tmp_path):
    Tokenizer(models.WordLevel({"a": 0}, "a")).save(str(tmp_path / "words.json"))
    with pytest.raises(ValueError, match="byte-level BPE"):
        BytePairEncoder(tmp_path / "words.json")


def test_counts_tokens_in_edge_case_rows(odd_rows, odd_documents, no_documents):
    expected = [
        (
            row[0],
            len((row[1] or "").encode()),
            len(get_reference_token_ids(row[1], COUNTING_TOKENIZER)),
        )
        for row in odd_rows
    ]
    tokenizer_path = vocabulary_file(COUNTING_TOKENIZER)
    assert sort_rows(
        count_tokens(odd_documents, tokenizer_path).collect()
    ) == sort_rows(expected)
    assert count_tokens(no_documents, tokenizer_path).collect() == []


def test_counts_corpus_tokens_and_flags_long_documents(spark, small_dir):
    texts = dict(read(small_dir, "documents", "doc_id", "text"))
    counts = {
        doc_id: len(get_reference_token_ids(text, COUNTING_TOKENIZER))
        for doc_id, text in texts.items()
    }
    expected = [
        (doc_id, len(texts[doc_id].encode()), n, n > 1024)
        for doc_id, n in counts.items()
    ]
    assert sorted(queries.document_token_counts(spark, small_dir).collect()) == sorted(
        expected
    )


def test_size_class_determines_pieces_per_sequence():
    packer = HarmonicPacking(capacity=120, n_classes=5, max_slack=1)
    lengths = [61, 60, 41, 40, 31, 35, 30, 25, 26, 27, 24, 24, 24, 24, 20, 5, 100]
    pieces = [
        piece
        for doc_id, length in enumerate(lengths)
        for piece in packer.cut(doc_id, bytes(4 * length))
    ]
    sequences = [
        [piece.length for piece in sequence] for sequence in packer.fill(pieces)
    ]
    assert sequences == [
        [61],
        [60, 41],
        [40, 31, 35],
        [30, 25, 26, 27],
        [24, 24, 24, 24, 20],
        [100],
        [5],
    ]


def test_splits_document_only_when_capacity_or_max_slack_is_exceeded():
    def get_piece_lengths(length: int) -> list[int]:
        return [piece.length for piece in HarmonicPacking().cut(0, bytes(4 * length))]

    assert [get_piece_lengths(n) for n in (1, 2000, 4096, 4097, 3000)] == [
        [1],
        [2000],
        [4096],
        [4096, 1],
        [2048, 819, 133],
    ]


def test_packing_round_trips_edge_case_rows(odd_rows, odd_documents, no_documents):
    tokenizer_path = vocabulary_file(PACKING_TOKENIZER)
    pieces_df = pack_documents(
        odd_documents, tokenizer_path, 2, HarmonicPacking(capacity=300)
    )
    sequences = {
        row.sequence_id: row for row in assemble_sequences(pieces_df, 7, 300).collect()
    }
    unpacked, sequence_lengths = Counter(), Counter()
    for piece in pieces_df.collect():
        ids = np.frombuffer(sequences[piece.sequence_id].ids, "<u4")[piece.offset :][
            : piece.length
        ]
        unpacked.update(
            (piece.doc_id, piece.doc_tokens, *token)
            for token in enumerate(ids.tolist(), piece.start)
        )
        sequence_lengths[piece.sequence_id] += piece.length
    tokenized_docs = [
        (row[0], [*get_reference_token_ids(row[1], PACKING_TOKENIZER), 2])
        for row in odd_rows
    ]
    assert unpacked == Counter(
        (doc_id, len(ids), *token)
        for doc_id, ids in tokenized_docs
        for token in enumerate(ids)
    )
    for row in sequences.values():
        assert row.n_tokens == sequence_lengths[row.sequence_id] <= 300
        padding = np.frombuffer(row.ids, "<u4")[row.n_tokens :].tolist()
        assert padding == (
            [] if row.n_tokens.bit_count() == 1 else [7] * (300 - row.n_tokens)
        )
    assert pack_documents(no_documents, tokenizer_path, 2).collect() == []


def test_packs_corpus_contiguously_with_low_padding(spark, small_dir):
    texts = read(small_dir, "documents", "doc_id", "text")
    ids = {
        doc_id: np.array([*get_reference_token_ids(text, PACKING_TOKENIZER), 2], "<u4")
        for doc_id, text in texts
    }
    sequence_lengths = defaultdict(int)
    for piece in sorted(
        queries.packed_pieces(spark, small_dir).collect(),
        key=lambda piece: piece.offset,
    ):
        assert piece.ids_crc32 == zlib.crc32(
            ids[piece.doc_id][piece.start :][: piece.length]
        )
        assert piece.offset == sequence_lengths[piece.sequence_id]
        sequence_lengths[piece.sequence_id] += piece.length
    assert max(sequence_lengths.values()) <= 4096
    assert (
        sum(sequence_lengths.values())
        == sum(map(len, ids.values()))
        > 0.96 * 4096 * len(sequence_lengths)
    )


def test_broadcast_encoder_works_without_package_installed(spark):
    broadcast_encoder = broadcast(encoder(COUNTING_TOKENIZER))
    script = "import pickle, sys, pyarrow; print(pickle.load(sys.stdin.buffer).encode(pyarrow.array(['Hi'])).tolist())"
    stdout = subprocess.check_output(
        [sys.executable, "-I", "-c", script],
        input=Path(broadcast_encoder._path).read_bytes(),
    )
    assert stdout.decode().strip() == str(
        [get_reference_token_ids("Hi", COUNTING_TOKENIZER)]
    )
