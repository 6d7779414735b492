"""Harmonic bin packing of documents into fixed-capacity training sequences.

Size class ``k`` covers lengths in ``(capacity / (k + 1), capacity / k]``, so any ``k`` of its pieces fill a
sequence. Pieces need not be compared with each other: each task packs its own documents as it tokenizes
them, with one open sequence per class, so no tokens are shuffled.
"""

from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import accumulate, groupby, islice
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    bit_count,
    col,
    collect_list,
    concat,
    lit,
    repeat,
    sort_array,
    spark_partition_id,
    struct,
    unhex,
    when,
)

from spendstrata.llm.batches import (
    arrow_schema,
    broadcast,
    text_for_arrow,
    record_batch,
    iter_text_slices,
)
from spendstrata.llm.byte_pairs import BytePairEncoder
from spendstrata.llm.ragged import binary_rows

PIECE_SCHEMA = "doc_id long, start long, length long, doc_tokens long, ids binary, sequence_id long, offset long"
ID_TYPE = np.dtype("<u4")
TOKENS_PER_BATCH = 1 << 20


class PackedPiece(NamedTuple):
    doc_id: int | None
    start: int
    length: int
    doc_tokens: int
    ids: bytes


@dataclass(frozen=True)
class HarmonicPacking:
    """Strategy for splitting documents into pieces and packing them into sequences.

    Pieces too short for the first ``n_classes - 1`` size classes share the last class, which uses next-fit
    packing. If a document's class would leave more than ``max_slack`` of a sequence empty, it is split at the
    maximum length of the next class. With ``max_slack=1``, only documents longer than ``capacity`` are split.
    """

    capacity: int = 4096
    n_classes: int = 64
    max_slack: float = 0.05

    def __post_init__(self):
        if self.capacity < 1 or self.n_classes < 1 or not 0 <= self.max_slack <= 1:
            raise ValueError(
                "capacity and n_classes must be positive, and max_slack between 0 and 1."
            )

    def class_of(self, length: int) -> int:
        return min(self.capacity // length, self.n_classes)

    def cut(self, doc_id: int | None, ids: bytes) -> Iterator[PackedPiece]:
        start, width = 0, ID_TYPE.itemsize
        doc_tokens = len(ids) // width
        while start < doc_tokens:
            length = min(doc_tokens - start, self.capacity)
            k = self.class_of(length)
            if k < self.n_classes and k * length < (1 - self.max_slack) * self.capacity:
                length = self.capacity // (k + 1)
            yield PackedPiece(
                doc_id,
                start,
                length,
                doc_tokens,
                ids[start * width : (start + length) * width],
            )
            start += length

    def fill(self, pieces: Iterable[PackedPiece]) -> Iterator[list[PackedPiece]]:
        """Yield each sequence as soon as it is full, then repack the remaining pieces using first-fit decreasing."""
        open_sequences: dict[int, list[PackedPiece]] = defaultdict(list)
        last_class_tokens = 0
        for piece in pieces:
            k = self.class_of(piece.length)
            if k == self.n_classes:
                last_class_tokens += piece.length
                if last_class_tokens > self.capacity:
                    yield open_sequences.pop(k)
                    last_class_tokens = piece.length
            open_sequences[k].append(piece)
            if len(open_sequences[k]) == k < self.n_classes:
                yield open_sequences.pop(k)
        yield from self._longest_first(
            [piece for sequence in open_sequences.values() for piece in sequence]
        )

    def _longest_first(self, pieces: list[PackedPiece]) -> Iterator[list[PackedPiece]]:
        pieces = sorted(pieces, key=lambda piece: -piece.length)
        while pieces:
            free_capacity = self.capacity
            sequence = []
            remaining = []
            for piece in pieces:
                if piece.length <= free_capacity:
                    sequence.append(piece)
                    free_capacity -= piece.length
                else:
                    remaining.append(piece)
            yield sequence
            pieces = remaining


def pack_documents(
    documents: DataFrame,
    tokenizer_file: str,
    eos_id: int,
    packer: HarmonicPacking = HarmonicPacking(),
) -> DataFrame:
    """Tokenize each document, append ``eos_id``, and pack its pieces into sequences.

    Returns one row per piece: ``doc_id``, its ``start`` and ``length`` within the document's ``doc_tokens``,
    its ``ids`` as little-endian 32-bit integers, its ``sequence_id`` and its ``offset`` in that sequence. Sequence
    ids are unique but not consecutive. Rows are sorted within partitions, so task retries give the same sequences.

    A null or empty text produces only ``eos_id``. Duplicate rows and rows with a null id are all packed.
    Empty input gives an empty result.
    """
    encoder = broadcast(BytePairEncoder(tokenizer_file))
    schema = arrow_schema(PIECE_SCHEMA)
    eos_bytes = np.array(eos_id, ID_TYPE).tobytes()

    def iter_pieces(chunks: Iterable[pa.RecordBatch]) -> Iterator[PackedPiece]:
        for chunk in chunks:
            ids = encoder.value.encode(chunk["text"])
            encoded = binary_rows(
                ids.values.to_numpy().astype(ID_TYPE), ids.offsets.to_numpy()
            )
            for doc_id, token_bytes in zip(
                chunk["doc_id"].to_pylist(), encoded.to_pylist(), strict=True
            ):
                yield from packer.cut(doc_id, token_bytes + eos_bytes)

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for partition_id, chunks in groupby(
            iter_text_slices(batches), lambda chunk: chunk["task"][0].as_py()
        ):
            indexed_sequences = enumerate(
                packer.fill(iter_pieces(chunks)), partition_id << 32
            )
            while sequences := list(
                islice(indexed_sequences, max(1, TOKENS_PER_BATCH // packer.capacity))
            ):
                rows = [
                    (*piece, sequence_id, offset)
                    for sequence_id, pieces in sequences
                    for piece, offset in zip(
                        pieces,
                        accumulate((piece.length for piece in pieces), initial=0),
                    )
                ]
                yield record_batch(dict(zip(schema.names, zip(*rows))), schema)

    texts = documents.select(
        "doc_id", text_for_arrow().alias("text")
    ).sortWithinPartitions("doc_id", "text")
    return texts.withColumn("task", spark_partition_id()).mapInArrow(
        pack_partition, PIECE_SCHEMA
    )


def assemble_sequences(
    pieces: DataFrame, pad_id: int, capacity: int = HarmonicPacking.capacity
) -> DataFrame:
    """Concatenate pieces into ``(sequence_id, n_tokens, offsets, ids)`` rows.

    ``offsets`` are the piece boundaries for attention masks. ``ids`` are padded to ``capacity`` unless the
    token count is a power of two.
    """
    n_tokens = col("n_tokens")
    n_pads = (
        when(bit_count(n_tokens) == 1, 0).otherwise(capacity - n_tokens).cast("int")
    )
    padding = unhex(repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), n_pads))
    ids = concat(
        aggregate("parts.ids", lit(b""), lambda acc, piece_ids: concat(acc, piece_ids)),
        padding,
    )
    return (
        pieces.groupBy("sequence_id")
        .agg(
            F.sum("length").alias("n_tokens"),
            sort_array(collect_list(struct("offset", "ids"))).alias("parts"),
        )
        .select(
            "sequence_id",
            "n_tokens",
            col("parts.offset").alias("offsets"),
            ids.alias("ids"),
        )
    )
