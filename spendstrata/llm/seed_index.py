"""Find seeds shared by multiple documents, along with the first occurrence of each.

A corpus has one seed every few words, and most are unique. Seeds are therefore shuffled as packed arrays, one
record per text batch and seed bucket, and only shared seeds are expanded into rows. To limit skew, a seed that
is hot within a batch sends only its first and last occurrences to its bucket. The rest are salted across
buckets and get their source from a salted join.
"""

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr, lit, pmod, xxhash64

from spendstrata.llm.batches import Columns, arrow_schema, map_texts, record_batch
from spendstrata.llm.joins import salted_join
from spendstrata.llm.ragged import (
    HashLookup,
    binary_rows,
    to_bytes_and_offsets,
    lengths_to_offsets,
    row_numbers,
    run_offsets,
)
from spendstrata.llm.scratch import ScratchDir

HOT_SEED_THRESHOLD = 32
BUCKETS_PER_FILE = 8
MAX_BUCKETS = 1 << 20

_ENTRY_DTYPES = {"doc_id": np.int64, "position": np.int32, "seed": np.int64}
_SEED_RECORD_DTYPE = np.dtype(
    [("position", np.int32), ("seed", np.int64), ("is_later", bool)]
)
_SHARED_FIELDS = (
    "doc_id long, position int, seed long, source_doc_id long, source_position int"
)


def find_shared_seeds(
    texts: DataFrame, seeds_of: Callable[[pa.RecordBatch], Columns], scratch: ScratchDir
) -> DataFrame:
    """Return ``(doc_id, position, seed, source_doc_id, source_position)`` for seeds found in multiple documents.

    ``seeds_of`` extracts the first three columns from a batch of texts. A seed's source is its earliest
    position in the document with the lowest id.
    """
    n_buckets = _n_buckets(scratch)
    output_schema = arrow_schema(_SHARED_FIELDS)

    def match_bucket(packed_seeds: pa.Table) -> pa.Table:
        return pa.table(record_batch(_with_sources(packed_seeds), output_schema))

    packed_schema = "bucket int, doc_id binary, position binary, seed binary"
    packed = map_texts(
        texts, partial(_pack_seed_buckets, seeds_of, n_buckets), packed_schema
    )
    occurrences = scratch.save(
        packed.groupBy("bucket").applyInArrow(match_bucket, _SHARED_FIELDS)
    )
    unmatched = occurrences.where("source_doc_id IS NULL").select(*_ENTRY_DTYPES)
    first_occurrences = occurrences.where(
        "doc_id = source_doc_id AND position = source_position"
    ).drop("doc_id", "position")
    sources = scratch.save(
        first_occurrences.join(
            unmatched.groupBy("seed").agg(count("*").alias("n_rows")), "seed"
        ).distinct()
    )
    matched = scratch.save(salted_join(unmatched, sources, "seed").drop("n_rows"))
    return occurrences.where("source_doc_id IS NOT NULL").unionByName(matched)


def group_seeds_by_text(
    shared_seeds: DataFrame, min_seeds: int, max_distance: int, scratch: ScratchDir
) -> DataFrame:
    """Aggregate the output of ``find_shared_seeds`` into ``(doc_id, seeds, is_dense)``.

    A text is dense if it has ``min_seeds`` shared seeds, the last at most ``max_distance`` words after the first.
    Use ``decode_seed_records`` to read the binary ``seeds`` column.
    """
    schema_ddl = "doc_id long, seeds binary, is_dense boolean"
    output_schema = arrow_schema(schema_ddl)

    def aggregate_bucket(table: pa.Table) -> pa.Table:
        doc_ids, doc_idx = np.unique(table["doc_id"].to_numpy(), return_inverse=True)
        position_keys, first_idx = np.unique(
            (doc_idx << 32) + table["position"].to_numpy(), return_index=True
        )
        records = np.rec.fromarrays(
            [table[name].to_numpy()[first_idx] for name in _SEED_RECORD_DTYPE.names],
            _SEED_RECORD_DTYPE,
        )
        offsets = run_offsets(position_keys >> 32)
        window_ends = position_keys[min_seeds - 1 :]
        is_dense = (
            np.bincount(
                window_ends[
                    window_ends - position_keys[: len(window_ends)] <= max_distance
                ]
                >> 32,
                minlength=len(doc_ids),
            )
            > 0
        )
        seeds = binary_rows(
            np.frombuffer(records, np.uint8), offsets * _SEED_RECORD_DTYPE.itemsize
        )
        return pa.table(
            record_batch(
                {"doc_id": doc_ids, "seeds": seeds, "is_dense": is_dense}, output_schema
            )
        )

    bucket = pmod(xxhash64("doc_id"), lit(_n_buckets(scratch))).alias("bucket")
    bucketed = shared_seeds.select(
        bucket, *_ENTRY_DTYPES, expr("doc_id != source_doc_id AS is_later")
    )
    return scratch.save(
        bucketed.groupBy("bucket").applyInArrow(aggregate_bucket, schema_ddl)
    )


def decode_seed_records(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Decode ``group_seeds_by_text`` rows into ordered ``(position, seed, is_later)`` records and their row indices."""
    data, offsets = to_bytes_and_offsets(batch["seeds"])
    return data.view(_SEED_RECORD_DTYPE), row_numbers(
        offsets // _SEED_RECORD_DTYPE.itemsize
    )


def _n_buckets(scratch: ScratchDir) -> int:
    return min(BUCKETS_PER_FILE * scratch.max_files, MAX_BUCKETS)


def _pack_seed_buckets(
    seeds_of: Callable[[pa.RecordBatch], Columns], n_buckets: int, batch: pa.RecordBatch
) -> Columns:
    """Pack a batch's seeds into one row per bucket. Salted occurrences of hot seeds get negative bucket ids."""
    occurrences = seeds_of(batch)
    doc_ids, positions, seeds = entries = [
        np.asarray(occurrences[name], dtype) for name, dtype in _ENTRY_DTYPES.items()
    ]
    buckets = seeds % n_buckets
    sorted_seeds = np.sort(seeds)
    hot_idx = np.flatnonzero(
        HashLookup(
            sorted_seeds[HOT_SEED_THRESHOLD:][
                sorted_seeds[HOT_SEED_THRESHOLD:] == sorted_seeds[:-HOT_SEED_THRESHOLD]
            ]
        ).positions(seeds)
        >= 0
    )
    hot_idx = hot_idx[
        np.lexsort((positions[hot_idx], doc_ids[hot_idx], seeds[hot_idx]))
    ]
    salted_idx = hot_idx[1:-1][seeds[hot_idx[:-2]] == seeds[hot_idx[2:]]]
    buckets[salted_idx] = -1 - (seeds[salted_idx] ^ doc_ids[salted_idx]) % n_buckets

    # Preserve input order within each bucket so that ids and positions compress well.
    sort_keys = np.sort(buckets << 32 | np.arange(len(seeds)))
    order = sort_keys & 0xFFFFFFFF
    offsets = run_offsets(sort_keys >> 32)
    packed_columns = {
        name: binary_rows(values[order], offsets)
        for name, values in zip(_ENTRY_DTYPES, entries)
    }
    return {"bucket": sort_keys[offsets[:-1]] >> 32, **packed_columns}


def _with_sources(packed_seeds: pa.Table) -> Columns:
    entries = {
        name: to_bytes_and_offsets(packed_seeds[name].combine_chunks())[0].view(dtype)
        for name, dtype in _ENTRY_DTYPES.items()
    }
    if packed_seeds["bucket"][0].as_py() < 0:
        return entries | dict.fromkeys(
            ["source_doc_id", "source_position"], pa.nulls(len(entries["seed"]))
        )
    order = np.argsort(entries["seed"])
    counts = np.diff(run_offsets(entries["seed"][order]))
    order, offsets = order[np.repeat(counts > 1, counts)], lengths_to_offsets(
        counts[counts > 1]
    )
    doc_ids, positions, seeds = (values[order] for values in entries.values())

    def reduce_by_seed(reducer: np.ufunc, values: np.ndarray) -> np.ndarray:
        return reducer.reduceat(values, offsets[:-1])[row_numbers(offsets)]

    source_doc_ids = reduce_by_seed(np.minimum, doc_ids)
    source_positions = reduce_by_seed(
        np.minimum,
        np.where(doc_ids == source_doc_ids, positions, np.iinfo(np.int32).max),
    )
    shared_idx = np.flatnonzero(source_doc_ids < reduce_by_seed(np.maximum, doc_ids))
    shared_idx = shared_idx[np.argsort(doc_ids[shared_idx])]
    names = [*_ENTRY_DTYPES, "source_doc_id", "source_position"]
    return {
        name: values[shared_idx]
        for name, values in zip(
            names, (doc_ids, positions, seeds, source_doc_ids, source_positions)
        )
    }
