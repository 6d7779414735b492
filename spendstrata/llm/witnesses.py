"""Skew handling for seed joins on hot keys, such as boilerplate that is just too short to be a passage.

A passage that covers a seed cannot fit in any window of fewer than ``min_words`` around it. It starts and ends
with a *phrase*, a short n-gram shared by both texts, and has one after every gap. At least one phrase within a gap
of the window's ends must therefore also occur in the source. These phrases are the seed's *witnesses*, and only
source rows containing one need to be matched. Any window is valid, so we pick the one with the fewest witnesses
that are common among the source rows.

The query and source rows of a key are partitioned into *tiles* of bounded size, where a task compares their phrases
and emits one row per hit. The smaller side is replicated to every tile of the larger side. If neither side fits in
a tile, replication would be quadratic, so the rows are exploded by witness and joined instead.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_intersect,
    bitmap_construct_agg,
    ceil,
    col,
    collect_list,
    count,
    explode,
    greatest,
    least,
    lit,
    max_by,
    min_by,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from spendstrata.llm.batches import Columns, arrow_schema, map_texts, record_batch
from spendstrata.llm.chaining import MISMATCH_COST, PassageRules
from spendstrata.llm.joins import (
    BITS_PER_BITMAP,
    ROWS_PER_SALT,
    join_texts,
    salted_join,
)
from spendstrata.llm.ragged import lengths_to_offsets, concat_ranges, window_hashes
from spendstrata.llm.scratch import ScratchDir
from spendstrata.llm.words import Words
from spendstrata.sources.small import create_small_df

# If a key has at most this many rows on one side, a plain join is cheaper than computing witnesses.
MAX_PLAIN_JOIN_ROWS = 4

# Approximate maximum number of rows from each side in a tile.
ROWS_PER_TILE = ROWS_PER_SALT

SEED_PAIR_FIELDS = (
    "doc_id long, seeds long, seed long, position int, least int, most int"
)
HIT_FIELDS = "doc_id long, position int, source_doc_id long, source_position int"


def split_skewed_seed_join(
    query_df: DataFrame,
    source_df: DataFrame,
    texts: DataFrame,
    rules: PassageRules,
    scratch: ScratchDir,
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Split the ``seeds`` keys that are hot on both sides out of a join of two saved ``SEED_PAIR_FIELDS`` tables.

    Returns the query and source rows still to join, some with refined keys, and the ``HIT_FIELDS`` of the other rows.
    """
    query_counts, source_counts = (
        side.groupBy("seeds").count().where(col("count") > MAX_PLAIN_JOIN_ROWS)
        for side in (query_df, source_df)
    )
    hot_keys = scratch.save(
        source_counts.join(query_counts, "seeds").toDF("seeds", "n_holders", "n_wanted")
    )
    if hot_keys.isEmpty():
        return (
            query_df,
            source_df,
            create_small_df(query_df.sparkSession, [], HIT_FIELDS),
        )
    combined_df = query_df.withColumn("is_wanted", lit(True)).unionByName(
        source_df.withColumn("is_wanted", lit(False))
    )
    entry = struct(*combined_df.drop("doc_id").columns, "n_holders", "n_wanted")
    locations = scratch.save(
        combined_df.join(hot_keys, "seeds")
        .groupBy("doc_id")
        .agg(collect_list(entry).alias("places"))
    )
    schema = (
        f"{SEED_PAIR_FIELDS}, is_wanted boolean, n_holders long, n_wanted long, "
        "phrases array<int>, occurrences array<int>"
    )
    context_df = map_texts(
        join_texts(texts, locations), partial(_extract_context_phrases, rules), schema
    )
    keyed_df = combined_df.join(hot_keys, "seeds", "left_anti")
    fits_in_tile = least("n_holders", "n_wanted") <= ROWS_PER_TILE
    if not hot_keys.where(~fits_in_tile).isEmpty():
        context_df = scratch.save(context_df)
        refined_df = _key_by_witness(
            context_df.where(~fits_in_tile).drop("n_wanted"), rules, scratch
        )
        keyed_df = keyed_df.unionByName(refined_df.select(combined_df.columns))
    keyed_df = scratch.save(keyed_df)
    hits = scratch.save(_find_hits_by_tile(context_df.where(fits_in_tile), rules))
    return (
        keyed_df.where("is_wanted").drop("is_wanted"),
        keyed_df.where("NOT is_wanted").drop("is_wanted"),
        hits,
    )


def _find_hits_by_tile(context_df: DataFrame, rules: PassageRules) -> DataFrame:
    n_tiles = ceil(greatest("n_holders", "n_wanted") / ROWS_PER_TILE)
    is_larger_side = col("is_wanted") == (col("n_wanted") > col("n_holders"))
    hashed_tile = array(pmod(xxhash64("doc_id", "position"), n_tiles))
    tiles = when(is_larger_side, hashed_tile).otherwise(sequence(lit(0), n_tiles - 1))
    tiled_df = context_df.withColumn("tile", explode(tiles))
    schema = arrow_schema(HIT_FIELDS)

    def match_tile(rows: pa.Table) -> pa.Table:
        return pa.table(record_batch(_match_tile_rows(rules, rows), schema))

    return (
        tiled_df.drop("seed", "n_holders", "n_wanted")
        .groupBy("seeds", "tile")
        .applyInArrow(match_tile, HIT_FIELDS)
    )


def _match_tile_rows(rules: PassageRules, rows: pa.Table) -> Columns:
    """Match each query row to earlier source rows that contain one of its witnesses and have similar seed spacing."""
    doc_ids, positions, min_spacing, max_spacing, is_query = (
        rows[name].to_numpy()
        for name in ("doc_id", "position", "least", "most", "is_wanted")
    )
    phrases = rows["phrases"].to_numpy()
    occurrences = rows["occurrences"].to_numpy()
    row_order = np.lexsort((positions, doc_ids))
    source_rows = row_order[~is_query[row_order]]
    matched_queries = []
    matched_sources = []
    if len(source_rows):
        # Treat phrases shared by the first and last source rows as common. This only affects window selection.
        common = np.intersect1d(*phrases[source_rows[[0, -1]]])
        source_phrases = np.concatenate(phrases[source_rows])
        order = np.argsort(source_phrases)
        source_phrases = source_phrases[order]
        phrase_rows = np.repeat(source_rows, list(map(len, phrases[source_rows])))[
            order
        ]
        for row in np.flatnonzero(is_query).tolist():
            witnesses = np.unique(
                phrases[row][
                    witness_positions(
                        rules, np.isin(phrases[row], common), occurrences[row]
                    )
                ]
            )
            starts = source_phrases.searchsorted(witnesses)
            matches = np.flatnonzero(
                np.bincount(
                    phrase_rows[
                        concat_ranges(
                            starts,
                            source_phrases.searchsorted(witnesses, "right") - starts,
                        )
                    ]
                )
            )
            drift = np.maximum(
                min_spacing[row] - max_spacing[matches],
                min_spacing[matches] - max_spacing[row],
            )
            matches = matches[
                (doc_ids[matches] < doc_ids[row]) & (drift <= rules.max_gap)
            ]
            matched_queries += [row] * len(matches)
            matched_sources += matches.tolist()
    return {
        "doc_id": doc_ids[matched_queries],
        "position": positions[matched_queries],
        "source_doc_id": doc_ids[matched_sources],
        "source_position": positions[matched_sources],
    }


def _key_by_witness(
    context_df: DataFrame, rules: PassageRules, scratch: ScratchDir
) -> DataFrame:
    """Explode query rows by witness and source rows by candidate phrase, adding the phrase to the join key."""
    # Treat phrases shared by the first and last source rows as common. This only affects window selection.
    source_df = context_df.where("NOT is_wanted")
    shared_phrases = array_intersect(
        min_by("phrases", "doc_id"), max_by("phrases", "doc_id")
    )
    common = scratch.save(
        source_df.groupBy("seeds").agg(
            shared_phrases.alias("common"), count("*").alias("n_rows")
        )
    )
    query_df = salted_join(context_df.where("is_wanted"), common, "seeds")
    witness_df = scratch.save(
        _one_per_phrase(
            query_df, partial(_select_witnesses, rules), "common", "occurrences"
        )
    )
    bitmap = bitmap_construct_agg(pmod("phrase", lit(BITS_PER_BITMAP))).alias("bitmap")
    bitmaps = scratch.save(
        witness_df.groupBy("seeds").agg(bitmap, F.max("n_holders").alias("n_rows"))
    )
    refined_df = witness_df.unionByName(
        _one_per_phrase(
            salted_join(source_df, bitmaps, "seeds"),
            _filter_phrases_by_bitmap,
            "bitmap",
        )
    )
    return refined_df.withColumn("seeds", xxhash64("seeds", "phrase"))


def witness_phrase_length(rules: PassageRules) -> int:
    """Return the words per phrase. An extension crosses a mismatch only if the matches after it outweigh its cost."""
    return min(MISMATCH_COST + 1, rules.seed_words)


def witness_positions(
    rules: PassageRules, is_common: np.ndarray, occurrences: np.ndarray
) -> np.ndarray:
    """Return the start positions of the witnesses of a seed's ``occurrences`` within a text's consecutive phrases."""
    width = witness_phrase_length(rules)
    window = rules.min_words - 1
    search_length = rules.max_gap + width
    common_prefix_sums = lengths_to_offsets(is_common)
    window_starts = occurrences[:, None] - np.arange(window - rules.seed_words + 1)
    search_starts = np.stack(
        [window_starts - search_length, window_starts + window - width + 1]
    )
    starts, ends = search_starts.clip(0, len(is_common)), (
        search_starts + search_length
    ).clip(0, len(is_common))
    best = (
        (common_prefix_sums[ends] - common_prefix_sums[starts])
        .sum(axis=0)
        .argmin(axis=1)
    )
    starts, ends = (
        bounds[:, np.arange(len(best)), best].ravel() for bounds in (starts, ends)
    )
    return np.flatnonzero(np.bincount(concat_ranges(starts, ends - starts)))


def _extract_context_phrases(rules: PassageRules, batch: pa.RecordBatch) -> Columns:
    """For each seed location, extract the phrases in and around its span, and index the span's seed occurrences."""
    words = Words.of(pc.ascii_lower(batch["text"]))
    locations = batch["places"].flatten()
    hashes = words.hashes()
    rows = pc.list_parent_indices(batch["places"]).to_numpy()
    phrases = window_hashes(hashes, witness_phrase_length(rules)).astype(np.int32)
    seeds = window_hashes(hashes, rules.seed_words).view(np.int64)
    margin = rules.min_words + 2 * rules.max_gap
    context_columns = {"phrases": [], "occurrences": []}
    for row, position, seed in zip(
        rows,
        locations.field("position").to_pylist(),
        locations.field("seed").to_pylist(),
    ):
        text_start, text_end = words.offsets[row : row + 2].tolist()
        seed_start = text_start + position
        span_end = min(
            seed_start - position % rules.min_words + rules.min_words,
            text_end - rules.seed_words + 1,
        )
        start = max(seed_start - margin, text_start)
        end = min(span_end + margin, text_end - witness_phrase_length(rules) + 1)
        context_columns["phrases"].append(phrases[start:end])
        context_columns["occurrences"].append(
            (
                seed_start - start + np.flatnonzero(seeds[seed_start:span_end] == seed)
            ).tolist()
        )
    input_columns = {
        field.name: locations.field(field.name) for field in locations.type
    }
    return {"doc_id": batch["doc_id"].take(rows), **input_columns, **context_columns}


def _one_per_phrase(
    rows: DataFrame, pick: Callable[..., np.ndarray], *inputs: str
) -> DataFrame:
    """Explode to one row per distinct ``phrase`` that ``pick`` selects, given a row's phrases and ``inputs``."""
    output_schema = rows.drop("occurrences", "n_rows", *inputs).schema

    def select_phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            input_rows = zip(*batch.select(["phrases", *inputs]).columns)
            selected = [
                np.unique(pick(phrases.values.to_numpy(), *args))
                for phrases, *args in input_rows
            ]
            phrases = pa.array(selected, batch["phrases"].type)
            yield batch.select(output_schema.names).set_column(
                output_schema.names.index("phrases"), "phrases", phrases
            )

    return (
        rows.mapInArrow(select_phrases, output_schema)
        .withColumn("phrase", explode("phrases"))
        .drop("phrases")
    )


def _select_witnesses(
    rules: PassageRules, phrases: np.ndarray, common: pa.Scalar, occurrences: pa.Scalar
) -> np.ndarray:
    return phrases[
        witness_positions(
            rules,
            np.isin(phrases, common.values.to_numpy()),
            occurrences.values.to_numpy(),
        )
    ]


def _filter_phrases_by_bitmap(phrases: np.ndarray, bitmap: pa.Scalar) -> np.ndarray:
    bits = phrases % BITS_PER_BITMAP
    return phrases[
        np.frombuffer(bitmap.as_buffer(), np.uint8)[bits // 8] >> (bits % 8) & 1 == 1
    ]
