"""Substring deduplication: find passages that are exact or near duplicates of earlier text.

Each seed is joined to its *first* occurrence, the document with the smallest id, so the number of pairs is
linear rather than quadratic in the number of copies of a passage. Each pair's seeds are then chained and
aligned in one task (see ``chaining``). Candidate pairs come from four joins:

- Exact duplicate texts are paired with their first occurrence and excluded from the later stages.
- Short seeds, sampled by winnowing, find the sources of edited passages. One shared seed is enough. Most are
  common phrases, so their context is aligned first, and full texts are shuffled only after a long match.
- A seed's first document may contain only a fragment of the passage. So wherever all seeds are shared,
  every window of ``min_words`` is joined too, which guarantees that no exact duplicate passage is missed.
- Fragments can also mask edited passages. So a long run of shared seeds left uncovered by those three joins
  is joined to *all* earlier documents that have two of its seeds at a similar distance. On skewed keys, they must
  also share a phrase that any match there would require (see ``witnesses``). Only this join can be quadratic.

Each text is also aligned with itself, which needs no join.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import replace
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    collect_set,
    greatest,
    lit,
    octet_length,
    sort_array,
    struct,
    xxhash64,
)

from spendstrata.llm.batches import (
    Columns,
    arrow_schema,
    map_texts,
    text_for_arrow,
    record_batch,
)
from spendstrata.llm.chaining import Passage, PassageRules, minimizer_positions
from spendstrata.llm.joins import (
    join_texts,
    salted_join,
    text_digest,
    semi_join_ids,
    anti_join_ids,
)
from spendstrata.llm.ragged import (
    binary_rows,
    to_bytes_and_offsets,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    row_numbers,
    row_sums,
    run_offsets,
    slices_by_size,
    window_hashes,
)
from spendstrata.llm.scratch import ScratchDir, scratch_tables, materialize
from spendstrata.llm.seed_index import (
    decode_seed_records,
    group_seeds_by_text,
    find_shared_seeds,
)
from spendstrata.llm.witnesses import SEED_PAIR_FIELDS, split_skewed_seed_join
from spendstrata.llm.words import Words

# A pair with hits at more locations than this skips the excerpt prefilter and has its full texts aligned.
EXCERPTS_PER_PAIR = 4

# Approximate number of seed pairs that a task generates at a time.
SEED_PAIRS_PER_BATCH = 100_000

PAIR_KEYS = ["doc_id", "source_doc_id"]
PASSAGE_FIELDS = "start int, end int, source_doc_id long, source_start int, source_end int, identity double"
CLEANED_FIELDS = f"doc_id long, text string, repeated_words long, removed_words long, passages array<struct<{PASSAGE_FIELDS}>>"


def find_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Return ``(doc_id, start, end, source_doc_id, source_start, source_end, identity)`` for each duplicate passage.

    Positions are zero-based word indices with exclusive ends. Words are split on ASCII whitespace, with A to Z
    lowercased. The source has a smaller id, or starts at least ``min_words`` earlier in the same document.
    Every word in an exact repeat of ``min_words`` is covered. An edited passage needs one intact indexed seed,
    which any ``seed_words + seed_window - 1`` consecutive unchanged words contain. If all its seeds also occur in
    fragments in even earlier documents, it needs intact seeds along its whole length, at most a gap apart.

    Null, empty and short texts and rows with a null id yield no passages. Duplicate rows count once, and
    empty input gives an empty result.
    """
    texts = documents.select(col("doc_id").cast("long").alias("doc_id"), "text").where(
        col("doc_id").isNotNull() & (octet_length("text") >= 2 * rules.min_words - 1)
    )
    with scratch_tables(documents) as scratch:
        duplicates = _with_first_occurrence(
            texts.select("doc_id", text_digest().alias("seed")), documents, scratch
        )
        unique_texts = anti_join_ids(texts, duplicates.where("doc_id != source_doc_id"))
        shared_seeds = find_shared_seeds(
            unique_texts, partial(_select_seeds, rules), scratch
        )

        # An exact duplicate passage has this many consecutive shared seeds, each within a window of the previous one.
        n_seeds = (rules.min_words - rules.seed_words + 1) // rules.seed_window
        seeds_by_text = group_seeds_by_text(
            shared_seeds, n_seeds, (n_seeds - 1) * rules.seed_window, scratch
        )
        dense_seeds = seeds_by_text.where("is_dense")
        candidate_texts = semi_join_ids(texts, dense_seeds).join(dense_seeds, "doc_id")
        shared_spans = find_shared_seeds(
            candidate_texts, partial(_hash_repeated_spans, rules), scratch
        )

        exact_pairs = duplicates.select(PAIR_KEYS).union(shared_spans.select(PAIR_KEYS))
        exact_pairs = scratch.save(
            exact_pairs.where("doc_id != source_doc_id").distinct()
        )
        hits = shared_seeds.where("doc_id != source_doc_id")
        pairs = scratch.save(
            exact_pairs.union(
                _promising_pairs(hits, exact_pairs, texts, rules, scratch)
            )
        )
        self_repeats = map_texts(
            unique_texts,
            partial(_find_self_repeats, rules),
            f"doc_id long, {PASSAGE_FIELDS}",
        ).distinct()
        passages = scratch.save(_align_pairs(pairs, texts, rules).union(self_repeats))

        hits = _find_remaining_hits(
            shared_seeds, seeds_by_text, passages, texts, rules, scratch
        )
        extra_pairs = scratch.save(_promising_pairs(hits, pairs, texts, rules, scratch))
        return scratch.keep(passages.union(_align_pairs(extra_pairs, texts, rules)))


def remove_passages(
    documents: DataFrame, rules: PassageRules = PassageRules()
) -> DataFrame:
    """Remove duplicate passages and return ``(doc_id, text, repeated_words, removed_words, passages)`` for every row.

    ``repeated_words`` counts the words in a passage or in the source of one. ``removed_words`` counts only those in a
    passage. They are removed with their trailing whitespace, so the first occurrence is always kept. Other texts,
    including nulls, are unchanged. ``doc_id`` must identify a single text; see ``find_passages`` for edge cases.
    """
    passages = find_passages(documents, rules)
    doc_passages = passages.groupBy("doc_id").agg(
        sort_array(collect_list(struct(*passages.columns[1:]))).alias("passages")
    )
    # Keep at most one span per start position, no matter how often a source is duplicated.
    source_spans = (
        passages.groupBy(
            col("source_doc_id").alias("doc_id"), col("source_start").alias("start")
        )
        .agg(F.max("source_end").alias("end"))
        .groupBy("doc_id")
        .agg(collect_list(struct("start", "end")).alias("lent"))
    )
    spans = materialize(doc_passages.join(source_spans, "doc_id", "full"))
    texts = documents.select(col("doc_id").cast("long").alias("doc_id"), "text")
    changed = map_texts(
        semi_join_ids(texts, spans).join(spans, "doc_id"), _remove_spans, CLEANED_FIELDS
    )
    unchanged = anti_join_ids(texts, spans).select(
        "doc_id", "text", lit(0), lit(0), lit(None)
    )
    return changed.union(unchanged).withColumn(
        "passages", coalesce("passages", array())
    )


def _with_first_occurrence(
    seeds: DataFrame, corpus: DataFrame, scratch: ScratchDir
) -> DataFrame:
    """Keep the rows whose ``seed`` is in several documents, and add the seed's first row as ``source_*`` columns."""
    with scratch_tables(corpus) as inner_scratch:
        seeds = inner_scratch.save(seeds)
        first_row = F.min(
            struct(
                *(
                    col(name).alias(f"source_{name}")
                    for name in seeds.columns
                    if name != "seed"
                )
            )
        )
        shared_seeds = (
            seeds.groupBy("seed")
            .agg(
                first_row.alias("first"),
                F.max("doc_id").alias("last"),
                F.count("*").alias("n_rows"),
            )
            .where("first.source_doc_id < last")
            .select("seed", "first.*", "n_rows")
        )
        return scratch.save(
            salted_join(seeds, inner_scratch.save(shared_seeds), "seed").drop("n_rows")
        )


def _find_remaining_hits(
    shared_seeds: DataFrame,
    seeds_by_text: DataFrame,
    passages: DataFrame,
    texts: DataFrame,
    rules: PassageRules,
    scratch: ScratchDir,
) -> DataFrame:
    """Join each seed not covered by ``passages`` to every earlier document that shares both it and a distant seed."""
    slack = 2 * (rules.seed_window - 1)
    min_span = rules.min_words - rules.seed_words - slack
    max_step = rules.max_gap + rules.seed_words + slack

    def pair_seeds(
        seed_lists: DataFrame, choose: Callable, least: int, most: int
    ) -> DataFrame:
        generate_pairs = partial(
            _generate_seed_pairs,
            rules,
            choose,
            max_step,
            min_span,
            least,
            most,
            arrow_schema(SEED_PAIR_FIELDS),
        )
        return seed_lists.mapInArrow(generate_pairs, SEED_PAIR_FIELDS)

    spans = passages.groupBy("doc_id").agg(
        collect_set(struct("start", "end")).alias("spans")
    )
    query_pairs = scratch.save(
        pair_seeds(
            seeds_by_text.join(spans, "doc_id", "left"),
            _uncovered_seed_mask,
            min_span,
            min_span + max_step,
        )
    )
    source_seeds = join_texts(
        shared_seeds, scratch.save(query_pairs.select("seed").distinct()), "seed"
    )
    source_seeds = seeds_by_text.join(
        source_seeds.groupBy("doc_id").agg(collect_list("position").alias("listed")),
        "doc_id",
    )
    source_pairs = pair_seeds(
        source_seeds,
        _listed_seed_mask,
        max(min_span - rules.max_gap, 1),
        min_span + max_step + rules.max_gap,
    )
    source_pairs = scratch.save(
        source_pairs.join(query_pairs.select("seeds").distinct(), "seeds")
    )
    query_pairs, source_pairs, hits = split_skewed_seed_join(
        query_pairs, source_pairs, texts, rules, scratch
    )
    source_pairs = source_pairs.drop("seed").join(
        query_pairs.groupBy("seeds").agg(F.count("*").alias("n_rows")), "seeds"
    )
    columns = ["doc_id", "position", "least", "most"]
    source_pairs = scratch.save(
        source_pairs.withColumnsRenamed({name: f"source_{name}" for name in columns})
    )
    distance_gap = greatest(
        col("least") - col("source_most"), col("source_least") - col("most")
    )
    joined = (
        salted_join(query_pairs, source_pairs, "seeds")
        .where("source_doc_id < doc_id")
        .where(distance_gap <= rules.max_gap)
    )
    return joined.select(hits.columns).union(hits)


def _generate_seed_pairs(
    rules: PassageRules,
    choose: Callable,
    max_step: int,
    min_span: int,
    least: int,
    most: int,
    fields: pa.Schema,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Pair each seed selected by ``choose`` with the seeds in its run ``least`` to ``most`` words before or after it.

    Consecutive seeds in a run are at most ``max_step`` words apart, and runs shorter than ``min_span`` are skipped.
    Periodic text repeats the same seed pair at every word. One excerpt covers a bucket of ``min_words``, so each
    seed pair is aggregated to one row per bucket, with its first position and its minimum and maximum distance.
    """
    for batch in batches:
        entries, rows = decode_seed_records(batch)
        seeds = entries["seed"].copy()
        positions = entries["position"].copy()
        position_keys = (rows << 32) + positions
        run_ids = np.cumsum(
            np.diff(position_keys, prepend=position_keys[:1]) > max_step
        )
        run_bounds = run_offsets(run_ids)
        is_long_run = (
            position_keys[run_bounds[1:] - 1] - position_keys[run_bounds[:-1]]
            >= min_span
        )
        selected = np.flatnonzero(
            is_long_run[run_ids] & choose(rules, batch, entries, position_keys)
        )
        buckets = position_keys[selected] - positions[selected] % rules.min_words
        offsets = run_offsets(buckets)
        for direction, (min_delta, max_delta) in enumerate(
            [(-most, -least), (least, most)]
        ):
            starts = np.maximum(
                position_keys.searchsorted(position_keys[selected] + min_delta),
                run_bounds[run_ids[selected]],
            )
            ends = np.minimum(
                position_keys.searchsorted(position_keys[selected] + max_delta + 1),
                run_bounds[run_ids[selected] + 1],
            )
            counts = np.maximum(ends - starts, 0)
            directed_hashes = mix64(
                seeds[selected].view(np.uint64) + np.uint64(direction)
            )
            bucketed_hashes = mix64(
                directed_hashes + mix64(buckets.view(np.uint64))
            ).view(np.int64)
            for chunk in slices_by_size(
                row_sums(counts, offsets), SEED_PAIRS_PER_BATCH
            ):
                anchors = np.arange(offsets[chunk.start], offsets[chunk.stop])
                anchors, partners = np.repeat(anchors, counts[anchors]), concat_ranges(
                    starts[anchors], counts[anchors]
                )
                group_keys = bucketed_hashes[anchors] + seeds[partners]
                order = np.argsort(group_keys)
                anchors = anchors[order]
                partners = partners[order]
                group_starts = run_offsets(group_keys[order])[:-1]
                seed_indices = selected[anchors]
                distances = positions[partners] - positions[seed_indices]
                columns = {
                    "seeds": directed_hashes[anchors[group_starts]].view(np.int64)
                    + seeds[partners[group_starts]],
                    "seed": seeds[seed_indices[group_starts]],
                    "doc_id": batch["doc_id"].take(
                        position_keys[seed_indices[group_starts]] >> 32
                    ),
                    "position": np.minimum.reduceat(
                        positions[seed_indices], group_starts
                    ),
                    "least": np.minimum.reduceat(distances, group_starts),
                    "most": np.maximum.reduceat(distances, group_starts),
                }
                yield record_batch(columns, fields)


def _encode_positions(lists: pa.ListArray, positions: pa.Array) -> np.ndarray:
    """Pack each row index (high 32 bits) and word position into a key that sorts across the whole batch."""
    return (pc.list_parent_indices(lists).to_numpy() << 32) + positions.to_numpy()


def _uncovered_seed_mask(
    rules: PassageRules, batch: pa.RecordBatch, entries: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Return a mask of the seeds that occur in an earlier document and are not covered by their text's ``spans``."""
    spans = batch["spans"]
    starts, ends = (
        np.sort(_encode_positions(spans, spans.flatten().field(bound)))
        for bound in ("start", "end")
    )
    is_uncovered = starts.searchsorted(places, "right") == ends.searchsorted(
        places + rules.seed_words
    )
    return is_uncovered & entries["is_later"]


def _listed_seed_mask(
    rules: PassageRules, batch: pa.RecordBatch, entries: np.ndarray, places: np.ndarray
) -> np.ndarray:
    """Return a mask of the seeds whose positions are in their text's ``listed`` column."""
    return np.isin(
        places, _encode_positions(batch["listed"], batch["listed"].flatten())
    )


def _promising_pairs(
    hits: DataFrame,
    known: DataFrame,
    texts: DataFrame,
    rules: PassageRules,
    scratch: ScratchDir,
) -> DataFrame:
    """Return the candidate pairs not in ``known`` that have many hits, or a match of ``min_words`` around a hit."""
    location_keys = ["doc_id", "position"]
    source_location_keys = ["source_doc_id", "source_position"]
    buckets = (
        (col(name) - col(name) % rules.min_words).alias(name)
        for name in ("position", "source_position")
    )
    hits = (
        hits.select(*PAIR_KEYS, *buckets).distinct().join(known, PAIR_KEYS, "left_anti")
    )
    hits = scratch.save(
        hits.withColumn(
            "many", F.count("*").over(Window.partitionBy(PAIR_KEYS)) > EXCERPTS_PER_PAIR
        )
    )
    sparse_hits = hits.where("NOT many")
    locations = (
        sparse_hits.select(location_keys)
        .union(sparse_hits.select(source_location_keys))
        .groupBy(location_keys)
        .agg(F.count("*").alias("n_rows"))
    )
    locations = scratch.save(
        locations.groupBy("doc_id").agg(
            collect_list(struct("position", "n_rows")).alias("places")
        )
    )
    schema = "doc_id long, position int, n_rows long, excerpt binary"
    excerpts = map_texts(
        join_texts(texts, locations), partial(_build_excerpts, rules), schema
    )
    excerpts = scratch.save(
        excerpts.select(xxhash64(*location_keys).alias("place"), "n_rows", "excerpt")
    )
    joined = salted_join(
        sparse_hits.select(
            *PAIR_KEYS,
            xxhash64(*location_keys).alias("place"),
            xxhash64(*source_location_keys).alias("source_place"),
        ).join(excerpts.drop("n_rows"), "place"),
        excerpts.toDF("source_place", "n_rows", "source"),
        "source_place",
    )
    matched_pairs = joined.select(*PAIR_KEYS, "excerpt", "source").mapInArrow(
        partial(_prefilter_pairs, rules), sparse_hits.select(PAIR_KEYS).schema
    )
    return hits.where("many").select(PAIR_KEYS).union(matched_pairs).distinct()


def _align_pairs(pairs: DataFrame, texts: DataFrame, rules: PassageRules) -> DataFrame:
    """Join each pair to its texts and align them. A source text is shuffled once per salt, not once per pair."""
    pair_counts = pairs.groupBy("source_doc_id").agg(F.count("*").alias("n_rows"))
    sources = texts.select(
        col("doc_id").alias("source_doc_id"), text_for_arrow().alias("source")
    )
    joined = salted_join(
        join_texts(texts, pairs),
        join_texts(sources, pair_counts, "source_doc_id"),
        "source_doc_id",
    )
    return map_texts(
        joined, partial(_find_pair_passages, rules), f"doc_id long, {PASSAGE_FIELDS}"
    ).distinct()


def _select_seeds(rules: PassageRules, batch: pa.RecordBatch) -> Columns:
    words = Words.of(pc.ascii_lower(batch["text"]))
    seeds = window_hashes(words.hashes(), rules.seed_words)
    windows, _ = words.windows(rules.seed_words + rules.seed_window - 1)
    minimizers = minimizer_positions(seeds, rules.seed_window)[windows]
    minimizers = minimizers[np.diff(minimizers, prepend=-1) > 0]
    rows = np.searchsorted(words.offsets, minimizers, "right") - 1
    positions = minimizers - words.offsets[rows]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "seed": seeds[minimizers].view(np.int64),
        "position": positions,
    }


def _hash_repeated_spans(rules: PassageRules, batch: pa.RecordBatch) -> Columns:
    """Hash the spans of ``min_words`` in which every window's minimizer is a seed shared with another document."""
    words, (entries, seed_rows) = Words.of(
        pc.ascii_lower(batch["text"])
    ), decode_seed_records(batch)
    hashes = words.hashes()
    is_shared = np.zeros(len(hashes), bool)
    is_shared[
        (words.offsets[seed_rows] + entries["position"]).clip(max=len(hashes) - 1)
    ] = True
    minimizers = minimizer_positions(
        window_hashes(hashes, rules.seed_words), rules.seed_window
    )
    unshared_prefix_sums = lengths_to_offsets(~is_shared[minimizers])
    starts, offsets = words.windows(rules.min_words)
    n_windows = rules.min_words - rules.seed_words - rules.seed_window + 2
    is_candidate = (
        unshared_prefix_sums[starts + n_windows] == unshared_prefix_sums[starts]
    )
    seeds = window_hashes(hashes, rules.min_words)[starts[is_candidate]]
    rows = row_numbers(offsets)[is_candidate]
    positions = starts[is_candidate] - words.offsets[rows]
    return {
        "doc_id": batch["doc_id"].take(rows),
        "seed": seeds.view(np.int64),
        "position": positions,
    }


def _build_excerpts(rules: PassageRules, batch: pa.RecordBatch) -> Columns:
    """Encode each ``min_words`` bucket of hits, plus ``min_words + max_gap`` on each side, as 16-bit word hashes."""
    words = Words.of(pc.ascii_lower(batch["text"]))
    locations = batch["places"].flatten()
    rows = pc.list_parent_indices(batch["places"]).to_numpy()
    bucket_starts = _to_batch_positions(
        words, batch["places"], locations.field("position")
    )
    margin = rules.min_words + rules.max_gap
    starts = np.maximum(bucket_starts - margin, words.offsets[rows])
    lengths = (
        np.minimum(bucket_starts + rules.min_words + margin, words.offsets[rows + 1])
        - starts
    )
    return {
        "doc_id": batch["doc_id"].take(rows),
        "position": locations.field("position"),
        "n_rows": locations.field("n_rows"),
        "excerpt": binary_rows(
            words.hashes().astype(np.uint16)[concat_ranges(starts, lengths)],
            lengths_to_offsets(lengths),
        ),
    }


def _prefilter_pairs(
    rules: PassageRules, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    relaxed_rules = replace(rules, min_identity=0)
    is_present = np.zeros(1 << 16, bool)
    # An edit breaks at most two word bigrams.
    min_bigrams = (
        rules.min_words - 1 - 2 * math.ceil(rules.min_words * (1 - rules.min_identity))
    )

    def count_shared(bigrams: np.ndarray, other_bigrams: np.ndarray) -> int:
        is_present.put(other_bigrams, True)
        count = np.count_nonzero(is_present.take(bigrams))
        is_present.put(other_bigrams, False)
        return count

    def has_long_match(excerpt: bytes, source_excerpt: bytes) -> bool:
        words = np.frombuffer(excerpt, np.uint16)
        source = np.frombuffer(source_excerpt, np.uint16)
        bigrams = 3 * words[:-1] + words[1:]
        source_bigrams = 3 * source[:-1] + source[1:]
        if (
            count_shared(bigrams, source_bigrams) < min_bigrams
            or count_shared(source_bigrams, bigrams) < min_bigrams
        ):
            return False
        words = words.astype(np.uint64)
        source = source.astype(np.uint64)
        return bool(relaxed_rules.passages(words, source, relaxed_rules.index(source)))

    for batch in batches:
        is_match = map(
            has_long_match, batch["excerpt"].to_pylist(), batch["source"].to_pylist()
        )
        yield batch.select(PAIR_KEYS).filter(pa.array(is_match, pa.bool_()))


def _word_hashes(texts: pa.Array) -> Iterator[np.ndarray]:
    words = Words.of(pc.ascii_lower(texts))
    return iter(np.split(words.hashes(), words.offsets[1:-1]))


def _find_pair_passages(rules: PassageRules, batch: pa.RecordBatch) -> Columns:
    source_ids = batch["source_doc_id"].to_numpy()
    sources = _word_hashes(
        batch["source"].filter(np.append(True, source_ids[1:] != source_ids[:-1]))
    )
    pairs = zip(
        source_ids.tolist(), batch["doc_id"].to_pylist(), _word_hashes(batch["text"])
    )
    rows = []
    for source, (source_id, source_pairs) in zip(
        sources, groupby(pairs, lambda pair: pair[0])
    ):
        index = rules.index(source)
        for _, doc_id, words in source_pairs:
            rows += [
                (doc_id, source_id, *passage)
                for passage in rules.passages(words, source, index)
            ]
    return _passage_columns(rows)


def _find_self_repeats(rules: PassageRules, batch: pa.RecordBatch) -> Columns:
    texts = zip(batch["doc_id"].to_pylist(), _word_hashes(batch["text"]))
    return _passage_columns(
        [
            (doc_id, doc_id, *passage)
            for doc_id, words in texts
            for passage in rules.own_passages(words)
        ]
    )


def _passage_columns(rows: list[tuple]) -> Columns:
    return {
        name: [row[i] for row in rows]
        for i, name in enumerate(["doc_id", "source_doc_id", *Passage._fields])
    }


def _to_batch_positions(
    words: Words, lists: pa.ListArray, positions: pa.Array
) -> np.ndarray:
    """Convert per-text word positions, one for each element of ``lists``, to batch-wide word indices."""
    rows = pc.list_parent_indices(lists).to_numpy()
    return np.minimum(
        words.offsets[rows] + positions.to_numpy(), words.offsets[rows + 1]
    )


def _coverage_mask(words: Words, spans: pa.ListArray) -> np.ndarray:
    start_counts, end_counts = (
        np.bincount(
            _to_batch_positions(words, spans, spans.flatten().field(bound)),
            minlength=len(words.starts) + 1,
        )
        for bound in ("start", "end")
    )
    return np.cumsum(start_counts - end_counts)[:-1] > 0


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    words, (data, text_offsets) = Words.of(batch["text"]), to_bytes_and_offsets(
        batch["text"]
    )
    is_removed = _coverage_mask(words, batch["passages"])
    next_starts = np.minimum(
        np.append(words.starts, len(data))[1:],
        text_offsets[row_numbers(words.offsets) + 1],
    )
    deltas = np.zeros(len(data) + 1, np.int8)
    deltas[words.starts[is_removed]] = 1
    deltas[next_starts[is_removed]] -= 1
    keep_mask = np.cumsum(deltas[:-1], dtype=np.int8) == 0
    return {
        "doc_id": batch["doc_id"],
        "text": binary_rows(
            data[keep_mask], lengths_to_offsets(row_sums(keep_mask, text_offsets))
        ),
        "repeated_words": row_sums(
            is_removed | _coverage_mask(words, batch["lent"]), words.offsets
        ),
        "removed_words": row_sums(is_removed, words.offsets),
        "passages": batch["passages"],
    }
