"""Detect benchmark items in documents with size-partitioned MinHash containment search, in pure Spark SQL.

An item *leaks* into a document that contains at least ``threshold`` of its distinct shingles. Their Jaccard
similarity is still tiny if the document is long, so fixed-length signatures would miss the leak.
Instead, items are partitioned by size, in powers of two. A partition's upper bound determines how many of
an item's smallest shingle hashes form its MinHash sketch: more than can be missing from a leak. A
document's sketch contains all its hashes up to the maximum value in the item sketches, so it grows
with the document. Candidate pairs whose sketches share enough values are verified against the actual
shingles, so there are no false negatives, and no false positives from hash collisions.
"""

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    array_remove,
    array_sort,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    concat_ws,
    count,
    explode,
    floor,
    length,
    lit,
    lower,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from spendstrata.llm.joins import (
    salted_join,
    split_by_bloom_filter,
    semi_join_ids,
    anti_join_ids,
)
from spendstrata.llm.scratch import ScratchDir, scratch_tables
from spendstrata.sources.small import can_broadcast

# Words are lowercased runs of letters, marks and digits, so punctuation and formatting cannot hide a leak.
WORD_SEPARATOR_PATTERN = r"[^\p{L}\p{M}\p{N}]+"

# Sketch values beyond the number that a leak may be missing, so one common phrase does not produce a candidate.
EXTRA_SKETCH_VALUES = 2


def find_leaks(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return ``(doc_id, item_id, n_shared, n_shingles, containment)`` for every leak of ``items(item_id, text)``.

    Items and documents with a null id, null text or fewer words than a shingle never match.
    Duplicate rows produce one result; if several texts share an id, the best match is returned.
    If either table is empty, so is the result.
    """
    if not 0 < threshold <= 1 or shingle_words < 1:
        raise ValueError(
            "threshold must be above 0 and at most 1, and shingle_words positive."
        )
    texts = documents.select("doc_id", "text").where("doc_id IS NOT NULL")
    with scratch_tables(documents) as scratch:
        index = scratch.save(
            _sketch_items(items, Fraction(str(threshold)), shingle_words)
        )
        candidates = scratch.save(
            _find_candidates(texts, index, shingle_words, scratch)
        )
        verified = (
            _count_shared_shingles(texts, candidates, index, shingle_words, scratch)
            .withColumn("containment", col("n_shared") / col("n_shingles"))
            .groupBy("doc_id", "item_id")
            .agg(
                F.max(
                    struct("containment", "n_shared", "n_shingles", "n_needed")
                ).alias("best")
            )
            .where("best.n_shared >= best.n_needed")
            .select(
                "doc_id",
                "item_id",
                "best.n_shared",
                "best.n_shingles",
                "best.containment",
            )
        )
        return scratch.keep(verified)


def flag_leaks(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return ``(doc_id, contaminated, n_items, max_containment, leaks)`` per row; both metrics are 0 for clean rows."""
    leaks_by_doc = (
        find_leaks(documents, items, threshold, shingle_words)
        .groupBy("doc_id")
        .agg(sort_array(collect_list(struct("item_id", "containment"))).alias("leaks"))
    )
    leaks = coalesce("leaks", array())
    return (
        documents.select("doc_id")
        .join(leaks_by_doc, "doc_id", "left")
        .select(
            "doc_id",
            col("leaks").isNotNull().alias("contaminated"),
            F.size(leaks).cast("long").alias("n_items"),
            coalesce(array_max("leaks.containment"), lit(0.0)).alias("max_containment"),
            leaks.alias("leaks"),
        )
    )


def drop_leaks(
    documents: DataFrame,
    items: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
) -> DataFrame:
    """Return the uncontaminated documents, preserving all columns."""
    return anti_join_ids(
        documents, find_leaks(documents, items, threshold, shingle_words)
    )


def _with_words(texts: DataFrame) -> DataFrame:
    return texts.withColumn(
        "words", array_remove(split(lower("text"), WORD_SEPARATOR_PATTERN), "")
    )


def _shingle_starts(width: int) -> Column:
    return when(F.size("words") >= width, sequence(lit(0), F.size("words") - width))


def _shingle_words_at(start: Column, width: int) -> list[Column]:
    return [col("words")[start + offset] for offset in range(width)]


def _shingles(width: int) -> Column:
    return transform(
        _shingle_starts(width),
        lambda start: concat_ws(" ", *_shingle_words_at(start, width)),
    )


def _sketch_items(items: DataFrame, threshold: Fraction, width: int) -> DataFrame:
    """Build one index ``entry`` per distinct item, with its shingles, sketch and the match counts a leak requires."""

    def max_missing(size: Column) -> Column:
        return floor(
            size.cast("long")
            * (threshold.denominator - threshold.numerator)
            / threshold.denominator
        )

    size = F.size("shingles")
    size_bound = F.pow(2, length(F.bin(size))) - 1
    hashes = transform(
        _shingle_starts(width), lambda start: xxhash64(*_shingle_words_at(start, width))
    )
    sketch = F.slice(
        array_sort(array_distinct(hashes)),
        1,
        (max_missing(size_bound) + EXTRA_SKETCH_VALUES).cast("int"),
    )
    return (
        _with_words(
            items.select("item_id", "text").where("item_id IS NOT NULL").distinct()
        )
        .where(F.size("words") >= width)
        .withColumn("shingles", array_distinct(_shingles(width)))
        .select(
            xxhash64("item_id", "text").alias("entry"),
            "item_id",
            "shingles",
            sketch.alias("sketch"),
        )
        .withColumns(
            {
                "n_needed": size - max_missing(size),
                "min_hits": F.size("sketch") - max_missing(size),
            }
        )
    )


def _find_candidates(
    texts: DataFrame, index: DataFrame, width: int, scratch: ScratchDir
) -> DataFrame:
    """Return ``(doc_id, entry)`` pairs whose sketches share enough values. Only matching values are shuffled."""
    max_hash = index.agg(F.max(array_max("sketch"))).first()[0]
    doc_hashes = (
        _with_words(texts)
        .select("doc_id", "words", explode(_shingle_starts(width)).alias("start"))
        .select(
            "doc_id", xxhash64(*_shingle_words_at(col("start"), width)).alias("value")
        )
        .where(col("value") <= lit(max_hash))
    )
    item_hashes = index.select("entry", "min_hits", explode("sketch").alias("value"))
    return (
        _join_index(doc_hashes, item_hashes, "value", scratch)
        .groupBy("doc_id", "entry", "min_hits")
        .agg(F.size(collect_set("value")).alias("n_hits"))
        .where("n_hits >= min_hits")
        .select("doc_id", "entry")
    )


def _count_shared_shingles(
    texts: DataFrame,
    candidates: DataFrame,
    index: DataFrame,
    width: int,
    scratch: ScratchDir,
) -> DataFrame:
    """Count the shingles that each candidate's item shares with each text under the candidate's ``doc_id``.

    The join is per shingle, so a document that quotes a whole benchmark is tokenized once, not once per item.
    A Bloom filter drops nearly all shingles that appear in no item before that shuffle.
    """
    keys = ["doc_id", "entry", "item_id", "n_needed", "n_shingles"]
    items = index.select(
        "entry",
        "item_id",
        "n_needed",
        F.size("shingles").alias("n_shingles"),
        "shingles",
    )
    item_shingles = _join_index(candidates, items, "entry", scratch).select(
        *keys, explode("shingles").alias("shingle")
    )
    # Exploding a named column instead would make Spark infer a filter that re-splits the text for every shingle.
    doc_shingles = (
        _with_words(semi_join_ids(texts, candidates))
        .select("doc_id", xxhash64("text").alias("version"), "words")
        .select(
            "doc_id",
            "version",
            explode(array_distinct(_shingles(width))).alias("shingle"),
        )
    )
    shingle_hash = xxhash64("shingle").alias("hash")
    item_hashes = index.select(explode("shingles").alias("shingle")).select(
        shingle_hash
    )
    prefiltered, _ = split_by_bloom_filter(
        doc_shingles.select("*", shingle_hash), item_hashes, "hash"
    )
    # Spark estimates an exploded table's size from its pre-explode rows, and would wrongly broadcast either side.
    shared = (
        prefiltered.drop("hash")
        .distinct()
        .join(item_shingles.hint("merge"), ["doc_id", "shingle"])
    )
    return shared.groupBy(*keys, "version").agg(
        count("*").cast("int").alias("n_shared")
    )


def _join_index(
    df: DataFrame, index: DataFrame, key: str, scratch: ScratchDir
) -> DataFrame:
    """Join with a projection of the index, broadcasting it if it is small and salting hot keys otherwise."""
    if can_broadcast(index):
        return df.join(broadcast(index), key)
    key_counts = df.groupBy(key).agg(count("*").alias("n_rows"))
    return salted_join(df, scratch.save(index.join(key_counts, key)), key)
