"""Joins for skewed tables, where one key may have a third of the rows, and for tables of full document texts."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitmap_construct_agg,
    broadcast,
    ceil,
    coalesce,
    col,
    conv,
    desc,
    explode,
    floor,
    getbit,
    least,
    lit,
    pmod,
    sequence,
    sha2,
    substring,
    unhex,
    xxhash64,
)

from spendstrata.sources.small import can_broadcast

ROWS_PER_SALT = 1_000
MAX_SALTS = 4_096
MAX_SALTED_KEYS = 50_000

# The Bloom filter is built from Spark's fixed-size bitmaps and takes at most 32 MB.
BITS_PER_BITMAP = 1 << 15
MAX_BITMAPS = 1 << 13
BITS_PER_ID = 64


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, how: str = "inner"
) -> DataFrame:
    """Join ``rows`` with a materialized ``lookup`` whose ``n_rows`` column counts the ``rows`` with each ``key``.

    Rows with hot keys are salted by ``doc_id``, and their lookup entries are replicated for each salt. Only
    the list of hot keys is broadcast. All other keys are joined normally.
    """
    hot_keys = (
        lookup.where(col("n_rows") > ROWS_PER_SALT)
        .groupBy(key)
        .agg(
            least(ceil(F.max("n_rows") / ROWS_PER_SALT), lit(MAX_SALTS))
            .cast("int")
            .alias("n_salts")
        )
        .orderBy(desc("n_salts"), key)
        .limit(MAX_SALTED_KEYS)
    )
    n_salts = coalesce("n_salts", lit(1))

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(broadcast(hot_keys), key, "left")
            .withColumn("salt", salt)
            .drop("n_salts")
        )

    salted = add_salt(rows, pmod(F.hash("doc_id"), n_salts))
    return salted.join(
        add_salt(lookup, explode(sequence(lit(0), n_salts - 1))), [key, "salt"], how
    ).drop("salt")


def join_texts(texts: DataFrame, lookup: DataFrame, key: str = "doc_id") -> DataFrame:
    """Join full texts with a materialized lookup table on an id, avoiding a shuffle of unmatched texts.

    The lookup is broadcast if it is small enough. Otherwise the texts are prefiltered with a Bloom filter of its ids.
    """
    if can_broadcast(lookup):
        return texts.join(broadcast(lookup), key)
    candidates, _ = split_by_bloom_filter(texts, lookup, key)
    return candidates.join(lookup, key)


def semi_join_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents whose ``doc_id`` is in the materialized ``ids`` table, with their columns unchanged."""
    return _join_on_ids(documents, ids, "left_semi")


def anti_join_ids(documents: DataFrame, ids: DataFrame) -> DataFrame:
    """Return the documents that ``semi_join_ids`` excludes, including those with a null id."""
    return _join_on_ids(documents, ids, "left_anti")


def split_by_bloom_filter(
    rows: DataFrame, lookup: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches and non-matches of a materialized ``lookup``.

    Uses a single-hash Bloom filter with a false positive rate of about 1 in ``BITS_PER_ID``. Once the filter reaches
    its maximum size, that rate grows with the table, to a third at 100 million ids. There are no false negatives.
    """
    n_bitmaps = min(
        max(1, math.ceil(lookup.count() * BITS_PER_ID / BITS_PER_BITMAP)), MAX_BITMAPS
    )

    def get_bit_position(df: DataFrame) -> tuple[Column, Column]:
        position = pmod(
            xxhash64(df[key].cast("long")), lit(n_bitmaps * BITS_PER_BITMAP)
        )
        return floor(position / BITS_PER_BITMAP), position % BITS_PER_BITMAP

    # Repartition by bitmap before aggregating, or every task would shuffle a nearly empty copy of the whole filter.
    positions = (
        lookup.select(*get_bit_position(lookup))
        .toDF("number", "bit")
        .distinct()
        .repartition("number")
    )
    bitmaps = broadcast(
        positions.groupBy("number").agg(bitmap_construct_agg("bit").alias("bitmap"))
    )
    bitmap_idx, bit = get_bit_position(rows)
    byte = conv(
        F.hex(substring(bitmaps["bitmap"], (bit / 8).cast("int") + 1, 1)), 16, 10
    ).cast("int")
    might_contain = (bitmap_idx == bitmaps["number"]) & (
        getbit(byte, (bit % 8).cast("int")) == 1
    )
    return rows.join(bitmaps, might_contain, "left_semi"), rows.join(
        bitmaps, might_contain, "left_anti"
    )


def text_digest() -> Column:
    """Return a 128-bit hash of ``text``, treating null as the empty string."""
    return unhex(substring(sha2(coalesce("text", lit("")), 256), 1, 32))


def _join_on_ids(documents: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    lookup = ids.select(col("doc_id").alias("listed_id"))
    join_condition = documents["doc_id"] == lookup["listed_id"]
    if can_broadcast(lookup):
        return documents.join(broadcast(lookup), join_condition, how)
    candidates, unmatched = split_by_bloom_filter(documents, ids, "doc_id")
    joined = candidates.join(lookup.distinct(), join_condition, how)
    return joined.union(unmatched) if how == "left_anti" else joined
