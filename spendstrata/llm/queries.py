"""Queries that run each operator with production parameters on a data directory and flatten the output for auditing.

The tables are ``documents(doc_id, text, lang, source)``, ``labels(doc_id, toxic)`` and ``benchmark(item_id, text)``.
Vocabularies are loaded from ``tokenizer_dir``, which defaults to the directory set in ``TOKENIZER_DIR``.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    expr,
    lit,
    sha2,
    size,
    transform,
)

from spendstrata.llm.byte_pairs import vocabulary_file
from spendstrata.llm.decontamination import flag_leaks
from spendstrata.llm.language import fit_languages, identify_languages
from spendstrata.llm.minhash import Similarity
from spendstrata.llm.near_duplicates import near_duplicate_groups
from spendstrata.llm.packing import pack_documents
from spendstrata.llm.passages import remove_passages
from spendstrata.llm.quality import BASE_COUNTS, evaluate_quality
from spendstrata.llm.scratch import estimated_bytes
from spendstrata.llm.secret_scan import PATTERNS, RANDOM_KIND, find_secrets
from spendstrata.llm.sharding import assign_shards
from spendstrata.llm.token_counts import count_tokens
from spendstrata.llm.toxicity import fit_toxicity, score_toxicity
from spendstrata.sources.tables import read_table

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "byte_bpe_50k.json"
LANGUAGE_VOCABULARY = "byte_bpe_multi_50k.tiktoken"
END_OF_DOCUMENT_ID = 2
TOKEN_LIMIT = 1024
N_SHARDS = 8
NEAR_DUPLICATE_THRESHOLD = 0.85
MIN_SPLIT_BYTES = 4 << 20

# Brute-force DuckDB reference queries for two of the results.
NEAR_DUPLICATE_COMPONENTS_SQL = r"""
WITH RECURSIVE
words AS (
  SELECT doc_id, regexp_extract_all(
    translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+') AS w
  FROM documents),
shingles AS (
  SELECT DISTINCT doc_id,
    unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, greatest(len(w) - 3, 2))]) AS shingle
  FROM words WHERE len(w) > 0),
sizes AS (SELECT doc_id, count(shingle) AS n FROM documents LEFT JOIN shingles USING (doc_id) GROUP BY doc_id),
shared AS (
  SELECT a.doc_id AS a, b.doc_id AS b, count(*) AS n FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL),
links AS (
  SELECT a, b FROM shared JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
  WHERE 100 * shared.n >= 85 * (x.n + y.n - shared.n)),
reach(doc_id, other) AS (SELECT doc_id, doc_id FROM documents UNION SELECT doc_id, b FROM reach JOIN links ON a = other)
SELECT doc_id, n AS n_shingles, min(other) AS component_id, doc_id = min(other) AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""
BENCHMARK_LEAKS_SQL = r"""
WITH
words AS (
  SELECT is_item, id, regexp_extract_all(lower(text), '[\p{L}\p{M}\p{N}]+') AS w
  FROM (SELECT false, doc_id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)
    AS texts(is_item, id, text)),
shingles AS (
  SELECT DISTINCT is_item, id, unnest([array_to_string(w[i:i + 4], ' ') FOR i IN range(1, len(w) - 3)]) AS shingle
  FROM words),
items AS (SELECT id AS item_id, shingle, count(*) OVER (PARTITION BY id) AS n FROM shingles WHERE is_item),
leaks AS (
  SELECT id AS doc_id, item_id, count(*) / n AS containment FROM shingles JOIN items USING (shingle)
  WHERE NOT is_item GROUP BY id, item_id, n HAVING 5 * count(*) >= 4 * n)
SELECT doc_id, count(item_id) > 0 AS contaminated, count(item_id) AS n_items,
       coalesce(max(containment), 0) AS max_containment,
       coalesce(string_agg(item_id, ',' ORDER BY item_id), '') AS items
FROM documents LEFT JOIN leaks USING (doc_id) GROUP BY doc_id
"""


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into sequences of 4,096 tokens, and return each piece with a checksum of its token ids."""
    tokenizer = vocabulary_file(PACKING_TOKENIZER, tokenizer_dir)
    return pack_documents(
        read_table(spark, data_dir, "documents"), tokenizer, END_OF_DOCUMENT_ID
    ).select(
        "doc_id",
        "start",
        "length",
        crc32("ids").alias("ids_crc32"),
        "doc_tokens",
        "sequence_id",
        "offset",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, with a fifth of the labels held out from training."""
    labels = read_table(spark, data_dir, "labels")
    held_out = _in_fold(0, 5)
    model = fit_toxicity(
        read_table(spark, data_dir, "documents"), labels.where(~held_out)
    )
    return score_toxicity(_read_documents(spark, data_dir), model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        expr("int(score >= 0.5) AS predicted"),
    )


def balanced_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign all documents to eight shards balanced by byte size, with identical texts in the same shard."""
    checksum = crc32(coalesce("text", lit("")))
    return assign_shards(
        read_table(spark, data_dir, "documents"), N_SHARDS, text_crc32=checksum
    ).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'bytes' AS law",
        "shard",
        "slot",
        "CAST(NULL AS int) AS grown_shard",
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the connected components of documents whose five-word shingles have Jaccard similarity of at least 0.85."""
    return near_duplicate_groups(
        _read_documents(spark, data_dir), Similarity(NEAR_DUPLICATE_THRESHOLD)
    )


def deduplicated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove passages of 50 words or more that duplicate an earlier document or earlier text in the same document."""
    return remove_passages(_read_documents(spark, data_dir)).selectExpr(
        "doc_id",
        "repeated_words > 0 AS has_repeats",
        "repeated_words",
        "removed_words",
        "passages",
        "text",
    )


def document_token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count every document's tokens, and flag the documents that exceed a 1,024-token context window."""
    counts = count_tokens(
        _read_documents(spark, data_dir),
        vocabulary_file(COUNTING_TOKENIZER, tokenizer_dir),
    )
    return counts.withColumn("over_limit", col("n_tokens") > TOKEN_LIMIT)


def predicted_languages(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Predict every document's language, with a third of the documents held out from training."""
    documents = _read_documents(spark, data_dir)
    held_out = _in_fold(1, 3)
    model = fit_languages(
        documents.where(~held_out), vocabulary_file(LANGUAGE_VOCABULARY, tokenizer_dir)
    )
    return identify_languages(documents, model).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every document's secrets as ``kind:start:end``, with counts and a digest of the pattern matches."""

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    def count_spans(kind: str) -> Column:
        return (
            size(F.filter("spans", lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    digest = sha2(
        format_spans(F.filter("spans", lambda span: span.kind != RANDOM_KIND)), 256
    )
    return find_secrets(_read_documents(spark, data_dir), whole_matches=True).select(
        "doc_id",
        *map(count_spans, PATTERNS),
        digest.alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate every document's quality with the fixed rules and outlier detection by language and source."""
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id", *BASE_COUNTS, "base_failed", "kept", "distance"
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, list the benchmark items with at least 80% containment in it."""
    flagged = flag_leaks(
        _read_documents(spark, data_dir), read_table(spark, data_dir, "benchmark")
    )
    return flagged.withColumn(
        "items", concat_ws(",", col("leaks.item_id").cast("array<string>"))
    ).drop("leaks")


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table, repartitioning it if it is too small for Spark to split.

    Processing a text costs far more than shuffling it.
    """
    documents = read_table(spark, data_dir, "documents")
    n_cores = spark.sparkContext.defaultParallelism
    return (
        documents.repartition(n_cores)
        if estimated_bytes(documents) < n_cores * MIN_SPLIT_BYTES
        else documents
    )


def _in_fold(fold: int, n_folds: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)
