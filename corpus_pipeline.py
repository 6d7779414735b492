"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir`` is the
directory of the other tables. All stages but the last preserve the input columns. Edge-case rows are handled
as documented by the stage's operator, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from spendstrata.llm.byte_pairs import vocabulary_file
from spendstrata.llm.decontamination import drop_leaks
from spendstrata.llm.language import fit_languages, filter_identified_languages
from spendstrata.llm.near_duplicates import drop_near_duplicates
from spendstrata.llm.packing import pack_documents
from spendstrata.llm.queries import (
    END_OF_DOCUMENT_ID,
    LANGUAGE_VOCABULARY,
    PACKING_TOKENIZER,
)
from spendstrata.llm.scratch import materialize
from spendstrata.llm.secret_scan import redact_secrets
from spendstrata.sources.tables import read_table


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on ``lang``, and drop texts that are null, have no letters or have no clear match."""
    return filter_identified_languages(
        docs, fit_languages(docs, vocabulary_file(LANGUAGE_VOCABULARY))
    )


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents linked by 80% five-word shingle overlap, keeping one row per group (the smallest id)."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain 80% of an item in the ``benchmark`` table."""
    return drop_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars`` where the text changed."""
    return redact_secrets(
        docs, length_column="n_chars" if "n_chars" in docs.columns else None
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack into 4,096-token sequences; return one row per chunk with its token ids and their checksum."""
    packed_df = pack_documents(
        docs, vocabulary_file(PACKING_TOKENIZER), END_OF_DOCUMENT_ID
    )
    return packed_df.withColumn("ids_crc32", crc32("ids"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table, materializing each result in the shared directory."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
