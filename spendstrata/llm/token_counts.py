"""Exact per-document token counts, computed in one pass without a shuffle."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, lit, octet_length

from spendstrata.llm.batches import Columns, broadcast, apply_text_udf
from spendstrata.llm.byte_pairs import BytePairEncoder


def count_tokens(documents: DataFrame, tokenizer_file: str) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row, using byte-pair encoding (BPE).

    No tokens are added and there is no truncation or padding. A special token in the text counts as one token.
    Both counts are 0 for a null or empty text. Duplicate rows and rows with a null id are counted normally,
    and empty input returns an empty result. ``tokenizer_file`` is read only on the driver.
    """
    encoder = broadcast(BytePairEncoder(tokenizer_file))

    def count_batch_tokens(texts: pa.Array) -> Columns:
        return {"n_tokens": encoder.value.encode(texts).value_lengths()}

    return documents.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        apply_text_udf(count_batch_tokens, "n_tokens long")["n_tokens"].alias(
            "n_tokens"
        ),
    )
