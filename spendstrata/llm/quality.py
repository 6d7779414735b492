"""Quality filtering: two fixed rules, and robust outlier detection among documents of the same language and source.

Each text is mapped to a feature vector of transformed statistics. The distribution of its peer group is estimated
by minimum covariance determinant (see ``robust``), which is robust to low-quality texts in the group. A text with
a large Mahalanobis distance is rejected. No threshold is set on any single statistic.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    expr,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    sqrt,
    struct,
    to_json,
    when,
    xxhash64,
)

from spendstrata.llm.batches import Columns, apply_text_udf
from spendstrata.llm.probability import chi2_cutoff
from spendstrata.llm.ragged import (
    HashLookup,
    to_bytes_and_offsets,
    mix64,
    row_numbers,
    row_sums,
)
from spendstrata.llm.robust import RobustCovariance
from spendstrata.llm.scratch import scratch_tables
from spendstrata.llm.words import (
    CAPITAL,
    DIGIT,
    OTHER,
    Words,
    classify_bytes,
    is_continuation,
    is_space,
)
from spendstrata.operators.joins import join_lookup

SYMBOLS = b"#*$%&|<>"
REPEAT_WINDOW = 5
MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20

BASE_COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
COUNTS = (*BASE_COUNTS, "n_lines", "n_capitals", "n_digits", "n_signs")

# Per feature: the SQL expression for its variance-stabilized statistic, and a lower bound on its scale.
FEATURES = {
    "word_length": ("ln(word_chars / n_words)", 0.05),
    "line_length": ("ln(n_words / n_lines)", 0.5),
    "symbols": ("asin(sqrt(n_symbols / word_chars))", 0.025),
    "signs": ("asin(sqrt(n_signs / word_chars))", 0.04),
    "capitals": ("asin(sqrt(n_capitals / word_chars))", 0.05),
    "digits": ("asin(sqrt(n_digits / word_chars))", 0.1),
    "dup_lines": ("asin(sqrt(n_dup_lines / n_lines))", 0.15),
    "repeat_words": ("asin(sqrt(n_repeat_words / n_words))", 0.15),
}

# Texts with fewer words than this have noisier statistics, so their squared distance is scaled down proportionally.
SMOOTHING_WORDS = 30


def evaluate_quality(
    documents: DataFrame,
    peer_columns: tuple[str, ...] = ("lang", "source"),
    false_positive_rate: float = 1e-5,
    min_peers: int = 100,
    support_fraction: float = 0.75,
) -> DataFrame:
    """Return ``doc_id``, the ``COUNTS``, ``base_failed``, ``distance`` and ``kept`` for every row.

    ``base_failed`` flags texts with under ``MIN_WORDS`` words or over ``MAX_REPEAT_PERCENT`` repeated words. These are
    rejected, have a null distance and are excluded from model fitting. Any other text is rejected if the p-value of
    its distance under a multivariate normal is below ``false_positive_rate``. Groups smaller than ``min_peers`` fall
    back to coarser groups by dropping ``peer_columns`` from the end. If the whole table is too small, the distance
    is null and the text is kept.

    A null text is treated as empty, and a null in ``peer_columns`` as a distinct value. Duplicate rows and rows
    with a null id are each counted and evaluated. Empty input gives an empty result.
    """
    estimator = RobustCovariance(
        FEATURES, [min_scale for _, min_scale in FEATURES.values()], support_fraction
    )
    counts = apply_text_udf(
        text_statistics, ", ".join(f"{name} long" for name in COUNTS)
    )
    base_failed = expr(
        f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
    )
    features = {
        name: expr(f"if(base_failed, NULL, {statistic})")
        for name, (statistic, _) in FEATURES.items()
    }
    groups = array(
        *(
            _group_key(peer_columns[:depth])
            for depth in range(len(peer_columns), -1, -1)
        )
    )
    with scratch_tables(documents) as scratch:
        features_df = scratch.save(
            documents.select("doc_id", groups.alias("groups"), counts.alias("counts"))
            .select("doc_id", "groups", "counts.*", col("groups")[0].alias("peers"))
            .withColumn("base_failed", base_failed)
            .withColumns({**features, "row_no": monotonically_increasing_id()})
        )
        training_df = features_df.where("NOT base_failed").select(
            explode("groups").alias("group"), "row_no", *FEATURES
        )
        peer_models = scratch.save(
            _most_specific_models(
                features_df, estimator.fit(training_df, min_peers, scratch)
            )
        )
        distance = sqrt(
            estimator.squared_distance()
            * least(col("n_words") / SMOOTHING_WORDS, lit(1.0))
        )
        is_inlier = coalesce(
            col("distance") <= chi2_cutoff(false_positive_rate, len(FEATURES)) ** 0.5,
            lit(True),
        )
        return scratch.keep(
            join_lookup(features_df, peer_models, ["peers"], n_rows="n_rows")
            .select("doc_id", *COUNTS, "base_failed", distance.alias("distance"))
            .withColumn("kept", ~col("base_failed") & is_inlier)
        )


def text_statistics(texts: pa.Array) -> Columns:
    """Count each text's words, split on ASCII whitespace, and their characters by class.

    ``n_lines`` counts non-blank lines, and ``n_dup_lines`` those that duplicate an earlier line. ``n_repeat_words``
    counts words in a window of ``REPEAT_WINDOW`` words that occurs more than once in the text. ``n_signs`` counts
    characters that are neither letters nor digits.
    """
    data, offsets = to_bytes_and_offsets(texts)
    in_word = ~is_space(data)
    words = Words.where(in_word, data, offsets)
    lines = Words.where(data != ord("\n"), data, offsets)
    is_character = in_word & ~is_continuation(data)
    kinds = classify_bytes(data)

    has_word = np.searchsorted(words.starts, lines.starts) < np.searchsorted(
        words.starts, lines.ends
    )
    is_duplicate = np.ones(len(has_word), bool)
    is_duplicate[
        np.unique(
            _salt_hashes_by_text(lines.hashes(), lines.offsets), return_index=True
        )[1]
    ] = False

    shingles = _salt_hashes_by_text(*words.shingles(REPEAT_WINDOW))
    sorted_shingles = np.sort(shingles)
    is_repeated = (
        HashLookup(
            sorted_shingles[1:][sorted_shingles[1:] == sorted_shingles[:-1]]
        ).positions(shingles)
        >= 0
    )
    in_repeat = np.zeros(len(words.starts), bool)
    in_repeat[
        words.windows(REPEAT_WINDOW)[0][is_repeated, None] + np.arange(REPEAT_WINDOW)
    ] = True

    return {
        "n_words": words.counts,
        "word_chars": np.diff(offsets) - row_sums(~is_character, offsets),
        "n_symbols": row_sums(
            np.logical_or.reduce([data == symbol for symbol in SYMBOLS]), offsets
        ),
        "n_dup_lines": row_sums(has_word & is_duplicate, lines.offsets),
        "n_repeat_words": row_sums(in_repeat, words.offsets),
        "n_lines": row_sums(has_word, lines.offsets),
        "n_capitals": row_sums(is_character & (kinds == CAPITAL), offsets),
        "n_digits": row_sums(is_character & (kinds == DIGIT), offsets),
        "n_signs": row_sums(is_character & (kinds == OTHER), offsets),
    }


def _most_specific_models(features_df: DataFrame, models: DataFrame) -> DataFrame:
    """For each ``peers`` key, return the first available model among its ``groups``, or nulls if there is none."""
    candidates = (
        features_df.groupBy("peers", "groups")
        .count()
        .select("*", posexplode("groups").alias("depth", "group"))
    )
    model = min_by(
        struct("centre", "whitening"), when(col("centre").isNotNull(), col("depth"))
    )
    return (
        join_lookup(
            candidates, models.select("group", "centre", "whitening"), ["group"]
        )
        .groupBy("peers", col("count").alias("n_rows"))
        .agg(model.alias("model"))
        .select("peers", "n_rows", "model.*")
    )


def _salt_hashes_by_text(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Salt hashes with their row index so that they match only within the same text."""
    return (
        hashes ^ mix64(np.arange(len(offsets), dtype=np.uint64))[row_numbers(offsets)]
    )


def _group_key(columns: tuple[str, ...]) -> Column:
    return xxhash64(
        to_json(array(lit(""), *(col(name).cast("string") for name in columns)))
    )
