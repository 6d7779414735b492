"""Toxicity scoring with bag-of-subwords embeddings, which generalise to unseen misspellings through shared n-grams.

Spark takes a bounded sample of labelled texts, counts the words containing each subword per class, selects
the vocabulary from those counts and builds the bags. The model (see ``subwords``) is then trained in
NumPy and broadcast, and scoring runs in one pass without a shuffle.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, desc, lit, ln, xxhash64

from spendstrata.llm.batches import Columns, broadcast, map_texts, apply_text_udf
from spendstrata.llm.joins import join_texts
from spendstrata.llm.ragged import HashLookup
from spendstrata.llm.scratch import ScratchDir, scratch_tables
from spendstrata.llm.subwords import SubwordBags, SubwordModel, Subwords, SubwordTrainer
from spendstrata.sources.small import collect_arrow

# A subword gets an embedding only if a likelihood-ratio test (G-test) rejects independence from the label at 1%.
MIN_EVIDENCE = 6.63

# Roughly the subword count of a sentence or two: a discriminative subword can outweigh that many others in the mean.
EMBEDDING_SCALE = 300

# Texts expand to several subwords per byte, so training uses smaller batches than scoring.
TRAINING_SLICE_BYTES = 1 << 20


def fit_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    sample_documents: int = 4_000,
    max_subwords: int = 4_096,
    trainer: SubwordTrainer = SubwordTrainer(),
) -> SubwordModel:
    """Train on the full text of at most ``sample_documents`` documents per class in ``labels(doc_id, toxic)``.

    The two limits bound what is collected to the driver: one row per sampled text, each with at most
    ``max_subwords`` entries. Labels other than 0 and 1, and labels with no matching document, are ignored.
    Labels are deduplicated by id, and an id is toxic if any of its labels is. If a class is missing, the model
    predicts the smoothed fraction of toxic labels for every text, which is 1/3 when there are no labels.
    """
    with scratch_tables(documents) as scratch:
        sample = _sample_per_class(documents, labels, sample_documents, scratch)
        partial_counts = map_texts(
            sample,
            _class_counts,
            "hash long, n_clean long, n_toxic long",
            TRAINING_SLICE_BYTES,
        )
        counts = scratch.save(
            partial_counts.groupBy("hash").agg(
                F.sum("n_clean").alias("a"), F.sum("n_toxic").alias("b")
            )
        )
        hashes, scales = _select_vocabulary(counts, max_subwords)
        schema = "toxic int, subwords array<int>, shares array<float>, doc_id long"
        bags = map_texts(
            sample,
            partial(_subword_frequencies, HashLookup(hashes)),
            schema,
            TRAINING_SLICE_BYTES,
        )
        training_data = collect_arrow(bags, 2 * sample_documents).sort_by("doc_id")
    subwords, frequencies = (
        training_data[name].combine_chunks() for name in ("subwords", "shares")
    )
    coo_arrays = (
        subwords.value_parent_indices(),
        subwords.flatten().cast(pa.int64()),
        frequencies.flatten(),
    )
    return trainer.fit(
        hashes,
        scales,
        SubwordBags(*(array.to_numpy() for array in coo_arrays)),
        training_data["toxic"].to_numpy(),
    )


def score_toxicity(documents: DataFrame, model: SubwordModel) -> DataFrame:
    """Return ``(doc_id, score)`` for every row.

    Scores range from 0 to 1, depend only on the row's full text and assume equal class priors. A null or
    empty text is scored from the model's bias alone. Duplicate rows and rows with a null id are scored
    normally, and empty input returns an empty result.
    """
    broadcast_model = broadcast(model)
    predictions = apply_text_udf(
        lambda texts: {"score": broadcast_model.value.probabilities(texts)},
        "score double",
    )
    return documents.select("doc_id", predictions["score"].alias("score"))


def _sample_per_class(
    documents: DataFrame, labels: DataFrame, n_per_class: int, scratch: ScratchDir
) -> DataFrame:
    """Take a stratified sample by id hash before joining the texts, to avoid shuffling unsampled texts."""
    valid_labels = (
        labels.select("doc_id", col("toxic").try_cast("int").alias("toxic"))
        .where("toxic IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.max("toxic").alias("toxic"))
        .join(documents.select("doc_id").distinct(), "doc_id")
    )
    clean, toxic = (
        valid_labels.where(col("toxic") == label)
        .orderBy(xxhash64("doc_id"))
        .limit(n_per_class)
        for label in (0, 1)
    )
    texts = join_texts(
        documents.select("doc_id", "text"), scratch.save(clean.union(toxic))
    )
    deduplicated = texts.groupBy("doc_id", "toxic").agg(F.max("text").alias("text"))
    return scratch.save(
        deduplicated.repartition(documents.sparkSession.sparkContext.defaultParallelism)
    )


def _class_counts(batch: pa.RecordBatch) -> Columns:
    """Count subwords per class over each text's distinct words, so every form of a stem counts but repeats do not."""
    subwords = Subwords.of(batch["text"])
    labels = batch["toxic"].to_numpy()
    encoded = pc.dictionary_encode(subwords.hashes.view(np.int64))
    n_clean, n_toxic = (
        np.bincount(
            encoded.indices, subwords.texts_per_word(labels == label)[subwords.owners]
        ).astype(np.int64)
        for label in (0, 1)
    )
    return {"hash": encoded.dictionary, "n_clean": n_clean, "n_toxic": n_toxic}


def _select_vocabulary(
    counts: DataFrame, max_subwords: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes and embedding scales of the most discriminative subwords, ranked by G statistic."""
    n_clean, n_toxic = (
        total or 0 for total in counts.agg(F.sum("a"), F.sum("b")).first()
    )
    toxic_rate = (n_toxic + 1) / (n_clean + n_toxic + 2)
    clean_col = col("a")
    toxic_col = col("b")
    terms = (
        (clean_col, (clean_col + toxic_col) * (1 - toxic_rate)),
        (toxic_col, (clean_col + toxic_col) * toxic_rate),
    )
    g_statistic = 2 * sum(
        coalesce(observed * ln(observed / expected), lit(0))
        for observed, expected in terms
    )
    log_odds = ln(toxic_col / toxic_rate + 1) - ln(clean_col / (1 - toxic_rate) + 1)
    candidates = counts.select(
        "hash", g_statistic.alias("evidence"), log_odds.alias("log_odds")
    )
    top_subwords = (
        candidates.where(col("evidence") > MIN_EVIDENCE)
        .orderBy(desc("evidence"), "hash")
        .limit(max_subwords)
    )
    hashes, g_statistic, log_odds = (
        column.to_numpy() for column in top_subwords.toArrow().columns
    )
    return hashes, EMBEDDING_SCALE * np.abs(log_odds) * np.sqrt(
        g_statistic / g_statistic.max(initial=1)
    )


def _subword_frequencies(vocabulary: HashLookup, batch: pa.RecordBatch) -> Columns:
    subwords = Subwords.of(batch["text"])
    bags = subwords.bags(vocabulary.positions(subwords.hashes))
    offsets = np.searchsorted(bags.texts, np.arange(len(batch) + 1))
    return {
        "doc_id": batch["doc_id"],
        "toxic": batch["toxic"],
        "subwords": pa.LargeListArray.from_arrays(offsets, bags.subwords),
        "shares": pa.LargeListArray.from_arrays(
            offsets, bags.amounts / subwords.sums()[bags.texts]
        ),
    }
