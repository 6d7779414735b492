"""Retraining on restated spend while keeping segment IDs stable for downstream users."""

from dataclasses import replace
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, col, create_map, lit

from spendstrata.config import DEFAULTS, Settings
from spendstrata.operators import restatements
from spendstrata.operators.agreement import (
    adjusted_rand_index,
    best_matching,
    cross_counts,
)
from spendstrata.operators.validation import ACCOUNT_COLUMNS
from spendstrata.plans.modelling.labelling import (
    LABELLED_OUTPUT,
    MODELS_OUTPUT,
    FinalModels,
    cluster_columns,
    label_accounts,
)
from spendstrata.session import checkpoint_frame, run_concurrently
from spendstrata.sources.small import collect_small
from spendstrata.sources.tables import read_table
from spendstrata.sources.workspace import Workspace

RETRAINED_MODELS = "retrained_models"
RETRAINED_ACCOUNTS = "retrained_accounts"


def retrain_and_match_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Retrain on the restated accounts, map new clusters to the saved segment IDs and report label changes.

    The mapping maximizes the number of accounts that keep their segment ID. The original models and labels
    are created first if missing, and are otherwise left unchanged.
    """
    workspace = Workspace(spark, output_dir)
    if not (workspace.has(MODELS_OUTPUT) and workspace.has(LABELLED_OUTPUT)):
        label_accounts(spark, data_dir, workspace.root, settings=settings)
    old_labelled = workspace.read(LABELLED_OUTPUT)
    columns = cluster_columns(
        sorted(
            {row.k for row in collect_small(workspace.read(MODELS_OUTPUT).select("k"))}
        )
    )

    latest_changes = restatements.latest_changes(
        read_table(spark, data_dir, "spend_restatements")
    )
    ledger = restatements.apply_changes(
        restatements.as_ledger(old_labelled), latest_changes
    )
    restated = checkpoint_frame(
        restatements.get_open_accounts(ledger).select(*ACCOUNT_COLUMNS)
    )
    if restated.isEmpty():
        models = FinalModels.load(workspace)
    else:
        models = FinalModels.train(
            restated, replace(settings, candidate_ks=tuple(columns))
        )
    new_labelled = models.label(restated)

    stack_args = ", ".join(
        f"{k}, old.{name}, new.{name}" for k, name in columns.items()
    )
    label_pairs = old_labelled.alias("old").join(
        new_labelled.alias("new"), "account_id", "full"
    )
    label_pairs = checkpoint_frame(
        label_pairs.selectExpr(
            "account_id",
            f"stack({len(columns)}, {stack_args}) AS (k, old_cluster, cluster)",
        )
    )
    counts = checkpoint_frame(
        cross_counts(label_pairs, "old_cluster", "cluster", ["k"])
    )
    contingency_by_k = {k: np.zeros((k, k), np.int64) for k in columns}
    for k, old_cluster, new_cluster, n in collect_small(counts):
        contingency_by_k[k][old_cluster, new_cluster] = n
    cluster_mapping = create_map(
        *chain.from_iterable(
            (lit(k), lit(best_matching(matrix)))
            for k, matrix in contingency_by_k.items()
        )
    )
    matched_cluster = cluster_mapping[col("k")][col("cluster")]

    renumbered = replace(
        models, centroids=models.centroids.withColumn("cluster", matched_cluster)
    )
    relabelled = new_labelled.withColumns(
        {name: cluster_mapping[k][col(name)] for k, name in columns.items()}
    )
    run_concurrently(
        spark,
        lambda: renumbered.save(workspace, RETRAINED_MODELS),
        lambda: workspace.write(RETRAINED_ACCOUNTS, relabelled),
    )
    change_kind = """CASE WHEN old_cluster IS NULL THEN 'added' WHEN new_cluster IS NULL THEN 'removed'
                          WHEN old_cluster = new_cluster THEN 'same' ELSE 'moved' END AS change_kind"""
    # Safe to broadcast: one row per k.
    persistence = broadcast(adjusted_rand_index(counts, ["k"]).where("n_accounts >= 2"))
    return (
        label_pairs.withColumn("new_cluster", matched_cluster)
        .join(persistence, "k", "left")
        .selectExpr(
            "k",
            "account_id",
            "old_cluster",
            "new_cluster",
            change_kind,
            "ari AS persistence_ari",
        )
    )
