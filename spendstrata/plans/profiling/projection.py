"""Projection stage: project accounts onto the first two principal components of the scaled features."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from spendstrata.functions.columns import channel_name
from spendstrata.operators.joins import unmatched_accounts
from spendstrata.operators.profiles import to_segment_members
from spendstrata.operators.projection import (
    COMPONENTS,
    Projection,
    count_score_bins,
    fit_projection,
    with_score_bins,
)
from spendstrata.operators.scaling import Scaler, fit_scaler
from spendstrata.plans.inputs import (
    MANUAL_LABEL_COLUMNS,
    load_manual_labels,
    valid_accounts,
)
from spendstrata.session import run_concurrently
from spendstrata.sources.workspace import Workspace


def project_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's two principal component scores with its segment labels and channel."""
    workspace = Workspace(spark, output_dir)
    accounts = valid_accounts(spark, data_dir)
    labels = load_manual_labels(spark, data_dir)
    run_concurrently(
        spark,
        lambda: workspace.write(
            "unmatched_accounts",
            unmatched_accounts(accounts, labels, ("features", "labels")),
        ),
        lambda: write_projection(
            accounts.join(labels, "account_id", "left"),
            MANUAL_LABEL_COLUMNS,
            *_fit_scaler_and_projection(accounts),
            workspace
        ),
    )
    return workspace.read("projection_scores").drop("channel_code")


def write_projection(
    labelled: DataFrame,
    label_columns: Mapping[int, str],
    scaler: Scaler,
    projection: Projection,
    workspace: Workspace,
) -> None:
    """Write the PCA loadings, and each account's scores with its labels and channel."""
    scores = projection.with_scores(scaler.transform(labelled)).select(
        "account_id",
        *COMPONENTS,
        *label_columns.values(),
        "channel_code",
        channel_name().alias("channel_name")
    )
    workspace.write_all(
        projection_scores=scores,
        projection_loadings=projection.loadings(workspace.spark),
    )


def pca_loadings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the loadings and explained variance ratios of the first two principal components."""
    return fit_projection(valid_accounts(spark, data_dir)).loadings(spark)


def pca_scatter_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts per score bin, segment and channel for the PCA scatter plot."""
    accounts = valid_accounts(spark, data_dir)
    scaler, projection = _fit_scaler_and_projection(accounts)
    binned = with_score_bins(projection.with_scores(scaler.transform(accounts)))
    return count_score_bins(
        to_segment_members(
            binned.join(load_manual_labels(spark, data_dir), "account_id"),
            MANUAL_LABEL_COLUMNS,
        )
    )


def _fit_scaler_and_projection(accounts: DataFrame) -> tuple[Scaler, Projection]:
    return tuple(
        run_concurrently(
            accounts.sparkSession,
            lambda: fit_scaler(accounts),
            lambda: fit_projection(accounts),
        )
    )
