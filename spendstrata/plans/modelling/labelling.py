"""Labelling stage: train the final K-Means model for each candidate k and assign accounts to clusters."""

from collections.abc import Iterable
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, expr, lit, sort_array, struct

from spendstrata.config import DEFAULTS, Settings
from spendstrata.errors import DataError
from spendstrata.operators.agreement import adjusted_rand_index, cross_counts
from spendstrata.operators.clustering.kmeans import (
    FitSpec,
    build_centroid_table,
    fit_kmeans,
)
from spendstrata.operators.clustering.points import Points
from spendstrata.operators.scaling import Scaler, fit_scaler
from spendstrata.operators.scoring import collect_centres, with_nearest_centre
from spendstrata.operators.validation import require_same_accounts
from spendstrata.plans.inputs import (
    MANUAL_LABEL_COLUMNS,
    load_export_lines,
    load_manual_labels,
    valid_accounts,
)
from spendstrata.plans.intake.loading import write_ingested
from spendstrata.plans.modelling.preparation import (
    PreparedFeatures,
    load_or_prepare_features,
)
from spendstrata.session import checkpoint_frame, run_concurrently
from spendstrata.sources.small import collect_small
from spendstrata.sources.workspace import Workspace

MODELS_OUTPUT = "models"
LABELLED_OUTPUT = "labelled_accounts"


@dataclass(frozen=True)
class FinalModels:
    """K-Means ``centroids`` for several values of k, with the scaler that defines their feature space."""

    scaler: Scaler
    centroids: DataFrame

    @classmethod
    def fit(
        cls, scaled: DataFrame, scaler: Scaler, settings: Settings = DEFAULTS
    ) -> "FinalModels":
        with Points.of(scaled) as points:
            models = fit_kmeans(
                points,
                [FitSpec(k, settings.seed) for k in settings.candidate_ks],
                settings,
            )
        return cls(scaler, build_centroid_table(scaled.sparkSession, models))

    @classmethod
    def train(cls, accounts: DataFrame, settings: Settings = DEFAULTS) -> "FinalModels":
        """Fit a scaler on raw spend, then fit the models on the scaled features."""
        scaler = fit_scaler(accounts)
        return cls.fit(scaler.transform(accounts), scaler, settings)

    @classmethod
    def load(cls, workspace: Workspace, name: str = MODELS_OUTPUT) -> "FinalModels":
        table = workspace.read(name)
        features, n_accounts, means, stddevs = table.first().scaler
        return cls(
            Scaler(tuple(features), n_accounts, tuple(means), tuple(stddevs)),
            table.drop("scaler"),
        )

    def save(self, workspace: Workspace, name: str = MODELS_OUTPUT) -> None:
        """Save the centroids and scaler in one table, so that they are always loaded together."""
        scaler = struct(
            lit(list(self.scaler.features)).alias("features"),
            lit(self.scaler.n_accounts).cast("bigint").alias("n_accounts"),
            lit(list(self.scaler.means)).alias("log_means"),
            lit(list(self.scaler.deviations)).alias("log_stds"),
        )
        workspace.write(name, self.centroids.withColumn("scaler", scaler))

    def label(self, accounts: DataFrame) -> DataFrame:
        """Add one ``cluster_k<k>`` column per model to rows of raw spend."""
        centres_by_k = collect_centres(
            self.centroids.withColumnRenamed("cluster", "segment")
        )
        centres_by_column = {
            name: centres_by_k[k] for k, name in cluster_columns(centres_by_k).items()
        }
        labelled = with_nearest_centre(accounts, self.scaler, centres_by_column)
        return labelled.withColumns(
            {name: col(f"{name}.segment") for name in centres_by_column}
        )


def kmeans_final_models(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a model for each candidate k and save the centroids together with the scaler."""
    models = FinalModels.train(valid_accounts(spark, data_dir), settings)
    models.save(Workspace(spark, output_dir))
    return models.centroids


def label_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Train a model for each candidate k and add the cluster labels to the valid raw rows."""
    workspace = Workspace(spark, output_dir)
    accounts = valid_accounts(spark, data_dir)
    features = load_or_prepare_features(accounts, workspace)
    return write_labelled(
        accounts,
        features,
        FinalModels.fit(features.scaled, features.scaler, settings),
        workspace,
    )


def label_exported_accounts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Label the accounts in the depots' CSV exports with the saved models, training the models if missing."""
    workspace = Workspace(spark, output_dir)
    if not workspace.has(MODELS_OUTPUT):
        FinalModels.train(valid_accounts(spark, data_dir), settings).save(workspace)
    accepted = write_ingested(load_export_lines(spark, data_dir), workspace)
    return workspace.save(
        "labelled_exports", FinalModels.load(workspace).label(accepted)
    )


def fitted_versus_assigned(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cross-tabulate fitted clusters against the manual segments for the same k, and measure their agreement."""
    accounts = valid_accounts(spark, data_dir)
    models = FinalModels.train(
        accounts, replace(settings, candidate_ks=tuple(MANUAL_LABEL_COLUMNS))
    )
    stack_args = ", ".join(
        f"{k}, {name}, {MANUAL_LABEL_COLUMNS[k]}"
        for k, name in cluster_columns(MANUAL_LABEL_COLUMNS).items()
    )
    label_pairs = (
        models.label(accounts)
        .join(load_manual_labels(spark, data_dir), "account_id")
        .selectExpr(
            f"stack({len(MANUAL_LABEL_COLUMNS)}, {stack_args}) AS (k, cluster, segment)"
        )
    )
    counts = checkpoint_frame(cross_counts(label_pairs, "cluster", "segment", ["k"]))
    return (
        counts.join(adjusted_rand_index(counts, ["k"]), "k")
        .join(models.centroids.groupBy("k").agg(F.sum("inertia").alias("inertia")), "k")
        .selectExpr(
            "k",
            "left AS cluster",
            "right AS segment",
            "n AS n_accounts",
            "ari",
            "inertia",
        )
    )


def cluster_columns(ks: Iterable[int]) -> dict[int, str]:
    return {k: f"cluster_k{k}" for k in ks}


def write_labelled(
    accounts: DataFrame,
    features: PreparedFeatures,
    models: FinalModels,
    workspace: Workspace,
) -> DataFrame:
    """Save ``models``, which were fitted on ``features``, and write and validate ``labelled_accounts``."""
    labelled, _ = run_concurrently(
        workspace.spark,
        lambda: workspace.save(LABELLED_OUTPUT, models.label(accounts)),
        lambda: models.save(workspace),
    )
    run_concurrently(
        workspace.spark,
        lambda: require_same_accounts(
            labelled, features.scaled, ("valid raw rows", "scaled features")
        ),
        lambda: require_contiguous_labels(labelled, models),
    )
    return labelled


def require_contiguous_labels(labelled: DataFrame, models: FinalModels) -> None:
    """Require labels to be exactly 0 to k-1, allowing fewer only if each cluster consists of identical points."""
    is_zero_inertia = expr("sum(inertia) < 1e-9D * sum(n_accounts)")
    zero_inertia_by_k = dict(
        collect_small(models.centroids.groupBy("k").agg(is_zero_inertia))
    )
    columns = cluster_columns(zero_inertia_by_k)
    distinct_labels = labelled.agg(
        *(sort_array(collect_set(name)) for name in columns.values())
    ).first()
    for k, labels in zip(columns, distinct_labels):
        if labels != list(range(len(labels) if zero_inertia_by_k[k] else k)):
            raise DataError(
                f"{columns[k]} holds the labels {labels}, not 0 to {k - 1}."
            )
