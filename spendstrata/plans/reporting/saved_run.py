"""Jobs that use the fitted segments in an output directory. The pipeline runs only if no saved run exists."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendstrata.config import FEATURES, Settings
from spendstrata.operators import naming
from spendstrata.operators.clustering.stability import require_complete_summary
from spendstrata.operators.projection import COMPONENTS
from spendstrata.operators.scaling import require_standardized
from spendstrata.operators.validation import require_same_accounts
from spendstrata.plans.inputs import load_checked_spend, valid_accounts
from spendstrata.plans.modelling.decision import DECISION_OUTPUT
from spendstrata.plans.modelling.labelling import (
    LABELLED_OUTPUT,
    MODELS_OUTPUT,
    FinalModels,
    require_contiguous_labels,
)
from spendstrata.plans.profiling.profiles import saved_profiles
from spendstrata.plans.reporting.fitted import FittedSegments
from spendstrata.plans.reporting.full_run import (
    DESCRIPTIVE_STAGES,
    SegmentationPipeline,
)
from spendstrata.session import run_concurrently
from spendstrata.sources.small import create_small_df
from spendstrata.sources.workspace import Workspace

FITTED_OUTPUTS = (DECISION_OUTPUT, MODELS_OUTPUT, LABELLED_OUTPUT, "stability_summary")

REPORT_SCHEMA = (
    "cluster int, feature string, selected_k int, segment_name string, centroid double, n_accounts bigint, pct double, "
    "mean_spend double, median_spend double, eta_squared double, mean_pc1 double, mean_pc2 double"
)
AUDIT_SCHEMA = (
    "k int, silhouette double, seed_mean_ari double, bootstrap_mean_ari double, seed_pass boolean, "
    "bootstrap_pass boolean, stable_candidates array<int>, selected_k int, random_seed int, n_starts int, "
    "preparation string, environment string, n_labelled bigint, n_changed bigint"
)


def profile_saved_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the size, mean spend and median spend of each fitted segment for every candidate k."""
    segments = _load_or_fit_segments(data_dir, Workspace(spark, output_dir))
    segments.profile()
    return saved_profiles(segments.workspace)


def project_saved_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each account's scores on the two principal components, with its cluster label and channel."""
    segments = _load_or_fit_segments(data_dir, Workspace(spark, output_dir))
    segments.project()
    cluster = col(segments.label_columns[segments.k]).alias("cluster")
    return segments.workspace.read("projection_scores").select(
        "account_id", *COMPONENTS, cluster, "channel_name"
    )


def name_saved_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each selected segment's name, interpretation, sales implication and hypothesis to test."""
    segments = _load_or_fit_segments(data_dir, Workspace(spark, output_dir))
    segments.name()
    named_df = naming.with_narratives(
        segments.workspace.read("named_segments").where(f"k = {segments.k}")
    )
    return named_df.selectExpr(
        "segment AS cluster",
        "segment_name",
        "interpretation",
        "implication",
        "hypothesis",
    )


def report_saved_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the report on the fitted segments, and return its metrics per cluster and spend category."""
    workspace = Workspace(spark, output_dir)
    segments = _load_or_fit_segments(data_dir, workspace)
    if not all(map(workspace.adopt_stage, DESCRIPTIVE_STAGES)):
        SegmentationPipeline(
            load_checked_spend(spark, data_dir), workspace, _restore_settings(segments)
        ).describe()
    segments.describe()
    report = segments.report()
    section = report["segmentation"]
    selected_k = report["conclusion"]["k"]
    eta_squared = {row["feature"]: row["eta_squared"] for row in section["separation"]}
    rows = [
        (
            seg["segment"],
            feature,
            selected_k,
            seg["name"],
            centroid,
            seg["size"],
            seg["pct"],
        )
        + (
            seg["mean"][feature],
            seg["median"][feature],
            eta_squared[feature],
            pos["mean_pc1"],
            pos["mean_pc2"],
        )
        for seg, pos in zip(
            section["segments"], section["cluster_positions"], strict=True
        )
        for feature, centroid in zip(FEATURES, pos["centroid"], strict=True)
    ]
    return create_small_df(spark, rows, REPORT_SCHEMA)


def audit_saved_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate a saved run, report its model selection metrics, and count the labels that change on retraining.

    The pipeline runs only if no saved run exists. An existing run is not modified, and fails the audit if incomplete.
    """
    workspace = Workspace(spark, output_dir)
    if not any(map(workspace.has, FITTED_OUTPUTS)):
        SegmentationPipeline(load_checked_spend(spark, data_dir), workspace).run()
    segments = _load_validated_segments(workspace)
    run_metadata = segments.checked_report()["reproducibility"]
    settings = _restore_settings(segments)
    counts, *_ = run_concurrently(
        spark,
        lambda: _compare_with_retrained(
            segments, valid_accounts(spark, data_dir), settings
        ),
        lambda: require_standardized(workspace.read("scaled_features")),
        lambda: require_contiguous_labels(segments.labelled, segments.models()),
        lambda: require_complete_summary(
            workspace.read("stability_summary"), settings.candidate_ks
        ),
    )
    metric_keys = (
        "k",
        "silhouette",
        "seed_mean_ari",
        "bootstrap_mean_ari",
        "seed_pass",
        "bootstrap_pass",
    )
    run_values = (
        segments.decision["stable_candidates"],
        *(
            run_metadata[name]
            for name in ("selected_k", "random_seed", "n_starts", "preparation")
        ),
        ", ".join(
            f"{name} {version}" for name, version in run_metadata["environment"].items()
        ),
    )
    rows = [
        (*map(row.get, metric_keys), *run_values, *counts[row["k"]])
        for row in segments.decision["candidates"]
    ]
    return create_small_df(spark, rows, AUDIT_SCHEMA)


def _load_or_fit_segments(data_dir: str, workspace: Workspace) -> FittedSegments:
    if not all(map(workspace.has, FITTED_OUTPUTS)):
        SegmentationPipeline(
            load_checked_spend(workspace.spark, data_dir), workspace
        ).run()
    return _load_validated_segments(workspace)


def _load_validated_segments(workspace: Workspace) -> FittedSegments:
    segments = FittedSegments(workspace)
    require_same_accounts(
        workspace.read("scaled_features"),
        segments.labelled,
        ("saved features", "saved labels"),
    )
    return segments


def _restore_settings(segments: FittedSegments) -> Settings:
    saved_settings = segments.decision["settings"].items()
    return Settings(
        **{
            name: tuple(value) if isinstance(value, list) else value
            for name, value in saved_settings
        }
    )


def _compare_with_retrained(
    segments: FittedSegments, accounts: DataFrame, settings: Settings
) -> dict[int, list[int]]:
    """For each k, count saved labels and accounts whose label changes on retraining or is missing on one side."""
    retrained_df = FinalModels.train(accounts, settings).label(accounts)
    joined_df = segments.labelled.alias("saved").join(
        retrained_df.alias("again"), "account_id", "full"
    )
    count_exprs = (
        f"array(count(saved.{name}), count_if(saved.{name} IS DISTINCT FROM again.{name}))"
        for name in segments.label_columns.values()
    )
    return dict(zip(segments.label_columns, joined_df.selectExpr(*count_exprs).first()))
