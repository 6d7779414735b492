"""Stages that write the exploratory analysis tables used before modelling."""

from pyspark.sql import DataFrame, SparkSession

from spendstrata.operators import covariance, distributions, outliers, quality
from spendstrata.operators.frequencies import SpendStatistics
from spendstrata.operators.scaling import Scaler
from spendstrata.plans.inputs import load_raw_spend, load_spend_statistics
from spendstrata.sources.workspace import Workspace


def explore_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the tables for the exploratory charts and return summary statistics per spend category."""
    workspace = Workspace(spark, output_dir)
    write_exploration(
        load_raw_spend(spark, data_dir),
        load_spend_statistics(spark, data_dir),
        workspace,
    )
    return workspace.read("feature_summary")


def diagnose_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report skewness, outliers and collinearity per spend category, without dropping rows or features."""
    workspace = Workspace(spark, output_dir)
    write_diagnosis(load_spend_statistics(spark, data_dir), workspace)
    return (
        workspace.read("skewness")
        .join(
            workspace.read("outliers").select("feature", "n_outliers"),
            "feature",
            "left",
        )
        .fillna(0, ["n_outliers"])
        .join(workspace.read("collinearity"), "feature")
    )


def write_exploration(
    raw: DataFrame, statistics: SpendStatistics, workspace: Workspace
) -> None:
    """Write data quality metrics for the raw table and spend distributions for the valid accounts."""
    workspace.write_all(
        feature_summary=lambda: distributions.feature_summary(statistics),
        histograms=lambda: distributions.histograms(statistics),
        box_statistics=lambda: outliers.box_plot_statistics(statistics),
        pair_bins=lambda: distributions.pair_bins(statistics),
        correlations=lambda: covariance.correlation_pairs(
            workspace.spark, statistics.covariance()
        ),
        data_quality=quality.quality_summary(raw),
        code_counts=quality.code_counts(raw),
        raw_features=statistics.accounts.select("account_id", *statistics.features),
    )


def write_diagnosis(statistics: SpendStatistics, workspace: Workspace) -> None:
    """Write skewness, outlier and collinearity diagnostics for raw spend."""
    workspace.write_all(
        skewness=lambda: distributions.skewness(statistics),
        outliers=lambda: outliers.outlier_summary(statistics),
        collinearity=lambda: covariance.compute_vif(
            workspace.spark, statistics.covariance()
        ),
    )


def write_transformation(
    statistics: SpendStatistics, scaler: Scaler, workspace: Workspace
) -> None:
    """Write tables showing the effect of the log transform and standardization on the features."""
    workspace.write_all(
        skew_reduction=lambda: distributions.skew_reduction(statistics),
        density_curves=lambda: distributions.density_curves(statistics),
        feature_statistics=lambda: distributions.describe_stages(statistics),
        scaled_box_statistics=lambda: outliers.box_plot_statistics(statistics, scaler),
    )
