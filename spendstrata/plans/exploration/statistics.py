"""Jobs that each return one table of spend distribution statistics for the valid accounts."""

from pyspark.sql import DataFrame, SparkSession

from spendstrata.operators import covariance, distributions, outliers
from spendstrata.operators.scaling import fit_scaler
from spendstrata.plans.inputs import load_spend_statistics, valid_accounts
from spendstrata.session import run_concurrently


def spend_histograms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of each spend category, before and after the log transform."""
    return distributions.histograms(load_spend_statistics(spark, data_dir))


def spend_density_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return smoothed density curves of each spend category, before and after the log transform."""
    return distributions.density_curves(load_spend_statistics(spark, data_dir))


def pair_bins_by_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return binned counts per channel for a pair plot of all spend categories."""
    return distributions.pair_bins(load_spend_statistics(spark, data_dir))


def describe_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of the log-transformed and the standardized features."""
    return distributions.describe_stages(load_spend_statistics(spark, data_dir))


def skew_before_after_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each category's skewness before and after the log transform."""
    return distributions.skew_reduction(load_spend_statistics(spark, data_dir))


def spend_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairwise correlations of the spend categories, flagging strongly correlated pairs."""
    return covariance.correlation_pairs(
        spark, load_spend_statistics(spark, data_dir).covariance()
    )


def box_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics of each spend category, raw and scaled."""
    statistics = load_spend_statistics(spark, data_dir)
    raw_stats, scaler = run_concurrently(
        spark,
        lambda: outliers.box_plot_statistics(statistics),
        lambda: fit_scaler(statistics.accounts),
    )
    return raw_stats.unionByName(outliers.box_plot_statistics(statistics, scaler))


def iqr_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact quartiles, IQR fences and outlier counts for each spend category."""
    return outliers.outlier_summary(load_spend_statistics(spark, data_dir))


def approx_iqr_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return IQR fences from approximate quartiles, with the exact number of values outside them."""
    return outliers.estimated_fences(valid_accounts(spark, data_dir)).drop("median")


def outlier_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every account and category with spend outside the IQR fences, to identify bulk buyers."""
    return outliers.find_outliers(load_spend_statistics(spark, data_dir))


def scaled_outlier_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return outliers after the log transform and scaling, flagging those that are also raw spend outliers."""
    statistics = load_spend_statistics(spark, data_dir)
    _, scaler = run_concurrently(
        spark, statistics.quartiles, lambda: fit_scaler(statistics.accounts)
    )
    return outliers.find_scaled_outliers(statistics, scaler)
