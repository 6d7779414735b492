"""Data quality checks for the spend table and its labels."""

from pyspark.sql import DataFrame, SparkSession

from spendstrata.operators import quality
from spendstrata.plans.inputs import (
    MANUAL_LABEL_COLUMNS,
    load_manual_labels,
    load_raw_spend,
    valid_accounts,
)


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each raw column's missing, distinct, negative and zero values."""
    return quality.profile_columns(load_raw_spend(spark, data_dir))


def approx_column_distincts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each column's distinct count per region and overall, without shuffling the values."""
    return quality.estimate_distincts(load_raw_spend(spark, data_dir), "region_code")


def duplicate_spend_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the accounts whose codes and spend values duplicate those of an account with a lower ID."""
    return quality.find_duplicate_accounts(load_raw_spend(spark, data_dir))


def data_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw table's overall data quality status and issue counts."""
    return quality.quality_summary(load_raw_spend(spark, data_dir))


def channel_region_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the accounts per channel and per region."""
    return quality.code_counts(load_raw_spend(spark, data_dir))


def segment_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that valid accounts and manual labels match one to one, and that labels range from 0 to k-1."""
    return quality.label_coverage(
        valid_accounts(spark, data_dir),
        load_manual_labels(spark, data_dir),
        list(MANUAL_LABEL_COLUMNS),
    )


def feature_fingerprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint the model input, so that saved results can be matched to their data."""
    return quality.fingerprint(valid_accounts(spark, data_dir))
