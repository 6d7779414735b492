"""Feature preparation stage: build the scaled feature table used by all models."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendstrata.config import FEATURES
from spendstrata.operators.quality import fingerprint
from spendstrata.operators.scaling import Scaler, fit_scaler, require_standardized
from spendstrata.operators.validation import require_columns, filter_valid_rows
from spendstrata.plans.inputs import (
    load_checked_spend,
    load_export_lines,
    valid_accounts,
)
from spendstrata.plans.intake.loading import quarantine_accounts, write_ingested
from spendstrata.session import memoize, run_concurrently
from spendstrata.sources import user_csv
from spendstrata.sources.workspace import Workspace


@dataclass(frozen=True)
class PreparedFeatures:
    """Saved scaled features, the fitted scaler, and the fingerprint of the source accounts."""

    scaled: DataFrame
    scaler: Scaler
    fingerprint: str


def scaler_parameters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit the scaler and save its parameters as a table, so new data can be scaled consistently."""
    return Workspace(spark, output_dir).save(
        "scaler", fit_scaler(valid_accounts(spark, data_dir)).to_frame(spark)
    )


def prepare_scaled_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Log-transform and standardize raw spend into a validated feature table, quarantining invalid rows."""
    workspace = Workspace(spark, output_dir)
    raw = load_checked_spend(spark, data_dir)
    features, _ = run_concurrently(
        spark,
        lambda: load_or_prepare_features(filter_valid_rows(raw), workspace),
        lambda: quarantine_accounts(raw, workspace),
    )
    return features.scaled


def prepare_csv_by_header(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse CSV lines using each file's header, allowing decimals, and add scaled features as ``z_<name>``."""
    workspace = Workspace(spark, output_dir)
    accepted = write_ingested(
        load_export_lines(spark, data_dir), workspace, strict, user_csv.classify_lines
    )
    return workspace.save(
        "scaled_lines", fit_scaler(accepted).transform(accepted, into="z_{}")
    )


def load_or_prepare_features(
    accounts: DataFrame, workspace: Workspace
) -> PreparedFeatures:
    """Load the saved scaled features for valid ``accounts``, computing them first if missing or stale."""
    get_fingerprint = memoize(
        lambda: f"{fingerprint(accounts).first().fingerprint:015x}"
    )
    workspace.run_stage(
        "preparation", get_fingerprint, lambda stage: _write_prepared(accounts, stage)
    )
    scaler = Scaler.from_frame(workspace.read("feature_scaler"))
    return PreparedFeatures(
        workspace.read("scaled_features"), scaler, get_fingerprint()
    )


def _write_prepared(accounts: DataFrame, workspace: Workspace) -> None:
    columns = ("account_id", *FEATURES)
    scaler = fit_scaler(accounts)
    workspace.write_all(
        scaled_features=scaler.transform(accounts).select(*columns),
        feature_scaler=scaler.to_frame(workspace.spark),
    )
    saved_features = workspace.spark.read.parquet(workspace.location("scaled_features"))
    require_standardized(require_columns(saved_features, columns))
