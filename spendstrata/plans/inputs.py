"""Input table loaders shared across jobs."""

from pyspark.sql import DataFrame, SparkSession

from spendstrata.config import SCORING_K
from spendstrata.operators.frequencies import SpendStatistics
from spendstrata.operators.invoices import usable_lines
from spendstrata.operators.profiles import to_segment_members
from spendstrata.operators.scaling import Scaler, fit_scaler, standardize
from spendstrata.operators.scoring import Scorer
from spendstrata.operators.validation import (
    ACCOUNT_COLUMNS,
    require_columns,
    filter_valid_rows,
)
from spendstrata.session import run_concurrently
from spendstrata.sources.exports import drop_byte_order_mark
from spendstrata.sources.tables import read_with_inferred_schema, read_table
from spendstrata.sources.workspace import Workspace

# Manual label columns in account_segments, keyed by number of segments.
MANUAL_LABEL_COLUMNS = {2: "segment_k2", 3: "segment_k3", 4: "segment_k4"}


def load_raw_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_spend")


def load_checked_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the spend table with its stored schema, validating column names and order."""
    return require_columns(
        read_with_inferred_schema(spark, data_dir, "account_spend"), ACCOUNT_COLUMNS
    )


def valid_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return filter_valid_rows(load_raw_spend(spark, data_dir))


def load_scaled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the valid accounts with their features log-transformed and standardized."""
    return standardize(valid_accounts(spark, data_dir))


def load_spend_statistics(spark: SparkSession, data_dir: str) -> SpendStatistics:
    return SpendStatistics(valid_accounts(spark, data_dir))


def load_manual_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_segments")


def load_manual_segments(spark: SparkSession, data_dir: str, k: int) -> DataFrame:
    """Load ``(account_id, segment)`` for accounts with a non-null manual label for ``k``."""
    labels = load_manual_labels(spark, data_dir).selectExpr(
        "account_id", f"{MANUAL_LABEL_COLUMNS[k]} AS segment"
    )
    return labels.where("segment IS NOT NULL")


def labelled_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inner join the valid accounts with their manual labels."""
    return valid_accounts(spark, data_dir).join(
        load_manual_labels(spark, data_dir), "account_id"
    )


def load_manual_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load one row per valid account and manual segmentation in which it has a label."""
    return to_segment_members(labelled_accounts(spark, data_dir), MANUAL_LABEL_COLUMNS)


def load_export_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the lines of the depots' CSV exports as ``(file_name, line_no, raw_line)``."""
    return drop_byte_order_mark(read_table(spark, data_dir, "spend_file_lines"))


def load_valid_invoice_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return usable_lines(read_table(spark, data_dir, "invoice_lines"))


def load_prototypes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "segment_prototypes")


def get_or_create_scaler(workspace: Workspace, data_dir: str) -> Scaler:
    """Load the saved scaler, fitting it on the first run, so that later runs scale new data consistently."""
    spark = workspace.spark
    return Scaler.from_frame(
        workspace.read_or_save(
            "fixed_scaler",
            lambda: fit_scaler(valid_accounts(spark, data_dir)).to_frame(spark),
        )
    )


def get_or_create_scorer(workspace: Workspace, data_dir: str) -> Scorer:
    """Build a scorer from the scaler and prototypes saved on the job's first run."""
    scaler, prototypes = run_concurrently(
        workspace.spark,
        lambda: get_or_create_scaler(workspace, data_dir),
        lambda: workspace.read_or_save(
            "fixed_baskets", lambda: load_prototypes(workspace.spark, data_dir)
        ),
    )
    return Scorer.from_baskets(scaler, prototypes, SCORING_K)
