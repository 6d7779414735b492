"""Jobs that load, snapshot and validate spend tables."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendstrata.errors import DataError
from spendstrata.operators.orders import spend_by_part_type, with_customer_context
from spendstrata.operators.validation import (
    filter_rejected_rows,
    filter_valid_rows,
    with_validation_status,
)
from spendstrata.plans.inputs import (
    load_checked_spend,
    load_export_lines,
    load_raw_spend,
)
from spendstrata.session import cached, run_concurrently
from spendstrata.sources import exports
from spendstrata.sources.tables import read_table
from spendstrata.sources.workspace import Workspace


def snapshot_raw_spend(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the raw spend table as CSV files with headers, then read the snapshot back."""
    raw = load_raw_spend(spark, data_dir)
    snapshot_dir = Workspace(spark, output_dir).write(
        "raw_snapshot", raw, format="csv", header=True
    )
    return exports.read_snapshot(spark, snapshot_dir, raw.schema)


def ingest_spend_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Parse the depots' CSV exports into typed rows, quarantining invalid lines and lines from invalid files."""
    return write_ingested(
        load_export_lines(spark, data_dir), Workspace(spark, output_dir), strict
    )


def write_ingested(
    lines: DataFrame,
    workspace: Workspace,
    strict: bool = False,
    classify: Callable[[DataFrame], DataFrame] = exports.classify_lines,
) -> DataFrame:
    """Write ``ingested_spend`` and ``rejected_lines`` and return the former; if ``strict``, raise on any rejection."""
    with cached(classify(lines)) as classified:
        _quarantine(
            "rejected_lines", exports.rejected_lines(classified), workspace, strict
        )
        return workspace.save(
            "ingested_spend", exports.select_accepted_lines(classified)
        )


def spend_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each CSV export has a valid header, and count its lines by outcome."""
    return exports.audit_files(load_export_lines(spark, data_dir))


def validate_spend_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    strict: bool = False,
) -> DataFrame:
    """Validate the spend table: reject rows with nulls or negative spend, and warn about zeros."""
    workspace = Workspace(spark, output_dir)
    raw = load_checked_spend(spark, data_dir)
    quarantine_accounts(raw, workspace, strict)
    workspace.write("valid_accounts", filter_valid_rows(raw))
    return with_validation_status(raw).select(
        "account_id", "status", "missing_columns", "negative_columns", "zero_columns"
    )


def quarantine_accounts(
    raw: DataFrame, workspace: Workspace, strict: bool = False
) -> None:
    """Write rows with nulls or negative spend to ``rejected_accounts``; if ``strict``, raise on any rejection."""
    _quarantine("rejected_accounts", filter_rejected_rows(raw), workspace, strict)


def order_spend_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot order lines into a spend table with one row per customer and one column per part type."""
    table_names = ("lineitem", "orders", "part", "customer", "nation", "region")
    lineitem, orders, part, *dimensions = run_concurrently(
        spark, *(partial(read_table, spark, data_dir, name) for name in table_names)
    )
    return with_customer_context(
        spend_by_part_type(lineitem, orders, part), *dimensions
    )


def _quarantine(
    name: str, rejected: DataFrame, workspace: Workspace, strict: bool
) -> None:
    saved = workspace.save(name, rejected)
    if strict and (n_rejected := saved.count()):
        raise DataError(
            f"{n_rejected} rows were rejected. They are listed with reasons in {workspace.location(name)}."
        )
