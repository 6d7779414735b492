"""Process the spend table's change feed: select the latest change per account and upsert it."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, greatest, struct

from spendstrata.config import VALUE_COLUMNS
from spendstrata.operators.scoring import Scorer
from spendstrata.operators.validation import is_valid, filter_rejected_rows
from spendstrata.sources.tables import VALUE_FIELDS

# The ordering columns precede the payload, so structs of these columns compare by recency.
_CHANGE_COLUMNS = ("effective_at", "restatement_id", "is_closed", *VALUE_COLUMNS)

LEDGER_SCHEMA = (
    "account_id bigint, in_source boolean, effective_at timestamp_ntz, restatement_id bigint, is_closed boolean, "
    + VALUE_FIELDS
)


def get_invalid_changes(changes: DataFrame) -> DataFrame:
    """Return non-closure changes with a null value or negative spend, deduplicated by ``restatement_id``."""
    return filter_rejected_rows(changes.where(~col("is_closed"))).dropDuplicates(
        ["restatement_id"]
    )


def get_valid_spend_changes(changes: DataFrame) -> DataFrame:
    """Return non-closure changes with valid spend, deduplicated by ``restatement_id``."""
    return changes.where(~col("is_closed") & is_valid()).dropDuplicates(
        ["restatement_id"]
    )


def latest_changes(changes: DataFrame) -> DataFrame:
    """Return each account's latest closure or valid restatement, by ``effective_at`` and then ``restatement_id``.

    The max aggregation is unaffected by duplicates and arrival order, including on a stream, and
    hot account keys are partially aggregated within each task.
    """
    return (
        changes.where(col("is_closed") | is_valid())
        .groupBy("account_id")
        .agg(F.max(struct(*_CHANGE_COLUMNS)).alias("latest"))
        .select("account_id", "latest.*")
    )


def as_ledger(spend: DataFrame) -> DataFrame:
    """Convert the spend table to a ledger by adding the metadata columns that ``apply_changes`` needs."""
    return spend.selectExpr(
        "account_id",
        "true AS in_source",
        "cast(NULL AS timestamp_ntz) AS effective_at",
        "bigint(NULL) AS restatement_id",
        "false AS is_closed",
        *VALUE_COLUMNS,
    )


def apply_changes(ledger: DataFrame, changes: DataFrame) -> DataFrame:
    """Upsert the output of ``latest_changes`` into a ledger, keeping the newer state of each account.

    Closed accounts are retained as tombstones, so a late-arriving older change cannot reopen
    them. The merge is idempotent.
    """
    existing = ledger.select(
        "account_id", "in_source", struct(*_CHANGE_COLUMNS).alias("held")
    )
    incoming = changes.select("account_id", struct(*_CHANGE_COLUMNS).alias("offered"))
    return (
        existing.join(incoming, "account_id", "full")
        .withColumn("state", greatest("held", "offered"))
        .select(
            "account_id", expr("coalesce(in_source, false) AS in_source"), "state.*"
        )
    )


def get_open_accounts(ledger: DataFrame) -> DataFrame:
    """Return the current spend of open accounts, with a ``change_kind`` of kept, updated or inserted."""
    change_kind = "CASE WHEN restatement_id IS NULL THEN 'kept' WHEN in_source THEN 'updated' ELSE 'inserted' END"
    return ledger.where("NOT is_closed").selectExpr(
        "account_id", *VALUE_COLUMNS, f"{change_kind} AS change_kind", "restatement_id"
    )


def score_changes(changes: DataFrame, scorer: Scorer) -> DataFrame:
    """Add each change's ``segment``, which is null for a closure."""
    return (
        scorer.score(changes)
        .withColumn("segment", expr("if(is_closed, NULL, segment)"))
        .drop("distance")
    )


def diff_labels(old_labels: DataFrame, new_labels: DataFrame) -> DataFrame:
    """Compare ``new_labels`` with the same accounts' ``old_labels``; a null new label marks a removal."""
    change_kind = """CASE WHEN old_segment IS NULL THEN 'added' WHEN new_segment IS NULL THEN 'removed'
                          WHEN old_segment = new_segment THEN 'same' ELSE 'moved' END"""
    return (
        new_labels.selectExpr("account_id", "segment AS new_segment")
        .join(
            old_labels.selectExpr("account_id", "segment AS old_segment"),
            "account_id",
            "left",
        )
        .where("old_segment IS NOT NULL OR new_segment IS NOT NULL")
        .selectExpr(
            "account_id", "old_segment", "new_segment", f"{change_kind} AS change_kind"
        )
    )
