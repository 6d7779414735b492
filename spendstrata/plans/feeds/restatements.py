"""Jobs that apply the change feed to stored tables. They write only changed rows and are safe to rerun."""

from pyspark.sql import DataFrame, SparkSession

from spendstrata.operators import restatements
from spendstrata.plans.inputs import (
    load_raw_spend,
    get_or_create_scorer,
    valid_accounts,
)
from spendstrata.session import checkpoint_frame, run_concurrently
from spendstrata.sources.incremental import KeyedTable
from spendstrata.sources.tables import read_table
from spendstrata.sources.workspace import Workspace


def merge_spend_restatements(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the change feed into a stored copy of the spend table: upsert restated accounts, remove closed ones."""
    workspace = Workspace(spark, output_dir)
    feed = read_table(spark, data_dir, "spend_restatements")
    ledger = KeyedTable(
        workspace, "spend_ledger", restatements.LEDGER_SCHEMA, ["account_id"]
    )
    latest_changes, *_ = run_concurrently(
        spark,
        lambda: checkpoint_frame(restatements.latest_changes(feed)),
        lambda: ledger.start_with(
            restatements.as_ledger(load_raw_spend(spark, data_dir))
        ),
        lambda: workspace.write(
            "unusable_restatements", restatements.get_invalid_changes(feed)
        ),
    )
    ledger.upsert(
        restatements.apply_changes(ledger.look_up(latest_changes), latest_changes)
    )
    return restatements.get_open_accounts(ledger.read())


def relabel_restated_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rescore only the restated accounts without refitting, upsert their labels and report segment changes."""
    workspace = Workspace(spark, output_dir)
    feed = read_table(spark, data_dir, "spend_restatements")
    scorer = get_or_create_scorer(workspace, data_dir)
    original = scorer.score(valid_accounts(spark, data_dir)).select(
        "account_id", "segment"
    )
    rescored = restatements.score_changes(
        restatements.latest_changes(feed), scorer
    ).select("account_id", "segment")
    labels = _label_table(workspace)
    labels.start_with(original)
    return restatements.diff_labels(original, labels.upsert(rescored))


def load_current_labels(workspace: Workspace) -> DataFrame:
    """Load ``(account_id, segment)`` for all open accounts, as maintained by ``relabel_restated_accounts``."""
    return _label_table(workspace).read().where("segment IS NOT NULL")


def _label_table(workspace: Workspace) -> KeyedTable:
    return KeyedTable(
        workspace, "account_labels", "account_id bigint, segment int", ["account_id"]
    )
