"""Interpretation stage: name each segment, summarize its value and propose an action to test."""

from pyspark.sql import DataFrame, SparkSession

from spendstrata.operators import naming, profiles
from spendstrata.operators.profiles import SEGMENT_COLUMNS
from spendstrata.plans.inputs import load_manual_members
from spendstrata.sources.workspace import Workspace

LEADING_COLUMNS = ("first_feature", "second_feature", "majority_channel")


def _characterize_members(members: DataFrame) -> DataFrame:
    return naming.characterize_segments(profiles.segment_sums(members))


def interpret_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Name each segment after its channel and top categories, and write the sales implications."""
    named_segments = write_interpretation(
        _characterize_members(load_manual_members(spark, data_dir)),
        Workspace(spark, output_dir),
    )
    return named_segments.select(
        *SEGMENT_COLUMNS,
        "segment_name",
        "n_accounts",
        *LEADING_COLUMNS,
        "majority_pct",
        "total_mean_spend",
        "spend_level"
    )


def write_interpretation(characterized: DataFrame, workspace: Workspace) -> DataFrame:
    """Write ``named_segments`` and ``segment_narratives``, and return ``named_segments``."""
    named_segments = workspace.save("named_segments", characterized)
    text_columns = ("segment_name", "interpretation", "implication", "hypothesis")
    workspace.write(
        "segment_narratives",
        naming.with_narratives(named_segments).select(*SEGMENT_COLUMNS, *text_columns),
    )
    return named_segments


def segment_action_hypotheses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose one commercial action to test per segment."""
    narratives = naming.with_narratives(
        _characterize_members(load_manual_members(spark, data_dir))
    )
    return narratives.select(
        *SEGMENT_COLUMNS,
        "n_accounts",
        "pct",
        *LEADING_COLUMNS,
        "action_code",
        "hypothesis"
    )


def segment_value_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's top two categories and its value relative to the other segments."""
    return naming.value_statements(
        _characterize_members(load_manual_members(spark, data_dir))
    )
