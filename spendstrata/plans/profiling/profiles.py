"""Profiling jobs for the manual segmentations, and the profiling stage shared by all segmentations."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendstrata.config import DEFAULTS, FEATURES
from spendstrata.operators import profiles
from spendstrata.operators.outliers import quartile_sketch
from spendstrata.operators.profiles import SEGMENT_COLUMNS
from spendstrata.plans.inputs import (
    MANUAL_LABEL_COLUMNS,
    load_manual_members,
    labelled_accounts,
)
from spendstrata.session import cached, checkpoint_frame, memoize
from spendstrata.sources.workspace import Workspace


def profile_segments(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return each segment's size, mean and median spend; also write feature separation, gaps and cross-tabs."""
    workspace = Workspace(spark, output_dir)
    with cached(labelled_accounts(spark, data_dir).drop("account_id")) as labelled:
        write_profiles(
            profiles.to_segment_members(labelled, MANUAL_LABEL_COLUMNS), workspace
        )
    return saved_profiles(workspace)


def saved_profiles(workspace: Workspace) -> DataFrame:
    """Join the segment sizes, means and medians saved by ``write_profiles`` into one table."""
    return (
        workspace.read("segment_sizes")
        .join(workspace.read("segment_means"), SEGMENT_COLUMNS)
        .join(workspace.read("segment_medians"), [*SEGMENT_COLUMNS, "feature"])
        .select(
            *SEGMENT_COLUMNS,
            "feature",
            "n_accounts",
            "pct",
            col("mean_spend").cast("double"),
            "median_spend"
        )
    )


def write_profiles(members: DataFrame, workspace: Workspace) -> None:
    workspace.write_all(**profile_table_builders(members))


def profile_table_builders(members: DataFrame) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each profile table. Only medians, separation and the shared sums scan ``members``."""
    get_sums = memoize(lambda: checkpoint_frame(profiles.segment_sums(members)))
    return {
        "segment_medians": lambda: profiles.segment_medians(members),
        "feature_separation": lambda: profiles.feature_separation(members),
        "segment_sums": get_sums,
        "segment_sizes": lambda: profiles.segment_sizes(get_sums()),
        "segment_means": lambda: profiles.segment_means(get_sums()),
        "high_low_gaps": lambda: profiles.high_low_gaps(
            profiles.segment_means(get_sums())
        ),
        "channel_crosstab": lambda: profiles.channel_crosstab(get_sums()),
        "region_crosstab": lambda: profiles.region_crosstab(get_sums()),
    }


def approx_segment_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each segment's median spend and quartiles in a single pass."""
    quartiles = quartile_sketch(
        load_manual_members(spark, data_dir), by=SEGMENT_COLUMNS
    )
    return quartiles.withColumnsRenamed({"q1": "p25", "q3": "p75"})


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the spend categories by how strongly they separate the segments."""
    return profiles.feature_separation(load_manual_members(spark, data_dir))


def high_low_spend_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down the gap between the highest- and lowest-spending segments by category."""
    return profiles.high_low_gaps(
        profiles.segment_means(
            profiles.segment_sums(load_manual_members(spark, data_dir))
        )
    )


def segment_channel_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate segments by sales channel and flag whether they only reproduce the channel split."""
    return profiles.channel_crosstab(
        profiles.segment_sums(load_manual_members(spark, data_dir), features=())
    )


def segment_region_crosstab(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-tabulate segments by sales region."""
    return profiles.region_crosstab(
        checkpoint_frame(
            profiles.segment_sums(load_manual_members(spark, data_dir), features=())
        )
    )


def secondary_segment_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down each k=2 segment by its k=3 labels and report each subgroup's spend."""
    return profiles.segment_breakdown(
        labelled_accounts(spark, data_dir),
        MANUAL_LABEL_COLUMNS[2],
        MANUAL_LABEL_COLUMNS[3],
    )


def top_accounts_per_segment(
    spark: SparkSession, data_dir: str, *, count: int = 100
) -> DataFrame:
    """Return the highest-value accounts in each segment."""
    return profiles.top_accounts(
        labelled_accounts(spark, data_dir), MANUAL_LABEL_COLUMNS, count
    )


def segment_spend_concentration(
    spark: SparkSession, data_dir: str, *, top_fraction: float = 0.1
) -> DataFrame:
    """Measure spend concentration to show whether a few high-spending accounts skew a segment's mean."""
    return profiles.spend_concentration(
        load_manual_members(spark, data_dir), top_fraction
    )


def segment_scatter_sample(
    spark: SparkSession, data_dir: str, *, count: int = 200, seed: int = DEFAULTS.seed
) -> DataFrame:
    """Draw a deterministic, equal-sized sample from each segment, with sample weights, for scatter plots."""
    sample = profiles.sample_segments(
        labelled_accounts(spark, data_dir), MANUAL_LABEL_COLUMNS, count, seed
    )
    return sample.select(
        "k", "account_id", "segment", "channel_code", *FEATURES, "weight"
    )
