"""Jobs that process the billing feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from spendstrata.config import DEFAULTS, FEATURES, SCORING_K, Settings
from spendstrata.operators import history, invoices, trends
from spendstrata.operators.clustering.grouped import cluster_groups
from spendstrata.operators.joins import join_lookup
from spendstrata.operators.scaling import fit_scaler, standardize_within
from spendstrata.operators.scoring import Scorer
from spendstrata.plans.inputs import (
    MANUAL_LABEL_COLUMNS,
    load_manual_labels,
    load_manual_segments,
    load_prototypes,
    load_valid_invoice_lines,
    valid_accounts,
)
from spendstrata.session import checkpoint_frame
from spendstrata.sources.tables import read_table
from spendstrata.sources.workspace import Workspace

# The year covered by the account_spend table.
BASE_YEAR = 2023


def annual_spend_from_invoices(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the wide table of each account's spend per year, quarantining invalid lines."""
    workspace = Workspace(spark, output_dir)
    lines = read_table(spark, data_dir, "invoice_lines")
    annual_spend = invoices.annual_spend(invoices.usable_lines(lines))
    workspace.write_all(
        annual_spend=annual_spend,
        unusable_invoice_lines=invoices.get_rejected_lines(lines),
    )
    return workspace.read("annual_spend")


def _load_yearly_spend(spark: SparkSession, data_dir: str) -> DataFrame:
    return invoices.as_spend_rows(
        invoices.annual_spend(load_valid_invoice_lines(spark, data_dir))
    )


def invoice_year_clusters(
    spark: SparkSession, data_dir: str, *, k: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Cluster each year's invoiced spend independently and measure cluster persistence across years."""
    scaled = standardize_within(
        checkpoint_frame(_load_yearly_spend(spark, data_dir)), "invoice_year"
    )
    labelled = checkpoint_frame(
        cluster_groups(scaled, "invoice_year", k, settings=settings).drop("inertia")
    )
    joined = join_lookup(
        labelled,
        checkpoint_frame(trends.measure_cluster_persistence(labelled)),
        ["invoice_year"],
    )
    return joined.select("account_id", "invoice_year", "cluster", "persistence_ari")


def yearly_segment_migration(
    spark: SparkSession, data_dir: str, *, base_year: int = BASE_YEAR
) -> DataFrame:
    """Count year-over-year account migrations between the fixed prototype segments."""
    accounts = valid_accounts(spark, data_dir)
    scorer = Scorer.from_baskets(
        fit_scaler(accounts), load_prototypes(spark, data_dir), SCORING_K
    )
    first_year = accounts.select(
        "account_id", lit(base_year).alias("invoice_year"), *FEATURES
    )
    later_years = _load_yearly_spend(spark, data_dir).where(
        col("invoice_year") > base_year
    )
    return trends.count_segment_migrations(
        scorer.score(first_year.unionByName(later_years))
    )


def yearly_feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure feature drift in each year's invoiced spend relative to the scaler's training data."""
    accounts = valid_accounts(spark, data_dir)
    annual_spend = invoices.annual_spend(load_valid_invoice_lines(spark, data_dir))
    return trends.feature_drift(annual_spend, accounts, fit_scaler(accounts))


def segment_seasonality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly spend seasonality per manual segment and category."""
    return invoices.seasonality(
        load_valid_invoice_lines(spark, data_dir),
        load_manual_segments(spark, data_dir, SCORING_K),
    )


def segment_order_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute order frequency per segment and identify the account with the most invoice lines."""
    return invoices.order_frequency(
        load_valid_invoice_lines(spark, data_dir),
        load_manual_labels(spark, data_dir),
        MANUAL_LABEL_COLUMNS,
    )


def segment_bundle_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the co-purchase lift of category pairs per segment, to evaluate potential bundles."""
    deliveries = invoices.filter_valid_deliveries(
        read_table(spark, data_dir, "invoice_lines")
    )
    return invoices.category_pair_lift(
        deliveries, load_manual_labels(spark, data_dir), MANUAL_LABEL_COLUMNS
    )


def revenue_by_segment_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write each account's segment history and attribute revenue to its segment at the time of sale."""
    workspace = Workspace(spark, output_dir)
    accounts = valid_accounts(spark, data_dir)
    scorer = Scorer.from_baskets(
        fit_scaler(accounts), load_prototypes(spark, data_dir), SCORING_K
    )
    periods = history.build_segment_history(
        accounts, read_table(spark, data_dir, "spend_restatements"), scorer
    )
    periods = workspace.save("segment_history", periods)
    lines = read_table(spark, data_dir, "invoice_lines")
    n_partitions = history.estimate_partition_count(lines, periods)
    revenue = history.monthly_revenue(
        invoices.usable_lines(lines.repartition(n_partitions, "line_id")),
        periods,
        n_partitions,
    )
    return workspace.save("monthly_segment_revenue", revenue)
