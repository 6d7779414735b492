"""Year-on-year trends: segment migration, cluster persistence and feature drift."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lag, when

from spendstrata.functions.statistics import MEAN, POPULATION_STD
from spendstrata.operators.agreement import adjusted_rand_index, cross_counts
from spendstrata.operators.invoices import CENTS_COLUMNS, SPEND_FROM_CENTS
from spendstrata.operators.ordering import with_cumulative_shares
from spendstrata.operators.reshape import aggregate_features, value_counts
from spendstrata.operators.scaling import Scaler
from spendstrata.session import checkpoint_frame


def year_on_year_counts(labelled: DataFrame, label_col: str) -> DataFrame:
    """Cross-tabulate the previous year's label (left) against the current one (right) by ``invoice_year``."""
    account_window = Window.partitionBy("account_id").orderBy("invoice_year")
    is_consecutive = lag("invoice_year").over(account_window) == col("invoice_year") - 1
    with_previous = labelled.withColumn(
        "previous", when(is_consecutive, lag(label_col).over(account_window))
    )
    return cross_counts(with_previous, "previous", label_col, ["invoice_year"])


def count_segment_migrations(labelled: DataFrame) -> DataFrame:
    """Count segment transitions between consecutive years, including accounts whose segment is unchanged."""
    from_segment_total = F.sum("n").over(Window.partitionBy("invoice_year", "left"))
    return year_on_year_counts(labelled, "segment").select(
        col("invoice_year").alias("to_year"),
        col("left").alias("from_segment"),
        col("right").alias("to_segment"),
        col("n").alias("n_accounts"),
        (col("n") / from_segment_total).alias("from_share"),
    )


def measure_cluster_persistence(labelled: DataFrame) -> DataFrame:
    """Compute the adjusted Rand index between the clusters of consecutive years that share at least two accounts."""
    agreement = adjusted_rand_index(
        year_on_year_counts(labelled, "cluster"), ["invoice_year"]
    )
    return agreement.where("n_accounts >= 2").selectExpr(
        "invoice_year", "ari AS persistence_ari"
    )


def feature_drift(
    annual_spend: DataFrame, accounts: DataFrame, scaler: Scaler
) -> DataFrame:
    """Measure the drift of ``annual_spend`` from the ``accounts`` the scaler was fitted on, per year and feature."""
    valid_spend = checkpoint_frame(
        annual_spend.where("is_valid").select("invoice_year", *CENTS_COLUMNS)
    )
    moments = aggregate_features(
        scaler.transform(valid_spend, SPEND_FROM_CENTS),
        scaler.features,
        ["invoice_year"],
        n_accounts="count(*)",
        mean_z=MEAN,
        std_z=POPULATION_STD,
    )
    observed = value_counts(
        valid_spend, CENTS_COLUMNS, ["invoice_year"]
    ).withColumnRenamed("n", "observed")
    baseline = value_counts(accounts, scaler.features).selectExpr(
        "feature_no", "value * 100L AS value", "n AS fitted"
    )
    counts = checkpoint_frame(
        observed.unionByName(baseline, allowMissingColumns=True).fillna(
            0, ["observed", "fitted"]
        )
    )
    return moments.join(_ks_distances(counts), ["invoice_year", "feature_no"]).drop(
        "feature_no"
    )


def _ks_distances(counts: DataFrame) -> DataFrame:
    """Compute the Kolmogorov-Smirnov distance between each year's amounts and the baseline (``fitted``).

    A year's empirical CDF is constant between its observed values, so the largest difference occurs at or
    just below one of them. The baseline CDF is therefore computed once rather than once per year.
    """
    baseline_cdf = with_cumulative_shares(counts, ["feature_no"], "fitted").where(
        "observed > 0"
    )
    cdfs = with_cumulative_shares(
        checkpoint_frame(baseline_cdf), ["invoice_year", "feature_no"], "observed"
    )
    cdf_diff_sql = "greatest(abs(observed_through - fitted_through), abs(observed_below - fitted_below))"
    return cdfs.groupBy("invoice_year", "feature_no").agg(
        expr(f"max({cdf_diff_sql}) AS ks_distance")
    )
