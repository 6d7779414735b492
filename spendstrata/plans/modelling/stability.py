"""Jobs that measure segmentation stability across seeds, bootstrap samples and manual reviews."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from spendstrata.config import DEFAULTS, Settings
from spendstrata.operators import agreement
from spendstrata.operators.clustering import stability
from spendstrata.operators.clustering.kmeans import FitSpec, fit_kmeans
from spendstrata.operators.clustering.points import Points
from spendstrata.plans.inputs import load_scaled_accounts, valid_accounts
from spendstrata.session import checkpoint_frame
from spendstrata.sources.tables import read_table
from spendstrata.sources.workspace import Workspace


def _run_stability_checks(
    scaled: DataFrame, fit_pairs: list[tuple[FitSpec, FitSpec]], settings: Settings
) -> stability.StabilityRuns:
    with Points.of(scaled) as points:
        return stability.measure_stability(
            points,
            fit_kmeans(points, stability.distinct_fits(fit_pairs), settings),
            fit_pairs,
        )


def seed_stability(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute pairwise agreement between fits with different seeds for each candidate k."""
    return _run_stability_checks(
        load_scaled_accounts(spark, data_dir), stability.seed_pairs(settings), settings
    ).seeds


def bootstrap_resamples(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return how often each account is drawn in each deterministic bootstrap resample."""
    return stability.bootstrap_draws(
        valid_accounts(spark, data_dir), settings.n_bootstraps
    )


def bootstrap_stability(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Refit on each bootstrap resample and compare with the full fit on the out-of-bag accounts."""
    return _run_stability_checks(
        load_scaled_accounts(spark, data_dir),
        stability.bootstrap_pairs(settings),
        settings,
    ).bootstraps


def stability_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the seed and bootstrap checks for each candidate k and write a summary with pass/fail results."""
    fit_pairs = stability.seed_pairs(settings) + stability.bootstrap_pairs(settings)
    summary = stability.summarize_stability(
        _run_stability_checks(
            load_scaled_accounts(spark, data_dir), fit_pairs, settings
        ),
        settings,
    )
    validated_summary = stability.require_complete_summary(
        summary, settings.candidate_ks
    )
    return Workspace(spark, output_dir).save("stability_summary", validated_summary)


def account_label_confidence(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate confidence in each account's cluster label from the agreement of its out-of-bag refits."""
    with Points.of(load_scaled_accounts(spark, data_dir)) as points:
        models = fit_kmeans(
            points,
            stability.distinct_fits(stability.bootstrap_pairs(settings)),
            settings,
        )
        return checkpoint_frame(
            stability.membership_confidence(points, models, settings)
        )


def review_pair_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute pairwise agreement between manual review rounds with the same number of segments."""
    pair_scores = agreement.pairwise_agreement(
        read_table(spark, data_dir, "segment_reviews"), "k", "round_no", "pile"
    )
    return pair_scores.withColumnsRenamed({"first": "round_a", "second": "round_b"})


def review_agreement_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize manual review agreement per k, using the same stability threshold as the fitted segments."""
    threshold = settings.stability_threshold
    summary = agreement.summarize_agreement(
        review_pair_agreement(spark, data_dir), ["k"], threshold
    )
    return summary.withColumnRenamed("n_indexes", "n_pairs").withColumn(
        "is_stable", col("mean_ari") >= threshold
    )
