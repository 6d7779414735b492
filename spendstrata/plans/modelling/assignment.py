"""Jobs that assign accounts to predefined centres or evaluate existing segments."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, expr

from spendstrata.config import DEFAULTS, FEATURES, Settings
from spendstrata.functions.columns import double_fields
from spendstrata.operators import scoring
from spendstrata.operators.clustering.cells import build_cells
from spendstrata.operators.clustering.kmeans import fit_from_centres
from spendstrata.operators.clustering.points import Points
from spendstrata.operators.clustering.silhouette import compute_silhouettes
from spendstrata.operators.clustering.sweeps import map_labelings_to_k
from spendstrata.operators.profiles import (
    SEGMENT_COLUMNS,
    unpivot_labels,
    silhouette_summary,
)
from spendstrata.operators.scaling import fit_scaler
from spendstrata.plans.inputs import (
    MANUAL_LABEL_COLUMNS,
    load_manual_labels,
    labelled_accounts,
    load_prototypes,
    valid_accounts,
)
from spendstrata.session import checkpoint_frame
from spendstrata.sources.small import create_small_df

REFINED_SCHEMA = f"k int, segment int, n_rounds int, n_accounts bigint, inertia double, {double_fields(FEATURES)}"


def assign_nearest_prototype(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every account to the nearest prototype in each prototype set."""
    nearest = scoring.nearest_centres(
        *_load_scaled_accounts_and_prototypes(spark, data_dir)
    )
    return nearest.select("account_id", "k", "segment", "distance")


def boundary_accounts(
    spark: SparkSession, data_dir: str, *, min_ratio: float = 0.9
) -> DataFrame:
    """List the accounts that are almost equidistant from their two nearest prototypes."""
    scaled, prototypes = _load_scaled_accounts_and_prototypes(spark, data_dir)
    return scoring.filter_near_boundaries(
        scaled, scoring.collect_centres(prototypes), min_ratio
    )


def kmeans_from_prototypes(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit K-Means with the prototypes as initial centres, preserving their segment IDs."""
    scaled, prototypes = _load_scaled_accounts_and_prototypes(spark, data_dir)
    centres_by_k = scoring.collect_centres(prototypes)
    with Points.of(scaled) as points:
        models = fit_from_centres(
            points, [centres.vectors for centres in centres_by_k.values()], settings
        )
    rows = [
        (k, segment, model.n_iterations, size, inertia, *centre)
        for (k, centres), model in zip(centres_by_k.items(), models)
        for segment, size, inertia, centre in zip(
            centres.segments, model.sizes, model.cluster_inertias, model.centres
        )
    ]
    return create_small_df(spark, rows, REFINED_SCHEMA)


def fill_missing_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Propose the segment with the nearest centroid for each unlabelled account."""
    accounts = valid_accounts(spark, data_dir)
    scaled = fit_scaler(accounts).transform(
        accounts.join(load_manual_labels(spark, data_dir), "account_id", "left")
    )
    # A single aggregation averages labelled accounts into centroids and keeps unlabelled ones as separate rows.
    vectors = checkpoint_frame(
        unpivot_labels(scaled, MANUAL_LABEL_COLUMNS)
        .withColumn("account_id", expr("if(segment IS NULL, account_id, NULL)"))
        .groupBy(*SEGMENT_COLUMNS, "account_id")
        .agg(*(avg(name).alias(name) for name in FEATURES))
    )
    return scoring.nearest_centres(
        vectors.where("segment IS NULL"), vectors.where("segment IS NOT NULL")
    )


def silhouette_per_account(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's silhouette scores for its manually assigned segments."""
    with _manual_segment_silhouettes(spark, data_dir) as silhouettes:
        return checkpoint_frame(silhouettes)


def silhouette_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the manual segmentations by mean silhouette score and identify poorly separated segments."""
    with _manual_segment_silhouettes(spark, data_dir) as silhouettes:
        return checkpoint_frame(silhouette_summary(silhouettes))


def _load_scaled_accounts_and_prototypes(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    accounts = valid_accounts(spark, data_dir)
    scaler = fit_scaler(accounts)
    return scaler.transform(accounts), scaler.transform(
        load_prototypes(spark, data_dir)
    )


@contextmanager
def _manual_segment_silhouettes(
    spark: SparkSession, data_dir: str
) -> Iterator[DataFrame]:
    """Yield silhouette scores for the manually labelled accounts, which stay cached until the context exits."""
    scaled = fit_scaler(valid_accounts(spark, data_dir)).transform(
        labelled_accounts(spark, data_dir)
    )
    with Points.of(scaled, labels=list(MANUAL_LABEL_COLUMNS.values())) as points:
        yield map_labelings_to_k(
            compute_silhouettes(points, build_cells(points)), list(MANUAL_LABEL_COLUMNS)
        )
