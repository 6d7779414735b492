"""Robustness checks of the main segmentation using alternative features, populations and models."""

from collections.abc import Iterator, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from spendstrata.config import DEFAULTS, Settings
from spendstrata.functions.centres import nearest
from spendstrata.operators.agreement import adjusted_rand_index, cross_counts
from spendstrata.operators.clustering import grouped, sensitivity
from spendstrata.operators.clustering.kmeans import FitSpec, fit_kmeans
from spendstrata.operators.clustering.mixture import fit_mixture
from spendstrata.operators.clustering.points import NO_LABEL, Block, Points
from spendstrata.operators.scaling import fit_scaler, standardize_within
from spendstrata.plans.inputs import (
    load_manual_segments,
    load_scaled_accounts,
    valid_accounts,
)
from spendstrata.sources.tables import read_table


def feature_drop_sensitivity(
    spark: SparkSession, data_dir: str, *, k: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how the segments change when one spend category, such as a collinear one, is dropped."""
    variants = sensitivity.feature_ablation_variants()
    comparison = sensitivity.compare_variants(
        load_scaled_accounts(spark, data_dir), variants, k, settings
    )
    return comparison.selectExpr(
        "variant AS dropped_feature", "inertia", "ari AS ari_vs_all", "centroids"
    )


def preparation_sensitivity(
    spark: SparkSession, data_dir: str, *, k: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how the segments change when the log transform is skipped or outliers are removed."""
    accounts = valid_accounts(spark, data_dir)
    comparison = sensitivity.compare_variants(
        accounts, sensitivity.preparation_variants(accounts), k, settings
    )
    return comparison.withColumnRenamed("ari", "ari_vs_baseline")


def clusters_per_region(
    spark: SparkSession, data_dir: str, *, k: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Scale and cluster each sales region independently."""
    scaled = standardize_within(valid_accounts(spark, data_dir), "region_code")
    labelled = grouped.cluster_groups(scaled, "region_code", k, settings=settings)
    return labelled.withColumnRenamed("inertia", "region_inertia")


def sub_segments(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find subclusters within each segment of the manual k=2 segmentation."""
    accounts = valid_accounts(spark, data_dir)
    members = fit_scaler(accounts).transform(
        accounts.join(load_manual_segments(spark, data_dir, k=2), "account_id")
    )
    return grouped.split_groups(members, "segment", settings=settings)


def mixture_cross_check(
    spark: SparkSession, data_dir: str, *, k: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a Gaussian mixture, which allows elliptical clusters where K-Means assumes spherical ones."""
    spec = FitSpec(k, settings.seed)
    with Points.of(load_scaled_accounts(spark, data_dir)) as points:
        return fit_mixture(points, fit_kmeans(points, [spec], settings)[spec])


def embedding_clusters(
    spark: SparkSession,
    data_dir: str,
    *,
    k: int = 10,
    width: int = 64,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Cluster complete, finite embeddings without scaling, and measure agreement with their known labels."""
    valid_embeddings = read_table(spark, data_dir, "embeddings").where(
        f"size(embedding) = {width} AND forall(embedding, x -> abs(x) < double('inf'))"
    )
    spec = FitSpec(k, settings.seed)
    coordinates = [f"get(embedding, {index})" for index in range(width)]
    with Points.of(valid_embeddings, coordinates, "vec_id", labels=["label"]) as points:
        model = fit_kmeans(points, [spec], settings)[spec]

        def label_block(block: Block) -> Iterator[Sequence]:
            yield block.ids, block.labels[0], nearest(block.x, model.centres)

        labelled = points.map_blocks(
            label_block, "vec_id bigint, label bigint, cluster int"
        ).withColumn("label", expr(f"int(nullif(label, {NO_LABEL}))"))
        agreement = (
            adjusted_rand_index(cross_counts(labelled, "cluster", "label"))
            .where("n_accounts >= 2")
            .first()
        )
    return labelled.withColumns(
        {
            "inertia": lit(model.inertia_about_means),
            "ari": lit(agreement and agreement.ari).cast("double"),
        }
    )
