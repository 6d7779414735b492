"""Select the number of segments and record the decision."""

from contextlib import ExitStack
from dataclasses import asdict
from typing import NamedTuple

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, desc, expr
from pyspark.sql.types import StructType

from spendstrata.config import DEFAULTS, Settings
from spendstrata.errors import DataError
from spendstrata.operators.clustering.cells import build_cells
from spendstrata.operators.clustering.kmeans import (
    FitSpec,
    build_centroid_table,
    fit_kmeans,
)
from spendstrata.operators.clustering.pieces import N_ZONES
from spendstrata.operators.clustering.points import Points, repartition_evenly
from spendstrata.operators.clustering.stability import (
    BOOTSTRAP_CHECK,
    SEED_CHECK,
    bootstrap_pairs,
    distinct_fits,
    measure_stability,
    seed_pairs,
    summarize_stability,
)
from spendstrata.operators.clustering.sweeps import score_kmeans, score_ward
from spendstrata.operators.clustering.ward import build_hierarchy
from spendstrata.session import memoize, run_concurrently
from spendstrata.sources.small import collect_small, create_small_df

CANDIDATE_FIELDS = (
    "k int, inertia double, silhouette double, seed_mean_ari double, bootstrap_mean_ari double, "
    "stable boolean, selected boolean"
)


class SelectionTables(NamedTuple):
    """The tables that support model selection. Each is saved under its field name."""

    kmeans_scores: DataFrame
    ward_scores: DataFrame
    seed_agreement: DataFrame
    bootstrap_agreement: DataFrame
    stability_summary: DataFrame
    candidate_centroids: DataFrame


class ClusteringInputs(ExitStack):
    """The cached ``points()`` of scaled features, their ``cells()`` and their ``hierarchy()``.

    Each is built lazily and memoized, so model selection and its charts share them. Exiting the context releases them.
    Once the cells are built, ``placed_points()`` replaces the cache with one that also stores each row's cell and zone.
    """

    def __init__(self, scaled_df: DataFrame, settings: Settings = DEFAULTS):
        super().__init__()
        self.points = memoize(
            lambda: self.enter_context(Points.of(repartition_evenly(scaled_df)))
        )
        self.cells = memoize(
            lambda: build_cells(self.points(), settings.seed, settings.n_bootstraps)
        )
        self.hierarchy = memoize(lambda: build_hierarchy(self.points(), self.cells()))
        self.placed_points = memoize(self._place_points)

    def _place_points(self) -> Points:
        cell_anchors = [
            group_cells.locate.anchors for group_cells in self.cells().values()
        ]
        zone_anchors = [
            anchors[:N_ZONES] for anchors in cell_anchors if len(anchors) > N_ZONES
        ]
        return self.enter_context(
            self.points().noting_nearest(cell_anchors + zone_anchors)
        )


def gather_evidence(
    groundwork: ClusteringInputs, settings: Settings = DEFAULTS
) -> SelectionTables:
    """Run the k-means and Ward sweeps and the seed and bootstrap stability checks.

    The sweep fits and the stability refits run concurrently, so each uses the cores that the other leaves idle.
    """
    points = groundwork.placed_points()
    cells = groundwork.cells()
    sweep, candidates = (
        [FitSpec(k, settings.seed) for k in ks]
        for ks in (settings.sweep_ks, settings.candidate_ks)
    )
    pairs = seed_pairs(settings) + bootstrap_pairs(settings)
    refits = [fit for fit in distinct_fits(pairs) if fit not in sweep]
    sweep_models = memoize(lambda: fit_kmeans(points, sweep, settings, cells))
    models = memoize(
        lambda: fit_kmeans(points, refits, settings, cells) | sweep_models()
    )
    runs = memoize(lambda: measure_stability(points, models(), pairs))
    kmeans_scores, ward_scores, stability_df = run_concurrently(
        points.spark,
        lambda: score_kmeans(points, cells, sweep_models()),
        lambda: score_ward(points, groundwork.hierarchy(), settings.sweep_ks),
        lambda: summarize_stability(runs(), settings),
    )
    centroids_df = build_centroid_table(
        points.spark, {fit: models()[fit] for fit in candidates}
    )
    return SelectionTables(
        kmeans_scores,
        ward_scores,
        runs().seeds,
        runs().bootstraps,
        stability_df,
        centroids_df,
    )


def decide(
    kmeans_scores: DataFrame,
    ward_scores: DataFrame,
    stability_df: DataFrame,
    settings: Settings = DEFAULTS,
) -> dict:
    """Select the stable candidate with the best silhouette, falling back to the best overall if none is stable.

    Candidates missing a silhouette or either stability result are excluded. Returns a JSON-serializable dict.
    """
    mean_ari_df = stability_df.groupBy("k").agg(
        expr(
            f"max(mean_ari) FILTER (WHERE validation = '{SEED_CHECK}') AS seed_mean_ari"
        ),
        expr(
            f"max(mean_ari) FILTER (WHERE validation = '{BOOTSTRAP_CHECK}') AS bootstrap_mean_ari"
        ),
        expr(
            f"max(std_ari / sqrt(n_runs)) FILTER (WHERE validation = '{BOOTSTRAP_CHECK}')"
        ).alias("bootstrap_standard_error"),
    )
    ranked = collect_small(
        kmeans_scores.select("k", "inertia", "silhouette")
        .join(mean_ari_df, "k")
        .dropna(subset=["silhouette", "seed_mean_ari", "bootstrap_mean_ari"])
        .withColumn("seed_pass", col("seed_mean_ari") >= settings.stability_threshold)
        .withColumn(
            "bootstrap_pass", col("bootstrap_mean_ari") >= settings.stability_threshold
        )
        .withColumn("stable", expr("seed_pass AND bootstrap_pass"))
        .orderBy(desc("stable"), desc("silhouette"), "k")
    )
    if not ranked:
        raise DataError(
            "No candidate count has both a silhouette and stability results."
        )
    selected = ranked[0]
    ward = ward_scores.where("is_best").first()
    return {
        "selected_k": selected.k,
        "is_fallback": not selected.stable,
        "rule": (
            f"A count is stable if its mean adjusted Rand index reaches {settings.stability_threshold} across "
            "seeds and across bootstraps. Stable counts come first, then higher silhouettes, then fewer segments."
        ),
        "reason": _format_selection_reason(selected, ward),
        "candidates": [
            {**row.asDict(), "selected": row is selected} for row in sorted(ranked)
        ],
        "stable_candidates": sorted(row.k for row in ranked if row.stable),
        "ward_cross_check": ward
        and {"best_k": ward.k, "best_silhouette": ward.silhouette},
    }


def serialize_settings(settings: Settings) -> dict:
    """Convert the settings to a dict, with tuples as lists to match a decision loaded from JSON."""
    return {
        name: list(value) if isinstance(value, tuple) else value
        for name, value in asdict(settings).items()
    }


def build_candidate_table(spark: SparkSession, decision: dict) -> DataFrame:
    """Convert a decision to a DataFrame with one row per candidate ``k``."""
    ward = decision["ward_cross_check"] or {}
    columns = StructType.fromDDL(CANDIDATE_FIELDS).names
    rows = [
        (
            *map(candidate.get, columns),
            decision["is_fallback"],
            ward.get("best_k"),
            ward.get("best_silhouette"),
        )
        for candidate in decision["candidates"]
    ]
    return create_small_df(
        spark,
        rows,
        f"{CANDIDATE_FIELDS}, is_fallback boolean, ward_best_k int, ward_best_silhouette double",
    )


def build_selection_table(spark: SparkSession, decision: dict) -> DataFrame:
    """Format a decision for the report, with rounded metrics and a strength rating for each candidate."""
    return build_candidate_table(spark, decision).selectExpr(
        "k",
        "bround(silhouette, 3) AS silhouette",
        "bround(bootstrap_mean_ari, 2) AS bootstrap_mean_ari",
        "CASE WHEN NOT stable THEN 'Weak' WHEN selected THEN 'Strong' ELSE 'Moderate' END AS strength",
        "if(selected, 'Selected', 'Rejected') AS decision",
    )


def _format_selection_reason(selected: Row, ward: Row | None) -> str:
    candidate_pool = (
        "the stable candidates"
        if selected.stable
        else "the candidates, none of which is stable"
    )
    cross_check = (
        f" Ward's hierarchy separates best at {ward.k} (silhouette {ward.silhouette:.4f})."
        if ward
        else ""
    )
    return (
        f"With a silhouette of {selected.silhouette:.4f}, {selected.k} segments separate best among {candidate_pool}. "
        f"Their mean agreement is {selected.seed_mean_ari:.4f} across seeds and "
        f"{selected.bootstrap_mean_ari:.4f} across bootstraps.{cross_check}"
    )
