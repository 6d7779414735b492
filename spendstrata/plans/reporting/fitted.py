"""Stages downstream of labelling. Each reads only saved upstream outputs, so it can run independently."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, avg, broadcast, col

from spendstrata.config import FEATURES
from spendstrata.errors import DataError
from spendstrata.operators import naming
from spendstrata.operators.profiles import to_segment_members
from spendstrata.operators.projection import (
    COMPONENTS,
    count_score_bins,
    fit_projection,
    with_score_bins,
)
from spendstrata.plans.modelling.decision import load_decision
from spendstrata.plans.modelling.labelling import (
    LABELLED_OUTPUT,
    FinalModels,
    cluster_columns,
)
from spendstrata.plans.profiling.interpretation import write_interpretation
from spendstrata.plans.profiling.profiles import saved_profiles, write_profiles
from spendstrata.plans.profiling.projection import write_projection
from spendstrata.plans.reporting import manifest
from spendstrata.session import memoize, run_concurrently
from spendstrata.sources.workspace import Workspace

# Cluster count of the secondary segmentation reported alongside the selected one.
SECONDARY_K = 3


class FittedSegments:
    """A workspace's saved decision, models and labels. Stages already run on this label version are skipped."""

    def __init__(self, workspace: Workspace):
        self.workspace = workspace
        self.decision = load_decision(workspace)
        self.labelled, self.k = (
            workspace.read(LABELLED_OUTPUT),
            self.decision["selected_k"],
        )
        self.label_columns = cluster_columns(self.decision["settings"]["candidate_ks"])
        self.models = memoize(lambda: FinalModels.load(workspace))
        if missing_columns := set(self.label_columns.values()) - set(
            self.labelled.columns
        ):
            raise DataError(
                f"The saved labels do not belong to the saved decision: they lack {sorted(missing_columns)}."
            )
        version = f"{workspace.version_of(LABELLED_OUTPUT)}-k{self.k}"
        self._run_stage = lambda name, stage_fn: workspace.run_stage(
            name, lambda: version, stage_fn
        )

    def profile(self) -> None:
        self._run_stage("profiling", self._write_profiles)

    def project(self) -> None:
        self._run_stage("projection", self._write_projection)

    def name(self) -> None:
        self.profile()
        named_segments = naming.characterize_segments(
            self.workspace.read("segment_sums"), fitted=True
        )
        self._run_stage("naming", partial(write_interpretation, named_segments))

    def describe(self) -> None:
        """Run the profiling, naming and projection stages."""
        run_concurrently(self.workspace.spark, self.name, self.project)

    def report(self) -> dict:
        """Overwrite the manifest using the outputs of ``describe`` and the descriptive stages, and read it back."""
        table_names = (
            manifest.OVERALL_TABLES + manifest.SEGMENT_TABLES + manifest.FITTED_TABLES
        )
        manifest.write_manifest(
            {name: partial(self.workspace.read, name) for name in table_names},
            self.k,
            self.workspace,
        )
        return self.checked_report()

    def checked_report(self) -> dict:
        """Load the saved manifest and validate that it describes fitted segments for the selected k."""
        report = manifest.load_manifest(self.workspace)
        segmentation = report["segmentation"]
        reproducibility = report.get("reproducibility", {})
        reported_ks = {
            segmentation["k"],
            report["conclusion"]["k"],
            reproducibility.get("selected_k"),
        }
        if segmentation.get("labels") != "fitted" or reported_ks != {self.k}:
            raise DataError(
                f"The saved report is not about the {self.k} fitted segments of the saved decision."
            )
        return report

    def named_accounts(self) -> DataFrame:
        """Return ``(account_id, selected_k, cluster, segment_name)``. The naming stage must run first."""
        named_segments = self.workspace.read("named_segments").where(f"k = {self.k}")
        assignments = self.labelled.select(
            "account_id", col(self.label_columns[self.k]).alias("segment")
        )
        # Broadcast the segment names, which have at most k rows.
        return assignments.join(broadcast(named_segments), "segment").selectExpr(
            "account_id", "k AS selected_k", "segment AS cluster", "segment_name"
        )

    def _write_profiles(self, stage: Workspace) -> None:
        write_profiles(to_segment_members(self.labelled, self.label_columns), stage)
        stage.write(
            "secondary_summary",
            saved_profiles(stage).where(f"k = {SECONDARY_K} AND k != {self.k}"),
        )

    def _write_projection(self, stage: Workspace) -> None:
        models, projection = run_concurrently(
            stage.spark, self.models, lambda: fit_projection(self.labelled)
        )
        write_projection(
            self.labelled, self.label_columns, models.scaler, projection, stage
        )
        scores = stage.read("projection_scores")
        centroids = models.centroids.where(f"k = {self.k}").select(
            "cluster", array(*FEATURES).alias("centroid")
        )
        mean_scores = scores.groupBy(
            col(self.label_columns[self.k]).alias("cluster")
        ).agg(*(avg(component).alias(f"mean_{component}") for component in COMPONENTS))
        stage.write_all(
            projection_bins=lambda: count_score_bins(
                to_segment_members(with_score_bins(scores), self.label_columns)
            ),
            cluster_positions=mean_scores.join(centroids, "cluster"),
        )
