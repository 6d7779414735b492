"""End-to-end pipeline from raw spend to named segments and the report.

Each stage writes its tables to the workspace, then records its inputs and outputs. Rerunning an interrupted
pipeline in the same output directory skips the stages that completed with the same data and settings.
"""

import hashlib
from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from spendstrata.config import DEFAULTS, Settings
from spendstrata.operators import quality
from spendstrata.operators.clustering.selection import ClusteringInputs
from spendstrata.operators.frequencies import SpendStatistics
from spendstrata.operators.ordering import with_position
from spendstrata.operators.validation import (
    ACCOUNT_COLUMNS,
    require_columns,
    filter_valid_rows,
)
from spendstrata.plans.exploration.stages import (
    write_diagnosis,
    write_exploration,
    write_transformation,
)
from spendstrata.plans.inputs import load_checked_spend, load_export_lines
from spendstrata.plans.intake.loading import quarantine_accounts, write_ingested
from spendstrata.plans.modelling.decision import decide_segment_count
from spendstrata.plans.modelling.labelling import FinalModels, write_labelled
from spendstrata.plans.modelling.preparation import load_or_prepare_features
from spendstrata.plans.modelling.sweeps import write_sweep_charts
from spendstrata.plans.reporting.fitted import FittedSegments
from spendstrata.session import cached, memoize, run_concurrently
from spendstrata.sources import exports, user_csv
from spendstrata.sources.workspace import Workspace

# Stages that describe the accounts independently of the segmentation.
DESCRIPTIVE_STAGES = ("exploration", "diagnosis", "transformation")


def segmentation_full_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Run the pipeline on the spend table and return each valid account's cluster and segment name."""
    return SegmentationPipeline(
        load_checked_spend(spark, data_dir),
        Workspace(spark, output_dir),
        settings,
        strict,
    ).run()


def segment_spend_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Run the pipeline on the depot CSV exports and return each accepted line's cluster and segment name."""
    workspace = Workspace(spark, output_dir)
    return _segment_lines(
        write_ingested(load_export_lines(spark, data_dir), workspace, strict),
        workspace,
        settings,
    )


def segment_csv(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    strict: bool = False,
) -> DataFrame:
    """Run the pipeline on a CSV file or directory of CSV files with one account per line and no IDs.

    Columns are matched using each file's header, and spend values may contain decimals.
    """
    workspace = Workspace(spark, output_dir)
    lines = exports.add_line_numbers(exports.read_export_text(spark, path))
    return _segment_lines(
        write_ingested(lines, workspace, strict, user_csv.classify_lines),
        workspace,
        settings,
    )


def _segment_lines(
    accepted: DataFrame, workspace: Workspace, settings: Settings
) -> DataFrame:
    """Segment the accepted lines, assigning account IDs in file and line order so they are stable across reruns."""
    source_columns = ["file_name", "line_no"]
    numbered = with_position(accepted, [], source_columns)
    accounts = workspace.save(
        "ingested_accounts", numbered.withColumnRenamed("position", "account_id")
    )
    segments = SegmentationPipeline(
        accounts.select(*ACCOUNT_COLUMNS), workspace, settings
    ).run()
    return accounts.select("account_id", *source_columns).join(segments, "account_id")


class SegmentationPipeline:
    """Pipeline that runs all stages on a spend table with the columns in ``ACCOUNT_COLUMNS``.

    If ``strict`` is true, a row with a null or a negative spend fails the run instead of being quarantined.
    """

    def __init__(
        self,
        raw: DataFrame,
        workspace: Workspace,
        settings: Settings = DEFAULTS,
        strict: bool = False,
    ):
        self.raw = require_columns(raw, ACCOUNT_COLUMNS)
        self.accounts = filter_valid_rows(raw)
        self.spark = workspace.spark
        self.workspace = workspace
        self.settings = settings
        self.strict = strict
        self._statistics = SpendStatistics(self.accounts)
        self._features = memoize(
            lambda: load_or_prepare_features(self.accounts, workspace)
        )
        self._inputs = memoize(self._identify_inputs)

    def run(self) -> DataFrame:
        """Run all stages and return ``(account_id, selected_k, cluster, segment_name)``."""
        validate = memoize(
            self._stage(
                "validation",
                lambda stage: quarantine_accounts(self.raw, stage, self.strict),
            )
        )
        with cached(self.raw):
            # Materialize the cache first, or each concurrent stage would scan the source.
            self._inputs()
            if self.strict:
                validate()
            segments, *_ = run_concurrently(
                self.spark, self._segment, validate, self.describe
            )
        segments.report()
        return segments.named_accounts()

    def describe(self) -> None:
        """Run the ``DESCRIPTIVE_STAGES``."""
        stage_fns = (
            partial(write_exploration, self.raw, self._statistics),
            partial(write_diagnosis, self._statistics),
            lambda stage: write_transformation(
                self._statistics, self._features().scaler, stage
            ),
        )
        run_concurrently(self.spark, *map(self._stage, DESCRIPTIVE_STAGES, stage_fns))

    def _stage(
        self, name: str, stage_fn: Callable[[Workspace], object]
    ) -> Callable[[], bool]:
        return partial(self.workspace.run_stage, name, self._inputs, stage_fn)

    def _identify_inputs(self) -> str:
        return hashlib.sha256(
            repr((quality.checksum(self.raw), self.settings, self.strict)).encode()
        ).hexdigest()[:16]

    def _segment(self) -> FittedSegments:
        """Prepare the features and select k, then run the downstream stages."""
        with ClusteringInputs(
            self._features().scaled, self.settings
        ) as clustering_inputs:
            decide_segment_count(
                self.workspace,
                self._features(),
                self.settings,
                groundwork=clustering_inputs,
            )
            write_charts = self._stage(
                "charts", partial(write_sweep_charts, clustering_inputs)
            )
            return run_concurrently(self.spark, self._describe_segments, write_charts)[
                0
            ]

    def _describe_segments(self) -> FittedSegments:
        self.workspace.run_stage("labelling", self._inputs, self._label)
        segments = FittedSegments(self.workspace)
        segments.describe()
        return segments

    def _label(self, stage: Workspace) -> None:
        models = FinalModels(self._features().scaler, stage.read("candidate_centroids"))
        write_labelled(self.accounts, self._features(), models, stage)
