"""Model selection stage: choose the number of segments and save the decision for downstream stages."""

import json
import logging
import platform
from contextlib import nullcontext
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from spendstrata.config import DEFAULTS, Settings
from spendstrata.operators.clustering import selection
from spendstrata.plans.inputs import valid_accounts
from spendstrata.plans.modelling.preparation import (
    PreparedFeatures,
    load_or_prepare_features,
)
from spendstrata.session import run_concurrently
from spendstrata.sources.workspace import Workspace

DECISION_OUTPUT = "k_decision"
DECISION_FILE = "decision.json"

logger = logging.getLogger(__name__)


class DecisionResult(NamedTuple):
    """A decision record, and whether it was ``computed``, ``reused`` or ``loaded``."""

    outcome: str
    decision: dict


def load_decision(workspace: Workspace) -> dict:
    """Load the saved decision without checking for staleness. Raises ``MissingOutputError`` if none exists."""
    return json.loads(workspace.read_document(DECISION_OUTPUT, DECISION_FILE))


def decide_segment_count(
    workspace: Workspace,
    features: PreparedFeatures | None = None,
    settings: Settings = DEFAULTS,
    force: bool = False,
    groundwork: selection.ClusteringInputs | None = None,
) -> DecisionResult:
    """Reuse the saved decision if its features and settings match; otherwise compute and save a new one.

    Without ``features``, the saved decision is loaded as is. With them, ``force`` always recomputes it.
    It is also recomputed after an interrupted run, which may have overwritten its supporting tables.
    """
    if features is None:
        return DecisionResult("loaded", load_decision(workspace))
    input_metadata = {
        "features": {
            "n_accounts": features.scaler.n_accounts,
            "fingerprint": features.fingerprint,
        },
        "settings": selection.serialize_settings(settings),
    }

    def run_selection(stage: Workspace) -> None:
        with (
            nullcontext(groundwork)
            if groundwork
            else selection.ClusteringInputs(features.scaled, settings)
        ) as inputs:
            evidence = selection.gather_evidence(inputs, settings)
        scores = (
            evidence.kmeans_scores,
            evidence.ward_scores,
            evidence.stability_summary,
        )
        decision, _ = run_concurrently(
            workspace.spark,
            lambda: selection.decide(*scores, settings),
            lambda: stage.write_all(**evidence._asdict()),
        )
        record = (
            decision
            | input_metadata
            | {"environment": _get_environment_versions(workspace.spark)}
        )
        stage.write_document(
            DECISION_OUTPUT, DECISION_FILE, json.dumps(record, indent=2)
        )
        logger.info("selection: %s", decision["reason"])

    is_current = (
        workspace.has(DECISION_OUTPUT)
        and input_metadata.items() <= load_decision(workspace).items()
    )
    computed = workspace.run_stage(
        "selection",
        lambda: features.fingerprint,
        run_selection,
        force or not is_current,
    )
    return DecisionResult(
        "computed" if computed else "reused", load_decision(workspace)
    )


def _get_environment_versions(spark: SparkSession) -> dict[str, str]:
    libraries = {
        "PySpark": spark.version,
        "NumPy": np.__version__,
        "PyArrow": pa.__version__,
    }
    return {"Python": platform.python_version(), **libraries}


def select_segment_count(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
    force: bool = False,
) -> DataFrame:
    """Choose the number of segments by silhouette score, subject to stability, and record the decision."""
    workspace = Workspace(spark, output_dir)
    features = load_or_prepare_features(valid_accounts(spark, data_dir), workspace)
    return selection.build_candidate_table(
        spark, decide_segment_count(workspace, features, settings, force).decision
    )


def model_selection_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Build the report table comparing candidate values of k, reusing the saved decision if it is up to date."""
    workspace = Workspace(spark, output_dir)
    features = load_or_prepare_features(valid_accounts(spark, data_dir), workspace)
    return selection.build_selection_table(
        spark, decide_segment_count(workspace, features, settings).decision
    )
