"""Build and read the report manifest, a nested JSON document containing all analysis metrics."""

import json
import math
from collections.abc import Callable, Mapping
from decimal import Decimal
from functools import partial
from operator import itemgetter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from spendstrata.config import FEATURES
from spendstrata.operators import covariance, distributions, naming, quality
from spendstrata.operators.clustering import selection
from spendstrata.operators.frequencies import SpendStatistics
from spendstrata.operators.projection import fit_projection
from spendstrata.operators.validation import filter_valid_rows
from spendstrata.plans.inputs import load_manual_segments, load_raw_spend
from spendstrata.plans.modelling.decision import DECISION_OUTPUT, load_decision
from spendstrata.plans.profiling.profiles import profile_table_builders
from spendstrata.session import cached, run_concurrently
from spendstrata.sources.small import collect_small
from spendstrata.sources.workspace import Workspace

MANIFEST_OUTPUT = "report_manifest"
MANIFEST_FILE = "manifest.json"

PREPARATION_DESCRIPTION = "ln(1 + spend), then standardized per category by its mean and population standard deviation"

# Input tables for the manifest, listed by their stage output names.
OVERALL_TABLES = (
    "data_quality",
    "code_counts",
    "collinearity",
    "skew_reduction",
    "projection_loadings",
)
SELECTION_TABLES = ("stability_summary", "kmeans_scores", "ward_scores")
SEGMENT_TABLES = (
    "named_segments",
    "segment_means",
    "segment_medians",
    "feature_separation",
    "high_low_gaps",
    "channel_crosstab",
    "region_crosstab",
)
FITTED_TABLES = ("cluster_positions", "secondary_summary")

# Schema for the subset of the manifest that holds the headline metrics.
METRICS_SCHEMA = """
    overview struct<rows double, missing_total double, negative_spend_total double, zero_spend_total double>,
    features struct<vif map<string, double>, skew_before map<string, double>, skew_after map<string, double>>,
    projection struct<explained_variance map<string, double>>,
    segmentation struct<k int, segments array<struct<
        segment int, size double, pct double, mean map<string, double>, median map<string, double>>>>"""


def rebuild_report_bundle(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, *, k: int = 2
) -> DataFrame:
    """Rebuild the manifest from raw spend and saved labels, then read back its headline metrics."""
    workspace = Workspace(spark, output_dir)
    raw = load_raw_spend(spark, data_dir)
    members = (
        filter_valid_rows(raw)
        .join(load_manual_segments(spark, data_dir, k), "account_id")
        .withColumn("k", lit(k))
    )
    with cached(members.drop("account_id")) as cached_members:
        write_manifest(report_table_builders(raw, cached_members), k, workspace)
    return read_headline_metrics(workspace)


def report_table_builders(
    raw: DataFrame, members: DataFrame
) -> dict[str, Callable[[], DataFrame]]:
    """Return builders that recompute the manifest's input tables without reading saved stage outputs."""
    spark = raw.sparkSession
    statistics = SpendStatistics(filter_valid_rows(raw))
    profile_builders = profile_table_builders(members)
    return {
        "data_quality": lambda: quality.quality_summary(raw),
        "code_counts": lambda: quality.code_counts(raw),
        "collinearity": lambda: covariance.compute_vif(spark, statistics.covariance()),
        "skew_reduction": lambda: distributions.skew_reduction(statistics),
        "projection_loadings": lambda: fit_projection(statistics.accounts).loadings(
            spark
        ),
        "named_segments": lambda: naming.characterize_segments(
            profile_builders["segment_sums"]()
        ),
        **profile_builders,
    }


def write_manifest(
    table_builders: Mapping[str, Callable[[], DataFrame]], k: int, workspace: Workspace
) -> dict:
    """Combine the per-feature and per-segment tables for segmentation ``k`` and write them as nested JSON.

    Labels are reported as fitted if ``table_builders`` includes any of ``FITTED_TABLES``, and as manual otherwise.
    """
    fitted_tables = [name for name in FITTED_TABLES if name in table_builders]

    def collect_records(name: str) -> list[dict]:
        df = (
            naming.with_narratives(table_builders[name]())
            if name == "named_segments"
            else table_builders[name]()
        )
        return _to_json_records(
            df.where(f"k = {k}").drop("k") if name in SEGMENT_TABLES else df
        )

    table_names = [*OVERALL_TABLES, *SEGMENT_TABLES, *fitted_tables]
    saved_selection, *collected = run_concurrently(
        workspace.spark,
        partial(_load_selection_outputs, workspace),
        *(partial(collect_records, name) for name in table_names),
    )
    records = dict(zip(table_names, collected))
    (summary,) = records["data_quality"]
    manifest = {
        "overview": {
            "rows": summary.pop("n_rows"),
            **summary,
            "code_counts": records["code_counts"],
        },
        "features": {
            "vif": _values_by_feature(
                _round_fields(records["collinearity"], 2, "vif"), "vif"
            ),
            "skew_before": _values_by_feature(records["skew_reduction"], "skew_before"),
            "skew_after": _values_by_feature(records["skew_reduction"], "skew_after"),
        },
        "selection": saved_selection,
        "projection": {
            "explained_variance": {
                f"pc{row['component']}": row["explained_variance_ratio"]
                for row in records["projection_loadings"]
            },
            "loadings": _round_fields(records["projection_loadings"], 3, "loading"),
        },
        "segmentation": {
            "k": k,
            "labels": "fitted" if fitted_tables else "given by hand",
            "segments": _nest_segment_records(records),
            "separation": _round_fields(
                records["feature_separation"], 3, "f_statistic", "eta_squared"
            ),
            **{
                name: records[name]
                for name in (
                    "high_low_gaps",
                    "channel_crosstab",
                    "region_crosstab",
                    *fitted_tables,
                )
            },
        },
        "conclusion": {
            "k": k,
            "segment_names": [row["segment_name"] for row in records["named_segments"]],
        },
    }
    if "decision" in saved_selection:
        manifest["reproducibility"] = _build_reproducibility_metadata(
            saved_selection["decision"]
        )
    workspace.write_document(
        MANIFEST_OUTPUT, MANIFEST_FILE, json.dumps(manifest, indent=2, allow_nan=False)
    )
    return manifest


def load_manifest(workspace: Workspace) -> dict:
    return json.loads(workspace.read_document(MANIFEST_OUTPUT, MANIFEST_FILE))


def read_manifest(workspace: Workspace) -> DataFrame:
    """Read the saved manifest's headline metrics as a single nested row."""
    reader = workspace.spark.read.schema(METRICS_SCHEMA)
    return reader.json(
        workspace.location(MANIFEST_OUTPUT), multiLine=True, mode="FAILFAST"
    )


def read_headline_metrics(workspace: Workspace) -> DataFrame:
    """Flatten the saved manifest's headline metrics into ``(section, item, value)`` rows."""

    def segment_map_expr(field: str) -> str:
        return f"map_from_entries(transform(segmentation.segments, own -> (string(own.segment), own.{field})))"

    def segment_feature_map_expr(field: str) -> str:
        entries_expr = f"transform(map_entries(own.{field}), spend -> (own.segment || '/' || spend.key, spend.value))"
        return f"map_from_entries(flatten(transform(segmentation.segments, own -> {entries_expr})))"

    count_fields = ("rows", "missing_total", "negative_spend_total", "zero_spend_total")
    section_exprs = {
        "overview": f"map({', '.join(f'{name!r}, overview.{name}' for name in count_fields)})",
        **{name: f"features.{name}" for name in ("vif", "skew_before", "skew_after")},
        "explained_variance": "projection.explained_variance",
        **{name: segment_map_expr(name) for name in ("size", "pct")},
        **{name: segment_feature_map_expr(name) for name in ("mean", "median")},
    }
    map_args = ", ".join(f"'{name}', {expr}" for name, expr in section_exprs.items())
    return (
        read_manifest(workspace)
        .selectExpr(f"explode(map({map_args})) AS (section, figures)")
        .selectExpr("section", "explode(figures) AS (item, value)")
    )


def _load_selection_outputs(workspace: Workspace) -> dict:
    """Load any model selection outputs saved in the workspace."""
    outputs = {}
    if workspace.has(DECISION_OUTPUT):
        outputs["decision"] = load_decision(workspace)
        outputs["table"] = _to_json_records(
            selection.build_selection_table(workspace.spark, outputs["decision"])
        )
    outputs |= {
        name: _to_json_records(workspace.read(name))
        for name in SELECTION_TABLES
        if workspace.has(name)
    }
    return outputs


def _build_reproducibility_metadata(decision: dict) -> dict:
    settings = decision["settings"]
    return {
        "random_seed": settings["seed"],
        "n_starts": settings["n_starts"],
        "preparation": PREPARATION_DESCRIPTION,
        "selected_k": decision["selected_k"],
        "stability_method": (
            f"Mean adjusted Rand index between the fits of the seeds {settings['stability_seeds']}, and between the "
            f"fit and {settings['n_bootstraps']} bootstrap refits on the accounts that each left out"
        ),
        "environment": decision.get("environment", {}),
    }


def _nest_segment_records(records: Mapping[str, list[dict]]) -> list[dict]:
    text_fields = ("interpretation", "implication", "hypothesis")
    segments = {
        row["segment"]: {
            "segment": row["segment"],
            "name": row["segment_name"],
            "size": row["n_accounts"],
            **{name: row[name] for name in ("pct", "total_mean_spend", *text_fields)},
            "mean": dict.fromkeys(FEATURES),
            "median": dict.fromkeys(FEATURES),
        }
        for row in records["named_segments"]
    }
    for measure in ("mean", "median"):
        for row in records[f"segment_{measure}s"]:
            segments[row["segment"]][measure][row["feature"]] = row[f"{measure}_spend"]
    return list(segments.values())


def _to_json_records(df: DataFrame) -> list[dict]:
    """Collect a small DataFrame as JSON records, sorted by feature rank if present, else by its first two columns."""
    sort_columns = [
        name for name in df.columns if name in ("separation_rank", "gap_rank")
    ] or df.columns[:2]
    rows = sorted(collect_small(df), key=itemgetter(*sort_columns))
    return [
        {name: _to_json_value(value) for name, value in row.asDict().items()}
        for row in rows
    ]


def _to_json_value(value: object) -> object:
    """Convert decimals to floats, and NaN or infinity to ``None``, so the value is JSON-serializable."""
    if isinstance(value, (Decimal, float)):
        return float(value) if math.isfinite(value) else None
    return value


def _round_fields(records: list[dict], decimal_places: int, *fields: str) -> list[dict]:
    return [
        row
        | {field: row[field] and round(row[field], decimal_places) for field in fields}
        for row in records
    ]


def _values_by_feature(records: list[dict], field: str) -> dict:
    return dict.fromkeys(FEATURES) | {row["feature"]: row[field] for row in records}
