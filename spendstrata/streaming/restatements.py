"""Streaming jobs over the change feed. Each job reuses the scaler fitted on its first run."""

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, floor, lit, to_date, trunc, xxhash64

from spendstrata.config import DEFAULTS, FEATURES, Settings
from spendstrata.functions.centres import centroids
from spendstrata.functions.columns import double_fields
from spendstrata.functions.statistics import MEAN, POPULATION_STD
from spendstrata.operators import restatements
from spendstrata.operators.clustering.kmeans import fit_from_centres
from spendstrata.operators.clustering.points import Points
from spendstrata.operators.reshape import aggregate_features
from spendstrata.plans.inputs import (
    get_or_create_scaler,
    get_or_create_scorer,
    valid_accounts,
)
from spendstrata.sources.incremental import BEFORE_FIRST_BATCH, BatchTable, KeyedTable
from spendstrata.sources.small import collect_small, create_small_df
from spendstrata.sources.tables import SPEND_FIELDS, stream_table
from spendstrata.sources.workspace import Workspace
from spendstrata.streaming.runner import run_available_now

ACCOUNTS_SCHEMA = f"account_id bigint, segment int, is_restated boolean, {SPEND_FIELDS}"
TOTALS_SCHEMA = "segment int, " + ", ".join(
    f"{name} bigint" for name in ("n_accounts", "n_restated", *FEATURES)
)
DRIFT_SCHEMA = "month_start date, feature string, n_records bigint, mean_z double, std_z double, min_z double, max_z double"
CENTRES_SCHEMA = f"segment int, n_records bigint, {double_fields(FEATURES)}"
GRID_SCHEMA = f"cell bigint, n_records bigint, {double_fields(FEATURES)}"

# Width of a grid cell, in standard deviations.
GRID_WIDTH = 0.25


def stream_score_restatements(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Assign a prototype segment to each incoming spend record and quarantine invalid records."""
    workspace = Workspace(spark, output_dir)
    stream_df = stream_table(spark, data_dir, "spend_restatements", files_per_batch)
    scored = get_or_create_scorer(workspace, data_dir).score(
        restatements.get_valid_spend_changes(stream_df)
    )
    outputs = {
        "scored_restatements": scored.select(
            "restatement_id", "account_id", "segment", "distance"
        ),
        "quarantined_restatements": restatements.get_invalid_changes(stream_df),
    }
    writers = {
        name: df.writeStream.format("parquet").option("path", workspace.path(name))
        for name, df in outputs.items()
    }
    run_available_now(workspace, writers)
    return spark.read.schema(outputs["scored_restatements"].schema).parquet(
        workspace.path("scored_restatements")
    )


def stream_current_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update segment sizes and spend totals as accounts are restated, opened and closed.

    Each batch subtracts its accounts' previous rows from the totals and adds their updated rows. A closed
    account stays in the account table with a null segment.
    """
    workspace = Workspace(spark, output_dir)
    scorer = get_or_create_scorer(workspace, data_dir)
    accounts = KeyedTable(
        workspace, "current_accounts", ACCOUNTS_SCHEMA, ["account_id"]
    )
    totals = BatchTable(workspace, "current_segment_totals", TOTALS_SCHEMA)
    accounts.start_with(
        scorer.score(valid_accounts(spark, data_dir)).withColumn(
            "is_restated", lit(False)
        )
    )
    if not totals.batches():
        totals.add_totals(
            _compute_segment_deltas(accounts.read(before=0), 1),
            ["segment"],
            BEFORE_FIRST_BATCH,
        )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_df = accounts.upsert(batch_df, batch_id)
        old_df = accounts.look_up(new_df, before=batch_id)
        totals.add_totals(
            _compute_segment_deltas(new_df, 1).union(
                _compute_segment_deltas(old_df, -1)
            ),
            ["segment"],
            batch_id,
        )

    latest = restatements.latest_changes(
        stream_table(spark, data_dir, "spend_restatements", files_per_batch)
    )
    scored = restatements.score_changes(latest, scorer).withColumn(
        "is_restated", lit(True)
    )
    run_available_now(
        workspace,
        {
            "current_accounts": scored.writeStream.outputMode("update").foreachBatch(
                process_batch
            )
        },
    )
    return totals.read_last().where("n_accounts > 0")


def _compute_segment_deltas(accounts: DataFrame, sign: int) -> DataFrame:
    return accounts.where("segment IS NOT NULL").selectExpr(
        "segment",
        f"{sign}L AS n_accounts",
        f"{sign}L * int(is_restated) AS n_restated",
        *(f"{sign}L * {name} AS {name}" for name in FEATURES),
    )


def stream_feature_drift(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Track monthly z-score statistics to monitor feature drift from mean 0 and standard deviation 1."""
    workspace = Workspace(spark, output_dir)
    table = BatchTable(workspace, "monthly_feature_drift", DRIFT_SCHEMA)
    records = restatements.get_valid_spend_changes(
        stream_table(spark, data_dir, "spend_restatements", files_per_batch)
    )
    scaled = get_or_create_scaler(workspace, data_dir).transform(records)
    monthly = aggregate_features(
        scaled.withColumn("month_start", trunc(to_date("effective_at"), "month")),
        FEATURES,
        ["month_start"],
        n_records="count(*)",
        mean_z=MEAN,
        std_z=POPULATION_STD,
        min_z="min({0})",
        max_z="max({0})",
    )
    run_available_now(
        workspace,
        {
            table.name: monthly.writeStream.outputMode("complete").foreachBatch(
                table.write
            )
        },
    )
    return table.read_last()


def stream_update_centres(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Refit the prototype centres as spend records arrive.

    Records are aggregated into a fine grid, so the state is independent of arrival order and bounded by the
    number of occupied cells. After each batch, weighted K-Means runs on all cells from both the previous centres
    and the prototypes, and the fit with lower inertia is kept. Earlier records can therefore be reassigned.
    """
    workspace = Workspace(spark, output_dir)
    scorer = get_or_create_scorer(workspace, data_dir)
    centres_table = BatchTable(workspace, "learned_centres", CENTRES_SCHEMA)
    grid_table = BatchTable(workspace, "record_grid", GRID_SCHEMA)

    def write_centres(counts: list[int], vectors: np.ndarray, batch_id: int) -> None:
        rows = [
            (segment, count, *vector)
            for segment, count, vector in zip(scorer.centres.segments, counts, vectors)
        ]
        centres_table.write(create_small_df(spark, rows, CENTRES_SCHEMA), batch_id)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        grid_table.add_totals(batch_df, ["cell"], batch_id)
        previous_centres = np.array(
            sorted(collect_small(centres_table.read_last(before=batch_id)))
        )[:, 2:]
        mean_exprs = [f"{name} / n_records" for name in FEATURES]
        with Points.of(
            grid_table.read_last(before=batch_id + 1),
            mean_exprs,
            "cell",
            labels=["n_records"],
        ) as cells:
            models = fit_from_centres(
                cells,
                [scorer.centres.vectors, previous_centres],
                settings,
                weighted=True,
            )
        best_model = min(models, key=lambda model: model.inertia)
        write_centres(
            best_model.sizes,
            centroids(best_model.moments, if_empty=best_model.centres),
            batch_id,
        )

    if not centres_table.batches():
        write_centres(
            [0] * len(scorer.centres.segments),
            scorer.centres.vectors,
            BEFORE_FIRST_BATCH,
        )
    records = restatements.get_valid_spend_changes(
        stream_table(spark, data_dir, "spend_restatements", files_per_batch)
    )
    # The cell key includes the prototype segment, so the first iteration from the prototypes is exact.
    cell = xxhash64(
        "segment", *(floor(col(name) / GRID_WIDTH) for name in FEATURES)
    ).alias("cell")
    scaled = scorer.scaler.transform(scorer.score(records)).select(
        cell, lit(1).alias("n_records"), *FEATURES
    )
    run_available_now(
        workspace, {centres_table.name: scaled.writeStream.foreachBatch(process_batch)}
    )
    return centres_table.read_last()
