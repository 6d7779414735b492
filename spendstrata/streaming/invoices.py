"""Streaming jobs over the billing feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, to_date, trunc, when

from spendstrata.config import FEATURES, SCORING_K
from spendstrata.operators import invoices
from spendstrata.plans.inputs import load_manual_segments, get_or_create_scorer
from spendstrata.session import cached, run_concurrently
from spendstrata.sources.incremental import (
    BatchTable,
    KeyedTable,
    SeenKeys,
    merge_totals,
)
from spendstrata.sources.tables import stream_table
from spendstrata.sources.workspace import Workspace
from spendstrata.streaming.runner import run_available_now

BOOKED_SCHEMA = (
    "line_id bigint, booked_date date, account_id bigint, feature string, amount_cents bigint, "
    "invoiced_at timestamp_ntz, is_late boolean"
)
ACCOUNT_YEARS_SCHEMA = (
    "account_id bigint, invoice_year int, n_lines bigint, net_cents bigint, segment int, "
    + (", ".join(f"{name} bigint" for name in invoices.CENTS_COLUMNS))
)
QUALITY_ISSUES = ("missing", "unknown_category", "negative", "zero", "late")
QUALITY_SCHEMA = (
    "booked_date date, n_lines bigint, n_duplicates bigint, n_missing bigint, n_unknown_category bigint, "
    "n_negative bigint, n_zero bigint, n_late bigint, status string"
)
WEEKLY_SCHEMA = (
    "week_start date, segment int, feature string, "
    "n_lines bigint, net_cents bigint, n_late_lines bigint, late_cents bigint"
)


def stream_account_year_segments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Incrementally update each account's annual spend and the prototype segment assigned to it."""
    workspace = Workspace(spark, output_dir)
    keys = ["account_id", "invoice_year"]
    scorer = get_or_create_scorer(workspace, data_dir)
    dedup_store = _create_dedup_store(workspace, "account_year_lines")
    account_years = KeyedTable(workspace, "account_years", ACCOUNT_YEARS_SCHEMA, keys)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with dedup_store.unseen(batch_df, batch_id) as new_lines, cached(
            invoices.annual_spend(new_lines)
        ) as deltas:
            updated = merge_totals(
                account_years.look_up(deltas, before=batch_id),
                deltas.drop("is_valid"),
                keys,
            )
            scored = scorer.score(updated, invoices.SPEND_FROM_CENTS).withColumns(
                {
                    "net_cents": expr(" + ".join(invoices.CENTS_COLUMNS)),
                    "segment": when(invoices.has_no_negative_sum(), col("segment")),
                }
            )
            account_years.upsert(scored, batch_id)

    stream_df = _stream_valid_invoice_lines(spark, data_dir, files_per_batch)
    run_available_now(
        workspace, {"account_years": stream_df.writeStream.foreachBatch(process_batch)}
    )
    return account_years.read().drop(*invoices.CENTS_COLUMNS)


def stream_invoice_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain daily counts of duplicate, incomplete, unknown-category, negative, zero and late invoice lines."""
    workspace = Workspace(spark, output_dir)
    dedup_store = _create_dedup_store(workspace, "checked_invoice_lines")
    daily_quality = BatchTable(workspace, "daily_invoice_quality", QUALITY_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with dedup_store.unseen(batch_df, batch_id) as new_lines:
            issue_exprs = (f"int(is_{issue}) AS n_{issue}" for issue in QUALITY_ISSUES)
            # Duplicates are delivered rows minus new lines: add 1 per delivered row and subtract 1 per new line.
            deltas = (
                new_lines.selectExpr(
                    "booked_date", "1L AS n_lines", "-1L AS n_duplicates", *issue_exprs
                )
                .unionByName(
                    batch_df.selectExpr("booked_date", "1L AS n_duplicates"),
                    allowMissingColumns=True,
                )
                .fillna(0)
            )
            totals = merge_totals(
                daily_quality.read_last(before=batch_id), deltas, ["booked_date"]
            )
            status = expr(
                "if(n_duplicates + n_missing + n_negative + n_zero > 0, 'WARNING', 'OK')"
            )
            daily_quality.write(totals.withColumn("status", status), batch_id)

    stream_df = stream_table(spark, data_dir, "invoice_lines", files_per_batch).select(
        "line_id",
        to_date("booked_at").alias("booked_date"),
        invoices.is_incomplete().alias("is_missing"),
        (~invoices.normalized_category().isin(*FEATURES)).alias("is_unknown_category"),
        expr("amount_cents < 0 AS is_negative"),
        expr("amount_cents = 0 AS is_zero"),
        invoices.is_late().alias("is_late"),
    )
    run_available_now(
        workspace,
        {daily_quality.name: stream_df.writeStream.foreachBatch(process_batch)},
    )
    return daily_quality.read_last()


def stream_weekly_segment_spend(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Maintain weekly spend per manual segment and category, aggregating and storing late lines separately."""
    workspace = Workspace(spark, output_dir)
    segments = load_manual_segments(spark, data_dir, SCORING_K)
    dedup_store = _create_dedup_store(workspace, "weekly_spend_lines")
    late_lines = BatchTable(workspace, "late_invoice_lines", BOOKED_SCHEMA)
    totals = BatchTable(workspace, "weekly_segment_spend", WEEKLY_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with dedup_store.unseen(batch_df, batch_id) as new_lines:
            # Pre-aggregate per account so that high-volume accounts do not skew the join.
            week_start = trunc(to_date("invoiced_at"), "week").alias("week_start")
            account_totals = new_lines.groupBy("account_id", week_start, "feature").agg(
                expr("count_if(NOT is_late) AS n_lines"),
                expr("sum(if(is_late, 0, amount_cents)) AS net_cents"),
                expr("count_if(is_late) AS n_late_lines"),
                expr("sum(if(is_late, amount_cents, 0)) AS late_cents"),
            )
            deltas = account_totals.join(segments, "account_id").drop("account_id")
            run_concurrently(
                spark,
                lambda: totals.add_totals(
                    deltas, ["week_start", "segment", "feature"], batch_id
                ),
                lambda: late_lines.write(new_lines.where("is_late"), batch_id),
            )

    stream_df = _stream_valid_invoice_lines(spark, data_dir, files_per_batch)
    run_available_now(
        workspace, {totals.name: stream_df.writeStream.foreachBatch(process_batch)}
    )
    return totals.read_last()


def _create_dedup_store(workspace: Workspace, name: str) -> SeenKeys:
    return SeenKeys(workspace, name, "line_id", "booked_date")


def _stream_valid_invoice_lines(
    spark: SparkSession, data_dir: str, files_per_batch: int | None
) -> DataFrame:
    """Stream valid invoice lines with the columns of ``BOOKED_SCHEMA``, without deduplicating redeliveries."""
    extra_cols = to_date("booked_at").alias("booked_date"), invoices.is_late().alias(
        "is_late"
    )
    return invoices.filter_valid_deliveries(
        stream_table(spark, data_dir, "invoice_lines", files_per_batch), *extra_cols
    )
