"""Segment history and point-in-time segment lookups for accounts.

Both changes and sales can be heavily skewed towards one account, so they are never joined. Instead they are
unioned, sorted by time and forward-filled, first within each account-day and then across the daily aggregates.
A window partition holds at most one account-day, or a few rows per day.
The partition count scales with the row count, which keeps memory per task bounded.
"""

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    first,
    last,
    lead,
    max_by,
    struct,
    to_date,
    trunc,
)

from spendstrata.operators.restatements import score_changes
from spendstrata.operators.scoring import Scorer
from spendstrata.operators.validation import is_valid

NO_SEGMENT = -1

# Spark sizes partitions by compressed bytes, but sorting and aggregating these narrow rows takes many times that.
ROWS_PER_PART = 500_000


def build_segment_history(
    accounts: DataFrame, change_feed: DataFrame, scorer: Scorer
) -> DataFrame:
    """Build an SCD Type 2 history: ``(account_id, valid_from, valid_to, status, segment, restatement_id)``.

    ``valid_to`` is exclusive and a null bound is open-ended. Initial periods, from ``accounts``, have no
    restatement id. Changes with the same ``effective_at`` are deduplicated per account, keeping the highest id.
    """
    initial = scorer.score(accounts).select("account_id", "segment")
    changes = (
        score_changes(change_feed.where(col("is_closed") | is_valid()), scorer)
        .groupBy("account_id", col("effective_at").alias("valid_from"))
        .agg(
            max_by("segment", "restatement_id").alias("segment"),
            F.max("restatement_id").alias("restatement_id"),
        )
    )
    day_window = Window.partitionBy("account_id", to_date("valid_from")).orderBy(
        "valid_from"
    )
    periods = changes.unionByName(initial, allowMissingColumns=True).withColumns(
        {
            "valid_to": lead("valid_from").over(day_window),
            "day_opens": first("valid_from").over(day_window),
        }
    )
    account_window = Window.partitionBy("account_id").orderBy("valid_from")
    last_of_day = periods.where("valid_to IS NULL").withColumn(
        "valid_to", lead("day_opens").over(account_window)
    )
    return (
        periods.where("valid_to IS NOT NULL")
        .union(last_of_day)
        .selectExpr(
            "account_id",
            "valid_from",
            "valid_to",
            "if(segment IS NULL, 'closed', 'active') AS status",
            f"coalesce(segment, {NO_SEGMENT}) AS segment",
            "restatement_id",
        )
    )


def estimate_partition_count(*dfs: DataFrame) -> int:
    """Return the number of partitions needed to hold at most about ``ROWS_PER_PART`` input rows each."""
    n_rows = sum(df.count() for df in dfs)
    return max(
        math.ceil(n_rows / ROWS_PER_PART),
        dfs[0].sparkSession.sparkContext.defaultParallelism,
    )


def monthly_revenue(
    usable_lines: DataFrame, periods: DataFrame, n_parts: int | None = None
) -> DataFrame:
    """Aggregate lines, accounts and net cents by month and by status and segment as of each sale.

    Rows are sorted in ``n_parts`` partitions. If it is omitted, the inputs are counted first to estimate it.
    """
    n_parts = n_parts or estimate_partition_count(usable_lines, periods)
    sales = usable_lines.selectExpr(
        "account_id", "invoiced_at AS at", "1L AS n_lines", "amount_cents AS net_cents"
    )
    states = periods.select(
        "account_id",
        col("valid_from").alias("at"),
        struct("status", "segment").alias("state"),
    )
    sum_exprs = [F.sum(name).alias(name) for name in ("n_lines", "net_cents")]
    latest_state = last("state", ignorenulls=True)
    # A period start sorts before sales with the same timestamp because its n_lines is null and nulls sort first.
    day_window = (
        Window.partitionBy("account_id", "day")
        .orderBy("at", "n_lines")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    account_window = (
        Window.partitionBy("account_id")
        .orderBy("at")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return (
        sales.unionByName(states, allowMissingColumns=True)
        .withColumn("day", to_date("at"))
        .repartition(n_parts, "account_id", "day")
        .withColumn("state", latest_state.over(day_window))
        .groupBy("account_id", "day", "state")
        .agg(F.max("at").alias("at"), *sum_exprs)
        .repartition(n_parts, "account_id")
        .withColumn("state", latest_state.over(account_window))
        .where("n_lines > 0")
        .groupBy("account_id", trunc("day", "month").alias("month_start"), "state")
        .agg(*sum_exprs)
        .groupBy(
            "month_start",
            expr("coalesce(state.status, 'unknown') AS status"),
            expr(f"coalesce(state.segment, {NO_SEGMENT}) AS segment"),
        )
        .agg(sum_exprs[0], count("*").alias("n_accounts"), sum_exprs[1])
    )
