"""Aggregate the billing feed into spend per account.

Invoice lines can be heavily skewed towards one account. They are therefore deduplicated by line id and summed
per account before any join on the account. Both steps benefit from Spark's map-side partial aggregation.
"""

from collections.abc import Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    least,
    lower,
    median,
    month,
    to_date,
    trim,
    when,
    year,
)

from spendstrata.config import FEATURES, LATE_AFTER_HOURS
from spendstrata.operators.profiles import SEGMENT_COLUMNS, to_segment_members

CENTS_COLUMNS = tuple(f"{name}_cents" for name in FEATURES)
SPEND_FROM_CENTS = "{}_cents / 100D"


def normalized_category() -> Column:
    return lower(trim("category"))


def is_late() -> Column:
    return expr(f"booked_at > invoiced_at + INTERVAL {LATE_AFTER_HOURS} HOURS")


def is_incomplete() -> Column:
    return expr(
        "account_id IS NULL OR category IS NULL OR amount_cents IS NULL OR invoiced_at IS NULL"
    )


def has_no_negative_sum() -> Column:
    return least(*CENTS_COLUMNS) >= 0


def _rejection_reason() -> Column:
    return (
        when(isnull("account_id"), "no_account")
        .when(isnull("amount_cents"), "no_amount")
        .when(isnull("invoiced_at"), "no_invoice_time")
        .when(isnull("category"), "no_category")
        .when(~normalized_category().isin(*FEATURES), "unknown_category")
    )


def filter_valid_deliveries(lines: DataFrame, *extra_cols: Column) -> DataFrame:
    """Return complete rows with a known category, normalized as ``feature``, including any ``extra_cols``."""
    return (
        lines.where(~is_incomplete())
        .select(
            "line_id",
            "account_id",
            normalized_category().alias("feature"),
            "amount_cents",
            "invoiced_at",
            *extra_cols,
        )
        .where(col("feature").isin(*FEATURES))
    )


def usable_lines(lines: DataFrame) -> DataFrame:
    """Deduplicate the output of ``filter_valid_deliveries``. Redelivered rows are exact duplicates."""
    return filter_valid_deliveries(lines).distinct()


def get_rejected_lines(lines: DataFrame) -> DataFrame:
    """Return the deduplicated invalid lines with their rejection ``reason``."""
    return (
        lines.withColumn("reason", _rejection_reason())
        .where("reason IS NOT NULL")
        .distinct()
    )


def annual_spend(valid_lines: DataFrame) -> DataFrame:
    """Sum net cents per account, invoice year and feature. ``is_valid`` is false if any sum is negative."""
    sum_exprs = (
        expr(f"sum(if(feature = '{name}', amount_cents, 0)) AS {name}_cents")
        for name in FEATURES
    )
    return (
        valid_lines.groupBy("account_id", year("invoiced_at").alias("invoice_year"))
        .agg(count("*").alias("n_lines"), *sum_exprs)
        .withColumn("is_valid", has_no_negative_sum())
    )


def as_spend_rows(annual_df: DataFrame) -> DataFrame:
    """Return valid account-years with one spend column per feature, converted from cents to currency units."""
    spend_exprs = (f"{SPEND_FROM_CENTS.format(name)} AS {name}" for name in FEATURES)
    return annual_df.where("is_valid").selectExpr(
        "account_id", "invoice_year", *spend_exprs
    )


def seasonality(valid_lines: DataFrame, segments: DataFrame) -> DataFrame:
    """Compute monthly net spend per segment and feature. A ``season_index`` of 1 is 1/12 of the annual total."""
    month_keys = ["feature", "invoice_year", "invoice_month"]
    monthly_spend = (
        valid_lines.withColumns(
            {"invoice_year": year("invoiced_at"), "invoice_month": month("invoiced_at")}
        )
        .groupBy("account_id", *month_keys)
        .agg(F.sum("amount_cents").alias("net_cents"))
        .join(segments, "account_id")
        .groupBy("segment", *month_keys)
        .agg(count("*").alias("n_accounts"), F.sum("net_cents").alias("net_cents"))
    )
    annual_total = F.sum("net_cents").over(
        Window.partitionBy("segment", "feature", "invoice_year")
    )
    return monthly_spend.withColumn(
        "season_index", when(annual_total > 0, col("net_cents") * 12.0 / annual_total)
    )


def order_frequency(
    valid_lines: DataFrame, labels: DataFrame, label_columns: Mapping[int, str]
) -> DataFrame:
    """For each segment, summarize order days per account and find the account with the most lines."""
    account_counts = (
        valid_lines.groupBy("account_id", to_date("invoiced_at"))
        .agg(count("*").alias("n_lines"), expr("max(amount_cents) > 0 AS ordered"))
        .groupBy("account_id")
        .agg(F.sum("n_lines").alias("n_lines"), count_if("ordered").alias("order_days"))
    )
    # Spark's exact median keeps a count per distinct value, which is safe because order_days has low cardinality.
    return (
        to_segment_members(account_counts.join(labels, "account_id"), label_columns)
        .groupBy(*SEGMENT_COLUMNS)
        .agg(
            count("*").alias("n_accounts"),
            F.sum("n_lines").alias("n_lines"),
            avg("order_days").alias("mean_order_days"),
            median("order_days").alias("median_order_days"),
            expr("min_by(account_id, struct(-n_lines, account_id)) AS top_account_id"),
            expr("max(n_lines) / sum(n_lines) AS top_line_share"),
        )
    )


def category_pair_lift(
    deliveries: DataFrame, labels: DataFrame, label_columns: Mapping[int, str]
) -> DataFrame:
    """Compute lift (observed over expected co-occurrence in orders) per segment and feature pair.

    An order is an account's purchases on one day, encoded as a feature bitmask. Bitwise OR is idempotent, so
    redelivered lines need no deduplication. Counts are aggregated to one row per account before joining labels.
    """
    bits = {name: 1 << index for index, name in enumerate(FEATURES)}
    pairs = {f"{a}_{b}": (a, b) for a, b in combinations(FEATURES, 2)}
    masks = bits | {pair: bits[a] | bits[b] for pair, (a, b) in pairs.items()}
    when_clauses = " ".join(f"WHEN '{name}' THEN {bit}" for name, bit in bits.items())
    account_counts = (
        deliveries.where("amount_cents > 0")
        .groupBy("account_id", to_date("invoiced_at"))
        .agg(expr(f"bit_or(CASE feature {when_clauses} END) AS held"))
        .groupBy("account_id")
        .agg(
            count("*").alias("n"),
            *(
                expr(f"count_if(held & {m} = {m}) AS {name}")
                for name, m in masks.items()
            ),
        )
    )
    by_segment = to_segment_members(
        account_counts.join(labels, "account_id"), label_columns
    ).groupBy(*SEGMENT_COLUMNS)
    structs_sql = ", ".join(
        f"('{a}' AS feature_a, '{b}' AS feature_b, sum(n) AS n_orders, sum({a}) AS n_a, sum({b}) AS n_b, "
        f"sum({pair}) AS n_both, count_if({pair} > 0) AS n_accounts_both)"
        for pair, (a, b) in pairs.items()
    )
    pair_counts = by_segment.agg(expr(f"array({structs_sql}) AS cells")).select(
        *SEGMENT_COLUMNS, inline("cells")
    )
    return pair_counts.withColumn(
        "lift", expr("try_divide(double(n_both) * n_orders, double(n_a) * n_b)")
    )
