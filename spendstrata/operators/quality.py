"""Data quality checks on the raw table: missing, duplicate, negative and constant values, and label coverage."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    conv,
    count,
    desc,
    explode,
    expr,
    hll_sketch_estimate,
    hll_union_agg,
    lit,
    row_number,
    sha2,
    struct,
    substring,
    when,
)

from spendstrata.config import CODE_COLUMNS, FEATURES, VALUE_COLUMNS
from spendstrata.functions.columns import (
    select_by_feature,
    channel_name,
    matching_column_names,
)
from spendstrata.operators.joins import join_lookup
from spendstrata.operators.reshape import aggregate_features, value_counts
from spendstrata.session import checkpoint_frame

# 2**14 HyperLogLog registers give a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14


def profile_columns(
    frame: DataFrame, columns: Sequence[str] = VALUE_COLUMNS
) -> DataFrame:
    """Return one row per column with its type, min, max and exact null, distinct, negative and zero counts."""
    dtypes = dict(frame.dtypes)
    profile = (
        value_counts(frame, columns)
        .groupBy("feature_no")
        .agg(
            F.sum("n").alias("n_rows"),
            expr("sum(if(value IS NULL, n, 0)) AS n_missing"),
            count("value").alias("n_distinct"),
            expr("sum(if(value < 0, n, 0)) AS n_negative"),
            expr("sum(if(value = 0, n, 0)) AS n_zero"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )
    count_columns = ["n_rows", "n_missing", "n_distinct", "n_negative", "n_zero"]
    feature_numbers = frame.sparkSession.range(1, len(columns) + 1, 1, 1).selectExpr(
        "int(id) AS feature_no"
    )
    return (
        feature_numbers.join(profile, "feature_no", "left")
        .fillna(0, count_columns)
        .select(
            select_by_feature(columns).alias("column_name"),
            select_by_feature([dtypes[name] for name in columns]).alias("data_type"),
            *count_columns,
            "min_value",
            "max_value",
            expr("n_distinct <= 1 AS is_constant"),
        )
    )


def estimate_distincts(frame: DataFrame, scope_column: str) -> DataFrame:
    """Estimate each column's distinct count, per value of ``scope_column`` and overall (scope ``all``).

    The overall estimate merges the per-scope HyperLogLog sketches, so each row is sketched only once.
    """
    sketches = aggregate_features(
        frame.withColumn("own_scope", col(scope_column)),
        frame.columns,
        by=["own_scope"],
        n_values="count({0})",
        sketch=f"hll_sketch_agg({{0}}, {DISTINCT_SKETCH_BITS})",
    )
    return (
        sketches.withColumn("scope", expr("explode(array('all', string(own_scope)))"))
        .where("scope IS NOT NULL")
        .groupBy("scope", col("feature").alias("column_name"))
        .agg(
            F.sum("n_values").alias("n_values"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("approx_distinct"),
        )
    )


def find_duplicate_accounts(spend: DataFrame) -> DataFrame:
    """Return the accounts that duplicate the values of an account with a lower id."""
    accounts = spend.select("account_id", struct(*VALUE_COLUMNS).alias("values"))
    duplicate_groups = (
        spend.groupBy(*VALUE_COLUMNS)
        .agg(
            F.min("account_id").alias("first_account_id"),
            count("*").alias("group_size"),
        )
        .where("group_size > 1")
        .select(
            struct(*VALUE_COLUMNS).alias("values"), "first_account_id", "group_size"
        )
    )
    joined = join_lookup(
        accounts,
        checkpoint_frame(duplicate_groups),
        ["values"],
        "inner",
        n_rows="group_size",
    )
    return joined.where("account_id > first_account_id").drop("values")


def quality_summary(spend: DataFrame) -> DataFrame:
    """Return one row with the table's quality issue counts, constant columns and overall ``status``."""

    def count_matches_sql(columns: Sequence[str], condition: str) -> str:
        matches_per_row = " + ".join(
            f"if({name} {condition}, 1, 0)" for name in columns
        )
        return f"sum(copies * ({matches_per_row}))"

    issue_exprs = {
        "missing_total": count_matches_sql(VALUE_COLUMNS, "IS NULL"),
        "duplicate_rows": "sum(copies - 1)",
        "negative_spend_total": count_matches_sql(FEATURES, "< 0"),
        "zero_spend_total": count_matches_sql(FEATURES, "= 0"),
    }
    count_exprs = {"n_rows": "sum(copies)", **issue_exprs}
    summary = (
        spend.groupBy(*VALUE_COLUMNS)
        .agg(count("*").alias("copies"))
        .agg(
            *(
                expr(f"coalesce({sql}, 0) AS {name}")
                for name, sql in count_exprs.items()
            ),
            matching_column_names(VALUE_COLUMNS, "min({0}) <=> max({0})").alias(
                "constant_columns"
            ),
        )
    )
    is_clean = f"{' + '.join(issue_exprs)} = 0 AND constant_columns = ''"
    return summary.withColumn("status", expr(f"if({is_clean}, 'OK', 'WARNING')"))


def code_counts(spend: DataFrame) -> DataFrame:
    """Count accounts per channel code and per region code, and rank the codes by count."""
    counts = value_counts(spend, CODE_COLUMNS).where("value IS NOT NULL")
    rank_window = Window.partitionBy("column_name").orderBy(desc("n"), "value")
    return counts.withColumn("column_name", select_by_feature(CODE_COLUMNS)).select(
        "column_name",
        col("value").alias("code"),
        when(col("column_name") == "channel_code", channel_name("value")).alias(
            "code_name"
        ),
        col("n").alias("n_accounts"),
        row_number().over(rank_window).alias("count_rank"),
    )


def label_coverage(
    accounts: DataFrame, labels: DataFrame, k_values: Sequence[int]
) -> DataFrame:
    """For each k, reconcile the accounts with the labels in ``segment_k<k>`` and report coverage counts."""
    joined = accounts.select("account_id", lit(True).alias("is_account")).join(
        labels.withColumn("has_row", lit(True)), "account_id", "full"
    )
    stack_args = ", ".join(f"{k}, segment_k{k}" for k in k_values)
    match_counts = (
        joined.fillna(False, ["is_account", "has_row"])
        .selectExpr(
            "is_account",
            "has_row",
            f"stack({len(k_values)}, {stack_args}) AS (k, segment)",
        )
        .groupBy("k", "segment", "is_account", "has_row")
        .agg(count("*").alias("n"))
    )
    count_exprs = {
        "n_valid": "sum(n) FILTER (WHERE is_account)",
        "n_labelled": "sum(n) FILTER (WHERE is_account AND segment IS NOT NULL)",
        "n_undecided": "sum(n) FILTER (WHERE is_account AND has_row AND segment IS NULL)",
        "n_absent": "sum(n) FILTER (WHERE NOT has_row)",
        "n_orphans": "sum(n) FILTER (WHERE NOT is_account AND segment IS NOT NULL)",
        "n_segments": "count(segment) FILTER (WHERE is_account)",
        "n_in_range": "count_if(is_account AND segment BETWEEN 0 AND k - 1)",
    }
    coverage = match_counts.groupBy("k").agg(
        *(expr(sql).alias(name) for name, sql in count_exprs.items())
    )
    k_values_df = accounts.sparkSession.range(0, 1, 1, 1).select(
        explode(lit(list(k_values))).alias("k")
    )
    return (
        k_values_df.join(coverage, "k", "left")
        .fillna(0)
        .withColumn("labels_complete", expr("n_segments = k AND n_in_range = k"))
        .withColumn("is_aligned", expr("n_undecided + n_absent + n_orphans = 0"))
        .drop("n_in_range")
    )


def fingerprint(accounts: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Return one ``(n_accounts, fingerprint)`` row with an order-independent hash of account ids and spend.

    The hash sums the first 60 bits of each row's SHA-256 modulo 2**60, so other tools can reproduce it.
    """
    row_text = concat_ws("|", "account_id", *features)
    digest = conv(substring(sha2(row_text, 256), 1, 15), 16, 10).cast("bigint")
    return accounts.select(digest.cast("decimal(28,0)").alias("digest")).selectExpr(
        "count(*) AS n_accounts",
        f"bigint(coalesce(sum(digest), 0) % {2**60}) AS fingerprint",
    )


def checksum(frame: DataFrame) -> str:
    """Return an order-independent checksum. Much cheaper than ``fingerprint``, but assumes distinct rows."""
    hash_args = ", ".join(f"{name}, isnull({name})" for name in frame.columns)
    return frame.selectExpr(
        f"count(*) || '-' || hex(coalesce(bit_xor(xxhash64({hash_args})), 0))"
    ).first()[0]
