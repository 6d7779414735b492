"""Joins that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, desc, lit

from spendstrata.session import checkpoint_frame
from spendstrata.sources.small import can_broadcast

# Keys with more than HOT_KEY_ROWS rows bypass the shuffle, up to a limit of MAX_HOT_KEYS keys.
HOT_KEY_ROWS = 100_000
MAX_HOT_KEYS = 100_000


def join_lookup(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    n_rows: str | None = None,
) -> DataFrame:
    """Join ``rows`` to a ``lookup`` table, which must be stored or checkpointed and have one row per join key.

    A small lookup is broadcast in full. For a larger one, only the hot keys' entries are broadcast and the
    remaining rows use a regular join. If the lookup has a column with the row count per key, pass its
    name as ``n_rows`` to avoid recounting.
    """
    keys = list(keys)
    if can_broadcast(lookup):
        return rows.join(broadcast(lookup), keys, how)
    key_counts = (
        lookup.select(*keys, col(n_rows).alias("count"))
        if n_rows
        else rows.groupBy(*keys).count()
    )
    top_counts = (
        key_counts.where(col("count") > HOT_KEY_ROWS)
        .orderBy(desc("count"), *keys)
        .limit(MAX_HOT_KEYS)
    )
    hot_keys = broadcast(checkpoint_frame(top_counts.select(*keys)))
    hot_df = rows.join(hot_keys, keys, "left_semi").join(
        broadcast(lookup.join(hot_keys, keys, "left_semi")), keys, how
    )
    return (
        rows.join(hot_keys, keys, "left_anti")
        .join(lookup, keys, how)
        .unionByName(hot_df)
    )


def unmatched_accounts(
    left: DataFrame, right: DataFrame, table_names: tuple[str, str]
) -> DataFrame:
    """Return the accounts present in only one of the two tables as ``(account_id, only_in)``."""
    return (
        left.select("account_id", lit(table_names[0]).alias("left_name"))
        .join(
            right.select("account_id", lit(table_names[1]).alias("right_name")),
            "account_id",
            "full",
        )
        .where("left_name IS NULL OR right_name IS NULL")
        .select("account_id", coalesce("left_name", "right_name").alias("only_in"))
    )
