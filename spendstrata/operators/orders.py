"""Build a wide spend table from an order star schema, for businesses that do not have one yet."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from spendstrata.operators.joins import join_lookup

PART_TYPES = ("economy", "large", "medium", "promo", "small", "standard")


def spend_by_part_type(
    lineitem: DataFrame,
    orders: DataFrame,
    part: DataFrame,
    part_types: Sequence[str] = PART_TYPES,
) -> DataFrame:
    """Compute discounted spend per ``o_custkey``, with one column per part type.

    Price and discount are scaled to whole hundredths so that their products sum exactly. Line items are
    pre-aggregated per order before the join with ``orders``.
    """
    amount_sql = f"{_hundredths_sql('l_extendedprice')} * (100 - {_hundredths_sql('l_discount')})"
    type_lookup = part.selectExpr("p_partkey AS l_partkey", "p_type")
    order_spend = (
        join_lookup(lineitem, type_lookup, ["l_partkey"], "inner")
        .selectExpr("l_orderkey", "p_type", f"{amount_sql} AS amount")
        .groupBy("l_orderkey")
        .agg(
            *(
                expr(f"sum(amount) FILTER (WHERE p_type = '{name.upper()}') AS {name}")
                for name in part_types
            )
        )
    )
    return (
        order_spend.join(orders, col("l_orderkey") == col("o_orderkey"))
        .groupBy("o_custkey")
        .agg(
            *(
                expr(f"coalesce(sum({name}), 0) / 10000 AS {name}")
                for name in part_types
            )
        )
    )


def with_customer_context(
    spend: DataFrame, customer: DataFrame, nation: DataFrame, region: DataFrame
) -> DataFrame:
    """Enrich the output of ``spend_by_part_type`` with market segment and region, keyed by ``c_custkey``."""
    nation_regions = nation.join(region, col("n_regionkey") == col("r_regionkey"))
    customer_spend = spend.join(customer, col("o_custkey") == col("c_custkey"))
    region_lookup = nation_regions.selectExpr("n_nationkey AS c_nationkey", "r_name")
    enriched = join_lookup(customer_spend, region_lookup, ["c_nationkey"], "inner")
    return enriched.select("c_custkey", "c_mktsegment", "r_name", *spend.columns[1:])


def _hundredths_sql(column: str) -> str:
    """Build SQL for whole hundredths, or null if non-finite. Half-up rounding is slow, so it runs only where needed."""
    return f"""CASE WHEN NOT abs({column}) < double('inf') THEN NULL
                    WHEN rint({column} * 100) / 100 = {column} THEN rint({column} * 100)
                    ELSE rint(round({column}, 2) * 100) END"""
