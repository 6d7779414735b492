"""Reshape from wide format (one column per feature) to long format (one row per feature)."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, count, expr, inline, posexplode


def aggregate_features(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = (), **measures: str
) -> DataFrame:
    """Aggregate every feature in one pass, returning ``(*by, feature, feature_no, *measures)``.

    Each measure is a SQL aggregate expression with ``{0}`` as the placeholder for the feature column.
    """
    structs = []
    for feature_no, feature in enumerate(features, start=1):
        fields = ", ".join(
            f"'{name}', {sql.format(f'`{feature}`')}" for name, sql in measures.items()
        )
        structs.append(
            f"named_struct('feature', '{feature}', 'feature_no', {feature_no}, {fields})"
        )
    wide = df.groupBy(*by).agg(expr(f"array({', '.join(structs)})").alias("records"))
    return wide.select(*by, inline("records"))


def melt(df: DataFrame, features: Sequence[str], by: Sequence[str] = ()) -> DataFrame:
    """Unpivot the feature columns into ``(*by, feature_no, value)`` rows."""
    exploded = df.select(*by, posexplode(array(*features)).alias("place", "value"))
    return exploded.select(*by, expr("place + 1 AS feature_no"), "value")


def value_counts(
    df: DataFrame, features: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each value per feature, returning ``(*by, feature_no, value, n)``."""
    return (
        melt(df, features, by)
        .groupBy(*by, "feature_no", "value")
        .agg(count("*").alias("n"))
    )
