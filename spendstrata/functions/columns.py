"""Column expressions shared by the operators.

Expressions that repeat per feature are built as SQL text: Spark parses one string much faster than
Python can assemble the same tree from ``Column`` objects.
"""

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import bround, expr, try_divide, when

from spendstrata.config import CHANNEL_NAMES, FEATURE_TITLES, FEATURES


def double_sql(value: float) -> str:
    """Format a finite number as a SQL double literal without losing precision."""
    return f"({float(value)!r}D)"


def double_fields(names: Iterable[str]) -> str:
    """Return a DDL schema fragment that declares ``names`` as doubles."""
    return ", ".join(f"{name} double" for name in names)


def select_by_feature(values: Sequence[float | str]) -> Column:
    """Look up the element of ``values`` at the row's one-based ``feature_no``."""
    literals = (
        f"'{value}'" if isinstance(value, str) else double_sql(value)
        for value in values
    )
    return expr(f"element_at(array({', '.join(literals)}), feature_no)")


def feature_title(column: str) -> Column:
    """Map a spend column name to the display name used in reports."""
    cases = " ".join(
        f"WHEN '{name}' THEN '{title}'" for name, title in zip(FEATURES, FEATURE_TITLES)
    )
    return expr(f"CASE {column} {cases} END")


def channel_name(column: str = "channel_code") -> Column:
    """Map a channel code to its name, or to null if the code is unknown."""
    cases = " ".join(
        f"WHEN {code} THEN '{name}'" for code, name in CHANNEL_NAMES.items()
    )
    return expr(f"CASE {column} {cases} END")


def matching_column_names(columns: Sequence[str], condition: str) -> Column:
    """Return the comma-separated names of the columns that satisfy ``condition``, such as ``'{} < 0'``."""
    name_exprs = ", ".join(
        f"if({condition.format(name)}, '{name}', NULL)" for name in columns
    )
    return expr(f"concat_ws(',', {name_exprs})")


def percentage(part: Column, total: Column) -> Column:
    """Return ``part`` as a percentage of ``total``, rounded half-even to one decimal place."""
    return bround(try_divide(part * 100.0, total), 1)


def classify_level(value: Column, thresholds: tuple[float, float]) -> Column:
    moderate, high = thresholds
    return (
        when(value > high, "HIGH").when(value > moderate, "MODERATE").otherwise("LOW")
    )


def equal_width_bin_sql(value: str, low: float, high: float, n_bins: int) -> str:
    """Build SQL for the bin index of ``value`` between ``low`` and ``high``, using the middle bin if they are equal."""
    if low == high:
        return str(n_bins // 2)
    return f"least(int({n_bins} * ({value} - {double_sql(low)}) / {double_sql(high - low)}), {n_bins - 1})"
