"""Input validation: select the rows that are valid for modelling and report why the others are rejected."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, least, when

from spendstrata.config import FEATURES, VALUE_COLUMNS
from spendstrata.errors import DataError
from spendstrata.functions.columns import matching_column_names
from spendstrata.operators.joins import unmatched_accounts
from spendstrata.operators.quality import checksum
from spendstrata.session import run_concurrently

ACCOUNT_COLUMNS = ("account_id", *VALUE_COLUMNS)


def require_columns(df: DataFrame, expected: Sequence[str]) -> DataFrame:
    """Return ``df`` if it has exactly the expected columns in order; otherwise raise ``DataError``."""
    if df.columns != list(expected):
        raise DataError(f"Expected the columns {list(expected)}, found {df.columns}.")
    return df


def require_same_accounts(
    left: DataFrame, right: DataFrame, table_names: tuple[str, str]
) -> None:
    """Raise ``DataError`` unless both tables contain the same account ids."""
    id_dfs = (df.select("account_id") for df in (left, right))
    if (
        len(
            set(
                run_concurrently(
                    left.sparkSession, *(partial(checksum, id_df) for id_df in id_dfs)
                )
            )
        )
        > 1
    ):
        unmatched_rows = unmatched_accounts(left, right, table_names).take(3)
        examples = "".join(
            f" {row.account_id} is only in the {row.only_in}." for row in unmatched_rows
        )
        raise DataError(
            f"The {table_names[0]} and the {table_names[1]} hold different accounts.{examples}"
        )


def is_valid() -> Column:
    """Return a predicate that is true for rows with no nulls or negative spend, and false (never null) otherwise."""
    not_null_checks = [f"{name} IS NOT NULL" for name in VALUE_COLUMNS]
    return expr(
        " AND ".join([*not_null_checks, *(f"{name} >= 0" for name in FEATURES)])
    )


def filter_valid_rows(spend: DataFrame) -> DataFrame:
    return spend.where(is_valid())


def with_validation_status(spend: DataFrame) -> DataFrame:
    """Add a ``status`` (ok, warning or rejected) and the names of any null, negative or zero columns."""
    has_zero = least(*FEATURES) == 0
    return spend.withColumns(
        {
            "status": when(~is_valid(), "rejected")
            .when(has_zero, "warning")
            .otherwise("ok"),
            "missing_columns": matching_column_names(VALUE_COLUMNS, "{} IS NULL"),
            "negative_columns": matching_column_names(FEATURES, "{} < 0"),
            "zero_columns": matching_column_names(FEATURES, "{} = 0"),
        }
    )


def filter_rejected_rows(spend: DataFrame) -> DataFrame:
    """Return the rows that fail validation, with the names of their null and negative columns."""
    return with_validation_status(spend.where(~is_valid())).drop(
        "status", "zero_columns"
    )
