"""Preprocessing shared by all models: ln(1 + spend), standardized per feature."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, expr, log1p

from spendstrata.config import FEATURES
from spendstrata.errors import DataError
from spendstrata.functions.columns import select_by_feature, double_sql
from spendstrata.functions.statistics import MEAN, POPULATION_STD
from spendstrata.operators.joins import join_lookup
from spendstrata.operators.reshape import aggregate_features
from spendstrata.session import checkpoint_frame
from spendstrata.sources.small import collect_small, create_small_df

SCALER_SCHEMA = "feature string, feature_no int, n_accounts bigint, log_mean double, log_std double, divisor double"
STANDARDIZATION_TOLERANCE = 1e-10


@dataclass(frozen=True)
class Scaler:
    """Means and population standard deviations of log spend; constant features use a divisor of 1."""

    features: tuple[str, ...]
    n_accounts: int
    means: tuple[float, ...]
    deviations: tuple[float, ...]

    @property
    def divisors(self) -> tuple[float, ...]:
        return tuple(std or 1.0 for std in self.deviations)

    def expressions(self, spend_sql: str = "{}") -> dict[str, str]:
        """Build the SQL for each scaled feature; ``spend_sql`` is a template formatted with the feature name.

        Spend whose logarithm is undefined scales to NaN rather than null, avoiding null checks downstream.
        """
        return {
            name: f"(coalesce(log1p({spend_sql.format(name)}), double('nan')) - {double_sql(mean)}) / {double_sql(divisor)}"
            for name, mean, divisor in zip(self.features, self.means, self.divisors)
        }

    def transform(
        self, df: DataFrame, spend_sql: str = "{}", into: str = "{}"
    ) -> DataFrame:
        """Scale the features of a batch or streaming DataFrame, overwriting them unless ``into`` names new columns."""
        return df.withColumns(
            {
                into.format(name): expr(sql)
                for name, sql in self.expressions(spend_sql).items()
            }
        )

    def scale_value(self, spend: Column) -> Column:
        """Scale a spend value using the parameters for the row's ``feature_no``."""
        return (log1p(spend) - select_by_feature(self.means)) / select_by_feature(
            self.divisors
        )

    def to_frame(self, spark: SparkSession) -> DataFrame:
        parameters = enumerate(
            zip(self.features, self.means, self.deviations, self.divisors), start=1
        )
        rows = [
            (name, feature_no, self.n_accounts, *values)
            for feature_no, (name, *values) in parameters
        ]
        return create_small_df(spark, rows, SCALER_SCHEMA)

    @classmethod
    def from_frame(cls, df: DataFrame) -> "Scaler":
        rows = sorted(collect_small(df), key=lambda row: row.feature_no)
        return cls(
            features=tuple(row.feature for row in rows),
            n_accounts=rows[0].n_accounts,
            means=tuple(row.log_mean or 0.0 for row in rows),
            deviations=tuple(row.log_std or 0.0 for row in rows),
        )


def log_transform(df: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    return df.withColumns({name: log1p(name) for name in features})


def fit_scaler(accounts: DataFrame, features: Sequence[str] = FEATURES) -> Scaler:
    log_spend = log_transform(accounts, features)
    return Scaler.from_frame(
        aggregate_features(
            log_spend,
            features,
            n_accounts="count(*)",
            log_mean=MEAN,
            log_std=POPULATION_STD,
        )
    )


def standardize(accounts: DataFrame, features: Sequence[str] = FEATURES) -> DataFrame:
    """Fit the scaler on ``accounts`` and apply it to them."""
    return fit_scaler(accounts, features).transform(accounts)


def standardize_within(
    accounts: DataFrame, group_col: str, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Log-transform and standardize the features separately for each value of ``group_col``."""
    log_spend = log_transform(accounts, features)
    group_stats = log_spend.groupBy(group_col).agg(
        count("*").alias("n_accounts"),
        *(expr(f"{MEAN.format(name)} AS {name}_mean") for name in features),
        *(expr(f"{POPULATION_STD.format(name)} AS {name}_std") for name in features),
    )
    scaled = {
        name: expr(f"({name} - {name}_mean) / if({name}_std = 0, 1, {name}_std)")
        for name in features
    }
    joined = join_lookup(
        log_spend, checkpoint_frame(group_stats), [group_col], n_rows="n_accounts"
    )
    return joined.withColumns(scaled).select(*accounts.columns)


def require_standardized(scaled: DataFrame, features: Sequence[str] = FEATURES) -> None:
    """Raise ``DataError`` unless each feature is finite with mean 0 and standard deviation 1 (or is all zeros)."""
    stats = aggregate_features(
        scaled,
        features,
        n_not_finite="count_if({0} IS NULL OR abs({0}) >= double('inf'))",
        mean=f"coalesce({MEAN}, 0)",
        std=f"coalesce({POPULATION_STD}, 0)",
    )
    for row in collect_small(stats):
        has_valid_std = row.std == 0 or abs(row.std - 1) <= STANDARDIZATION_TOLERANCE
        if (
            row.n_not_finite
            or abs(row.mean) > STANDARDIZATION_TOLERANCE
            or not has_valid_std
        ):
            raise DataError(f"A scaled feature is not finite and standardized: {row}.")
