"""Minimum covariance determinant (MCD) estimation for many groups of any size.

The estimate is the mean and covariance of the ``support`` fraction of a group's rows with the smallest
covariance determinant. A concentration step (C-step) replaces a subset with the rows closest to it, which
never increases the determinant. Each block of a group runs a multi-start search within its task. Groups with
several blocks pool the results and continue with C-steps over all their rows, as Spark aggregations.

A fixed ridge is added to every covariance, because many statistics are exactly 0 in most documents.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    ceil,
    col,
    count,
    expr,
    floor,
    least,
    lit,
    log1p,
    pmod,
    xxhash64,
)

from spendstrata.llm.probability import chi2_cutoff, chi2_tail
from spendstrata.llm.scratch import ScratchDir
from spendstrata.operators.joins import join_lookup

BLOCK_ROWS = 2_048
RANDOM_STARTS = 8

# A group has converged once a C-step decreases its log-determinant by no more than this.
TOLERANCE = 0.005

# The closest rows are selected from a histogram of log squared distances. The cutoff bin gets a fractional weight.
BINS_PER_LOG_UNIT = 64


class RobustCovariance:
    """MCD estimator over the ``features`` columns, with per-feature minimum standard deviations ``min_stddevs``."""

    def __init__(
        self,
        features: Sequence[str],
        min_stddevs: Sequence[float],
        support: float = 0.75,
    ):
        if not 0.5 <= support < 1:
            raise ValueError("support must be at least 0.5 and below 1.")
        self.features = list(features)
        self.ridge = np.diag(np.square(min_stddevs))
        self.support = support
        # Consistency correction: the central rows of a normal sample underestimate its covariance by this factor.
        self.consistency = support / (
            1
            - chi2_tail(
                chi2_cutoff(1 - support, len(min_stddevs)), len(min_stddevs) + 2
            )
        )

    def fit(self, rows: DataFrame, min_rows: int, scratch: ScratchDir) -> DataFrame:
        """Return ``(group, n_rows, centre, whitening, log_determinant)`` per group with at least ``min_rows`` rows."""
        group_sizes = scratch.save(
            rows.groupBy("group")
            .agg(count("*").alias("n_rows"))
            .where(col("n_rows") >= min_rows)
        )
        block = pmod(xxhash64("row_no"), ceil(col("n_rows") / BLOCK_ROWS)).alias(
            "block"
        )
        with_sizes = join_lookup(rows, group_sizes, ["group"], "inner", "n_rows")
        blocks = with_sizes.select("group", "n_rows", block, *self.features)
        block_moments = blocks.groupBy("group", "block").applyInArrow(
            lambda table: self._search_block(table),
            "group long, n_rows long, moments array<double>",
        )
        models = scratch.save(self._models(block_moments, lit(1.0)))
        converged = models.where(col("n_rows") <= BLOCK_ROWS)
        active = models.where(col("n_rows") > BLOCK_ROWS)
        while not active.isEmpty():
            previous = active.select("group", col("log_determinant").alias("before"))
            updated = scratch.save(self._step(rows, active).join(previous, "group"))
            is_improving = col("before") - col("log_determinant") > TOLERANCE
            converged = converged.union(updated.where(~is_improving).drop("before"))
            active = updated.where(is_improving).drop("before")
        return converged

    def squared_distance(self) -> Column:
        """Return the squared Mahalanobis distance for feature rows joined to their group's model."""
        d = len(self.features)
        deviations = [f"({name} - centre[{i}])" for i, name in enumerate(self.features)]
        whitened = (
            " + ".join(
                f"whitening[{i * d + j}] * {deviations[j]}" for j in range(i + 1)
            )
            for i in range(d)
        )
        return expr(" + ".join(f"pow({term}, 2)" for term in whitened))

    def best_subset(self, points: np.ndarray) -> np.ndarray:
        """Run C-steps from each initial subset and return the converged subset with the smallest determinant."""
        subset_size = int(np.ceil(self.support * len(points)))
        best, min_log_determinant = points, np.inf
        for subset in self._starts(points, subset_size):
            centre, whitening, _ = self.estimate(moment_matrix(subset))
            prev_log_determinant = np.inf
            while True:
                distances = np.square((points - centre) @ whitening.T).sum(axis=1)
                subset = points[
                    np.argpartition(distances, subset_size - 1)[:subset_size]
                ]
                centre, whitening, log_determinant = self.estimate(
                    moment_matrix(subset)
                )
                if prev_log_determinant - log_determinant < 1e-9:
                    break
                prev_log_determinant = log_determinant
            if log_determinant < min_log_determinant:
                best = subset
                min_log_determinant = log_determinant
        return best

    def estimate(self, moments: np.ndarray) -> tuple[np.ndarray, np.ndarray, float]:
        """Compute a subset's mean, triangular whitening matrix and covariance log-determinant from its moments."""
        centre = moments[0, 1:] / moments[0, 0]
        covariance = moments[1:, 1:] / moments[0, 0] - np.outer(centre, centre)
        cholesky_factor = np.linalg.cholesky(self.consistency * covariance + self.ridge)
        return (
            centre,
            np.linalg.inv(cholesky_factor),
            2 * np.log(cholesky_factor.diagonal()).sum(),
        )

    def _starts(self, points: np.ndarray, subset_size: int) -> Iterator[np.ndarray]:
        deviations = np.abs(points - np.median(points, axis=0))
        scaled = deviations / np.hypot(
            np.median(deviations, axis=0), np.sqrt(self.ridge.diagonal())
        )
        yield points[np.argsort(np.square(scaled).sum(axis=1))[:subset_size]]
        yield points
        rng = np.random.default_rng(0)
        for _ in range(RANDOM_STARTS):
            yield points[rng.integers(len(points), size=len(self.features) + 1)]

    def _search_block(self, block: pa.Table) -> pa.Table:
        points = np.column_stack([block[name] for name in self.features])
        moments = moment_matrix(self.best_subset(points[np.lexsort(points.T)]))
        return block.select(["group", "n_rows"])[:1].append_column(
            "moments", pa.array([moments[self._upper()]])
        )

    def _step(self, rows: DataFrame, models: DataFrame) -> DataFrame:
        """Run one C-step over all rows of each group, pre-aggregating moments by distance bin before the shuffle."""
        terms = ["1D", *self.features]
        moments = array(
            *(expr(f"sum({terms[i]} * {terms[j]})") for i, j in zip(*self._upper()))
        )
        distance_window = Window.partitionBy("group").orderBy("bin")
        bins = (
            join_lookup(rows, models, ["group"], "inner", "n_rows")
            .groupBy(
                "group",
                "n_rows",
                floor(log1p(self.squared_distance()) * BINS_PER_LOG_UNIT).alias("bin"),
            )
            .agg(moments.alias("moments"), count("*").alias("n"))
            .withColumn(
                "n_wanted",
                ceil(self.support * col("n_rows"))
                - F.sum("n").over(distance_window)
                + col("n"),
            )
        )
        return self._models(
            bins.where("n_wanted > 0"), least(col("n_wanted") / col("n"), lit(1.0))
        )

    def _models(self, partial_moments: DataFrame, weight: Column) -> DataFrame:
        """Fit one model per group from the weighted sum of its partial ``moments``."""

        @arrow_udf(
            "centre array<double>, whitening array<double>, log_determinant double"
        )
        def estimate_model(sums: pa.Array) -> pa.Array:
            moments = np.zeros(
                (len(sums), len(self.features) + 1, len(self.features) + 1)
            )
            row_idx, col_idx = self._upper()
            moments[:, row_idx, col_idx] = moments[:, col_idx, row_idx] = (
                sums.flatten().to_numpy().reshape(len(sums), -1)
            )
            centres, whitenings, log_determinants = zip(*map(self.estimate, moments))
            columns = [
                centres,
                [whitening.ravel() for whitening in whitenings],
                log_determinants,
            ]
            return pa.StructArray.from_arrays(
                columns, ["centre", "whitening", "log_determinant"]
            )

        sums = array(
            *(F.sum(weight * col("moments")[i]) for i in range(len(self._upper()[0])))
        )
        group_moments = partial_moments.groupBy("group", "n_rows").agg(
            sums.alias("sums")
        )
        return group_moments.select(
            "group", "n_rows", estimate_model("sums").alias("model")
        ).select("group", "n_rows", "model.*")

    def _upper(self) -> tuple[np.ndarray, np.ndarray]:
        return np.triu_indices(len(self.features) + 1)


def moment_matrix(points: np.ndarray) -> np.ndarray:
    """Return the count, sums and cross-product sums of ``points`` as one symmetric matrix."""
    augmented = np.column_stack([np.ones(len(points)), points])
    return augmented.T @ augmented
