"""Assign each row to the segment of its nearest centre, without a shuffle. Ties go to the lowest segment."""

import json
from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, array_min, col, explode, expr, lit, sort_array

from spendstrata.config import FEATURES
from spendstrata.errors import DataError
from spendstrata.functions.centres import group_indices_by_key
from spendstrata.functions.columns import double_sql
from spendstrata.operators.scaling import Scaler
from spendstrata.session import checkpoint_frame
from spendstrata.sources.small import MAX_BROADCAST_ROWS, collect_arrow, collect_pages

# Up to this many centres are inlined, which allows codegen. Larger sets use ``transform`` with the same arithmetic.
MAX_INLINE_CENTRES = 12

_NEAREST_TYPE = "struct<distance: double, segment: int>"


@dataclass(frozen=True)
class Centres:
    """One model's cluster centres, in ascending segment order."""

    segments: tuple[int, ...]
    vectors: np.ndarray

    def distances_sql(self, coordinates: Sequence[str] = FEATURES) -> str:
        """Build the SQL for an array of ``(distance, segment)`` structs from a row to every centre."""

        def build_struct(centre: Iterable[str], segment: object) -> str:
            return f"named_struct('distance', {_distance_sql(coordinates, centre)}, 'segment', {segment})"

        centres = list(zip(self.segments, self.vectors.tolist()))
        if len(centres) <= MAX_INLINE_CENTRES:
            return f"array({', '.join(build_struct(map(double_sql, vector), segment) for segment, vector in centres)})"
        centres_json = json.dumps(
            [{"segment": segment, "vector": vector} for segment, vector in centres]
        )
        struct_sql = build_struct(
            (f"centre.vector[{axis}]" for axis in range(len(coordinates))),
            "centre.segment",
        )
        return f"transform(from_json('{centres_json}', 'array<struct<segment int, vector array<double>>>'), centre -> {struct_sql})"


@dataclass(frozen=True)
class Scorer:
    """Assigns segments to raw spend using a fixed scaler and fixed centres."""

    scaler: Scaler
    centres: Centres

    @classmethod
    def from_baskets(cls, scaler: Scaler, prototypes: DataFrame, k: int) -> "Scorer":
        centres_by_k = collect_centres(
            scaler.transform(prototypes.where(col("k") == k)), scaler.features
        )
        if k not in centres_by_k:
            raise DataError(f"There are no prototype baskets for k = {k}.")
        return cls(scaler, centres_by_k[k])

    def score(self, df: DataFrame, spend_sql: str = "{}") -> DataFrame:
        """Add ``segment`` and ``distance``; ``spend_sql`` is a template formatted with the feature name."""
        scored = with_nearest_centre(
            df, self.scaler, {"nearest": self.centres}, spend_sql
        )
        return scored.select(*df.columns, "nearest.segment", "nearest.distance")


def with_nearest_centre(
    df: DataFrame,
    scaler: Scaler,
    centre_sets: Mapping[str, Centres],
    spend_sql: str = "{}",
) -> DataFrame:
    """Score raw spend, adding one column per named centre set with the nearest ``(distance, segment)``."""
    scaled = [f"scaled_{name}" for name in scaler.features]
    columns = (
        array_min(expr(centres.distances_sql(scaled))).alias(name)
        for name, centres in centre_sets.items()
    )
    return scaler.transform(df, spend_sql, into="scaled_{}").select(
        *df.columns, *columns
    )


def collect_centres(
    centres: DataFrame, features: Sequence[str] = FEATURES
) -> dict[int, Centres]:
    """Collect a ``(k, segment, *features)`` table to the driver as one set of centres per k."""
    return _to_centre_sets(
        collect_arrow(centres.select("k", "segment", *features), MAX_BROADCAST_ROWS)
    )


def nearest_centres(
    points: DataFrame, centres: DataFrame, features: Sequence[str] = FEATURES
) -> DataFrame:
    """Return ``(k, account_id, segment, distance)`` for each row's nearest centre.

    Rows are scored for their own ``k``, or for every k if there is no such column. Centres are
    embedded in a column expression one page at a time.
    """
    result = None
    for page in collect_pages(
        centres.select("k", "segment", *features), ["k", "segment"]
    ):
        centres_by_k = _to_centre_sets(page)
        nearest = array_min(_distances(centres_by_k, features))
        page_result = _expand_by_k(points, centres_by_k).select(
            "k", "account_id", nearest.alias("nearest")
        )
        if result is not None:
            candidates = result.union(page_result).groupBy("k", "account_id")
            page_result = checkpoint_frame(
                candidates.agg(F.min("nearest").alias("nearest"))
            )
        result = page_result
    return result.select("k", "account_id", "nearest.segment", "nearest.distance")


def filter_near_boundaries(
    points: DataFrame, centres_by_k: Mapping[int, Centres], min_ratio: float
) -> DataFrame:
    """Return the rows whose nearest-centre distance is at least ``min_ratio`` times the second-nearest distance."""
    multi_centre_sets = {
        k: centres for k, centres in centres_by_k.items() if len(centres.segments) > 1
    }
    # The explode stops the optimizer from inlining the distance expressions into the filter once per reference.
    return (
        _expand_by_k(points, multi_centre_sets)
        .select(
            "k",
            "account_id",
            explode(array(sort_array(_distances(multi_centre_sets)))).alias("ranking"),
        )
        .selectExpr(
            "k",
            "account_id",
            "ranking[0].segment AS segment",
            "ranking[1].segment AS second_segment",
            "ranking[0].distance AS distance",
            "ranking[1].distance AS second_distance",
        )
        .where(f"distance >= {double_sql(min_ratio)} * second_distance")
    )


def _to_centre_sets(centres: pa.Table) -> dict[int, Centres]:
    k_values, segments, *coordinates = (
        column.to_numpy() for column in centres.sort_by("segment").columns
    )
    vectors = np.column_stack(coordinates)
    return {
        k: Centres(tuple(segments[idx].tolist()), vectors[idx])
        for k, idx in group_indices_by_key(k_values)
    }


def _expand_by_k(points: DataFrame, centres_by_k: Mapping[int, Centres]) -> DataFrame:
    """Keep the rows whose ``k`` has centres or, if there is no ``k`` column, replicate each row for every k."""
    if "k" in points.columns:
        return points.where(col("k").isin(list(centres_by_k)))
    return points.withColumn("k", explode(lit(list(centres_by_k)).cast("array<int>")))


def _distances(
    centres_by_k: Mapping[int, Centres], features: Sequence[str] = FEATURES
) -> Column:
    """Return an array of ``(distance, segment)`` structs, one per centre for the row's ``k``."""
    when_clauses = " ".join(
        f"WHEN {k} THEN {centres.distances_sql(features)}"
        for k, centres in centres_by_k.items()
    )
    return expr(
        f"CASE k {when_clauses} END"
        if centres_by_k
        else f"cast(NULL AS array<{_NEAREST_TYPE}>)"
    )


def _distance_sql(coordinates: Sequence[str], centre: Iterable[str]) -> str:
    return f"sqrt({' + '.join(f'pow({x} - {c}, 2)' for x, c in zip(coordinates, centre, strict=True))})"
