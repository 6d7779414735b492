"""Feature rows cached for the repeated passes of the clustering operators.

The source is read once, and each task serializes its rows into blocks of arrays. A pass applies a
vectorized function to those blocks inside the task. Each task emits either one row per point, or
partial sums whose size depends only on the models. Rows are never partitioned by group, so a skewed
group with most of the rows is spread over most of the tasks.

Blocks are never shuffled. A lost partition is recomputed from the same rows, possibly with different
block boundaries, which affects neither the sums nor the per-row results.
"""

import math
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field, replace
from functools import reduce
from itertools import chain
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendstrata.config import FEATURES
from spendstrata.functions.centres import nearest, group_indices_by_key, sum_by
from spendstrata.functions.columns import double_fields
from spendstrata.session import limit_arrow_batch_size, cached, checkpoint_frame
from spendstrata.sources.small import collect_small, create_small_df

UNGROUPED = 0
NO_LABEL = -(2**62)

BLOCK_ROWS = 20_000

# Partial sums are emitted as rows of this many values. Above about 2 MB, Spark aggregates them before collecting.
SUM_COLUMNS = 8
MAX_UNSUMMED_ROWS = 25_000

# When an input has fewer partitions than cores, increase its partition count by at most this factor.
MAX_PARTS_PER_PARTITION = 16

# Typical cell count of a large group's summary, used to size batches of groups. It does not cap summary size.
TYPICAL_CELLS = 2048

# Maximum number of groups and summary cells held in memory and sent to the tasks per batch.
MAX_GROUPS_AT_ONCE = 10_000
MAX_CELLS_AT_ONCE = 256 * TYPICAL_CELLS

_BLOCKS_SCHEMA = "group bigint, n bigint, ids binary, x binary, labels binary"
_BLOCK_COLUMNS = [column.split()[0] for column in _BLOCKS_SCHEMA.split(",")]


class Block(NamedTuple):
    """Rows of one group: their ids, their coordinates, and one array per input label column."""

    group: int
    ids: np.ndarray
    x: np.ndarray
    labels: np.ndarray
    noted: Sequence[tuple[np.ndarray, np.ndarray]] = ()

    def nearest(self, centres: np.ndarray) -> np.ndarray:
        """Return each row's nearest centre index, reusing precomputed assignments from ``noted`` if available."""
        for cached_centres, assignments in self.noted:
            if np.array_equal(cached_centres, centres):
                return assignments.astype(np.int64)
        return nearest(self.x, centres)


# Maps a block to one label array per labeling. NO_LABEL excludes a row from that labeling.
Labeler = Callable[[Block], Sequence[np.ndarray]]


@dataclass(frozen=True)
class Points:
    """Serialized ``blocks`` for the groups in ``sizes``, with an optional ``view`` transform applied on each pass."""

    blocks: DataFrame
    n_partitions: int
    dimensions: int
    sizes: Mapping[int, int] = field(default_factory=dict)
    view: Callable[[Block], Iterable[Block]] | None = None
    noted: Sequence[np.ndarray] = ()

    @classmethod
    @contextmanager
    def of(
        cls,
        frame: DataFrame,
        coordinates: Sequence[str] = FEATURES,
        id_column: str = "account_id",
        group: str = str(UNGROUPED),
        labels: Sequence[str] = (),
    ) -> Iterator["Points"]:
        """Cache all rows of ``frame`` as one or a few groups. Use ``apply_per_group`` for any number of groups.

        Coordinates are SQL expressions that must evaluate to finite, non-null numbers; id, group and labels
        must evaluate to integers. DataFrames derived from the points stay valid after the cache is released.
        """
        with _cached_points(frame, coordinates, id_column, group, labels) as points:
            yield replace(
                points,
                sizes=dict(
                    collect_small(_group_sizes(points.blocks), MAX_GROUPS_AT_ONCE)
                ),
            )

    @property
    def spark(self) -> SparkSession:
        return self.blocks.sparkSession

    @contextmanager
    def noting_nearest(self, centre_sets: Sequence[np.ndarray]) -> Iterator["Points"]:
        """Cache the points with each row's nearest centre in each of ``centre_sets``, unpersisting the old cache."""
        dtype = _index_dtype(centre_sets)

        def add_nearest_centres(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, block in enumerate(_deserialize_blocks([batch])):
                    assignments = np.array(
                        [nearest(block.x, centres) for centres in centre_sets], dtype
                    )
                    columns = [
                        *batch.slice(i, 1).columns[: len(_BLOCK_COLUMNS)],
                        pa.array([assignments.tobytes()]),
                    ]
                    yield pa.RecordBatch.from_arrays(
                        columns, [*_BLOCK_COLUMNS, "noted"]
                    )

        with cached(
            self.blocks.mapInArrow(
                add_nearest_centres, f"{_BLOCKS_SCHEMA}, noted binary"
            )
        ) as blocks:
            blocks.count()
            self.blocks.unpersist()
            yield replace(self, blocks=blocks, noted=centre_sets)

    def regrouped(
        self,
        view: Callable[[Block], Iterable[Block]],
        groups: Iterable[int],
        dimensions: int,
    ) -> "Points":
        """Return points derived by applying ``view`` to each cached block on the fly, avoiding a second cache."""
        derived = replace(self, view=view, dimensions=dimensions)
        counts = derived.sum_blocks(
            lambda block: np.array([len(block.x)]), dict.fromkeys(groups, (1,))
        )
        return replace(
            derived, sizes={group: round(n) for group, (n,) in counts.items() if n}
        )

    def map_blocks(
        self, func: Callable[[Block], Iterable[Sequence]], schema: str
    ) -> DataFrame:
        """Apply ``func`` to every block. It must yield columns in ``schema`` order; scalars are repeated per row."""
        return self.map_tasks(
            lambda blocks: chain.from_iterable(map(func, blocks)), schema
        )

    def sum_blocks(
        self, func: Callable[[Block], np.ndarray], shapes: Mapping[int, tuple[int, ...]]
    ) -> dict[int, np.ndarray]:
        """Sum the arrays that ``func`` returns for the blocks of each group in ``shapes``."""
        n_lines = {
            group: math.ceil(math.prod(shape) / SUM_COLUMNS)
            for group, shape in shapes.items()
        }

        def sum_partition(blocks: Iterator[Block]) -> Iterator[Sequence]:
            sums = {}
            for block in blocks:
                if block.group in n_lines:
                    sums[block.group] = sums.get(block.group, 0.0) + func(block).ravel()
            for group, flat in sums.items():
                lines = np.pad(flat, (0, -len(flat) % SUM_COLUMNS)).reshape(
                    -1, SUM_COLUMNS
                )
                yield group, np.arange(len(lines)), *lines.T

        value_cols = [f"v{i}" for i in range(SUM_COLUMNS)]
        partials_df = self.map_tasks(
            sum_partition, f"group bigint, line bigint, {double_fields(value_cols)}"
        )
        if self.needs_reducing(sum(n_lines.values())):
            partials_df = partials_df.groupBy("group", "line").sum(*value_cols)
        table = partials_df.toArrow()
        line_idx = table["line"].to_numpy()
        values = as_matrix(table.columns[2:])
        totals = {group: np.zeros(shape) for group, shape in shapes.items()}
        for group, rows in group_indices_by_key(table["group"].to_numpy()):
            totals[group] = np.resize(
                sum_by(line_idx[rows], values[rows], n_lines[group]), shapes[group]
            )
        return totals

    def needs_reducing(self, rows_per_task: int) -> bool:
        """Return whether the tasks' partial results are too large to collect without aggregating first."""
        return self.n_partitions * rows_per_task > MAX_UNSUMMED_ROWS

    def map_tasks(
        self, func: Callable[[Iterator[Block]], Iterable[Sequence]], schema: str
    ) -> DataFrame:
        """Like ``map_blocks``, but ``func`` receives an iterator over all blocks in a partition."""
        spark_schema = StructType.fromDDL(schema)
        view = self.view
        centre_sets = self.noted
        arrow_schema = to_arrow_schema(spark_schema)

        def map_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            blocks = _deserialize_blocks(batches, centre_sets)
            for columns in func(
                chain.from_iterable(map(view, blocks)) if view else blocks
            ):
                typed_columns = zip(
                    np.broadcast_arrays(*columns), arrow_schema.types, strict=True
                )
                arrays = [
                    pa.array(values, arrow_type, from_pandas=True)
                    for values, arrow_type in typed_columns
                ]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow_schema)

        return self.blocks.mapInArrow(map_partition, spark_schema)


def apply_per_group(
    frame: DataFrame,
    coordinates: Sequence[str],
    group: str,
    job: Callable[[Points], DataFrame],
    schema: str,
) -> DataFrame:
    """Apply ``job`` to the accounts grouped by the integer column ``group``.

    Each pass handles a batch of hundreds of large groups or thousands of small ones. Remaining groups run in
    further batches, each checkpointed to the shared directory, to bound the memory used by the models.
    """
    with _cached_points(frame, coordinates, "account_id", group) as points:
        results, remaining_df = [], points.blocks
        while (
            pending_groups := _group_sizes(remaining_df)
            .orderBy("group")
            .take(MAX_GROUPS_AT_ONCE + 1)
        ):
            n_cells = np.cumsum(
                [min(n, TYPICAL_CELLS) for _, n in pending_groups[:MAX_GROUPS_AT_ONCE]]
            )
            sizes = dict(pending_groups[: (n_cells <= MAX_CELLS_AT_ONCE).sum()])
            result_df = job(
                replace(
                    points,
                    blocks=remaining_df.where(col("group") <= max(sizes)),
                    sizes=sizes,
                )
            )
            results.append(checkpoint_frame(result_df))
            if len(pending_groups) == len(sizes):
                return reduce(DataFrame.union, results)
            remaining_df = points.blocks.where(col("group") > max(sizes))
    return create_small_df(frame.sparkSession, [], schema)


def repartition_evenly(frame: DataFrame, id_column: str = "account_id") -> DataFrame:
    """Repartition rows evenly, with the same number of partitions per core, to avoid stragglers on every pass."""
    cores = frame.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(frame.rdd.getNumPartitions(), 1)
    target_partitions = cores * max(round(n_partitions / cores), 1)
    return frame.repartition(
        min(target_partitions, MAX_PARTS_PER_PARTITION * n_partitions), id_column
    )


def as_matrix(columns: Sequence[pa.ChunkedArray]) -> np.ndarray:
    """Convert Arrow columns to a column-major matrix of shape (rows, columns)."""
    return np.array([column.to_numpy() for column in columns]).T


@contextmanager
def _cached_points(
    frame: DataFrame,
    coordinates: Sequence[str],
    id_column: str,
    group: str,
    labels: Sequence[str] = (),
) -> Iterator[Points]:
    limit_arrow_batch_size(frame.sparkSession)
    projected_df = frame.selectExpr(
        f"bigint({group}) AS `group`",
        f"bigint({id_column}) AS id",
        *(f"double({sql}) AS x{i}" for i, sql in enumerate(coordinates)),
        *(
            f"coalesce(bigint({sql}), {NO_LABEL}) AS label{i}"
            for i, sql in enumerate(labels)
        ),
    )
    cores = frame.sparkSession.sparkContext.defaultParallelism
    with cached(projected_df.mapInArrow(_serialize_blocks, _BLOCKS_SCHEMA)) as blocks:
        n_partitions = blocks.rdd.getNumPartitions()
        if not 0 < n_partitions < cores:
            yield Points(blocks, n_partitions, len(coordinates))
            return
    n_partitions = min(cores, MAX_PARTS_PER_PARTITION * n_partitions)
    with cached(
        projected_df.repartition(n_partitions, "id").mapInArrow(
            _serialize_blocks, _BLOCKS_SCHEMA
        )
    ) as blocks:
        yield Points(blocks, n_partitions, len(coordinates))


def _group_sizes(blocks: DataFrame) -> DataFrame:
    return blocks.groupBy("group").sum("n")


def _serialize_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for table in _coalesce_batches(batches):
        arrays = {
            "ids": _stack_columns(table, "id"),
            "x": _stack_columns(table, "x"),
            "labels": _stack_columns(table, "label"),
        }
        blocks = []
        for group, rows in group_indices_by_key(table["group"].to_numpy()):
            data = {name: values.take(rows, axis=1) for name, values in arrays.items()}
            blocks.append(
                {"group": group, "n": len(rows)}
                | {name: values.tobytes() for name, values in data.items()}
            )
        yield pa.RecordBatch.from_pylist(blocks)


def _stack_columns(table: pa.Table, prefix: str) -> np.ndarray:
    columns = [
        table[name].to_numpy() for name in table.column_names if name.startswith(prefix)
    ]
    return np.reshape(columns, (len(columns), len(table)))


def _index_dtype(centre_sets: Sequence[np.ndarray]) -> np.dtype:
    return np.min_scalar_type(max(map(len, centre_sets), default=0))


def _deserialize_blocks(
    batches: Iterable[pa.RecordBatch], noted: Sequence[np.ndarray] = ()
) -> Iterator[Block]:
    for batch in batches:
        for group, n, ids, x, labels, *extra in zip(*batch.columns):
            indices = (
                np.frombuffer(extra[0].as_buffer(), _index_dtype(noted)).reshape(
                    len(noted), -1
                )
                if noted
                else ()
            )
            yield Block(
                group.as_py(),
                np.frombuffer(ids.as_buffer(), np.int64),
                np.frombuffer(x.as_buffer(), np.float64).reshape(-1, n.as_py()).T,
                np.frombuffer(labels.as_buffer(), np.int64).reshape(-1, n.as_py()),
                tuple(zip(noted, indices)),
            )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce Spark's small Arrow batches into tables of about ``BLOCK_ROWS`` rows."""
    pending, n_pending = [], 0
    for batch in batches:
        pending.append(batch)
        n_pending += batch.num_rows
        if n_pending >= BLOCK_ROWS:
            yield pa.Table.from_batches(pending)
            pending, n_pending = [], 0
    if n_pending:
        yield pa.Table.from_batches(pending)
