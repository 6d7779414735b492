"""Tables that a stream updates incrementally, one micro-batch at a time.

Batch ``b`` writes version ``b + 1`` of a workspace table and depends only on earlier versions; version
0 is the initial state. Writes are idempotent: a batch replayed after a restart writes the same version
again and readers use only one copy, so no row is lost or duplicated.
"""

from collections.abc import Collection, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, floor, lit, pmod, row_number, unix_date
from pyspark.sql.types import StructType

from spendstrata.session import cached
from spendstrata.sources.small import collect_small, create_small_df
from spendstrata.sources.workspace import Workspace

BEFORE_FIRST_BATCH = -1
CHANGES_PER_SNAPSHOT = 16


def merge_totals(
    totals: DataFrame, deltas: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add ``deltas`` to ``totals`` by ``keys``, summing every non-key column of ``deltas``."""
    sums = (F.sum(name).alias(name) for name in deltas.columns if name not in keys)
    return totals.select(*deltas.columns).union(deltas).groupBy(*keys).agg(*sums)


@dataclass(frozen=True)
class BatchTable:
    """A table with one directory per batch. Use ``read_all`` for append semantics, ``read_last`` for overwrite."""

    workspace: Workspace
    name: str
    schema: str

    @property
    def columns(self) -> list[str]:
        return StructType.fromDDL(self.schema).names

    def write(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Write a batch's rows and return a DataFrame backed by the written files."""
        return self.read_folders(
            [self.workspace.write(self.name, rows.select(*self.columns), batch_id + 1)]
        )

    def batches(self, before: int | None = None) -> dict[int, str]:
        """Map each committed batch ID to its directory, optionally only for IDs less than ``before``."""
        versions = self.workspace.versions(self.name).items()
        return {
            version - 1: path
            for version, path in versions
            if before is None or version - 1 < before
        }

    def read_all(self, before: int | None = None) -> DataFrame:
        return self.read_folders(list(self.batches(before).values()))

    def read_last(self, before: int | None = None) -> DataFrame:
        return self.read_folders(list(self.batches(before).values())[-1:])

    def read_folders(self, paths: Sequence[str]) -> DataFrame:
        spark = self.workspace.spark
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else create_small_df(spark, [], self.schema)
        )

    def add_totals(self, deltas: DataFrame, keys: Sequence[str], batch_id: int) -> None:
        """Write the previous batch's totals plus ``deltas``."""
        self.write(
            merge_totals(self.read_last(before=batch_id), deltas, keys), batch_id
        )


@dataclass(frozen=True)
class SeenKeys:
    """Deduplication state: every processed ``key``, stored in a Parquet table partitioned by the week of ``day``.

    Rows with the same key must be identical. Duplicates then fall in the same week, so a batch reads only
    the partitions for its own weeks. A replayed batch appends its keys again, which does not affect lookups.
    """

    workspace: Workspace
    name: str
    key: str
    day: str

    @contextmanager
    def unseen(self, rows: DataFrame, batch_id: int) -> Iterator[DataFrame]:
        """Yield ``rows`` deduplicated within the batch and against earlier batches, then record the new keys."""
        with cached(
            rows.distinct().join(
                self.seen_before(rows, batch_id), self.key, "left_anti"
            )
        ) as new_df:
            yield new_df
            keys = new_df.select(
                self.key,
                lit(batch_id).cast("bigint").alias("batch_id"),
                self._week().alias("week"),
            )
            keys.hint("rebalance", "week").write.parquet(
                self.workspace.path(self.name), "append", "week"
            )

    def seen_before(self, rows: DataFrame, batch_id: int) -> DataFrame:
        """Return keys from earlier batches, reading only the week partitions that ``rows`` fall in."""
        week_paths = self.workspace.partitions(self.workspace.path(self.name), "week")
        matching_weeks = (
            week_paths.keys() & _get_partition_values(self._week(), rows)
            if week_paths
            else ()
        )
        table = BatchTable(
            self.workspace, self.name, f"{self.key} bigint, batch_id bigint"
        )
        return table.read_folders([week_paths[week] for week in matching_weeks]).where(
            col("batch_id") < batch_id
        )

    def _week(self) -> Column:
        return floor(unix_date(self.day) / 7)


class KeyedTable:
    """A merge-on-read table with one current row per key, too large to scan or rewrite in every batch.

    The snapshot is hash-partitioned by key, using the shuffle partition count of the session that created it.
    A batch reads only the partitions that contain its keys, and writes only its changed rows.
    Changes are periodically compacted into new versions of the affected partitions.
    """

    def __init__(
        self, workspace: Workspace, name: str, schema: str, keys: Sequence[str]
    ):
        self._snapshots = BatchTable(workspace, f"{name}/snapshots", schema)
        self._changes = BatchTable(
            workspace, f"{name}/changes", f"{schema}, batch_id bigint"
        )
        self._workspace = workspace
        self._keys = list(keys)
        layout = f"{name}/layout"
        if not workspace.has(layout):
            workspace.write_document(
                layout,
                "n_parts",
                workspace.spark.conf.get("spark.sql.shuffle.partitions"),
            )
        self._n_parts = int(workspace.read_document(layout, "n_parts"))
        self._part = pmod(F.hash(*keys), lit(self._n_parts))

    def start_with(self, rows: DataFrame) -> None:
        """Write the initial snapshot, unless a snapshot already exists."""
        if not self._snapshots.batches():
            self._write_parts(rows, BEFORE_FIRST_BATCH)

    def upsert(self, rows: DataFrame, batch_id: int | None = None) -> DataFrame:
        """Upsert ``rows`` (at most one per key), by default as a new batch, and return them read back from storage."""
        if batch_id is None:
            batch_id = max(self._changes.batches(), default=BEFORE_FIRST_BATCH) + 1
        written_df = self._changes.write(
            rows.withColumn("batch_id", lit(batch_id).cast("bigint")), batch_id
        )
        if (
            len(uncompacted_paths := self._unfolded(before=batch_id + 1))
            >= CHANGES_PER_SNAPSHOT
        ):
            affected_partitions = _get_partition_values(
                self._part, self._changes.read_folders(uncompacted_paths)
            )
            self._write_parts(
                self._read_parts(affected_partitions, batch_id + 1), batch_id
            )
        return written_df.drop("batch_id")

    def read(self, before: int | None = None) -> DataFrame:
        """Return the current rows, or the rows as of the start of batch ``before``."""
        return self._read_parts(set(map(str, range(self._n_parts))), before)

    def look_up(self, keys_df: DataFrame, before: int | None = None) -> DataFrame:
        """Like ``read``, but only for the keys in ``keys_df``."""
        candidates_df = self._read_parts(
            _get_partition_values(self._part, keys_df), before
        )
        return candidates_df.join(keys_df, self._keys, "left_semi").select(
            *self._snapshots.columns
        )

    def _read_parts(self, partitions: Collection[str], before: int | None) -> DataFrame:
        """Return the current rows of ``partitions``, plus all rows changed since the last compaction."""
        latest_paths: dict[str, str] = {}
        for snapshot_dir in reversed(self._snapshots.batches(before).values()):
            if not latest_paths.keys() >= set(partitions):
                latest_paths = (
                    self._workspace.partitions(snapshot_dir, "part") | latest_paths
                )
        snapshot = self._snapshots.read_folders(
            [latest_paths[part] for part in partitions if part in latest_paths]
        )
        changes = self._changes.read_folders(
            uncompacted_paths := self._unfolded(before)
        )
        if len(uncompacted_paths) > 1:
            recency_rank = row_number().over(
                Window.partitionBy(*self._keys).orderBy(desc("batch_id"))
            )
            changes = changes.withColumn("age", recency_rank).where("age = 1")
        changes = changes.select(*snapshot.columns)
        return (
            snapshot.join(changes, self._keys, "left_anti")
            .unionByName(changes)
            .select(*snapshot.columns)
        )

    def _write_parts(self, rows: DataFrame, batch_id: int) -> None:
        df = rows.select(
            *self._snapshots.columns, self._part.alias("part")
        ).repartition(self._n_parts, *self._keys)
        self._workspace.write(
            self._snapshots.name, df, batch_id + 1, partitionBy="part"
        )

    def _unfolded(self, before: int | None) -> list[str]:
        last_compacted_id = max(
            self._snapshots.batches(before), default=BEFORE_FIRST_BATCH
        )
        return [
            path
            for batch_id, path in self._changes.batches(before).items()
            if batch_id > last_compacted_id
        ]


def _get_partition_values(partition_col: Column, rows: DataFrame) -> set[str]:
    """Return the distinct partition values of ``rows``, formatted as in partition directory names."""
    return {
        str(value) for (value,) in collect_small(rows.select(partition_col).distinct())
    }
