"""Intermediate tables written to the shared checkpoint directory, so they survive executor loss."""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from spendstrata.session import get_checkpoint_dir

CORPUS_BYTES_PER_FILE = 16 << 20
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def materialize(df: DataFrame, parent_dir: str | None = None) -> DataFrame:
    """Write ``df`` as Parquet to a new directory and read it back, truncating its lineage."""
    spark = df.sparkSession
    path = f"{parent_dir or get_checkpoint_dir(spark)}/table-{uuid.uuid4().hex}"
    with _shuffle_cleanup(spark):
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate without scanning ``df``. Without statistics, the value is very large."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


@dataclass(frozen=True)
class ScratchDir:
    """A temporary directory for the intermediate tables of a single operator run."""

    folder: str
    max_files: int

    def save(self, df: DataFrame) -> DataFrame:
        return materialize(df.coalesce(self.max_files), self.folder)

    def keep(self, df: DataFrame) -> DataFrame:
        """Like ``save``, but write outside the scratch directory so the result survives cleanup."""
        return materialize(df.coalesce(self.max_files))


@contextmanager
def scratch_tables(corpus: DataFrame) -> Iterator[ScratchDir]:
    """Create a ``ScratchDir`` for tables derived from ``corpus``, and delete it on exit.

    The file count scales with the corpus size rather than the number of shuffle partitions. This avoids
    small files, each of which costs a commit on write and a footer read in every step.
    """
    spark = corpus.sparkSession
    n_files = min(estimated_bytes(corpus) // CORPUS_BYTES_PER_FILE, 2**31 - 1)
    n_files = max(n_files, spark.sparkContext.defaultParallelism)
    scratch = ScratchDir(
        f"{get_checkpoint_dir(spark)}/scratch-{uuid.uuid4().hex}", n_files
    )
    path = spark._jvm.org.apache.hadoop.fs.Path(scratch.folder)
    fs = path.getFileSystem(spark._jsc.hadoopConfiguration())
    fs.mkdirs(path)
    try:
        yield scratch
    finally:
        fs.delete(path, True)


@contextmanager
def _shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup, freeing disk after a write instead of at the next garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, True)
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, previous_value)
