"""Versioned storage for a job's outputs.

Every write goes to a new directory, ``<root>/<name>/v<number>-<attempt>``, and is committed once Spark
writes its ``_SUCCESS`` marker. Readers use the latest committed version. A rerun therefore supersedes
an output without deleting anything, and an interrupted write never corrupts the last committed version.

A *stage* also records which versions it wrote. Running or skipping the stage pins subsequent reads to
those versions, even if other jobs have since written under the same names.
"""

import json
import logging
import uuid
from collections.abc import Callable, Mapping
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from spendstrata.errors import MissingOutputError
from spendstrata.session import memoize, run_concurrently, get_checkpoint_dir

SUCCESS_MARKER = "_SUCCESS"
STAGE_METADATA_FILE = "stage.json"

logger = logging.getLogger(__name__)


class Workspace:
    """Named, versioned outputs under ``root``, by default a new subdirectory of the checkpoint directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = str(
            root or f"{get_checkpoint_dir(spark)}/spendstrata-{uuid.uuid4().hex}"
        ).rstrip("/")
        self._hadoop_path = spark._jvm.org.apache.hadoop.fs.Path
        self._files = self._hadoop_path(self.root).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )
        self._schemas: dict[str, StructType] = {}
        self._own: dict[str, str] = {}

    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def versions(self, name: str) -> dict[int, str]:
        """Map each committed version number to its directory, in ascending order."""
        markers = self._files.globStatus(
            self._hadoop_path(f"{self.path(name)}/v*-*/{SUCCESS_MARKER}")
        )
        dir_names = sorted(
            marker.getPath().getParent().getName() for marker in markers or ()
        )
        return {
            int(dir_name[1:].split("-")[0]): f"{self.path(name)}/{dir_name}"
            for dir_name in dir_names
        }

    def has(self, name: str) -> bool:
        return bool(self.versions(name))

    def location(self, name: str) -> str:
        """Return the directory pinned by this instance's writes or ``adopt_stage``, else that of the latest version."""
        if name in self._own:
            return self._own[name]
        versions = self.versions(name)
        if not versions:
            raise MissingOutputError(
                f"Nothing complete has been saved at {self.path(name)}."
            )
        return versions[max(versions)]

    def write(
        self,
        name: str,
        df: DataFrame,
        version: int | None = None,
        format: str = "parquet",
        **options,
    ) -> str:
        """Write ``df`` as the next version, or as ``version`` if given, and return its directory."""
        version_dir = self._new_folder(name, version)
        writer = df.write.option(
            "mapreduce.fileoutputcommitter.marksuccessfuljobs", "true"
        )
        writer.save(version_dir, format=format, **options)
        self._schemas[version_dir], self._own[name] = df.schema, version_dir
        return version_dir

    def write_all(self, **tables: DataFrame | Callable[[], DataFrame]) -> None:
        """Write several tables concurrently. Tables passed as callables are also built concurrently."""

        def write_table(name: str, table: DataFrame | Callable[[], DataFrame]) -> None:
            self.write(name, table if isinstance(table, DataFrame) else table())

        run_concurrently(
            self.spark,
            *(partial(write_table, name, table) for name, table in tables.items()),
        )

    def read(self, name: str) -> DataFrame:
        """Read the current version of a Parquet table."""
        version_dir = self.location(name)
        return self.spark.read.load(
            version_dir, format="parquet", schema=self._schemas.get(version_dir)
        )

    def save(self, name: str, df: DataFrame) -> DataFrame:
        """Write ``df`` and read it back, which also truncates its lineage."""
        self.write(name, df)
        return self.read(name)

    def read_or_save(self, name: str, build: Callable[[], DataFrame]) -> DataFrame:
        return self.read(name) if self.has(name) else self.save(name, build())

    def write_document(self, name: str, file_name: str, text: str) -> str:
        """Write one small text file as the next version of ``name`` and return its path."""
        version_dir = self._new_folder(name)
        for target, content in ((file_name, text), (SUCCESS_MARKER, "")):
            stream = self._files.create(
                self._hadoop_path(f"{version_dir}/{target}"), False
            )
            try:
                stream.write(content.encode())
            finally:
                stream.close()
        self._own[name] = version_dir
        return f"{version_dir}/{file_name}"

    def read_document(self, name: str, file_name: str) -> str:
        stream = self._files.open(
            self._hadoop_path(f"{self.location(name)}/{file_name}")
        )
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def version_of(self, name: str) -> str:
        """Return the ID of the version that would be read. The ID is stable if the workspace is moved."""
        return self.location(name).rpartition("/")[2]

    def run_stage(
        self,
        name: str,
        fingerprint: Callable[[], str],
        stage_fn: Callable[["Workspace"], object],
        force: bool = False,
    ) -> bool:
        """Run a stage and return whether it ran. Unless forced, skip it if its last run finished on the same inputs.

        ``stage_fn`` writes through the workspace passed to it. ``fingerprint`` returns a fingerprint of the inputs;
        on a first run it is computed concurrently with ``stage_fn``.
        """
        metadata_name = f"stage_records/{name}"
        fingerprint = memoize(fingerprint)
        if not force and self.adopt_stage(name, fingerprint):
            logger.info("%s: up to date", name)
            return False
        if self.has(metadata_name):
            self.write_document(
                metadata_name, STAGE_METADATA_FILE, json.dumps({"finished": False})
            )
        logger.info("%s: started", name)
        stage = Workspace(self.spark, self.root)
        previous_paths = dict(self._own)
        stage._schemas, stage._own = self._schemas, dict(previous_paths)
        run_concurrently(self.spark, partial(stage_fn, stage), fingerprint)
        outputs = {
            table: stage.version_of(table)
            for table, _ in sorted(stage._own.items() - previous_paths.items())
        }
        metadata = {"finished": True, "inputs": fingerprint(), "outputs": outputs}
        self.write_document(
            metadata_name, STAGE_METADATA_FILE, json.dumps(metadata, indent=2)
        )
        self._adopt(outputs)
        logger.info("%s: finished", name)
        return True

    def adopt_stage(
        self, name: str, fingerprint: Callable[[], str] | None = None
    ) -> bool:
        """Pin reads to a stage's outputs if its last run finished and the input ``fingerprint``, if given, matches."""
        metadata_name = f"stage_records/{name}"
        if not self.has(metadata_name):
            return False
        metadata = json.loads(self.read_document(metadata_name, STAGE_METADATA_FILE))
        if not metadata["finished"] or (
            fingerprint and metadata["inputs"] != fingerprint()
        ):
            return False
        self._adopt(metadata["outputs"])
        return True

    def partitions(self, path: str, column: str) -> dict[str, str]:
        """Map each value of the partition column ``column`` to its subdirectory under ``path``."""
        statuses = self._files.globStatus(self._hadoop_path(f"{path}/{column}=*")) or ()
        return {
            name.partition("=")[2]: f"{path}/{name}"
            for name in (entry.getPath().getName() for entry in statuses)
        }

    def _adopt(self, versions: Mapping[str, str]) -> None:
        self._own |= {
            table: f"{self.path(table)}/{version}"
            for table, version in versions.items()
        }

    def _new_folder(self, name: str, version: int | None = None) -> str:
        version_number = (
            max(self.versions(name), default=0) + 1 if version is None else version
        )
        return f"{self.path(name)}/v{version_number:09d}-{uuid.uuid4().hex[:8]}"
