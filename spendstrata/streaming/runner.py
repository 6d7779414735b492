"""Run checkpointed streaming queries until all available data has been processed."""

from collections.abc import Iterator, Mapping
from contextlib import ExitStack, contextmanager

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter

from spendstrata.sources.workspace import Workspace

# State store defaults, applied only to keys that are not set in the session.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def run_available_now(
    workspace: Workspace, writers: Mapping[str, DataStreamWriter]
) -> None:
    """Run the named queries concurrently over all available data, checkpointing to the workspace."""
    with ExitStack() as stack:
        queries = []
        with _use_rocksdb_state_store(workspace.spark):
            for name, writer in writers.items():
                checkpointed_writer = writer.option(
                    "checkpointLocation", workspace.path(f"checkpoints/{name}")
                )
                queries.append(checkpointed_writer.trigger(availableNow=True).start())
                stack.callback(queries[-1].stop)
        for query in queries:
            query.awaitTermination()


@contextmanager
def _use_rocksdb_state_store(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply the RocksDB defaults. Queries copy the session config on start, so unsetting is safe."""
    missing_keys = [key for key in STATE_SETTINGS if spark.conf.get(key, None) is None]
    for key in missing_keys:
        spark.conf.set(key, STATE_SETTINGS[key])
    try:
        yield
    finally:
        for key in missing_keys:
            spark.conf.unset(key)
