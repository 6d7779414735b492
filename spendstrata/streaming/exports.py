"""Streaming ingestion of depot CSV exports from a landing directory.

An export is a file or, if it is large, a subdirectory of ``part-*`` files that each begin with the header.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit, regexp_replace

from spendstrata.config import CODE_COLUMNS, FEATURES
from spendstrata.session import cached
from spendstrata.sources import exports
from spendstrata.sources.incremental import BatchTable
from spendstrata.sources.tables import SCHEMAS, VALUE_FIELDS
from spendstrata.sources.workspace import Workspace
from spendstrata.streaming.runner import run_available_now

ACCEPTED_SCHEMA = f"file_name string, line_no bigint, {VALUE_FIELDS}"
REJECTED_SCHEMA = f"{SCHEMAS['spend_file_lines']}, reason string"
TOTALS_SCHEMA = "export string, channel_code int, region_code int, " + ", ".join(
    f"{name} bigint" for name in ("n_rows", *FEATURES)
)


def ingest_new_exports(
    spark: SparkSession,
    path: str,
    output_dir: str | None = None,
    *,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append valid lines from new CSV files in ``path``, quarantine invalid lines, and update spend totals."""
    workspace = Workspace(spark, output_dir)
    accepted = BatchTable(workspace, "landed_spend", ACCEPTED_SCHEMA)
    rejected = BatchTable(workspace, "landed_rejects", REJECTED_SCHEMA)
    totals = BatchTable(workspace, "landed_totals", TOTALS_SCHEMA)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(
            exports.classify_lines(exports.add_line_numbers(batch_df))
        ) as classified_df:
            accepted_df = accepted.write(
                exports.select_accepted_lines(classified_df), batch_id
            )
            rejected.write(exports.rejected_lines(classified_df), batch_id)
        # Key totals by export so that each is counted once, even if its part files span several batches.
        deltas = accepted_df.select(
            _derive_export_name(spark, path),
            *CODE_COLUMNS,
            lit(1).alias("n_rows"),
            *FEATURES,
        )
        totals.add_totals(deltas, ["export", *CODE_COLUMNS], batch_id)

    stream_df = exports.stream_export_text(spark, path, files_per_batch)
    run_available_now(
        workspace, {"landed_exports": stream_df.writeStream.foreachBatch(process_batch)}
    )
    return (
        totals.read_last()
        .groupBy(*CODE_COLUMNS)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            count("*").alias("n_files"),
            *(F.sum(n).alias(n) for n in FEATURES),
        )
    )


def _derive_export_name(spark: SparkSession, landing_dir: str) -> Column:
    """Return the parent directory for part files, else the file path. Files directly in ``landing_dir`` are never parts."""
    path = spark._jvm.org.apache.hadoop.fs.Path(str(landing_dir))
    depth = (
        path.getFileSystem(spark._jsc.hadoopConfiguration()).makeQualified(path).depth()
    )
    part_file_pattern = (
        f"^([^/]*+(?://[^/]*+)?+(?:/[^/]++){{{depth + 1},}})/part-[^/]*$"
    )
    return regexp_replace("file_name", part_file_pattern, "$1").alias("export")
