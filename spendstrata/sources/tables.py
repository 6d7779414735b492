"""Input table schemas and readers. Each table is a Parquet file or directory named ``<table>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from spendstrata.config import FEATURES, VALUE_COLUMNS

SPEND_FIELDS = ", ".join(f"{name} int" for name in FEATURES)
VALUE_FIELDS = ", ".join(f"{name} int" for name in VALUE_COLUMNS)

SCHEMAS = {
    "account_spend": f"account_id bigint, {VALUE_FIELDS}",
    "account_segments": "account_id bigint, segment_k2 int, segment_k3 int, segment_k4 int",
    "segment_prototypes": f"k int, segment int, {SPEND_FIELDS}",
    "segment_reviews": "account_id bigint, k int, round_no int, pile int",
    "spend_file_lines": "file_name string, line_no bigint, raw_line string",
    "invoice_lines": (
        "line_id bigint, account_id bigint, category string, amount_cents bigint, "
        "invoiced_at timestamp_ntz, booked_at timestamp_ntz, memo string"
    ),
    "spend_restatements": (
        "restatement_id bigint, account_id bigint, effective_at timestamp_ntz, "
        f"received_at timestamp_ntz, is_closed boolean, {VALUE_FIELDS}"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or infer the schema if none is declared."""
    if name not in SCHEMAS:
        return read_with_inferred_schema(spark, data_dir, name)
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def read_with_inferred_schema(
    spark: SparkSession, data_dir: str, name: str
) -> DataFrame:
    """Read a table with the schema stored in its files, so that the actual schema can be validated."""
    return spark.read.parquet(table_path(data_dir, name))


def stream_table(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a file stream, with its declared schema."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file source rejects a path to a single file, but accepts a glob matching a file or directory.
    return reader.parquet(table_path(data_dir, f"{{{name}}}"))
