"""CSV readers and validation for untrusted depot exports and snapshots of typed tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    monotonically_increasing_id,
    replace,
    split,
    when,
)
from pyspark.sql.types import StructType

from spendstrata.config import CODE_TITLES, FEATURE_TITLES, FEATURES, VALUE_COLUMNS
from spendstrata.operators.joins import join_lookup
from spendstrata.operators.ordering import with_position_from_offsets
from spendstrata.session import checkpoint_frame
from spendstrata.sources.tables import VALUE_FIELDS

EXPORT_HEADER = ",".join(CODE_TITLES + FEATURE_TITLES)
REJECTION_REASONS = ("bad_header", "malformed", "missing", "negative")

# Possessive quantifiers keep the match linear in the length of the line.
_INTEGER = "(?:-?[0-9]++)?+"
_FIELD = f' *+(?:"{_INTEGER}"|{_INTEGER}) *+'
_VALID_LINE_PATTERN = rf"\A{_FIELD}(?:,{_FIELD}){{{len(VALUE_COLUMNS) - 1}}}\z"


def read_snapshot(
    spark: SparkSession, path: str, schema: StructType | str
) -> DataFrame:
    """Read CSV files with headers, failing if column names, column order or values do not match ``schema``."""
    return spark.read.csv(
        path, schema=schema, header=True, enforceSchema=False, mode="FAILFAST"
    )


def read_export_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an export file or directory as text lines, to be passed to ``add_line_numbers``."""
    return _with_file_metadata(
        spark.read.text(path, lineSep="\n", recursiveFileLookup=True)
    )


def stream_export_text(
    spark: SparkSession, landing_dir: str, files_per_batch: int | None = None
) -> DataFrame:
    """Like ``read_export_text``, but stream files as they arrive in ``landing_dir``."""
    reader = spark.readStream
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return _with_file_metadata(
        reader.text(landing_dir, lineSep="\n", recursiveFileLookup=True)
    )


def _with_file_metadata(text_df: DataFrame) -> DataFrame:
    return text_df.selectExpr(
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
        "value AS raw_line",
    )


def add_line_numbers(text_df: DataFrame) -> DataFrame:
    """Number lines per file, returning ``(file_name, line_no, raw_line)``. The input must still be in read order.

    Large files are read in splits. Lines are numbered within each split and offset by the line count of
    the preceding splits, so that no file has to pass through a single task.
    """
    lines = checkpoint_frame(
        text_df.withColumn("serial", monotonically_increasing_id())
    )
    numbered_df = with_position_from_offsets(lines, ["file_name"], "split_start")
    return numbered_df.selectExpr("file_name", "position + 1 AS line_no", "raw_line")


def drop_byte_order_mark(lines: DataFrame) -> DataFrame:
    """Strip the byte order mark (BOM) from each file's first line. Spark's text reader does this automatically."""
    has_bom = (col("line_no") == 1) & col("raw_line").startswith("\ufeff")
    return lines.withColumn(
        "raw_line",
        when(has_bom, expr("substr(raw_line, 2)")).otherwise(col("raw_line")),
    )


def strip_carriage_return() -> Column:
    stripped = expr("left(raw_line, length(raw_line) - 1)")
    return when(col("raw_line").endswith("\r"), stripped).otherwise(col("raw_line"))


def _is_valid_header() -> Column:
    return (col("line_no") == 1) & col("raw_line").isin(
        EXPORT_HEADER, f"{EXPORT_HEADER}\r"
    )


def is_data_line() -> Column:
    return (col("line_no") > 1) & ~col("raw_line").isin("", "\r")


def _parse(lines: DataFrame) -> DataFrame:
    """Parse each line into typed columns and record its first validation error, if any, in ``fault``."""
    unquoted_fields = split(
        replace(replace(strip_carriage_return(), lit('"')), lit(" ")), ","
    )
    typed_cols = {
        field.name: get("fields", index).try_cast(field.dataType)
        for index, field in enumerate(StructType.fromDDL(VALUE_FIELDS))
    }
    overflow_sql = " OR ".join(
        f"({name} IS NULL AND fields[{index}] != '')"
        for index, name in enumerate(VALUE_COLUMNS)
    )
    error_sql = f"""CASE WHEN fields IS NULL OR {overflow_sql} THEN 'malformed'
                     WHEN array_contains(fields, '') THEN 'missing'
                     WHEN least({", ".join(FEATURES)}) < 0 THEN 'negative' END"""
    return (
        lines.withColumn(
            "fields",
            when(strip_carriage_return().rlike(_VALID_LINE_PATTERN), unquoted_fields),
        )
        .withColumns(typed_cols)
        .withColumn("fault", expr(error_sql))
    )


def classify_lines(lines: DataFrame) -> DataFrame:
    """Parse data lines and add a rejection ``reason``. Accepted lines have null ``reason`` and ``raw_line``."""
    valid_files_df = lines.where(_is_valid_header()).select(
        "file_name", lit(True).alias("header_ok")
    )
    df = join_lookup(lines.where(is_data_line()), valid_files_df, ["file_name"])
    reason = when(col("header_ok"), col("fault")).otherwise("bad_header")
    raw_line = when(col("reason").isNotNull(), col("raw_line")).alias("raw_line")
    return (
        _parse(df)
        .withColumn("reason", reason)
        .select("file_name", "line_no", raw_line, *VALUE_COLUMNS, "reason")
    )


def select_accepted_lines(classified_df: DataFrame) -> DataFrame:
    return classified_df.where("reason IS NULL").select(
        "file_name", "line_no", *VALUE_COLUMNS
    )


def rejected_lines(classified_df: DataFrame) -> DataFrame:
    return classified_df.where("reason IS NOT NULL").select(
        "file_name", "line_no", "raw_line", "reason"
    )


def audit_files(lines: DataFrame) -> DataFrame:
    """Count each file's data lines by outcome, in one aggregation."""
    outcomes = (*REJECTION_REASONS[1:], "accepted")
    classified_df = _parse(lines).select(
        "file_name",
        _is_valid_header().alias("good_header"),
        when(is_data_line(), coalesce("fault", lit("accepted"))).alias("outcome"),
    )
    counts_df = classified_df.groupBy("file_name").agg(
        bool_or("good_header").alias("header_ok"),
        count("outcome").alias("n_data_lines"),
        *(
            expr(f"count_if(outcome = '{outcome}') AS {outcome}")
            for outcome in outcomes
        ),
    )
    return counts_df.selectExpr(
        "file_name",
        "header_ok",
        "n_data_lines",
        "if(header_ok, 0, n_data_lines) AS n_bad_header",
        *(f"if(header_ok, {outcome}, 0) AS n_{outcome}" for outcome in outcomes),
    )
