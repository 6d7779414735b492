"""Size-checked transfer of small tables, such as model parameters, between Spark and the driver."""

import math
from collections.abc import Iterable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    count,
    lit,
    octet_length,
    pmod,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from spendstrata.errors import TooLargeError
from spendstrata.session import checkpoint_frame

MAX_SMALL_ROWS = 100_000
MAX_BROADCAST_ROWS = 500_000
MAX_BROADCAST_BYTES = 48 << 20
PAGE_ROWS = 100_000


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from a small collection of rows on the driver."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    table = pa.Table.from_pylist(records, schema=to_arrow_schema(struct))
    return spark.createDataFrame(table, struct).coalesce(1)


def collect_small(df: DataFrame, max_rows: int = MAX_SMALL_ROWS) -> list[Row]:
    """Collect all rows, or raise ``TooLargeError`` if there are more than ``max_rows``."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise TooLargeError(f"More than {max_rows} rows of ({', '.join(df.columns)}).")
    return rows


def collect_arrow(df: DataFrame, max_rows: int) -> pa.Table:
    """Like ``collect_small``, but return an Arrow table."""
    table = df.limit(max_rows + 1).toArrow()
    if table.num_rows > max_rows:
        raise TooLargeError(f"More than {max_rows} rows of ({', '.join(df.columns)}).")
    return table


def collect_pages(df: DataFrame, keys: Sequence[str]) -> Iterator[pa.Table]:
    """Yield a model table in pages, or as one page if it is small. Rows with equal ``keys`` share a page."""
    try:
        yield collect_arrow(df, PAGE_ROWS)
    except TooLargeError:
        df = checkpoint_frame(df)
        n_pages = math.ceil(df.count() / PAGE_ROWS)
        for page_index in range(n_pages):
            yield collect_arrow(
                df.where(pmod(xxhash64(*keys), lit(n_pages)) == page_index),
                MAX_BROADCAST_ROWS,
            )


def can_broadcast(df: DataFrame) -> bool:
    """Return whether the row count and estimated size of ``df`` are within the broadcast limits."""
    row_bytes = sum(
        _estimate_field_bytes(df[field.name], field.dataType) for field in df.schema
    )
    n_rows, n_bytes = df.agg(count("*"), F.sum(row_bytes)).first()
    return n_rows <= MAX_BROADCAST_ROWS and (n_bytes or 0) <= MAX_BROADCAST_BYTES


def _estimate_field_bytes(value: Column, kind: DataType) -> Column:
    """Estimate a field's size as a fixed 8-byte slot plus any variable-length data."""
    zero = lit(0).cast("long")
    if isinstance(kind, StringType | BinaryType):
        variable_bytes = octet_length(value)
    elif isinstance(kind, ArrayType):
        variable_bytes = aggregate(
            value, zero, lambda acc, x: acc + _estimate_field_bytes(x, kind.elementType)
        )
    elif isinstance(kind, StructType):
        variable_bytes = sum(
            (
                _estimate_field_bytes(value[field.name], field.dataType)
                for field in kind
            ),
            zero,
        )
    else:
        variable_bytes = zero
    return 8 + coalesce(variable_bytes, zero)
