"""Apply vectorized functions to a text column in batches of bounded byte size.

Functions receive complete texts as valid UTF-8, with nulls replaced by empty strings.
"""

import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, coalesce, lit, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from spendstrata.llm.ragged import slices_by_size
from spendstrata.session import limit_arrow_batch_size

# A task's intermediate arrays take tens of times as much memory as the input text.
SLICE_BYTES = 3 << 20

Columns = Mapping[str, Any]


def broadcast(model: object) -> Broadcast:
    """Broadcast a model along with its code. A plain broadcast would need this package installed on the executors."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return SparkSession.active().sparkContext.broadcast(CloudpickleWrapper())


def text_for_arrow(text: Column | str = "text") -> Column:
    """Limit the session's Arrow batch size and return the text column as non-null, valid UTF-8."""
    limit_arrow_batch_size(SparkSession.active())
    return make_valid_utf8(coalesce(text, lit("")))


def iter_text_slices(
    batches: Iterable[pa.RecordBatch], slice_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row_slice in slices_by_size(
            pc.binary_length(batch["text"]).to_numpy(), slice_bytes
        ):
            yield batch[row_slice]
    # Workers are reused, and Arrow would otherwise retain its peak allocation, on top of NumPy's.
    pa.default_memory_pool().release_unused()


def arrow_schema(schema: str) -> pa.Schema:
    return to_arrow_schema(StructType.fromDDL(schema))


def record_batch(columns: Columns, schema: pa.Schema) -> pa.RecordBatch:
    return pa.record_batch(
        [pa.array(columns[field.name], field.type) for field in schema], schema=schema
    )


def apply_text_udf(
    function: Callable[[pa.Array], Columns], schema: str, text: Column | str = "text"
) -> Column:
    """Return a struct column with the fields that ``function`` computes for each text."""
    pa_schema = arrow_schema(schema)

    @arrow_udf(schema)
    def describe_texts(texts: pa.Array) -> pa.Array:
        parts = iter_text_slices([pa.record_batch({"text": texts})])
        return pa.concat_arrays(
            [
                record_batch(function(part["text"]), pa_schema).to_struct_array()
                for part in parts
            ]
        )

    return describe_texts(text_for_arrow(text))


def map_texts(
    df: DataFrame,
    function: Callable[[pa.RecordBatch], Columns],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``function`` to slices of a DataFrame with a ``text`` column. Each may produce any number of rows."""
    pa_schema = arrow_schema(schema)

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in iter_text_slices(batches, slice_bytes):
            yield record_batch(function(part), pa_schema)

    return df.withColumn("text", text_for_arrow()).mapInArrow(map_batches, schema)
