"""Apply vectorised kernels to a column inside Spark tasks, in slices of bounded byte size."""

from collections.abc import Callable, Iterator, Sequence, Sized
from typing import Any
from uuid import uuid4

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lanelog.llm.arrays import lengths_to_offsets

SLICE_BYTES = 2 * 2**20
MEMO_BYTES = 96 * 2**20

# Takes a slice of a column and returns one array per field of the output schema.
Kernel = Callable[[pa.Array], Sequence[Any]]


def sanitize_text(column: str) -> Column:
    """Cast a column to a valid UTF-8 string, replacing null with an empty string."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"work_{uuid4().hex}"


def pack_rows_with_text(docs: DataFrame, text_col: str) -> DataFrame:
    """Nest all columns in a `row` struct next to `text`, so new columns cannot overwrite them."""
    return docs.select(F.struct("*").alias("row"), F.col(text_col).alias("text"))


def iter_slices(values: pa.Array, max_bytes: int) -> Iterator[pa.Array]:
    """Yield texts or lists in slices of about `max_bytes`. A larger value gets its own slice."""
    if pa.types.is_nested(values.type):
        sizes = pc.list_value_length(values).fill_null(0).to_numpy() * np.int64(4)
    else:
        sizes = pc.binary_length(values).fill_null(0).to_numpy()
    offsets, start = lengths_to_offsets(sizes + 1), 0
    while start < len(values):
        max_stop = (
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1
        )
        stop = max(start + 1, max_stop)
        yield values[start:stop]
        start = stop


def with_computed_columns(
    rows: DataFrame,
    source: Column,
    kernel: Kernel,
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns in `schema` by applying `kernel` to `source`, with one result per input row.

    Only `source` is sent to Python and there is no shuffle. Columns of the same name are replaced.
    """
    struct_type = StructType.fromDDL(schema)
    to_batch = make_batch_builder(schema)

    @F.arrow_udf(struct_type)
    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch, max_bytes):
                yield to_batch(kernel(batch_slice)).to_struct_array()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for each filter on its result.
    result = apply_kernel.asNondeterministic()(source)
    struct_col = temp_column_name()
    output_cols = {name: F.col(struct_col)[name] for name in struct_type.names}
    return rows.withColumn(struct_col, result).withColumns(output_cols).drop(struct_col)


def map_slices(
    rows: DataFrame,
    source: Column,
    kernel: Kernel,
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to each slice of `source`. Each call may return any number of rows."""
    to_batch = make_batch_builder(schema)

    def apply_kernel(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for batch_slice in iter_slices(batch.column(0), max_bytes):
                yield to_batch(kernel(batch_slice))

    return rows.select(source.alias("source")).mapInArrow(apply_kernel, schema)


def make_batch_builder(schema: str) -> Callable[[Sequence[Any]], pa.RecordBatch]:
    """Return a function that tasks use to build Arrow record batches matching a Spark schema."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def to_array(values: Any, dtype: pa.DataType) -> pa.Array:
        return (
            values.cast(dtype)
            if isinstance(values, pa.Array)
            else pa.array(values, dtype)
        )

    return lambda columns: pa.record_batch(
        list(map(to_array, columns, arrow_schema.types)), schema=arrow_schema
    )


class BoundedCache(dict):
    """Caches the results of `compute`, evicting all entries once they exceed about `MEMO_BYTES`."""

    def __init__(self, compute: Callable[[Any], Any]) -> None:
        super().__init__()
        self._compute, self._bytes = compute, 0

    def __missing__(self, key: Sized) -> Any:
        if self._bytes > MEMO_BYTES:
            self.clear()
            self._bytes = 0
        self._bytes += 128 + 4 * len(key)
        value = self[key] = self._compute(key)
        return value
