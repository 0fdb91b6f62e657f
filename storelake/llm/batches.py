"""Helpers for computing columns in Python over size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from storelake.runtime import unique_name

SLICE_SIZE = 2 << 20


def to_valid_utf8(column: str) -> Column:
    """Convert a column to valid UTF-8, as Arrow requires. Invalid bytes become U+FFFD."""
    return make_valid_utf8(col(column).cast("string"))


def document_key(id_col: str, text_col: str) -> Column:
    """Build a non-null composite join key from the document ID and a hash of its text."""
    return struct(col(id_col).alias("id"), xxhash64(text_col).alias("text_hash"))


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield slices with a total size of at most ``limit``. An oversized item gets its own slice."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def value_lengths(values: pa.Array) -> np.ndarray:
    """Return the byte length of each string or the element count of each list; 0 for null."""
    length_fn = (
        pc.list_value_length if pa.types.is_nested(values.type) else pc.binary_length
    )
    return length_fn(values).fill_null(0).to_numpy()


def unpack_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the contiguous byte buffer and value offsets of a string or binary array."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a byte buffer and its value offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def with_batch_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    compute: Callable[..., Sequence[pa.Array | Sequence]],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to Arrow arrays of ``inputs``.

    Spark limits batches by row count. Each batch is split further by the size of the first input,
    so a task's working memory scales with the largest single value rather than the whole batch.
    """
    output_schema = StructType.fromDDL(schema)
    arrow_fields = list(to_arrow_type(output_schema))

    def process_batch(*columns: pa.Array) -> pa.Array:
        results = [pa.array([], pa.struct(arrow_fields))]
        for chunk in slice_by_size(value_lengths(columns[0]), SLICE_SIZE):
            outputs = zip(
                compute(*[column[chunk] for column in columns]),
                arrow_fields,
                strict=True,
            )
            arrays = [pa.array(values, field.type) for values, field in outputs]
            results.append(pa.StructArray.from_arrays(arrays, fields=arrow_fields))
        return pa.concat_arrays(results)

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    batch_udf = arrow_udf(process_batch, output_schema).asNondeterministic()
    result_col = unique_name("computed")
    output_columns = {name: col(result_col)[name] for name in output_schema.names}
    return (
        df.withColumn(result_col, batch_udf(*inputs))
        .withColumns(output_columns)
        .drop(result_col)
    )


def with_mapped_columns(
    df: DataFrame, inputs: Sequence[Column], schema: str, compute: Callable[..., tuple]
) -> DataFrame:
    """Like ``with_batch_columns``, but ``compute`` maps one row's values to a tuple."""

    def map_rows(*columns: pa.Array) -> list[tuple]:
        return list(
            zip(*map(compute, *[column.to_pylist() for column in columns]), strict=True)
        )

    return with_batch_columns(df, inputs, schema, map_rows)
