"""Apply Python functions to text columns in size-limited slices of Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    struct,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SLICE_BYTES = 1 << 20
BATCH_BYTES = 8 << 20
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"

Kernel = Callable[..., Iterable[Sequence]]


def sanitise_text(column: str = "text") -> Column:
    """Convert the column to valid UTF-8, replacing null with an empty string."""
    return coalesce(make_valid_utf8(col(column).cast("string")), lit(""))


def row_key() -> Column:
    """Build a compact, null-safe join key from the document id and a hash of the text."""
    return struct(
        coalesce(col("doc_id").cast("long"), lit(-(2**63))).alias("id"),
        xxhash64(sanitise_text()).alias("digest"),
    )


def temp_column_name() -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def limit_arrow_batch_size(df: DataFrame) -> DataFrame:
    """Cap the session's Arrow batch size at `BATCH_BYTES`, unless a limit is already configured.

    A task holds several copies of each batch. At Spark's default batch size, these copies dominate
    its memory usage.
    """
    conf = df.sparkSession.conf
    conf.set(BATCH_BYTES_CONFIG_KEY, conf.get(BATCH_BYTES_CONFIG_KEY, str(BATCH_BYTES)))
    return df


def iter_slices(values: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Slice a string or list array, ending each slice once it reaches `limit` bytes or elements."""
    length_fn = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    end_offsets = np.cumsum(length_fn(values).fill_null(0).to_numpy(), dtype=np.int64)
    start = 0
    while start < len(values):
        start_offset = end_offsets[start - 1] if start else 0
        stop = min(
            int(np.searchsorted(end_offsets, start_offset + limit)) + 1, len(values)
        )
        yield slice(start, stop)
        start = stop


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return non-null texts as one byte array, plus start offsets followed by the total length."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    return np.repeat(starts - (np.cumsum(sizes) - sizes), sizes) + np.arange(
        sizes.sum()
    )


def make_row_kernel(row_fn: Callable[..., tuple]) -> Kernel:
    """Wrap a row-wise function as a kernel for `annotate`."""
    return lambda *columns: zip(
        *map(row_fn, *(column.to_pylist() for column in columns))
    )


def annotate(
    df: DataFrame,
    kernel: Kernel,
    schema: str,
    *inputs: Column,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply `kernel` to Arrow arrays of `inputs` and add the output columns defined by `schema`.

    The first input must be a string or list column, and is processed about `slice_bytes` at a time.
    No shuffle is required, and non-input columns stay in the JVM.
    """
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_schema))

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        # A reused worker's memory pool retains memory freed by earlier tasks.
        pa.default_memory_pool().release_unused()
        for batch in batches:
            for row_slice in iter_slices(batch.field(0), slice_bytes):
                results = zip(kernel(*batch[row_slice].flatten()), fields, strict=True)
                arrays = [pa.array(values, field.type) for values, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Kernels are pure. The nondeterministic flag only stops downstream filters from rerunning them.
    kernel_udf = arrow_udf(apply_kernel, output_schema).asNondeterministic()
    input_struct = struct(
        *(column.alias(f"input_{i}") for i, column in enumerate(inputs))
    )
    result_col = temp_column_name()
    return (
        limit_arrow_batch_size(df)
        .withColumn(result_col, kernel_udf(input_struct))
        .withColumns({name: col(result_col)[name] for name in output_schema.names})
        .drop(result_col)
    )
