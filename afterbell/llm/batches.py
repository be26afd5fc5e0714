"""Helpers for processing rows in size-bounded Arrow batches and building the result arrays."""

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from afterbell.llm.arrays import lengths_to_offsets, run_offsets

MIB = 1 << 20

# Enough text to amortize NumPy call overhead; the derived arrays take tens of megabytes.
CHUNK_BYTES = 2 * MIB

# Fixed per-row overhead, so that a chunk of empty strings is also bounded.
_ROW_BYTES = 64

# Spark defaults to 64 MiB batches, which both the JVM and Python hold off-heap.
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_arrow_columns(
    df: DataFrame,
    input_cols: Sequence[Column | str],
    schema: str,
    func: Callable[..., Sequence],
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` to ``df``, replacing existing columns with the same names.

    ``func`` receives each chunk's ``input_cols`` as Arrow arrays and returns one array per output
    column. Chunks are sized by the first input column, which must be a string or a list.
    """
    _limit_arrow_batch_size(df.sparkSession)
    output_schema = StructType.fromDDL(schema)
    fields = list(to_arrow_type(output_schema))

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in rebatch_by_bytes(
            map(pa.RecordBatch.from_struct_array, batches), chunk_bytes
        ):
            columns = zip(func(*chunk.columns), fields, strict=True)
            arrays = [pa.array(values).cast(field.type) for values, field in columns]
            yield pa.StructArray.from_arrays(arrays, fields=fields)
        release_memory()

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for filters on its output.
    udf = arrow_udf(process_batches, output_schema).asNondeterministic()
    struct_col = temp_column_name()
    result_df = df.withColumn(struct_col, udf(struct(*input_cols)))
    return result_df.withColumns(
        {name: col(struct_col)[name] for name in output_schema.names}
    ).drop(struct_col)


def map_batches(
    df: DataFrame,
    func: Callable[[Iterable[pa.RecordBatch]], Iterable[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Run ``mapInArrow`` with small batches, releasing unused worker memory after each task."""
    _limit_arrow_batch_size(df.sparkSession)

    def process_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(process_batches, schema)


def release_memory() -> None:
    """Return freed memory to the OS; the Arrow and C allocators otherwise stay at peak usage."""
    pa.default_memory_pool().release_unused()
    if sys.platform == "linux" and hasattr(libc := ctypes.CDLL(None), "malloc_trim"):
        libc.malloc_trim(0)


def temp_column_name() -> str:
    """Return a unique temporary column name that will not collide with the caller's columns."""
    return f"_{uuid.uuid4().hex}"


def rebatch_by_bytes(
    batches: Iterable[pa.RecordBatch], target_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows into chunks that end once their first column reaches ``target_bytes``.

    Chunk boundaries depend only on row order, not on Spark's input batch boundaries.
    """
    buffer, remaining_bytes = [], target_bytes
    for batch in batches:
        offsets = lengths_to_offsets(lengths(batch.column(0)) + _ROW_BYTES)
        start = 0
        while (
            stop := np.searchsorted(offsets, offsets[start] + remaining_bytes)
        ) < len(offsets):
            yield pa.concat_batches([*buffer, batch[start:stop]])
            buffer = []
            remaining_bytes = target_bytes
            start = stop
        if start < len(batch):
            buffer.append(pa.concat_batches([batch[start:]]))
            remaining_bytes -= offsets[-1] - offsets[start]
    if buffer:
        yield pa.concat_batches(buffer)


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], target_rows: int
) -> Iterator[pa.RecordBatch]:
    """Concatenate consecutive batches until their row count exceeds ``target_rows``."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(map(len, buffer)) > target_rows:
            yield pa.concat_batches(buffer)
            buffer = []
    if buffer:
        yield pa.concat_batches(buffer)


def rebatch_by_group(
    batches: Iterable[pa.RecordBatch], key: str, target_bytes: int = 4 * MIB
) -> Iterator[pa.RecordBatch]:
    """Rebatch rows sorted by ``key`` to about ``target_bytes`` without splitting any group."""
    buffer = []
    for batch in batches:
        last_group_start = run_offsets(batch[key].to_numpy())[-2] if len(batch) else 0
        if (
            last_group_start
            and sum(part.nbytes for part in buffer) + batch.nbytes >= target_bytes
        ):
            yield pa.concat_batches([*buffer, batch[:last_group_start]])
            buffer, batch = [], batch[last_group_start:]
        buffer.append(batch)
    if any(map(len, buffer)):
        yield pa.concat_batches(buffer)


def map_groups(
    df: DataFrame,
    key: str,
    func: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
    sort_cols: Sequence[str] = (),
) -> DataFrame:
    """Apply ``func`` to batches of small, complete groups; the caller must bound the group size.

    If ``sort_cols`` uniquely orders each group's rows, a retried task sees the same batches.
    """
    sorted_df = df.repartition(key).sortWithinPartitions(key, *sort_cols)
    return map_batches(
        sorted_df, lambda batches: map(func, rebatch_by_group(batches, key)), schema
    )


def lengths(values: pa.Array) -> np.ndarray:
    """Return each string's byte length or each list's element count; nulls have length 0."""
    length_func = (
        pc.list_value_length if pa.types.is_list(values.type) else pc.binary_length
    )
    return length_func(values).fill_null(0).to_numpy().astype(np.int64)


def to_list_array(offsets: np.ndarray, values) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(values))


def from_list_array(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and flattened values of numeric lists, treating null lists as empty."""
    return lengths_to_offsets(lengths(lists)), lists.flatten().to_numpy()


def matrix_to_list_array(matrix: np.ndarray) -> pa.ListArray:
    """Convert a matrix to a list array with one list per row."""
    return to_list_array(np.arange(len(matrix) + 1) * matrix.shape[1], matrix.ravel())


def list_array_to_matrix(lists: pa.ListArray) -> np.ndarray:
    """Stack one or more equal-length lists into a matrix."""
    return lists.flatten().to_numpy().reshape(len(lists), -1)


def _limit_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to ``CHUNK_BYTES`` unless the session already configures a limit."""
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, CHUNK_BYTES)
