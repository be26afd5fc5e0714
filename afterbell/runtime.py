"""Cluster utilities: shared scratch storage, size estimation and concurrent actions."""

import tempfile
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import Any, NamedTuple

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, broadcast, coalesce, lit, octet_length
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MIB = 1 << 20

# A lookup table is broadcast if its plan size estimate or its in-memory size is small enough.
SURELY_SMALL_BYTES = 8 * _MIB
BROADCAST_BYTES = 64 * _MIB

# Hash table overhead per row, and per field or array element.
_ROW_BYTES = 32
_SLOT_BYTES = 8

_UNSPLIT_INPUT_BYTES = 16 * _MIB
_REPARTITION_TASK_BYTES = _MIB // 8

# Approximate number of input file bytes per sort task.
SORT_TASK_BYTES = 8 * _MIB


def get_scratch_dir(spark: SparkSession) -> str:
    """Return the scratch directory shared by all nodes in the cluster.

    A checkpoint directory must be configured, except in local mode, which runs on a single node.
    """
    sc = spark.sparkContext
    scratch_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if scratch_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        scratch_dir = tempfile.mkdtemp(prefix="afterbell-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_dir)
    return scratch_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared scratch directory."""
    return f"{get_scratch_dir(spark)}/afterbell/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Checkpoint ``df`` to the shared scratch directory so the result survives executor loss."""
    get_scratch_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


class LookupTable(NamedTuple):
    """The smaller side of a join, and whether it has a broadcast hint."""

    rows: DataFrame
    is_broadcast: bool


def prepare_lookup(lookup_df: DataFrame) -> LookupTable:
    """Add a broadcast hint to a narrow lookup table if it fits; otherwise its join is shuffled.

    Adaptive query execution (AQE) makes the same choice, but only after it starts shuffling the
    other side. Checking the size first avoids that shuffle when the other side is an entire feed.
    """
    if _estimate_size_bytes(lookup_df) > SURELY_SMALL_BYTES:
        lookup_df = materialize(lookup_df)
        if not fits_broadcast(lookup_df):
            return LookupTable(lookup_df, is_broadcast=False)
    return LookupTable(broadcast(lookup_df), is_broadcast=True)


def fits_broadcast(df: DataFrame) -> bool:
    """Scan ``df`` and return whether its estimated memory size is at most ``BROADCAST_BYTES``."""
    field_bytes = sum(
        _estimate_value_bytes(df[field.name], field.dataType) for field in df.schema
    )
    return (df.agg(F.sum(field_bytes + _ROW_BYTES)).first()[0] or 0) <= BROADCAST_BYTES


def broadcast_if_small(lookup_df: DataFrame) -> DataFrame:
    """Return ``lookup_df``, with a broadcast hint if ``prepare_lookup`` finds it small enough."""
    return prepare_lookup(lookup_df).rows


def spread(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small input by ``columns`` to parallelise expensive parsing.

    A few megabytes of Parquet are read by a single task but can take seconds to parse. Larger
    inputs already have enough splits and are not shuffled.
    """
    if df.isStreaming:
        return df
    size_bytes = _estimate_size_bytes(df)
    num_tasks = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _REPARTITION_TASK_BYTES,
    )
    if num_tasks < 2 or size_bytes > _UNSPLIT_INPUT_BYTES:
        return df
    return df.repartition(num_tasks, *columns)


def estimate_sort_tasks(source_df: DataFrame) -> int | None:
    """Return the task count for sorting ``source_df``, or ``None`` if one per core is enough."""
    num_tasks = -(-_estimate_size_bytes(source_df) // SORT_TASK_BYTES)
    return (
        num_tasks
        if num_tasks > source_df.sparkSession.sparkContext.defaultParallelism
        else None
    )


def partition_for_windows(df: DataFrame, key: str, source_df: DataFrame) -> DataFrame:
    """Repartition ``df`` for windows over ``key``, scaling the task count with ``source_df`` size.

    AQE sizes tasks by compressed shuffle bytes, but prices take several times that much memory to
    sort, and each task holds one sort per window ordering. This shuffle replaces the one the
    windows would trigger and keeps the data per task constant as the input grows.
    """
    num_tasks = estimate_sort_tasks(source_df)
    return df.repartition(num_tasks, key) if num_tasks else df


def _estimate_value_bytes(value: Column, data_type: DataType) -> Column:
    if isinstance(data_type, StringType | BinaryType):
        payload_bytes = octet_length(value)
    elif isinstance(data_type, StructType):
        payload_bytes = sum(
            _estimate_value_bytes(value[field.name], field.dataType)
            for field in data_type
        )
    elif isinstance(data_type, ArrayType):
        payload_bytes = aggregate(
            value,
            lit(0),
            lambda acc, item: acc + _estimate_value_bytes(item, data_type.elementType),
        )
    else:
        return lit(_SLOT_BYTES)
    return coalesce(payload_bytes, lit(0)) + _SLOT_BYTES


def _estimate_size_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
