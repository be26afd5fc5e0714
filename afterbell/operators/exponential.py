"""Exponential moving averages (EMA), whose recurrence cannot be expressed as a window frame.

Spark partitions and sorts the bars. Each task then processes them in Arrow batches, vectorized
across symbols, so there is no per-symbol overhead and only one batch is in memory at a time.
"""

import sys
from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StructField, StructType

from afterbell.defaults import BREADTH_PERIODS
from afterbell.operators.averages import moving_average_columns
from afterbell.operators.sessions import cumulative_window_sql

# Pickle this module's functions by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def with_exponential_averages(
    bars: DataFrame, key: str, spans: Sequence[int] = BREADTH_PERIODS
) -> DataFrame:
    """Add ``ema_<n>``, the exponential moving average of ``close_price``, for each span n.

    The EMA is seeded with a key's first close and uses a smoothing factor of ``2 / (n + 1)``.
    It is null before the n-th close. A bar with a null close gets a null EMA and leaves the
    running average unchanged.
    """
    ema_columns = moving_average_columns(spans, "ema")
    schema = StructType(
        [*bars.schema, *(StructField(name, DoubleType()) for name in ema_columns)]
    )
    return (
        bars.selectExpr(
            "*", f"count(close_price) {cumulative_window_sql(key)} AS close_no"
        )
        .sortWithinPartitions(key, "trade_date")
        .mapInArrow(
            partial(_add_ema_columns, spans=dict(zip(ema_columns, spans))), schema
        )
    )


def _add_ema_columns(
    batches: Iterator[pa.RecordBatch], spans: dict[str, int]
) -> Iterator[pa.RecordBatch]:
    lengths = np.array(list(spans.values()))
    last_ema = np.zeros(len(spans))
    for batch in batches:
        closes = batch.column("close_price").to_numpy(zero_copy_only=False)
        close_no = batch.column("close_no").to_numpy()
        has_close = ~np.isnan(closes)
        averages = np.zeros((len(closes), len(spans)))
        if has_close.any():
            smoothed = _compute_ema(
                closes[has_close], close_no[has_close] == 1, lengths, last_ema
            )
            averages[has_close], last_ema = smoothed, smoothed[-1]
        batch = batch.drop_columns(["close_no"])
        for (name, span), values in zip(spans.items(), averages.T):
            batch = batch.append_column(
                name, pa.array(values, mask=~has_close | (close_no < span))
            )
        yield batch


def _compute_ema(
    closes: np.ndarray, is_first: np.ndarray, spans: np.ndarray, initial_ema: np.ndarray
) -> np.ndarray:
    """Compute EMAs over concatenated series; the first series may resume from ``initial_ema``."""
    averages = np.repeat(closes[:, None], len(spans), axis=1)
    if not is_first[0]:
        averages[0] = initial_ema + (closes[0] - initial_ema) * 2 / (spans + 1)
    has_next = np.append(~is_first[1:], False)
    positions = np.union1d([0], np.flatnonzero(is_first))
    while (positions := positions[has_next[positions]] + 1).size:
        prev_ema = averages[positions - 1]
        averages[positions] = prev_ema + (closes[positions, None] - prev_ema) * 2 / (
            spans + 1
        )
    return averages
