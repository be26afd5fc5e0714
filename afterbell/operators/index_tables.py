"""Summary tables derived from the tracked indices: change matrix, cards and volatility."""

import warnings
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from afterbell.functions.measures import (
    fractional_change,
    format_change_label,
    range_ratio,
)
from afterbell.functions.text import identifier, sql_literal
from afterbell.operators.cleaning import (
    with_column_evaluated_once,
    keep_latest_per_key,
    aggregate_by,
    cast_exprs,
)
from afterbell.operators.ranking import find_group_extremes

_DELIVERY_COLUMNS = ("file_name", "received_at")


def get_tracked_codes(tracked: DataFrame) -> list[str]:
    """Return the sorted codes of all tracked indices."""
    return sorted(code for (code,) in tracked.select("code").collect())


def warn_on_missing_codes(tracked: DataFrame, codes: Sequence[str]) -> None:
    """Warn if a tracked index is missing from ``codes`` and so is omitted from the wide tables."""
    if missing := [code for code in get_tracked_codes(tracked) if code not in codes]:
        warnings.warn(
            f"Add {', '.join(missing)} to `codes` to give them columns", stacklevel=2
        )


def parse_index_prices(df: DataFrame) -> DataFrame:
    """Select and cast the raw index columns needed for the change matrix."""
    return df.selectExpr(
        "trade_date",
        "code",
        "row_id",
        *_DELIVERY_COLUMNS,
        *cast_exprs("close_price", "prev_cl_pr"),
    )


def build_change_matrix(
    df: DataFrame, codes: Sequence[str], per: Sequence[str] = ("trade_date",)
) -> DataFrame:
    """Pivot typed index rows into one row per date and one column of changes per code.

    Each cell is the mean of the index's changes, including duplicates. Rows with a null change
    are ignored. ``row_id`` is the highest among the rows aggregated for that date.
    """
    changes = with_column_evaluated_once(df, "change", fractional_change()).filter(
        "change IS NOT NULL"
    )
    pivot_exprs = (
        f"avg(if(code = {sql_literal(c)}, change, NULL)) AS {identifier(c)}"
        for c in codes
    )
    return aggregate_by(changes, per, *pivot_exprs, "max(row_id) AS row_id")


def build_latest_delivery_matrix(df: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Build the change matrix using only the latest delivery for each date."""
    deliveries = build_change_matrix(df, codes, per=("trade_date", *_DELIVERY_COLUMNS))
    return keep_latest_per_key(deliveries.drop(*_DELIVERY_COLUMNS), ["trade_date"])


def build_index_cards(matrix: DataFrame, codes: Sequence[str]) -> DataFrame:
    """Return the latest matrix row, with a formatted label and a numeric ``<code>_val`` per code."""
    labels = (
        f"{format_change_label(identifier(code))} AS {identifier(code)}"
        for code in codes
    )
    values = (f"{identifier(code)} AS {identifier(code + '_val')}" for code in codes)
    return (
        matrix.orderBy(desc("trade_date"))
        .limit(1)
        .selectExpr("trade_date", *labels, *values)
    )


def filter_latest_session(bars: DataFrame) -> DataFrame:
    """Keep the index bars of the latest date; indices with no bar on that date are excluded.

    Each task emits only the bars of its partition's latest date, at most one per index.
    """
    ranked = bars.selectExpr("*", "rank() OVER (ORDER BY trade_date DESC) AS recency")
    return ranked.filter("recency = 1").drop("recency")


def find_volatility_extremes(bars: DataFrame) -> DataFrame:
    """Return one row with the sectors that had the widest and narrowest range in the latest session."""
    latest_bars = filter_latest_session(bars).filter("kind = 'sector'")
    return find_group_extremes(latest_bars, [], "security", range_ratio()).selectExpr(
        "highest_name AS most_volatile_name",
        "bround(highest, 5) AS most_volatile_adr",
        "lowest_name AS least_volatile_name",
        "bround(lowest, 5) AS least_volatile_adr",
    )
