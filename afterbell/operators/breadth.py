"""Market breadth: how many stocks participate in a market move."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from afterbell.operators.cleaning import aggregate_by

ADVANCES_SQL = "count_if(close_price > prev_cl_pr) AS advances"
DECLINES_SQL = "count_if(close_price < prev_cl_pr) AS declines"


def count_advances_declines(bars: DataFrame) -> DataFrame:
    """Count each session's ``advances``, ``declines``, ``unchanged`` and ``unpriced`` bars."""
    return aggregate_by(
        bars,
        ["trade_date"],
        ADVANCES_SQL,
        DECLINES_SQL,
        "count_if(close_price = prev_cl_pr) AS unchanged",
        "count_if(close_price IS NULL OR prev_cl_pr IS NULL) AS unpriced",
    )


def above_average_count_exprs(lengths: Sequence[int]) -> list[str]:
    """Return SQL aggregates over ``side_<n>``, the sign of the close minus its moving average.

    ``eligible_<n>`` counts the bars with that average, ``above_<n>`` counts those that close
    strictly above it, and ``share_<n>`` is ``above_<n> / eligible_<n>``.
    """
    aggregates = []
    for n in lengths:
        eligible = f"count(side_{n})"
        above = f"count_if(side_{n} > 0)"
        aggregates += [
            f"{eligible} AS eligible_{n}",
            f"{above} AS above_{n}",
            f"try_divide({above}, {eligible}) AS share_{n}",
        ]
    return aggregates
