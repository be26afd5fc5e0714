"""Rolling highs and lows over a trailing window of calendar days, in constant time per row.

A sliding window frame would rescan a year of bars for every row. Instead, dates are split into
blocks of the window length. A bar's trailing window is then a prefix of its own block plus a
suffix of the previous block, and each is a cumulative min or max (van Herk, "A fast algorithm for
local minimum and maximum filters on rectangular and octagonal kernels", 1992).
"""

from pyspark.sql import DataFrame

from afterbell.functions.text import identifier
from afterbell.operators.sessions import cumulative_window_sql


def with_prior_high_low(bars: DataFrame, key: str, days: int) -> DataFrame:
    """Add ``earlier_high`` and ``earlier_low``, computed over the ``days`` before each bar."""
    block = f"floor(unix_date(trade_date) / {days})"
    prefix_window = cumulative_window_sql(key, rows_back=1)
    suffix_window = (
        f"OVER (PARTITION BY {key} ORDER BY trade_date DESC "
        f"RANGE BETWEEN UNBOUNDED PRECEDING AND {days} FOLLOWING)"
    )
    running_exprs, result_exprs = [], []
    sides = (("high", "max", "greatest", 1), ("low", "min", "least", -1))
    for side, agg_func, combine_func, sign in sides:
        # Both frames are expanding. Comparing by block first resets the min or max in each block.
        for part, window, rank in (
            ("start", prefix_window, sign),
            ("end", suffix_window, -sign),
        ):
            ranked_price = f"struct({rank} * {block} AS rank, {side}_price AS price)"
            ranked_or_null = f"if({side}_price IS NULL, NULL, {ranked_price})"
            running_exprs.append(
                f"{agg_func}({ranked_or_null}) {window} AS {side}_at_{part}"
            )
        prefix_price = (
            f"if({side}_at_start.rank = {sign} * {block}, {side}_at_start.price, NULL)"
        )
        suffix_price = f"if({side}_at_end.rank = {-sign} * ({block} - 1), {side}_at_end.price, NULL)"
        result_exprs.append(
            f"{combine_func}({prefix_price}, {suffix_price}) AS earlier_{side}"
        )
    return bars.selectExpr("*", *running_exprs).selectExpr(
        *map(identifier, bars.columns), *result_exprs
    )
