"""Factors that adjust historical prices for splits and other corporate actions."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import coalesce, desc, lit, product

from afterbell.operators.sessions import cumulative_window_sql


def with_adjustment_factors(bars: DataFrame) -> DataFrame:
    """Add ``action_ratio`` and ``adj_factor``, the product of the symbol's later ratios.

    A bar has a ratio if ``corp_ind`` is set, its reported previous close is positive, and the
    symbol has a positive close on any earlier day.
    """
    prior_close = "last(if(close_price > 0, close_price, NULL), true)"
    reported_close = "if(corp_ind IS NOT NULL AND prev_cl_pr > 0, prev_cl_pr, NULL)"
    ratio = f"{reported_close} / {prior_close} {cumulative_window_sql('symbol', rows_back=1)} AS action_ratio"
    # Sort descending so that the later bars form an expanding window frame.
    newest_first = Window.partitionBy("symbol").orderBy(desc("trade_date"))
    factor = product("action_ratio").over(
        newest_first.rowsBetween(Window.unboundedPreceding, -1)
    )
    return bars.selectExpr("*", ratio).withColumn(
        "adj_factor", coalesce(factor, lit(1.0))
    )
