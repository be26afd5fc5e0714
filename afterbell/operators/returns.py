"""Price returns over calendar horizons."""

from datetime import date

from pyspark.sql import DataFrame

from afterbell.functions.dates import date_literal
from afterbell.functions.measures import fractional_change
from afterbell.operators.cleaning import aggregate_by

HORIZONS = {"1w": "7 DAYS", "1m": "1 MONTH", "6m": "6 MONTHS", "1y": "12 MONTHS"}


def with_returns(
    quotes: DataFrame, history: DataFrame, key: str, as_of: date | None, *horizons: str
) -> DataFrame:
    """Add ``return_<horizon>`` to the ``quotes`` dated ``as_of``, for the named ``HORIZONS``.

    The base price is the key's latest close in ``history`` on or before the horizon's start date,
    with no lookback limit. A start date that does not exist in its month is clamped to month end.
    All base prices are computed in a single aggregation, without sorting the history.
    """
    start_dates = {
        name: f"{date_literal(as_of)} - INTERVAL {HORIZONS[name]}" for name in horizons
    }
    base_prices = aggregate_by(
        history.filter("close_price IS NOT NULL"),
        [key],
        *(
            f"max_by(close_price, if(trade_date <= {start}, trade_date, NULL)) AS base_{name}"
            for name, start in start_dates.items()
        ),
    )
    return_exprs = (
        f"{fractional_change(base=f'base_{name}')} AS return_{name}"
        for name in horizons
    )
    return quotes.join(base_prices, key, "left").selectExpr(
        *quotes.columns, *return_exprs
    )
