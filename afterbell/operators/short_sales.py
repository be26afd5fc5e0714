"""Short-sale reports. The sale date comes from a column because the file name has a later date."""

from pyspark.sql import DataFrame

from afterbell.functions.dates import parse_month_name_date
from afterbell.functions.numbers import whole_number
from afterbell.functions.text import trimmed
from afterbell.operators.cleaning import with_column_evaluated_once, aggregate_by


def validate_short_sales(reports: DataFrame) -> DataFrame:
    """Add ``symbol``, ``sale_date``, ``short_qty`` and a rejection ``reason`` if any is invalid."""
    parsed = with_column_evaluated_once(
        reports, "sale_date", parse_month_name_date("trade_date")
    ).selectExpr(
        "*",
        f"{trimmed('symbol_name')} AS symbol",
        f"{whole_number('quantity')} AS short_qty",
    )
    rejection_reason = """CASE
        WHEN symbol IS NULL THEN 'missing_symbol'
        WHEN sale_date IS NULL THEN 'unreadable_date'
        WHEN short_qty IS NULL THEN 'unreadable_quantity'
        WHEN short_qty < 0 THEN 'negative_quantity'
    END"""
    return with_column_evaluated_once(parsed, "reason", rejection_reason)


def aggregate_daily_short_sales(validated: DataFrame) -> DataFrame:
    """Deduplicate valid reports within each file, then sum them by symbol and date."""
    deduplicated = aggregate_by(
        validated.filter("reason IS NULL"),
        ["symbol", "sale_date", "file_name", "short_qty"],
        f"min({trimmed('security_name')}) AS security",
    )
    return aggregate_by(
        deduplicated.withColumnRenamed("sale_date", "trade_date"),
        ["symbol", "trade_date"],
        "min(security) AS security",
        "try_sum(short_qty) AS short_qty",
        "count(*) AS reports",
    )
