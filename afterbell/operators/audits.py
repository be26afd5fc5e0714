"""Row counts of the feeds at each cleaning step."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from afterbell.functions.dates import parse_file_date
from afterbell.functions.text import trimmed
from afterbell.operators.bars import IS_INDEX
from afterbell.operators.cleaning import (
    IS_EQUITY,
    with_column_evaluated_once,
    aggregate_by,
)
from afterbell.operators.lists import IS_MOVER
from afterbell.schemas import AuxiliaryFeeds

_COUNT_EXPRS = (
    "coalesce(sum(size), 0) AS raw_rows",
    "coalesce(sum(size) FILTER (WHERE day IS NOT NULL), 0) AS dated_rows",
    "coalesce(sum(size) FILTER (WHERE day IS NOT NULL AND key IS NOT NULL), 0) AS kept_rows",
)
_DISTINCT_KEYS_EXPR = "count_if(day IS NOT NULL AND key IS NOT NULL) AS distinct_keys"


def row_counts(
    prices: DataFrame, feeds: AuxiliaryFeeds, count_keys: bool = True
) -> DataFrame:
    """Count each stage's raw rows, rows with a valid date, and rows remaining after its filter.

    ``count_keys`` adds the number of distinct key-date pairs, which requires shuffling the keys.
    """
    index_keys = _select_audit_keys(prices, "security", IS_INDEX)
    indices = (
        aggregate_by(index_keys, ["file_name", "key"], "count(*) AS size")
        .join(feeds.tracked, expr("key = index_name"), "left")
        .selectExpr("file_name", "index_name AS key", "size")
    )
    stages = {
        "stocks": _select_audit_keys(prices, "symbol", IS_EQUITY),
        "indices": indices,
        "mcap": _select_audit_keys(feeds.caps, "symbol", IS_EQUITY),
        "pe": _select_audit_keys(feeds.ratios, "symbol"),
        "movers": _select_audit_keys(feeds.movers, "security", IS_MOVER),
        "breakouts": _select_audit_keys(feeds.breakouts, "security"),
    }
    count_fn = _count_rows_and_keys if count_keys else _count_rows
    counts = (
        count_fn(rows).selectExpr(f"'{stage}' AS stage", "*")
        for stage, rows in stages.items()
    )
    return reduce(DataFrame.unionByName, counts)


def _select_audit_keys(feed: DataFrame, key: str, condition: str = "true") -> DataFrame:
    """Select ``file_name``, ``key`` and a ``size`` of 1. Rows that would be dropped get a null key."""
    key_expr = f"if({condition}, {trimmed(key)}, NULL) AS key"
    return feed.selectExpr("file_name", key_expr, "1L AS size")


def _count_rows(rows: DataFrame) -> DataFrame:
    flagged = rows.selectExpr(
        "file_name", "if(key IS NOT NULL, true, NULL) AS key", "size"
    )
    file_counts = aggregate_by(flagged, ["file_name", "key"], "sum(size) AS size")
    return with_column_evaluated_once(
        file_counts, "day", parse_file_date("file_name")
    ).selectExpr(*_COUNT_EXPRS)


def _count_rows_and_keys(rows: DataFrame) -> DataFrame:
    dated = with_column_evaluated_once(rows, "day", parse_file_date("file_name"))
    return aggregate_by(dated, ["day", "key"], "sum(size) AS size").selectExpr(
        *_COUNT_EXPRS, _DISTINCT_KEYS_EXPR
    )
