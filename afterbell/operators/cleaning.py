"""Clean raw string rows: trim keys, parse dates, cast types and deduplicate."""

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr
from pyspark.sql.types import ArrayType, StringType, StructType

from afterbell.defaults import EQUITY_SERIES
from afterbell.functions.dates import parse_file_date, is_in_dates, may_match_dates
from afterbell.functions.numbers import number, whole_number
from afterbell.functions.text import identifier, trimmed, equals_trimmed
from afterbell.schemas import PRICE_COLUMNS

# The file dates to keep, or ``None`` for all of them.
DateFilter = Collection[date | None] | None

# Partition column for stored report files, derived from the date in the file name.
FILE_DAY = "file_day"

IS_EQUITY = equals_trimmed("series", EQUITY_SERIES)

_STRING_COLUMNS = (
    "mkt",
    "series",
    "symbol",
    "security",
    "security_name",
    "corp_ind",
    "sector",
)
_AMOUNT_COLUMNS = (
    "net_trdval",
    "market_cap",
    "mcap",
    "adjusted_pe",
    "new_price",
    "previous_price",
)
_COUNT_COLUMNS = ("net_trdqty", "trades", "quantity")
_COLUMN_PARSERS = {
    **dict.fromkeys(_STRING_COLUMNS, trimmed),
    **dict.fromkeys(PRICE_COLUMNS + _AMOUNT_COLUMNS, number),
    **dict.fromkeys(_COUNT_COLUMNS, whole_number),
}

# Above this many dates, matching a file name against each one costs more than parsing its date.
_MAX_PUSHDOWN_DAYS = 20


def cast_exprs(*columns: str) -> list[str]:
    """Return SQL expressions that cast raw columns to their types. Flags and IDs are unchanged."""
    return [
        f"{_COLUMN_PARSERS[name](name)} AS {name}" if name in _COLUMN_PARSERS else name
        for name in columns
    ]


def with_column_evaluated_once(df: DataFrame, name: str, expression: str) -> DataFrame:
    """Add or replace a column, evaluating its expensive expression only once per row.

    Catalyst inlines a projected expression into every filter and join that uses it. Generator
    output is never inlined, and filters on the other columns are still pushed down to the scan.
    """
    other_columns = [identifier(column) for column in df.columns if column != name]
    return df.selectExpr(*other_columns, f"explode(array({expression})) AS {name}")


def clean_key_column(df: DataFrame, key: str) -> DataFrame:
    """Trim the ``key`` column and drop the rows where it is blank."""
    return with_column_evaluated_once(df, key, trimmed(key)).filter(
        f"{key} IS NOT NULL"
    )


def can_push_down_dates(days: DateFilter) -> bool:
    """Return whether ``days`` is small enough to push down to the scan."""
    return days is not None and len(set(days)) <= _MAX_PUSHDOWN_DAYS


def with_file_date(
    df: DataFrame, name: str = "trade_date", days: DateFilter = None
) -> DataFrame:
    """Add the date parsed from ``file_name`` and drop the rows without one.

    If ``days`` is given, only those dates are kept and the scan skips the files of other dates.
    A ``None`` entry, such as the latest date of an empty table, matches nothing.
    """
    predicate = f"{name} IS NOT NULL"
    if days is not None:
        days = sorted(set(days) - {None})
        predicate = is_in_dates(name, days)
        if FILE_DAY in df.columns:
            df = df.filter(is_in_dates(FILE_DAY, days))
        elif can_push_down_dates(days):
            df = df.filter(may_match_dates("file_name", days))
    return with_column_evaluated_once(df, name, parse_file_date("file_name")).filter(
        predicate
    )


def aggregate_by(df: DataFrame, keys: Sequence[str], *aggregates: str) -> DataFrame:
    """Group by the columns ``keys`` and compute SQL ``aggregates``."""
    return df.groupBy(*keys).agg(*map(expr, aggregates))


def keep_latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: str = "row_id",
    count_as: str | None = None,
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the entire row with the highest ``order``, nulls included.

    ``order`` is a SQL expression that must be non-null and unique within a key. ``count_as`` names
    an extra column for the key's input row count. Partial aggregation means each task emits one
    row per key, however many duplicates it has.
    """
    value_fields = [field for field in df.schema if field.name not in keys]
    value_columns = [identifier(field.name) for field in value_fields]
    count_exprs = [f"count(*) AS {count_as}"] if count_as else []
    if not any(
        isinstance(field.dataType, StringType | ArrayType | StructType)
        for field in value_fields
    ):
        # Separate fixed-width columns allow a hash aggregate; a struct would force a sort aggregate.
        last_values = (f"max_by({name}, {order}) AS {name}" for name in value_columns)
        return aggregate_by(df, keys, *last_values, *count_exprs)
    last_row = f"max_by(struct({', '.join(value_columns)}), {order}) AS last_row"
    count_columns = [count_as] if count_as else []
    return aggregate_by(df, keys, last_row, *count_exprs).selectExpr(
        *keys, "last_row.*", *count_columns
    )
