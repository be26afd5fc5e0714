"""Schemas for the input tables and report files. Report values are kept as raw strings."""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import (
    BinaryType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

# The seven price columns of a bar, in published column order.
PRICE_COLUMNS = (
    "prev_cl_pr",
    "close_price",
    "open_price",
    "high_price",
    "low_price",
    "hi_52_wk",
    "lo_52_wk",
)

# Price columns for a single trading session, in price file order.
DAILY_PRICE_COLUMNS = (
    "prev_cl_pr",
    "open_price",
    "high_price",
    "low_price",
    "close_price",
)

# Stock columns sourced from the price feed; valuations come from other feeds.
BAR_VALUE_COLUMNS = ("security", *PRICE_COLUMNS, "net_trdval")

# Value columns of the stock table for each symbol and date, excluding moving averages.
STOCK_VALUE_COLUMNS = ("security", *PRICE_COLUMNS, "adjusted_pe", "mcap", "net_trdval")


@dataclass(frozen=True)
class ReportSpec:
    """The file name prefix, columns and required columns of a report type."""

    prefix: str
    columns: tuple[str, ...]
    required: tuple[str, ...]


PRICE_REPORT = ReportSpec(
    prefix="pd",
    columns=(
        "mkt",
        "series",
        "symbol",
        "security",
        "prev_cl_pr",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
        "net_trdval",
        "net_trdqty",
        "ind_sec",
        "corp_ind",
        "trades",
        "hi_52_wk",
        "lo_52_wk",
    ),
    required=("series", "symbol", "security", "close_price"),
)
MARKET_CAP_REPORT = ReportSpec(
    prefix="mcap",
    columns=(
        "trade_date",
        "symbol",
        "series",
        "security_name",
        "category",
        "last_trade_date",
        "face_value",
        "issue_size",
        "close_price",
        "market_cap",
    ),
    required=("symbol", "series", "market_cap"),
)
PE_REPORT = ReportSpec(
    prefix="pe",
    columns=("symbol", "adjusted_pe"),
    required=("symbol", "adjusted_pe"),
)
MOVER_REPORT = ReportSpec(
    prefix="gl",
    columns=("gain_loss", "security", "close_price", "prev_cl_pr"),
    required=("gain_loss", "security"),
)
BREAKOUT_REPORT = ReportSpec(
    prefix="hl",
    columns=("security", "new_price", "previous_price", "new_status"),
    required=("security",),
)
SHORT_SALE_REPORT = ReportSpec(
    prefix="shortselling",
    columns=("security_name", "symbol_name", "trade_date", "quantity"),
    required=("symbol_name", "trade_date", "quantity"),
)

# Maps each feed table to its source report.
REPORTS = {
    "price_feed": PRICE_REPORT,
    "mcap_feed": MARKET_CAP_REPORT,
    "pe_feed": PE_REPORT,
    "mover_feed": MOVER_REPORT,
    "breakout_feed": BREAKOUT_REPORT,
    "short_sale_feed": SHORT_SALE_REPORT,
}

# Normalised CSV headers that differ from their column names.
CSV_HEADER_BY_COLUMN = {
    "market_cap": "market_cap(rs.)",
    "adjusted_pe": "adjusted_p/e",
    "new_price": "new",
    "previous_price": "previous",
}

_COLUMN_TYPES = {
    "row_id": LongType(),
    "file_id": LongType(),
    "received_at": TimestampNTZType(),
    "content": BinaryType(),
}
_DELIVERY_COLUMNS = ("file_name", "received_at")


def _build_schema(*columns: str) -> StructType:
    return StructType(
        [StructField(name, _COLUMN_TYPES.get(name, StringType())) for name in columns]
    )


SCHEMAS = {
    "price_feed": _build_schema("row_id", *_DELIVERY_COLUMNS, *PRICE_REPORT.columns),
    "mcap_feed": _build_schema(*_DELIVERY_COLUMNS, *MARKET_CAP_REPORT.columns),
    "pe_feed": _build_schema(*_DELIVERY_COLUMNS, *PE_REPORT.columns),
    "mover_feed": _build_schema(*_DELIVERY_COLUMNS, *MOVER_REPORT.columns),
    "breakout_feed": _build_schema(*_DELIVERY_COLUMNS, *BREAKOUT_REPORT.columns),
    "short_sale_feed": _build_schema(*_DELIVERY_COLUMNS, *SHORT_SALE_REPORT.columns),
    "csv_files": _build_schema("file_id", "folder", *_DELIVERY_COLUMNS, "body"),
    "side_files": _build_schema("file_id", "folder", *_DELIVERY_COLUMNS, "body"),
    "zip_files": _build_schema("file_id", "folder", *_DELIVERY_COLUMNS, "content"),
    "stored_stocks": _build_schema(
        "row_id", "date_text", "symbol", *STOCK_VALUE_COLUMNS
    ),
    "stored_indices": _build_schema("row_id", "date_text", "security", *PRICE_COLUMNS),
    "sector_map": _build_schema("row_id", "symbol", "sector"),
    "tracked_indices": _build_schema("index_name", "code", "kind"),
}


class AuxiliaryFeeds(NamedTuple):
    """The inputs that the dashboard tables need in addition to the price feed."""

    caps: DataFrame
    ratios: DataFrame
    movers: DataFrame
    breakouts: DataFrame
    tracked: DataFrame


# Source tables for the fields of ``AuxiliaryFeeds``.
AUXILIARY_FEEDS = (
    "mcap_feed",
    "pe_feed",
    "mover_feed",
    "breakout_feed",
    "tracked_indices",
)
