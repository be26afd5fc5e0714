"""A common format for raw price lines from the feed, archives or report files."""

from dataclasses import dataclass
from datetime import date
from typing import NamedTuple, Self

from pyspark.sql import DataFrame

from afterbell.operators.cleaning import with_file_date, aggregate_by
from afterbell.operators.upsert import ARCHIVE_REVISION, FEED_REVISION
from afterbell.schemas import PRICE_REPORT
from afterbell.sources import archives, csv_reports, landed


class DayWatermark(NamedTuple):
    """A source's row count and highest id for one day. Changes whenever that day gets new data."""

    size: int
    last_id: int


@dataclass(frozen=True)
class PriceSource:
    """Price ``lines``, the SQL expression for their ``revision``, and a watermark per trade date."""

    name: str
    lines: DataFrame
    revision: str
    marks: dict[date, DayWatermark]

    @classmethod
    def of_feed(cls, prices: DataFrame) -> Self:
        """Create a source from the price feed."""
        return cls("feed", prices, FEED_REVISION, _collect_watermarks(prices, "row_id"))

    @classmethod
    def of_members(cls, members: DataFrame) -> Self:
        """Create a source from the stored members of unpacked archives."""
        prices = landed.filter_by_report_type(members, PRICE_REPORT)
        lines = csv_reports.filter_valid_lines(archives.parse_price_lines(prices))
        return cls(
            "archives", lines, ARCHIVE_REVISION, _collect_watermarks(prices, "file_id")
        )

    @classmethod
    def of_reports(cls, reports: DataFrame, revision: str) -> Self:
        """Create a source from ingested reports, archived or standalone; later loads take precedence."""
        lines = landed.parse_valid_lines(reports, PRICE_REPORT)
        lines_with_id = lines.selectExpr(
            "*", "array_append(load_order, bigint(line_no)) AS row_id"
        )
        watermarks = _collect_watermarks(
            landed.filter_by_report_type(reports, PRICE_REPORT), "file_id"
        )
        return cls("reports", lines_with_id, revision, watermarks)


def _collect_watermarks(df: DataFrame, id_column: str) -> dict[date, DayWatermark]:
    file_stats = aggregate_by(
        df, ["file_name"], f"max({id_column}) AS last_id", "count(*) AS size"
    )
    daily_stats = aggregate_by(
        with_file_date(file_stats), ["trade_date"], "sum(size)", "max(last_id)"
    )
    return {day: DayWatermark(*watermark) for day, *watermark in daily_stats.collect()}
