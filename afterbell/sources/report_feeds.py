"""Build feeds from ingested reports, for runs that have no feed tables."""

from datetime import date

from pyspark.sql import DataFrame

from afterbell.operators.cleaning import keep_latest_per_key
from afterbell.operators.valuations import Valuations, get_market_caps, get_pe_ratios
from afterbell.schemas import (
    BREAKOUT_REPORT,
    MARKET_CAP_REPORT,
    MOVER_REPORT,
    PE_REPORT,
    AuxiliaryFeeds,
)
from afterbell.sources.landed import select_latest_reports, parse_valid_lines


def build_auxiliary_feeds(
    reports: DataFrame, tracked_indices: DataFrame
) -> AuxiliaryFeeds:
    """Build the auxiliary feeds from report lines. Date filters are pushed down ahead of parsing."""
    specs = (MARKET_CAP_REPORT, PE_REPORT, MOVER_REPORT, BREAKOUT_REPORT)
    return AuxiliaryFeeds(
        *(parse_valid_lines(reports, spec) for spec in specs), tracked_indices
    )


def valuations_in(reports: DataFrame, up_to: date = date.max) -> Valuations:
    """Read each folder's latest valid market-cap and P/E reports on or before ``up_to``.

    Selecting per folder keeps the companies of a market segment whose latest file is missing.
    """
    market_cap_lines, pe_lines = (
        parse_valid_lines(select_latest_reports(reports, spec, up_to), spec)
        for spec in (MARKET_CAP_REPORT, PE_REPORT)
    )

    def keep_latest_per_symbol(snapshots: DataFrame) -> DataFrame:
        return keep_latest_per_key(snapshots, ["symbol"], order="snapshot_date").drop(
            "snapshot_date"
        )

    return Valuations(
        keep_latest_per_symbol(get_market_caps(market_cap_lines)),
        keep_latest_per_symbol(get_pe_ratios(pe_lines)),
    )
