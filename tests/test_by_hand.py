"""Test jobs against hand-calculated results on a synthetic market with four trading sessions.

The data covers these edge cases: A and B tie on today's change and range; B and C tie on market
cap; B previously used C's security name; GONE is delisted; March 29 is a Saturday session; and
today (March 31) has no matching day in the previous month.
"""

from datetime import date

import pytest

from afterbell.cli import discover_jobs
from tests.comparing import assert_same_rows
from tests.invented_market import (
    TRACKED_INDICES,
    make_delivery,
    make_index_line,
    make_file_row,
    make_stock_line,
    write_tables,
)

FEB28, MAR24, MAR29, TODAY = date(2025, 2, 28), *(
    date(2025, 3, day) for day in (24, 29, 31)
)
MAR9, MAR10, MAR28, MAR30 = (date(2025, 3, day) for day in (9, 10, 28, 30))
_ = None


def build_price_records() -> list[dict]:
    def make_stock(
        day: date, symbol: str, prev_close: int, close, **extra_fields
    ) -> dict:
        values = {name: str(value) for name, value in extra_fields.items()}
        return make_stock_line(
            0, day, symbol, close, prev_cl_pr=str(prev_close), **values
        )

    range_52_week = {"hi_52_wk": 30, "lo_52_wk": 10}
    session_stats = {
        "high_price": 30,
        "low_price": 20,
        "net_trdval": 5000,
        "net_trdqty": 200,
    }
    records = [
        make_stock(FEB28, "A", 10, 10),
        make_stock(MAR24, "A", 10, 20, net_trdqty=300),
        make_stock(MAR29, "A", 20, 20),
        make_stock(TODAY, "A", 20, 24),
        make_stock(TODAY, "A", 20, 25, **session_stats, **range_52_week)
        | make_delivery("Pd", TODAY, delay=1),
        make_stock(FEB28, "A", 10, "10.0", net_trdqty=100)
        | make_delivery("Pd", FEB28, delay=32),
        make_stock(TODAY, "A", 1, 1) | {"file_name": "Pd_latest.csv"},
        make_stock(FEB28, "B", 2, 4, security="SHARED"),
        make_stock(
            TODAY,
            "B",
            8,
            10,
            high_price=12,
            low_price=8,
            net_trdval="-",
            corp_ind=" XD",
        ),
        make_stock(MAR24, "C", 5, 5, security="SHARED"),
        make_stock(
            TODAY,
            "C",
            5,
            4,
            security=" SHARED",
            high_price=4,
            low_price=4,
            net_trdval=40,
        ),
        make_stock(FEB28, "GONE", 0, 7),
        make_index_line(0, FEB28, "Test 50", 100, 100),
        make_index_line(0, MAR24, "Test 50", 100, 150),
        make_index_line(0, MAR29, "Test 50", 150, 150),
        make_index_line(0, TODAY, "Test 50", 160, 180),
        make_index_line(0, FEB28, "Test Banks", 50, 40),
        make_index_line(0, MAR24, "Test Banks", 40, 50),
        make_index_line(
            0, TODAY, "Test Banks", 50, 60, high_price="66", low_price="54"
        ),
        make_index_line(
            0, TODAY, "Test Tech", 100, 120, high_price="132", low_price="108"
        ),
        make_index_line(0, MAR24, "Test Swing", 10, 12),
    ]
    return [record | {"row_id": row_id} for row_id, record in enumerate(records)]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    def make_report(
        prefix: str, day: date, columns: str, *rows: str, **common_fields
    ) -> list[dict]:
        records = (dict(zip(columns.split(","), row.split(","))) for row in rows)
        return [
            make_delivery(prefix, day) | common_fields | record for record in records
        ]

    mcap_columns = "symbol,market_cap"
    sectors = zip("AABC", ("tech", "banks", "banks ", "tech"))
    movers = ("G,A LTD", "G, A LTD ", "L,B LTD", "L,SHARED", "G,a ltd", "g,A LTD")
    breakouts = ("H,A LTD", "H, A LTD", "L,A LTD", "H,B LTD", "h,SHARED")
    short_sales = (
        "A,31-Mar-2025,30",
        "A,31-Mar-2025,30",
        "A,31-Mar-2025,20",
        "Z,31-MAR-2025,5",
    )
    return write_tables(
        tmp_path_factory.mktemp("by_hand"),
        price_feed=build_price_records(),
        mcap_feed=make_report(
            "mcap", FEB28, mcap_columns, "A,100", "B,300", "GONE,200", series="EQ"
        )
        + make_report(
            "mcap",
            TODAY,
            mcap_columns,
            "A,300",
            "A,250",
            "B,100",
            "C,100",
            "NEVER,-",
            series="EQ",
        ),
        pe_feed=make_report(
            "PE_", MAR24, "symbol,adjusted_pe", "A,10", "B,20", "B,5", "C,-3"
        ),
        mover_feed=make_report("Gl", TODAY, "gain_loss,security", *movers),
        breakout_feed=make_report("HL", TODAY, "new_status,security", *breakouts),
        short_sale_feed=make_report(
            "shortselling_", TODAY, "symbol_name,trade_date,quantity", *short_sales
        ),
        sector_map=[
            {"row_id": n, "symbol": symbol, "sector": sector}
            for n, (symbol, sector) in enumerate(sectors)
        ],
        stored_stocks=[{"row_id": 1, "date_text": "2024-01-01", "symbol": "B"}],
        tracked_indices=TRACKED_INDICES,
        csv_files=[
            make_file_row(
                1, "pd02042025.csv", body='﻿" Symbol",Close Price\r\n\r\nA,2'
            ),
            make_file_row(2, "Pd020425.csv", body="SYMBOL,CLOSE_PRICE\nA,3"),
            make_file_row(3, "Pd010425.csv", body="CLOSE_PRICE,SYMBOL\n1,A"),
        ],
    )


def make_job_case(job: str, *expected_rows: tuple, where: str = "true", **options):
    return pytest.param(job, options, where, list(expected_rows), id=job)


DASHBOARD_CASES = [
    make_job_case(
        "market_dashboard",
        (FEB28, 2, 1, 0, 0, _, "B", _),
        (MAR24, 1, 1, 0, 1, _, "A", _),
        (MAR29, 1, 0, 0, 0, _, _, _),
        (TODAY, 2, 2, 0, 2, 5000.0, "A", _),
        universe_size=2,
        lengths=[2],
    ),
    make_job_case(
        "sector_dashboard",
        ("banks", "Test Banks", 60.0, 0.2, 0.2, 2, 2, 0, 400.0, 15.0),
        ("tech", "Test Tech", 120.0, 0.2, 0.2, 1, 0, 1, 100.0, _),
        ("ships", "Test Ships", _, _, _, 0, 0, 0, _, _),
    ),
    make_job_case(
        "stock_dashboard",
        ("A", 1, TODAY, "A LTD", 25.0, 300.0, 10.0, 0.75, 0.25, 0.25, 1.5, _, _),
        ("B", 2, TODAY, "B LTD", 10.0, 100.0, 20.0, _, 0.25, 1.5, 1.5, _, _),
        universe_size=2,
    ),
]

MARKET_CASES = [
    make_job_case(
        "ema_breadth",
        *((day, 0, 0, _) for day in (FEB28, MAR24)),
        *((day, 1, 1, 1.0) for day in (MAR29, TODAY)),
        lengths=[3],
    ),
    make_job_case(
        "market_traded_value",
        (FEB28, 3, 0, _, 100),
        (MAR24, 2, 0, _, 300),
        (MAR29, 1, 0, _, _),
        (TODAY, 3, 2, 5040.0, 200),
    ),
    make_job_case("daily_range_extremes", (TODAY, 3, "A", 0.4, "C", 0.0)),
    make_job_case("breakout_counts", (TODAY, 2, 1, 1)),
]

INDEX_CASES = [
    make_job_case(
        "index_overview",
        ("Test 50", TODAY, "headline", 180.0, 20.0, 0.125),
        ("Test Banks", TODAY, "sector", 60.0, 10.0, 0.2),
        ("Test Tech", TODAY, "sector", 120.0, 20.0, 0.2),
    ),
    make_job_case(
        "headline_index_trend",
        (FEB28, "Test 50", 100.0, 0.0, _),
        (MAR24, "Test 50", 150.0, 0.5, 125.0),
        (MAR29, "Test 50", 150.0, 0.0, 150.0),
        (TODAY, "Test 50", 180.0, 0.125, 165.0),
        lengths=[2],
    ),
    make_job_case(
        "volatility_index_summary", (MAR24, "Test Swing", 12.0, 2.0, 0.2, False)
    ),
    make_job_case(
        "sector_returns",
        ("Test Banks", TODAY, 60.0, 0.2, 0.2, 0.5, _),
        ("Test Tech", TODAY, 120.0, 0.2, _, _, _),
    ),
    make_job_case(
        "sector_volatility_ranking",
        (TODAY, "Test Banks", 0.2, 1),
        (TODAY, "Test Tech", 0.2, 1),
    ),
    make_job_case(
        "best_worst_sector",
        (FEB28, "Test Banks", -0.2, "Test Banks", -0.2),
        (MAR24, "Test Banks", 0.25, "Test Banks", 0.25),
        (TODAY, "Test Banks", 0.2, "Test Banks", 0.2),
    ),
]

SECTOR_CASES = [
    make_job_case("sector_pe", (MAR24, "banks", 2, 15.0)),
    make_job_case(
        "sector_breadth",
        (FEB28, "banks", 2, 1, 0, 0, 0, _),
        (MAR24, "banks", 1, 1, 0, 1, 1, 1.0),
        (MAR24, "tech", 1, 0, 0, 0, 0, _),
        (MAR29, "banks", 1, 0, 0, 1, 0, 0.0),
        (TODAY, "banks", 2, 2, 0, 2, 2, 1.0),
        (TODAY, "tech", 1, 0, 1, 1, 0, 0.0),
        length=2,
    ),
    make_job_case(
        "cap_weighted_sector_change",
        (FEB28, "banks", 2, 400.0, 0.75, 0.5),
        (MAR24, "banks", 1, 100.0, 1.0, 1.0),
        (MAR29, "banks", 1, 100.0, 0.0, 0.0),
        (TODAY, "banks", 2, 400.0, 0.25, 0.25),
        (TODAY, "tech", 1, 100.0, -0.2, -0.2),
    ),
]

STOCK_CASES = [
    make_job_case(
        "stock_snapshot",
        ("A", TODAY, "A LTD", 25.0, 10.0, 300.0, 0),
        ("B", TODAY, "B LTD", 10.0, 20.0, 100.0, 0),
        ("C", TODAY, "SHARED", 4.0, -3.0, 100.0, 0),
        ("GONE", FEB28, "GONE LTD", 7.0, _, _, 31),
    ),
    make_job_case(
        "fundamentals_as_of",
        (FEB28, "B", 4.0, FEB28, 300.0, _, _),
        (MAR24, "C", 5.0, FEB28, _, MAR24, -3.0),
        (TODAY, "B", 10.0, TODAY, 100.0, MAR24, 20.0),
        (TODAY, "C", 4.0, TODAY, 100.0, MAR24, -3.0),
        where="symbol IN ('B', 'C')",
    ),
    make_job_case(
        "short_sale_share",
        ("A", TODAY, 50, 200, 0.25, 1250.0),
        ("Z", TODAY, 5, _, _, _),
    ),
    make_job_case("stock_market_beta", ("A", "Test 50", 4, 2.0, 0.0, 1.0), min_pairs=3),
    make_job_case(
        "refresh_averages_after_corrections",
        (FEB28, "A", 10.0, True, _),
        (MAR24, "A", 20.0, False, 15.0),
        (TODAY, "A", 25.0, True, 22.5),
        lengths=[2],
    ),
    make_job_case(
        "volume_trend",
        (FEB28, "A", 100, _, _),
        (MAR24, "A", 300, 200.0, 1.5),
        (MAR29, "A", _, _, _),
        (TODAY, "A", 200, _, _),
        where="symbol = 'A'",
        length=2,
    ),
]

COMPANY_CASES = [
    make_job_case(
        "top_market_cap_universe",
        (1, "A", 300.0, True, False),
        (2, "B", 100.0, True, True),
        (3, "C", 100.0, True, False),
        (4, "NEVER", _, False, False),
    ),
    make_job_case(
        "build_stock_metadata",
        ("A", _, "banks", 300.0, "large"),
        ("B", _, "banks", 100.0, "mid"),
        ("C", _, "tech", 100.0, "small"),
        ("NEVER", _, _, _, _),
        last_large_rank=1,
        last_mid_rank=2,
    ),
    make_job_case(
        "universe_turnover",
        (TODAY, "A", "entered", 1, 3),
        (TODAY, "GONE", "left", _, 2),
        universe_size=2,
    ),
    make_job_case(
        "security_name_spans",
        ("A", "A LTD", FEB28, TODAY, 4, 1),
        ("B", "SHARED", FEB28, FEB28, 1, 2),
        ("B", "B LTD", TODAY, TODAY, 1, 1),
        ("C", "SHARED", MAR24, TODAY, 2, 2),
        ("GONE", "GONE LTD", FEB28, FEB28, 1, 1),
    ),
    make_job_case(
        "company_lineage",
        ("A", "A", 1, "A"),
        ("B", "B", 2, "B"),
        ("C", "B", 2, "B"),
        ("GONE", "GONE", 1, "GONE"),
    ),
]

CALENDAR_CASES = [
    make_job_case(
        "trading_calendar",
        (MAR28, "unavailable", 0, 0),
        (MAR29, "weekend", 2, 1),
        (MAR30, "weekend", 0, 0),
        (TODAY, "trading", 7, 2),
        where=f"calendar_date >= '{MAR28}'",
    ),
    make_job_case(
        "resolve_trading_day",
        (MAR9, FEB28, 9, "PR280225.zip", "PR28022025.zip"),
        (MAR10, _, _, _, _),
        (MAR30, MAR24, 6, "PR240325.zip", "PR24032025.zip"),
        where=f"request_date IN ('{MAR9}', '{MAR10}', '{MAR30}')",
    ),
    make_job_case(
        "calendar_day_closes",
        ("A", MAR9, FEB28, 10.0),
        ("A", MAR10, _, _),
        ("A", MAR30, MAR24, 20.0),
        where=f"symbol = 'A' AND calendar_date IN ('{MAR9}', '{MAR10}', '{MAR30}')",
    ),
    make_job_case(
        "missing_session_gaps", ("B", MAR24, MAR29, 2), ("C", MAR29, MAR29, 1)
    ),
]

AUDIT_CASES = [
    make_job_case(
        "stage_row_counts",
        ("stocks", 21, 20, 11, 9),
        ("indices", 21, 20, 9, 9),
        ("mcap", 8, 8, 8, 7),
        ("pe", 4, 4, 4, 3),
        ("movers", 6, 6, 5, 4),
        ("breakouts", 5, 5, 5, 3),
    ),
    make_job_case(
        "numeric_coercion_audit",
        ("Pd310325.csv", "net_trdval", 4, 2, 1, 40.0, 5000.0),
        where="file_name = 'Pd310325.csv' AND column_name = 'net_trdval'",
    ),
    make_job_case("price_restatements", (TODAY, "A", 2, 2, 24.0, 25.0, 1)),
    make_job_case("previous_close_breaks", (TODAY, "B", FEB28, 4.0, 8.0, 2.0, "XD")),
    make_job_case("movers_coverage_audit", (TODAY, 5, 3, 4), universe_size=2),
    make_job_case(
        "reconcile_movers",
        (TODAY, "A LTD", "G", 1, "A", "agrees"),
        (TODAY, "B LTD", "L", 1, "B", "disagrees"),
        (TODAY, "SHARED", "L", 1, "C", "agrees"),
        (TODAY, "a ltd", "G", 0, _, "unmatched"),
    ),
    make_job_case(
        "read_latest_price_day",
        ("main", 3, 1, "02-04-2025", _, "A", _, _, _, _, _, 2.0, _),
    ),
    make_job_case(
        "header_layouts",
        ("pd", "symbol,close_price", 2, 1, date(2025, 4, 2), date(2025, 4, 2)),
        ("pd", "close_price,symbol", 1, 1, date(2025, 4, 1), date(2025, 4, 1)),
    ),
]


@pytest.mark.parametrize(
    ("job", "options", "where", "expected"),
    DASHBOARD_CASES
    + MARKET_CASES
    + INDEX_CASES
    + SECTOR_CASES
    + STOCK_CASES
    + COMPANY_CASES
    + CALENDAR_CASES
    + AUDIT_CASES,
)
def test_job_output_matches_hand_calculated_rows(
    spark, data_dir, job, options, where, expected
):
    assert_same_rows(
        discover_jobs()[job](spark, data_dir, **options).filter(where), expected
    )
