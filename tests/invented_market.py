"""Small input tables for tests. All companies, prices and corrupt files are synthetic."""

import csv
import io
import random
import uuid
import zipfile
from datetime import date, datetime, time, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from afterbell.schemas import CSV_HEADER_BY_COLUMN, PRICE_COLUMNS, REPORTS, SCHEMAS

TRACKED_INDICES = [
    {"index_name": "Test Swing", "code": "swing_gauge", "kind": "volatility"},
    {"index_name": "Test 50", "code": "top_50", "kind": "headline"},
    {"index_name": "Test Banks", "code": "banks", "kind": "sector"},
    {"index_name": "Test Tech", "code": "tech", "kind": "sector"},
    {"index_name": "Test Ships", "code": "ships", "kind": "sector"},
]

_PADDING = (" ", "   ", "\t", "\xa0", " ", "　 ")
_EDGE_CASE_NUMBERS = (
    None,
    "",
    " ",
    "-",
    "NaN",
    "inf",
    "1e999",
    "1,234.50",
    "12d",
    "0x1p3",
    "0",
    "-3",
)
_EDGE_CASE_NUMBERS += (".5", "+7.", "1250E-2", "10.123456", "2e9", "123456789012345678")
_UNDATED_FILE_NAMES = (
    "Pd_latest.csv",
    "Pd310224.csv",
    "Pd010324 (1).csv",
    "Pd1T0324.csv",
    "2024-03-01",
)


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Write all input tables to ``folder`` and return its path. Omitted tables are empty."""
    for name in SCHEMAS:
        append_parquet_file(folder, name, tables.get(name, []))
    return str(folder)


def append_parquet_file(folder: Path | str, table_name: str, rows: list[dict]) -> None:
    """Append one Parquet file to an input table."""
    table_dir = Path(folder, f"{table_name}.parquet")
    table_dir.mkdir(parents=True, exist_ok=True)
    arrow_table = pa.Table.from_pylist(rows, to_arrow_schema(SCHEMAS[table_name]))
    pq.write_table(arrow_table, table_dir / f"{uuid.uuid4().hex}.parquet")


def make_delivery(
    prefix: str, day: date, delay: int = 0, long_year: bool = False
) -> dict:
    """Build the file name and arrival timestamp for a daily file."""
    return {
        "file_name": (
            f"{prefix}{day:%d%m%Y}.csv" if long_year else f"{prefix}{day:%d%m%y}.csv"
        ),
        "received_at": datetime.combine(day + timedelta(delay), time(18)),
    }


def make_stock_line(row_id: int, day: date, symbol: str, close, **others) -> dict:
    """Build a price feed row for an equity."""
    line = {
        "series": "EQ",
        "ind_sec": "N",
        "symbol": symbol,
        "security": f"{symbol} LTD",
    }
    price = None if close is None else str(close)
    return {
        "row_id": row_id,
        **make_delivery("Pd", day),
        **line,
        "close_price": price,
        **others,
    }


def make_index_line(
    row_id: int, day: date, name: str, prev_close, close, **others
) -> dict:
    """Build a price feed row for an index."""
    line = {
        "series": " ",
        "ind_sec": "Y",
        "security": name,
        "prev_cl_pr": str(prev_close),
    }
    return {
        "row_id": row_id,
        **make_delivery("Pd", day),
        **line,
        "close_price": str(close),
        **others,
    }


def make_file_row(
    file_id: int, file_name: str, folder: str = "main", **content
) -> dict:
    """Build a row for ``csv_files`` or ``zip_files``."""
    received_at = datetime(2025, 4, 1) + timedelta(minutes=file_id)
    metadata = {"file_id": file_id, "folder": folder, "file_name": file_name}
    return {**metadata, "received_at": received_at, **content}


def make_zip(*members: tuple[str, str | bytes]) -> bytes:
    """Build an uncompressed ZIP archive from (name, content) pairs."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(name, content)
    return buffer.getvalue()


def generate_dirty_market(seed: int) -> dict[str, list[dict]]:
    """Generate 14 months of data for a small exchange, with frequent, varied data quality issues."""
    return _DirtyMarketGenerator(seed).tables()


class _DirtyMarketGenerator:
    # Security name history per symbol. Shared names link OLD, MID and NEW to the same company.
    NAMES = {
        "ALPHA": ['ALPHA "A", SONS & CO'],
        "alpha": ["ALPHA LOWER\nSECOND LINE"],
        "FLAT": ["FLAT\\LINE LTD"],
        "HOT": ["HOT LTD"],
        "OLD": ["FIRST NAME"],
        "MID": ["FIRST NAME", "SECOND NAME"],
        "NEW": ["SECOND NAME", "THIRD NAME"],
        "RARE": ["RARE उद्योग"],
        "ÉTÉ": ["ÉTÉ 𝔸 LTD"],
    }

    def __init__(self, seed: int):
        self.chance = random.Random(seed)
        days = (date(2024, 1, 29) + timedelta(n) for n in range(428))
        self.days = [
            d
            for d in days
            if self.chance.random() < (0.96 if d.weekday() < 5 else 0.03)
        ]
        self.days = [
            day for day in self.days if not date(2024, 7, 3) < day < date(2024, 7, 17)
        ]
        self.levels = dict.fromkeys(
            [*self.NAMES, *(index["index_name"] for index in TRACKED_INDICES)], 50.0
        )

    def tables(self) -> dict[str, list[dict]]:
        export_days = [self.days[0] + timedelta(n) for n in range(-40, 3)]
        landing_days = [self.days[-1] + timedelta(n) for n in range(4)]
        index_names = [index["index_name"] for index in TRACKED_INDICES[:-1]]
        sectors = ("banks", "tech", "tech", "other", " ")
        return {
            "stored_stocks": self._numbered(
                self._export(export_days, "symbol", list(self.NAMES)[:6])
            ),
            "stored_indices": self._numbered(
                self._export(export_days, "security", index_names)
            ),
            "price_feed": self._numbered(self._feed("price_feed", self.days)),
            "mcap_feed": self._feed("mcap_feed", self.days[2::20]),
            "pe_feed": self._feed("pe_feed", self.days[5::25]),
            "mover_feed": self._feed("mover_feed", self.days[:6] + self.days[-4:]),
            "breakout_feed": self._feed(
                "breakout_feed", self.days[:6] + self.days[-30:]
            ),
            "short_sale_feed": self._feed("short_sale_feed", self.days[::15]),
            "csv_files": self._loose_files(landing_days),
            "zip_files": self._archives(landing_days),
            "sector_map": self._numbered(
                {
                    "symbol": self._key(symbol),
                    "sector": self._key(self.chance.choice(sectors)),
                }
                for symbol in [*self.NAMES, *self.NAMES]
            ),
            "tracked_indices": TRACKED_INDICES,
            "side_files": self._loose_files(landing_days),
        }

    def _key(self, text: str) -> str | None:
        padded = (
            self.chance.choice(_PADDING) + text + self.chance.choice(("", *_PADDING))
        )
        variants = (text, padded, text + "\xa0", None, " ")
        return self.chance.choices(variants, (85, 8, 4, 2, 1))[0]

    def _number(self, value: float, odd: float = 0.03, places: int = 2) -> str | None:
        if self.chance.random() < odd:
            return self.chance.choice(_EDGE_CASE_NUMBERS)
        padding = self.chance.choices(("", *_PADDING), (60, *[1] * len(_PADDING)), k=2)
        return f"{padding[0]}{value:.{places}f}{padding[1]}"

    def _prices(self, key: str) -> dict:
        prev_close = self.levels[key]
        change = 0 if key == "FLAT" else self.chance.randint(-4, 4) * 0.05
        close = self.levels[key] = 10.1 if key == "FLAT" else prev_close + change
        high = max(prev_close, close) + abs(change)
        low = min(prev_close, close)
        prices = dict(
            zip(PRICE_COLUMNS, (prev_close, close, prev_close, high, low, 52.0, 48.0))
        )
        formatted_prices = {name: self._number(value) for name, value in prices.items()}
        return {
            **formatted_prices,
            "close_price": self._number(close, odd=0.02 if key == "HOT" else 0.001),
        }

    def _name(self, symbol: str, day: date) -> str | None:
        return self._key(self.NAMES[symbol][-1 if day.year == 2025 else 0])

    def _price_feed(self, day: date):
        for symbol in [*self.NAMES, "HOT", "HOT", "HOT", "HOT"]:
            is_untraded = symbol == "RARE" and self.chance.random() < 0.9
            if is_untraded or (symbol == "OLD" and day.month == 3):
                continue
            yield {
                "mkt": "N",
                "series": self._key(
                    self.chance.choices(("EQ", "BE", "eq"), (96, 3, 1))[0]
                ),
                "symbol": self._key(symbol),
                "security": self._name(symbol, day),
                "ind_sec": self.chance.choices(("N", "Y", "N ", None), (94, 2, 2, 2))[
                    0
                ],
                "corp_ind": self.chance.choice((" ", " ", " XD")),
                "net_trdval": self._number(self.chance.uniform(1e3, 1e7)),
                "net_trdqty": self._number(
                    self.chance.randint(0, 9999), odd=0.01, places=0
                ),
                "trades": self._number(12, places=0),
                **self._prices(symbol),
            }
        for index in self.chance.sample(TRACKED_INDICES * 2, 7):
            series = self.chance.choices((" ", None, "\t", "EQ"), (90, 4, 4, 2))[0]
            name = index["index_name"]
            line = {"series": series, "ind_sec": "Y", "security": self._key(name)}
            yield {**line, **self._prices(name)}

    def _mcap_feed(self, day: date):
        for symbol in self.chance.sample([*self.NAMES] * 2, 14):
            yield {
                "symbol": self._key(symbol),
                "series": self._key(self.chance.choices(("EQ", "BE"), (9, 1))[0]),
                "security_name": self._name(symbol, day),
                "market_cap": self._number(
                    self.chance.choice((9e8, 1e9, 1e9, 2e10)), odd=0.2
                ),
            }

    def _pe_feed(self, _: date):
        for symbol in self.chance.sample([*self.NAMES] * 2, 12):
            pe_ratio = self._number(self.chance.uniform(-5, 40), odd=0.1)
            yield {"symbol": self._key(symbol), "adjusted_pe": pe_ratio}

    def _mover_feed(self, day: date):
        for symbol in self.chance.choices(list(self.NAMES), k=14):
            yield {
                "gain_loss": self.chance.choice(("G", "G", "L", "L", "G ", None)),
                "security": self._name(symbol, day),
                "close_price": self._number(5, odd=0.2),
                "prev_cl_pr": self._number(4),
            }

    def _breakout_feed(self, day: date):
        for symbol in self.chance.choices(list(self.NAMES), k=8):
            yield {
                "security": self._name(symbol, day),
                "new_price": self._number(5, odd=0.2),
                "previous_price": self._number(4),
                "new_status": self.chance.choice(("H", "H", "L", "L", "h", None)),
            }

    def _short_sale_feed(self, day: date):
        date_text = f"{day:%d-%b-%Y}"
        date_variants = (
            date_text,
            date_text,
            date_text.upper(),
            f" {date_text.lower()}",
            "31-Feb-2024",
            "1-Mar-2024",
        )
        for symbol in self.chance.choices(list(self.NAMES), k=12):
            yield {
                "security_name": self._name(symbol, day),
                "symbol_name": self._key(symbol),
                "trade_date": self.chance.choice(date_variants),
                "quantity": self._number(self.chance.randint(0, 2), odd=0.2, places=0),
            }

    def _lines(self, feed: str, day: date) -> list[dict]:
        return list(getattr(self, f"_{feed}")(day))

    def _feed(self, feed: str, days: list[date]) -> list[dict]:
        prefix, rows = REPORTS[feed].prefix.title(), []
        for day in days:
            lines = self._lines(feed, day)
            rows += [{**line, **make_delivery(prefix, day)} for line in lines]
            if self.chance.random() < 0.1 or day in (days[1], days[-4]):
                delay = (days[-1] - day).days if day.day % 2 else 1
                redelivery = make_delivery(prefix.lower(), day, delay, long_year=True)
                rows += [
                    {**line, **redelivery, "close_price": self._number(50)}
                    for line in lines[::3]
                ]
        rows += [
            {**rows[n], "file_name": name} for n, name in enumerate(_UNDATED_FILE_NAMES)
        ]
        return sorted(rows, key=lambda row: row["received_at"])

    def _export(self, days: list[date], key_column: str, names: list[str]):
        for day in days + days[-5:]:
            for name in names:
                valid_dates = (f"{day}", f"{day:%d-%m-%Y}", f" {day}\t")
                date_variants = (*valid_dates, "2024-02-30", "2024-1-5", None)
                yield {
                    "date_text": self.chance.choices(
                        date_variants, (50, 40, 5, 1, 1, 1)
                    )[0],
                    "security": (
                        self._name(name, day) if key_column == "symbol" else None
                    ),
                    key_column: self._key(name),
                    **{
                        column: self._number(7)
                        for column in ("adjusted_pe", "mcap", "net_trdval")
                    },
                    **self._prices(name),
                }

    def _numbered(self, rows) -> list[dict]:
        rows_with_ids = [{**row, "row_id": 3 * i} for i, row in enumerate(rows)]
        self.chance.shuffle(rows_with_ids)
        return rows_with_ids

    def _csv(self, feed: str, day: date) -> str:
        columns = [*REPORTS[feed].columns, "remark"]
        self.chance.shuffle(columns)
        if self.chance.random() < 0.3:
            columns.pop()
        buffer = io.StringIO()
        line_ending = self.chance.choice(("\n", "\r\n"))
        quoting = self.chance.choice((csv.QUOTE_MINIMAL, csv.QUOTE_ALL))
        writer = csv.writer(buffer, lineterminator=line_ending, quoting=quoting)
        header_uses_spaces = feed in ("mcap_feed", "pe_feed", "short_sale_feed")
        headers = (
            CSV_HEADER_BY_COLUMN.get(name, name).replace(
                "_", " " if header_uses_spaces else "_"
            )
            for name in columns
        )
        writer.writerow(f" {name.upper()}\xa0" for name in headers)
        for line in self._lines(feed, day):
            fields = [(line.get(name) or "").replace("\n", " ") for name in columns]
            variants = (fields, fields[:-2], [*fields, "x"])
            writer.writerow(self.chance.choices(variants, (8, 1, 1))[0])
        buffer.write(f'{line_ending}"never closed,1{line_ending}')
        return self.chance.choice(("", "﻿")) + buffer.getvalue()

    def _report(self, feed: str, day: date) -> tuple[str, str]:
        long_year = self.chance.random() < 0.5
        name = make_delivery(REPORTS[feed].prefix, day, long_year=long_year)[
            "file_name"
        ]
        return self.chance.choice((name, name.upper(), name.title())), self._csv(
            feed, day
        )

    def _loose_files(self, days: list[date]) -> list[dict]:
        files = [
            (folder, *self._report(feed, day))
            for folder in ("north", "south", "west")
            for day in [*days, days[-1]]
            for feed in REPORTS
            if self.chance.random() < 0.7 and (folder, feed) != ("west", "pe_feed")
        ]
        for body in (
            None,
            "",
            "﻿",
            "\n1,2",
            "<html>Try later</html>",
            "SYMBOL,SERIES\r\n",
        ):
            files += [
                ("east", f"{prefix}{days[0]:%d%m%y}.csv", body)
                for prefix in ("Pd", "Gl")
            ]
        files += [
            ("north", name, self._csv("price_feed", days[0]))
            for name in _UNDATED_FILE_NAMES
        ]
        self.chance.shuffle(files)
        return [
            make_file_row(file_id, name, folder, body=body)
            for file_id, (folder, name, body) in enumerate(files)
        ]

    def _archives(self, days: list[date]) -> list[dict]:
        feeds = ("mover_feed", "price_feed", "breakout_feed", "mcap_feed")
        archives = [
            (
                day,
                make_zip(
                    ("help.txt", b"\xff"), *(self._report(feed, day) for feed in feeds)
                ),
            )
            for day in [*self.days[-3:], *days, days[1]]
        ]
        valid_zip = archives[0][1]
        corrupt_zips = (
            None,
            b"<html>",
            valid_zip[:-40],
            valid_zip.replace(b"HOT", b"NOT", 1),
        )
        corrupt_zips += (
            make_zip(self._report("price_feed", days[0]), ("gl.csv", b"\xff\xfe")),
        )
        archives += [(days[-1] + timedelta(1), content) for content in corrupt_zips]
        archives += [
            (days[0], make_zip()),
            (days[0], make_zip(("pdnotes.txt", "no\r\n\r\ndate"))),
        ]
        self.chance.shuffle(archives)
        return [
            make_file_row(file_id, f"PR{day:%d%m%y}.zip", content=content)
            for file_id, (day, content) in enumerate(archives)
        ]
