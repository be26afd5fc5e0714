"""Pure-Python reference parsers for exchange files, used to verify the Spark implementation."""

import csv
import io
import math
import re
import zipfile
import zlib
from datetime import date

from afterbell.schemas import CSV_HEADER_BY_COLUMN, REPORTS


def trimmed(text: str | None) -> str | None:
    # Python treats the four separator control characters as whitespace; Unicode does not.
    return re.sub(r"^[^\S\x1c-\x1f]+|[^\S\x1c-\x1f]+\Z", "", text or "") or None


def number(text: str | None) -> float | None:
    text = trimmed(text) or ""
    is_number = re.fullmatch(r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?", text, re.ASCII)
    return float(text) if is_number and math.isfinite(float(text)) else None


def whole_number(text: str | None) -> int | None:
    text = trimmed(text) or ""
    return int(text) if re.fullmatch(r"[+-]?\d{1,18}", text, re.ASCII) else None


def file_date(file_name: str) -> date | None:
    match = re.fullmatch(
        r"[a-z_]+(\d\d)(\d\d)(\d\d|\d{4})\.(csv|zip)", file_name, re.ASCII | re.I
    )
    if match is None:
        return None
    year = int(match[3]) + (2000 if len(match[3]) == 2 else 0)
    try:
        return date(year, int(match[2]), int(match[1]))
    except ValueError:
        return None


def parse_header(
    body: str | None, space_replacement: str = "_", strict: bool = False
) -> list[str]:
    header_line = re.split(r"\r?\n", (body or "").removeprefix("\ufeff"))[0]
    names = next(csv.reader([header_line], strict=strict))
    return [
        (trimmed(name) or "").lower().replace(" ", space_replacement) for name in names
    ]


def data_lines(
    body: str | None, space_replacement: str = "_"
) -> dict[int, dict[str, str | None]]:
    """Parse well-formed CSV lines into ``{line number: {normalised column name: value}}``."""
    header = parse_header(body, space_replacement)
    records = {}
    for line_no, line in enumerate(re.split(r"\r?\n", body or "")[1:], start=2):
        try:
            fields = next(csv.reader([line], strict=True))
        except csv.Error:
            continue
        if 0 < len(fields) <= len(header):
            fields += [""] * (len(header) - len(fields))
            records[line_no] = {
                name: fields[header.index(name)] or None for name in header
            }
    return records


def extract_report_members(content: bytes | None) -> list[tuple[int, str, str]] | None:
    """Return (member number, file name, text) per report, or ``None`` for an unreadable archive."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content))
        return [
            (index + 1, member.filename, archive.read(member).decode())
            for index, member in enumerate(archive.infolist())
            if re.match("pd|gl|hl|mc", member.filename, re.I)
        ]
    except (zipfile.BadZipFile, zlib.error, UnicodeDecodeError):
        return None


def collect_valid_reports(tables: dict[str, list[dict]]) -> list[dict]:
    """Return the valid archived and standalone reports in ``tables``, in load order."""
    reports = []
    for source in ("zip_files", "csv_files", "side_files"):
        for file in sorted(tables.get(source, []), key=lambda file: file["file_id"]):
            standalone = [(0, file["file_name"], file.get("body"))]
            members = (
                extract_report_members(file["content"])
                if "content" in file
                else standalone
            )
            for member_no, file_name, body in members or []:
                if feed := _detect_feed(file_name, body):
                    report_fields = {
                        "member_no": member_no,
                        "file_name": file_name,
                        "body": body,
                        "feed": feed,
                    }
                    reports.append({**file, **report_fields, "source": source})
    return sorted(reports, key=lambda report: report["received_at"])


def _detect_feed(file_name: str, body: str | None) -> str | None:
    try:
        header = parse_header(body, strict=True)
    except csv.Error:
        return None
    for feed, spec in REPORTS.items():
        has_required_columns = all(
            CSV_HEADER_BY_COLUMN.get(column, column) in header
            for column in spec.required
        )
        if (
            file_name.lower().startswith(spec.prefix)
            and file_date(file_name)
            and has_required_columns
        ):
            return feed
    return None


def parse_archived_price_lines(
    archives: list[dict],
) -> list[tuple[int, int, int, date, dict]]:
    """Return valid price lines in load order as (file_id, member_no, line_no, date, fields)."""
    return [
        (archive["file_id"], member_no, line_no, file_date(file_name), record)
        for archive in sorted(archives, key=lambda archive: archive["file_id"])
        for member_no, file_name, body in extract_report_members(archive["content"])
        or []
        if file_name.lower().startswith("pd") and file_date(file_name)
        for line_no, record in data_lines(body).items()
    ]


def expected_raw_prices(archives: list[dict]) -> list[tuple]:
    """Return the typed rows that ingesting ``archives`` should append to the raw price table."""
    string_columns = ("series", "symbol", "security")
    price_columns = (
        "prev_cl_pr",
        "open_price",
        "high_price",
        "low_price",
        "close_price",
    )
    return [
        (
            *keys,
            *(trimmed(record.get(c)) for c in string_columns),
            *(number(record.get(c)) for c in price_columns),
        )
        for *keys, record in parse_archived_price_lines(archives)
    ]
