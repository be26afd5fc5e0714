"""Extract daily ZIP archives on the executors. Each row holds one archive in ``content``."""

import codecs
import io
import sys
import zipfile
from collections.abc import Iterator
from functools import partial

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame

from afterbell.runtime import spread
from afterbell.schemas import PRICE_REPORT
from afterbell.sources import csv_reports

# File name prefixes of the members to extract: prices, movers, breakouts and market caps.
MEMBER_PREFIXES = ("pd", "gl", "hl", "mc")

# Quarantine reason for an archive that cannot be unpacked.
UNREADABLE_REASON = "unreadable_archive"

_CHUNK_BYTES = 4 << 20
_OUTPUT_BATCH_CHARACTERS = 32 << 20

# Pickle this module's functions by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def unpack_archives(archives: DataFrame) -> DataFrame:
    """Extract the report members of each archive in the format of landed CSV files.

    ``file_name`` and ``body`` describe the member, and ``member_no`` is its position in archive
    ``file_id``. Large members are split into chunks at line boundaries. Each chunk repeats the
    header and stores the number of preceding data lines in ``line_offset``. To prevent partial
    loads, an archive with any unreadable report yields only one row, with ``member_no`` 0 and the
    error in ``failure``.
    """
    partitioned_df = spread(archives, "file_id").selectExpr(
        "file_id", "folder", "file_name AS archive_name", "received_at", "content"
    )
    return partitioned_df.mapInArrow(
        _unpack_batches,
        "file_id bigint, folder string, archive_name string, received_at timestamp_ntz, "
        "member_no int, file_name string, line_offset int, body string, failure string",
    )


def get_unreadable_archives(members: DataFrame) -> DataFrame:
    """Return quarantine records for the archives that could not be unpacked."""
    failed_df = members.filter("failure IS NOT NULL").selectExpr(
        "file_id", "archive_name AS file_name", "failure"
    )
    return csv_reports.to_quarantine_records(
        failed_df, reason=f"'{UNREADABLE_REASON}'", detail="failure"
    )


def get_quarantine_records(members: DataFrame) -> DataFrame:
    """Return quarantine records for unreadable archives and for malformed price lines."""
    return get_unreadable_archives(members).unionByName(
        csv_reports.get_malformed_records(parse_price_lines(members))
    )


def parse_price_lines(members: DataFrame) -> DataFrame:
    """Parse price report members into lines, including malformed ones.

    The output follows the price feed format; ``row_id`` orders rows by archive, member and line.
    """
    files = csv_reports.with_header(
        csv_reports.filter_by_report_type(members, PRICE_REPORT)
    )
    return csv_reports.parse_report_lines(files, PRICE_REPORT).selectExpr(
        "*", "array(file_id, member_no, line_no) AS row_id"
    )


def _unpack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Unpack one archive at a time, flushing buffered members at a size limit to bound memory."""
    for batch in batches:
        metadata = batch.drop_columns(["content"])
        row_indices, members, buffered_chars = [], [], 0
        for row_index, content in enumerate(batch.column("content")):
            for member_no, name, offset, body, failure in _iter_report_members(
                content.as_py()
            ):
                row_indices.append(row_index)
                members.append((member_no, name, offset, body, failure))
                buffered_chars += len(body or "")
                if buffered_chars >= _OUTPUT_BATCH_CHARACTERS:
                    yield _append_member_columns(metadata.take(row_indices), members)
                    row_indices, members, buffered_chars = [], [], 0
        if members:
            yield _append_member_columns(metadata.take(row_indices), members)


def _iter_report_members(content: bytes | None) -> Iterator[tuple]:
    """Validate every report in a streaming pass before yielding any chunks."""
    try:
        archive = zipfile.ZipFile(io.BytesIO(content or b""))
        reports = {
            member_no: member
            for member_no, member in enumerate(archive.infolist(), start=1)
            if member.filename[:2].lower() in MEMBER_PREFIXES
        }
        for member in reports.values():
            with archive.open(member) as stream:
                for _ in codecs.iterdecode(
                    iter(partial(stream.read, _CHUNK_BYTES), b""), "utf-8"
                ):
                    pass
    except MemoryError:
        raise
    except Exception as error:
        # Corruption raises many different exception types, depending on its location and the codec.
        yield 0, None, 0, None, ascii(f"{type(error).__name__}: {error}")[1:-1]
        return
    for member_no, member in reports.items():
        for offset, body in _iter_member_chunks(archive, member):
            yield member_no, member.filename, offset, body, None


def _iter_member_chunks(
    archive: zipfile.ZipFile, member: zipfile.ZipInfo
) -> Iterator[tuple[int, str]]:
    with archive.open(member) as stream:
        header, offset = stream.readline(), 0
        while True:
            chunk = stream.read(_CHUNK_BYTES) + stream.readline()
            yield offset, (header + chunk).decode()
            offset += chunk.count(b"\n")
            if not stream.peek(1):
                return


def _append_member_columns(
    metadata: pa.RecordBatch, members: list[tuple]
) -> pa.RecordBatch:
    member_numbers, names, offsets, bodies, failures = zip(*members)
    return (
        metadata.append_column("member_no", pa.array(member_numbers, pa.int32()))
        .append_column("file_name", pa.array(names, pa.string()))
        .append_column("line_offset", pa.array(offsets, pa.int32()))
        .append_column("body", pa.array(bodies, pa.string()))
        .append_column("failure", pa.array(failures, pa.string()))
    )
