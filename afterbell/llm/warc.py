"""Write web pages as deterministic WARC 1.1 archives (ISO 28500), and read them back.

Records are range-partitioned into shards and sorted by ``page_id``, and a shard rolls to a new file
by compressed size. The ranges, record ids, dates and gzip headers depend only on the rows, so the
same pages produce the same bytes on any cluster. A file is renamed to its final name only once it
is complete, and is part of the archive only once a committed manifest lists it, so task retries
and interrupted runs are safe.

Executors access the folder through PyArrow, so it needs a URI that PyArrow can open.
"""

import base64
import gzip
import hashlib
import uuid
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, takewhile
from operator import itemgetter
from typing import BinaryIO
from urllib.parse import quote

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lit,
    pmod,
    sha2,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from afterbell.filesystem import HadoopDirectory
from afterbell.llm.batches import CHUNK_BYTES, MIB, with_arrow_columns, rebatch_by_bytes
from afterbell.llm.scratch import ScratchSpace, broadcast_if_small

_COMMIT_FILE = "_COMMITTED"
_MANIFEST_SCHEMA = """file string, records long, bytes long, sha256 string,
               first_page_id long, last_page_id long"""
_RECORD_SCHEMA = """page_id long, url string, record_type string, refers_to long, payload_bytes long,
              payload_digest string, payload binary, file string"""

# The profile that the standard prescribes for a revisit of an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

# The approximate header size of a record, and the number of ids sampled per range boundary.
_HEADER_BYTES = 500
_SAMPLES_PER_SHARD = 32


@dataclass(frozen=True)
class ArchiveConfig:
    """Sharding, file size, deduplication and timestamp settings for an archive.

    There is one shard per ``shard_bytes`` of uncompressed records, with a minimum of roughly
    ``min_shards`` so that small archives are also written in parallel. Files are limited to
    ``file_bytes`` after compression; a larger record gets its own file. Payloads shorter than
    ``min_revisit_bytes`` are not deduplicated.
    """

    shard_bytes: int = 1024 * MIB
    min_shards: int = 64
    file_bytes: int = 100 * MIB
    min_revisit_bytes: int = 0
    date: str = "1970-01-01T00:00:00Z"


def write_warc(
    pages: DataFrame, folder: str, layout: ArchiveConfig = ArchiveConfig()
) -> DataFrame:
    """Write one record per row of ``page_id``, ``url`` and ``html``; return the manifest.

    The payload is the full ``html`` in UTF-8, or empty if null. Among pages with identical payloads,
    the one with the smallest id is a response, and the others are revisits that refer to it. A row
    with a null id is always a response, and duplicate rows are all written. A null URL is omitted,
    and URL characters outside visible ASCII are percent-encoded. Other columns are ignored. Empty
    input produces an archive with no files. Raises ``FileExistsError`` if the folder holds a
    committed archive; a folder left by an interrupted run can be reused.
    """
    spark = pages.sparkSession
    directory = HadoopDirectory(spark, folder)
    if directory.has(_COMMIT_FILE):
        raise FileExistsError(f"{folder} holds an archive already")
    payload = coalesce(col("html").cast("binary"), lit(b""))
    rows = pages.select(col("page_id").cast("long"), "url", payload.alias("payload"))
    rows = rows.withColumn("content", unhex(sha2("payload", 256)))
    with ScratchSpace(spark) as scratch:
        index = scratch.save(
            rows.selectExpr("page_id", "content", "length(payload) AS size")
        )
        originals = (
            index.where(col("size") >= layout.min_revisit_bytes)
            .groupBy("content")
            .agg(F.min("page_id").alias("original"), F.max("page_id").alias("last"))
        )
        originals = broadcast_if_small(
            scratch.save(originals.where("original < last").drop("last"))
        )

        def with_references(df: DataFrame) -> DataFrame:
            refers_to = when(col("original") < col("page_id"), col("original"))
            return df.join(originals, "content", "left").withColumn(
                "refers_to", refers_to
            )

        compress = partial(
            _compress_records, _range_bounds(with_references(index), layout), layout
        )
        input_cols = ["payload", "page_id", "url", "refers_to"]
        records = with_arrow_columns(
            with_references(rows), input_cols, "record binary, shard int", compress
        )
        sorted_records = (
            records.select("record", "shard", "page_id")
            .repartition("shard")
            .sortWithinPartitions("shard", "page_id", "record")
        )
        manifest_name = f"manifest-{uuid.uuid4().hex}"
        manifest_df = sorted_records.mapInArrow(
            partial(_write_shards, directory.uri, layout), _MANIFEST_SCHEMA
        )
        manifest_df.write.json(f"{folder}/{manifest_name}")
    directory.create_text(_COMMIT_FILE, manifest_name)
    return read_manifest(spark, folder)


def read_manifest(spark: SparkSession, folder: str) -> DataFrame:
    """List the files of a committed archive; their names sort in the order of their records."""
    directory = HadoopDirectory(spark, folder)
    if not directory.has(_COMMIT_FILE):
        raise FileNotFoundError(f"{folder} holds no committed archive")
    return spark.read.schema(_MANIFEST_SCHEMA).json(
        f"{folder}/{directory.read_text(_COMMIT_FILE)}"
    )


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Read the records written by ``write_warc``, failing if any is corrupt or missing.

    A revisit has a null ``payload``, and the size and digest of the payload that it refers to.
    """
    manifest_df = read_manifest(spark, folder).select("file", "records")
    schema = StructType.fromDDL(_RECORD_SCHEMA)
    read_partition = partial(
        _read_files, HadoopDirectory(spark, folder).uri, to_arrow_schema(schema)
    )
    return manifest_df.repartition(max(manifest_df.count(), 1)).mapInArrow(
        read_partition, schema
    )


def _range_bounds(index: DataFrame, layout: ArchiveConfig) -> np.ndarray:
    """Return the page id boundaries that split the records into shards of roughly equal size.

    Spark's own range partitioning samples at random. Here pages are sampled by a hash of their id,
    with probability proportional to size, so the driver collects a few dozen ids per shard.
    """
    record_bytes = expr(f"if(refers_to IS NULL, size, 0) + {_HEADER_BYTES}")
    total_bytes = index.agg(F.sum(record_bytes)).first()[0] or 0
    num_shards = max(layout.min_shards, -(-total_bytes // layout.shard_bytes))
    stride = max(total_bytes // (num_shards * _SAMPLES_PER_SHARD), 1)
    sample = index.where(pmod(xxhash64("page_id"), lit(stride)) < record_bytes).select(
        "page_id"
    )
    ids = np.sort(sample.dropna().distinct().toArrow()["page_id"].to_numpy())
    return ids[_SAMPLES_PER_SHARD::_SAMPLES_PER_SHARD]


def _compress_records(
    bounds: np.ndarray, layout: ArchiveConfig, *columns: pa.Array
) -> list:
    pages = zip(*(column.to_pylist() for column in columns))
    gzip_members = [
        gzip.compress(_encode_record(*page, layout.date), 6, mtime=0) for page in pages
    ]
    ids = columns[1].fill_null(np.iinfo(np.int64).min).to_numpy()
    return [gzip_members, np.searchsorted(bounds, ids, "right")]


def _encode_record(
    payload: bytes,
    page_id: int | None,
    url: str | None,
    refers_to: int | None,
    date: str,
) -> bytes:
    digest = _digest(payload)
    is_revisit = refers_to is not None
    http_headers = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": len(payload),
    }
    block = _encode_header("HTTP/1.1 200 OK", http_headers) + (
        b"" if is_revisit else payload
    )
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": _record_id(url if page_id is None else page_id, digest),
        "WARC-Date": date,
        "WARC-Target-URI": url and quote(url, safe=bytes(range(33, 127))),
        "WARC-Payload-Digest": digest,
        "WARC-Block-Digest": _digest(block),
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    if is_revisit:
        fields["WARC-Profile"] = _REVISIT_PROFILE
        fields["WARC-Refers-To"] = _record_id(refers_to, digest)
        fields["Refers-To-Page-ID"] = refers_to
    return _encode_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _encode_header(start_line: str, fields: dict) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([start_line, *lines, "", ""]).encode()


def _digest(data: bytes) -> str:
    return f"sha1:{base64.b32encode(hashlib.sha1(data).digest()).decode()}"


def _record_id(page_key: int | str | None, digest: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_key} {digest}').urn}>"


def _write_shards(
    folder: str, layout: ArchiveConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows = (row for chunk in rebatch_by_bytes(batches) for row in chunk.to_pylist())
    for shard, records in groupby(rows, itemgetter("shard")):
        fs, root = FileSystem.from_uri(folder)
        fs.create_dir(root)
        next_row, part = next(records), 0
        while next_row:
            temp_path = f"{root}/_{uuid.uuid4().hex}.open"
            checksum = hashlib.sha256()
            first_row, count, size = next_row, 0, 0
            with fs.open_output_stream(
                temp_path, compression=None, buffer_size=MIB
            ) as sink:
                while next_row and (
                    not count or size + len(next_row["record"]) <= layout.file_bytes
                ):
                    sink.write(next_row["record"])
                    checksum.update(next_row["record"])
                    count, size = count + 1, size + len(next_row["record"])
                    last_row, next_row = next_row, next(records, None)
            file_name = f"{shard:07d}-{part:05d}-{checksum.hexdigest()[:16]}.warc.gz"
            fs.move(temp_path, f"{root}/{file_name}")
            part += 1
            yield pa.record_batch(
                {
                    "file": [file_name],
                    "records": [count],
                    "bytes": [size],
                    "sha256": [checksum.hexdigest()],
                    "first_page_id": pa.array([first_row["page_id"]], pa.int64()),
                    "last_page_id": pa.array([last_row["page_id"]], pa.int64()),
                }
            )


def _read_files(
    folder: str, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for entry in (row for batch in batches for row in batch.to_pylist()):
        fs, root = FileSystem.from_uri(folder)
        buffer, buffer_bytes, count = [], 0, 0
        with fs.open_input_stream(
            f"{root}/{entry['file']}", compression=None
        ) as source:
            for count, record in enumerate(
                _parse_records(gzip.GzipFile(fileobj=source)), 1
            ):
                buffer.append(record | {"file": entry["file"]})
                buffer_bytes += _HEADER_BYTES + len(record["payload"] or b"")
                if buffer_bytes >= CHUNK_BYTES:
                    yield pa.RecordBatch.from_pylist(buffer, schema)
                    buffer, buffer_bytes = [], 0
        if count != entry["records"]:
            raise ValueError(
                f"{entry['file']} has {count} of {entry['records']} records"
            )
        yield pa.RecordBatch.from_pylist(buffer, schema)


def _parse_records(stream: BinaryIO) -> Iterator[dict]:
    while stream.readline():
        fields = _parse_fields(takewhile(bytes.strip, stream))
        block = stream.read(int(fields["Content-Length"]))
        http_header, _, payload = block.partition(b"\r\n\r\n")
        is_revisit = fields["WARC-Type"] == "revisit"
        digest = fields["WARC-Payload-Digest"]
        is_valid_block = (
            _digest(block) == fields["WARC-Block-Digest"]
            and stream.read(4) == b"\r\n\r\n"
        )
        if not (is_valid_block and (is_revisit or _digest(payload) == digest)):
            raise ValueError(
                f"Record {fields['WARC-Record-ID']} does not match its digests"
            )
        page_id, refers_to = (
            fields.get(name) for name in ("Page-ID", "Refers-To-Page-ID")
        )
        yield {
            "page_id": page_id and int(page_id),
            "url": fields.get("WARC-Target-URI"),
            "record_type": fields["WARC-Type"],
            "refers_to": refers_to and int(refers_to),
            "payload_bytes": int(
                _parse_fields(http_header.splitlines()[1:])["Content-Length"]
            ),
            "payload_digest": digest.removeprefix("sha1:"),
            "payload": None if is_revisit else payload,
        }


def _parse_fields(lines: Iterable[bytes]) -> dict[str, str]:
    pairs = (line.decode().partition(":") for line in lines)
    return {name: value.strip() for name, _, value in pairs}
