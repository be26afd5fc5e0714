"""Tests for WARC archives: round trips, determinism, file rollover and commits."""

import base64
import gzip
import hashlib
import random
import re
from pathlib import Path
from unittest.mock import patch

import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

from afterbell.filesystem import HadoopDirectory
from afterbell.llm.jobs import archive_pages
from afterbell.llm.warc import ArchiveConfig, read_warc, write_warc
from tests.comparing import assert_same_rows, to_sorted_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, generate_words

SMALL_LAYOUT = ArchiveConfig(min_shards=3, file_bytes=8000)


def make_pages(spark, rows):
    return spark.createDataFrame(rows, "page_id long, url string, html string")


def expected_records(pages: list[tuple]) -> list[tuple]:
    first_id_by_payload, records = {}, []
    for page_id, _, html in sorted(pages):
        payload = (html or "").encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        original_id = first_id_by_payload.setdefault(payload, page_id)
        type_and_ref = (
            ("response", None) if original_id == page_id else ("revisit", original_id)
        )
        records.append((page_id, len(payload), digest, *type_and_ref))
    return records


def read_warc_files(directory: Path) -> dict[str, bytes]:
    return {
        path.name: path.read_bytes() for path in sorted(directory.glob("*.warc.gz"))
    }


@pytest.fixture(scope="module")
def crawl() -> list[tuple]:
    rng = random.Random(13)
    bodies = [" ".join(generate_words(rng, rng.randrange(300))) for _ in range(150)]
    bodies += ["<p>gone</p>"] * 100 + EDGE_CASE_TEXTS + ["\r\n\r\nWARC/1.1\r\n\r\n"]
    bodies.append(" ".join(generate_words(rng, 5000)))
    rng.shuffle(bodies)
    return [
        (3 * n - 50, f"http://site.example/{n}", body) for n, body in enumerate(bodies)
    ]


def test_archive_pages_matches_reference_on_sample_data(spark, sample_dir):
    pages = to_sorted_rows(pq.read_table(f"{sample_dir}/pages.parquet"))
    assert_same_rows(
        archive_pages(spark, sample_dir).drop("file"), expected_records(pages)
    )


def test_payloads_round_trip_through_sorted_size_limited_files(spark, crawl, tmp_path):
    manifest = sorted(
        write_warc(make_pages(spark, crawl), str(tmp_path), SMALL_LAYOUT).collect()
    )
    records = {row.page_id: row for row in read_warc(spark, str(tmp_path)).collect()}
    for page_id, url, html in crawl:
        source = records.get(records[page_id].refers_to, records[page_id])
        assert (records[page_id].url, source.payload) == (url, (html or "").encode())
    files = read_warc_files(tmp_path)
    assert [(row.file, row.sha256) for row in manifest] == [
        (name, hashlib.sha256(data).hexdigest()) for name, data in files.items()
    ]
    assert len(files) > len({name[:7] for name in files}) > 1
    assert all(
        row.bytes <= SMALL_LAYOUT.file_bytes or row.records == 1 for row in manifest
    )
    ids = re.findall(rb"\r\nPage-ID: (\S+)", gzip.decompress(b"".join(files.values())))
    assert list(map(int, ids)) == sorted(records)


def test_output_bytes_are_independent_of_row_order_and_partitioning(
    spark, crawl, tmp_path, request
):
    write_warc(make_pages(spark, crawl), f"{tmp_path}/a", SMALL_LAYOUT)
    request.getfixturevalue("as_if_large")
    write_warc(
        make_pages(spark, crawl[::-1]).repartition(5), f"{tmp_path}/b c", SMALL_LAYOUT
    )
    assert read_warc_files(tmp_path / "a") == read_warc_files(tmp_path / "b c")


def test_rejects_uncommitted_reads_overwrites_and_corrupt_records(
    spark, crawl, tmp_path
):
    archive_dir = str(tmp_path)
    with patch.object(
        HadoopDirectory, "create_text", side_effect=OSError
    ), pytest.raises(OSError):
        write_warc(make_pages(spark, crawl), archive_dir, SMALL_LAYOUT)
    with pytest.raises(FileNotFoundError):
        read_warc(spark, archive_dir)
    (manifest_entry,) = write_warc(make_pages(spark, crawl[:5]), archive_dir).collect()
    assert read_warc(spark, archive_dir).count() == 5
    with pytest.raises(FileExistsError):
        write_warc(make_pages(spark, crawl), archive_dir)

    # Simulate file corruption.
    file = tmp_path / manifest_entry.file
    corrupted = gzip.decompress(file.read_bytes()).replace(b"200 OK", b"200 KO")
    file.write_bytes(gzip.compress(corrupted))
    with pytest.raises(PythonException, match="digests"):
        read_warc(spark, archive_dir).collect()


def test_handles_edge_case_rows_and_respects_min_revisit_bytes(spark, tmp_path):
    rows = [
        (1, None, "long"),
        (1, None, "long"),
        (None, "a b\r\né", "long"),
        (2, "u", "long"),
    ]
    rows += [(3, "u", None), (4, "u", "")]
    pages = make_pages(spark, rows).selectExpr("*", "1 AS payload", "2 AS shard")
    write_warc(pages, str(tmp_path), ArchiveConfig(min_revisit_bytes=4))
    assert_same_rows(
        read_warc(spark, str(tmp_path)).select("page_id", "url", "refers_to"),
        [(1, None, None)] * 2
        + [
            (None, "a%20b%0D%0A%C3%A9", None),
            (2, "u", 1),
            (3, "u", None),
            (4, "u", None),
        ],
    )


def test_empty_input_produces_empty_archive(spark, tmp_path):
    assert write_warc(make_pages(spark, []), str(tmp_path)).isEmpty()
    assert read_warc(spark, str(tmp_path)).isEmpty()
