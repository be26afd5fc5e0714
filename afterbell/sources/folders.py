"""Read landed files from an input table or directly from a landing directory.

Both sources produce the same columns. The landing directory's subdirectories are the drop folders,
and ``file_id`` is assigned to its files in modification time order.
"""

from collections.abc import Sequence
from typing import NamedTuple
from urllib.parse import unquote

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from afterbell.filesystem import modification_times
from afterbell.operators.ranking import with_row_position
from afterbell.runtime import broadcast_if_small, materialize
from afterbell.schemas import ReportSpec
from afterbell.sources.feeds import read_feed

ARCHIVES_TABLE = "zip_files"


class NewFiles(NamedTuple):
    """New ``files``, with an ingestion receipt (``source``, ``file_id``, ``identity``) for each."""

    files: DataFrame
    receipts: DataFrame


def read_csv_files(
    spark: SparkSession,
    data_dir: str,
    landing_dir: str | None = None,
    *kinds: ReportSpec,
) -> DataFrame:
    """Return the ``csv_files`` table, or the CSV files under ``landing_dir`` if provided.

    If ``kinds`` is given, only landing files named with one of those report prefixes are opened.
    """
    return discover_new_files(
        spark, data_dir, "csv_files", landing_dir, kinds=kinds
    ).files


def discover_new_files(
    spark: SparkSession,
    data_dir: str,
    source: str,
    landing_dir: str | None = None,
    receipts: DataFrame | None = None,
    kinds: Sequence[ReportSpec] = (),
) -> NewFiles:
    """Return the files in table ``source``, or in ``landing_dir``, with no ingestion receipt yet.

    Table rows are identified by id, and landing files by path, length and modification time, so
    late-arriving files are detected even if they have an old timestamp or a low id.
    """
    ingested = None if receipts is None else receipts.filter(f"source = '{source}'")
    if landing_dir is None:
        files, listing = _discover_in_table(
            read_feed(spark, data_dir, source), ingested
        )
    elif source == ARCHIVES_TABLE:
        files, listing = _discover_in_folder(
            spark, str(landing_dir), _to_case_insensitive_glob("*.zip"), ingested
        )
    else:
        prefixes = ",".join(spec.prefix for spec in kinds)
        files, listing = _discover_in_folder(
            spark,
            str(landing_dir),
            _to_case_insensitive_glob(f"{{{prefixes}}}*.csv"),
            ingested,
        )
        files = files.selectExpr(
            "* EXCEPT (content)", "make_valid_utf8(string(content)) AS body"
        )
    return NewFiles(
        files, listing.selectExpr(f"'{source}' AS source", "file_id", "identity")
    )


def _discover_in_table(
    table: DataFrame, ingested: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    listing = table.selectExpr("file_id", "string(file_id) AS identity")
    if ingested is None:
        return table, listing
    listing = materialize(listing.join(ingested, "identity", "left_anti"))
    # The lower bound only enables row group pruning; the semi join selects the new files.
    candidates = table.filter(
        table["file_id"] >= listing.selectExpr("min(file_id)").first()[0]
    )
    return candidates.join(broadcast_if_small(listing), "file_id", "left_semi"), listing


def _discover_in_folder(
    spark: SparkSession, folder: str, pattern: str, ingested: DataFrame | None
) -> tuple[DataFrame, DataFrame]:
    scan = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    listing = scan.selectExpr(
        "path", "length", "unix_millis(modificationTime) AS arrival"
    )
    listing = listing.union(_list_empty_files(scan)).selectExpr(
        "*", "concat_ws(' ', path, length, arrival) AS identity"
    )
    last_id = 0
    if ingested is not None:
        listing = materialize(listing.join(ingested, "identity", "left_anti"))
        last_id = ingested.selectExpr("coalesce(max(file_id), 0)").first()[0]
        # The lower bound only avoids opening older files; the join selects the new files.
        min_arrival = listing.selectExpr("string(min(arrival))").first()[0] or "NULL"
        scan = scan.filter(f"modificationTime >= timestamp_millis({min_arrival})")
    listing = with_row_position(listing, ["arrival", "path"]).selectExpr(
        "path", "length", "arrival", "identity", f"{last_id} + row_position AS file_id"
    )
    non_empty_files = scan.select("path", "content").join(
        broadcast_if_small(listing), "path"
    )
    empty_files = listing.filter("length = 0").selectExpr("*", "X'' AS content")
    files = non_empty_files.unionByName(empty_files).selectExpr(
        "file_id",
        "regexp_replace(path, '/[^/]*$', '') AS folder",
        "substring_index(path, '/', -1) AS file_name",
        "CAST(timestamp_millis(arrival) AS TIMESTAMP_NTZ) AS received_at",
        "content",
    )
    return files, listing


def _list_empty_files(scan: DataFrame) -> DataFrame:
    """List zero-byte files, which appear in Spark's file index but are skipped by the scan."""
    spark = scan.sparkSession
    indexed_paths = [unquote(uri).replace(":///", ":/", 1) for uri in scan.inputFiles()]
    all_files = spark.createDataFrame(
        pa.table({"path": pa.array(indexed_paths, pa.string())})
    )
    empty_paths = all_files.join(scan.select("path"), "path", "left_anti").toArrow()[
        "path"
    ]
    mtimes = pa.array(modification_times(spark, empty_paths.to_pylist()), pa.int64())
    empty_files = spark.createDataFrame(
        pa.table({"path": empty_paths, "arrival": mtimes})
    )
    return empty_files.selectExpr("path", "0L AS length", "arrival")


def _to_case_insensitive_glob(pattern: str) -> str:
    return "".join(f"[{c}{c.upper()}]" if c.isalpha() else c for c in pattern)
