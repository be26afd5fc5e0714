"""Publish multiple tables atomically using plain Parquet and CSV files.

Overwriting a folder in place would expose a partial table if a run were interrupted. Instead,
each write goes to a new folder, and a small release file then lists the current folders.
Readers see all of a run or none of it, and nothing is ever deleted::

    <root>/_releases/0000000002.json
    <root>/stocks/write=1-5f2c.../segment=2024-01-01_0/part-*.parquet
    <root>/stocks/write=2-90ab.../segment=2024-02-01_0/part-*.parquet

For external tools, the ``<root>/current.csv`` manifest lists the current CSV files in order.
Only one job may write to a store at a time.
"""

import csv
import io
import json
import uuid
from collections.abc import Collection
from dataclasses import dataclass
from functools import partial
from posixpath import dirname
from typing import Literal

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from afterbell.filesystem import HadoopDirectory
from afterbell.functions.text import identifier
from afterbell.runtime import run_concurrently, new_scratch_path

_RELEASES_DIR = "_releases"
MANIFEST_FILE = "current.csv"

# A partition column with this name only controls file layout and is dropped on read by default.
SEGMENT_COLUMN = "segment"

# The CSV dialect that reporting tools expect: a header row, doubled quotes and untrimmed values.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_WRITE_OPTIONS = {"parquet": {}, "csv": _CSV_OPTIONS}
# An empty field always reads as null. A sentinel nullValue preserves "" as an empty string.
_READ_OPTIONS = {
    "parquet": {},
    "csv": {**_CSV_OPTIONS, "multiLine": True, "nullValue": "\uffff"},
}


@dataclass(frozen=True)
class Write:
    """The data and options for a write to one table.

    ``mode`` controls existing rows: ``replace`` overwrites all but the partitions in ``keep``,
    ``replace_partitions`` overwrites only the partitions present in ``rows``, and ``append``
    overwrites nothing. ``then_by`` adds a subpartition column for partition pruning.
    ``layout`` is stored with the table so later writers can reuse its partitioning scheme.
    """

    table: str
    rows: DataFrame
    mode: Literal["replace", "replace_partitions", "append"] = "replace"
    partition_by: str | None = None
    file_format: Literal["parquet", "csv"] = "parquet"
    then_by: str | None = None
    keep: Collection[str] = ()
    layout: dict | None = None


class TableStore:
    """A view of the latest release under ``root``, plus any writes staged by this instance.

    ``notes`` is a small JSON metadata object committed atomically with the tables. Jobs record
    their progress in it, so progress and data stay consistent after an interrupted run.
    """

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self._folder = HadoopDirectory(spark, self.root)
        release = {"number": 0, "tables": {}, "notes": {}}
        if release_files := self._folder.children(_RELEASES_DIR):
            release = json.loads(
                self._folder.read_text(f"{_RELEASES_DIR}/{release_files[-1]}")
            )
        self.release_number: int = release["number"]
        self.notes: dict = release["notes"]
        self._tables: dict[str, dict] = release["tables"]
        self._committed = self._describe(self.release_number)

    @property
    def tables(self) -> list[str]:
        """The table names, sorted."""
        return sorted(self._tables)

    @property
    def has_changes(self) -> bool:
        """Whether the tables or ``notes`` have changed since the last commit."""
        return self._describe(self.release_number) != self._committed

    def folders(self, table: str) -> list[str]:
        """Return a table's data folders, for tools that read the files directly."""
        return [f"{self.root}/{folder}" for folder in self._tables[table]["folders"]]

    def columns(self, table: str) -> list[str]:
        """Return the column names in a table's stored schema."""
        return [field["name"] for field in self._tables[table]["schema"]["fields"]]

    def layout(self, table: str) -> dict | None:
        """Return the ``layout`` of a table's last write."""
        return self._tables[table]["layout"]

    def partitions(self, table: str) -> dict[str, str]:
        """Map each partition value, as a string, to its most recently written folder."""
        return {
            _parse_partition_value(folder): folder for folder in self.folders(table)
        }

    def read(
        self,
        table: str,
        partitions: Collection[str] | None = None,
        with_segment: bool = False,
    ) -> DataFrame:
        """Read a table, or only the given ``partitions``, using its stored schema."""
        folders = self.folders(table)
        if partitions is not None:
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) in partitions
            ]
        return self._load(table, folders, with_segment)

    def read_staged(self, table: str) -> DataFrame:
        """Read only the rows staged for a table since the last commit."""
        staged_prefix = f"{self.root}/{table}/write={self.release_number + 1}-"
        return self._load(
            table,
            [
                folder
                for folder in self.folders(table)
                if folder.startswith(staged_prefix)
            ],
        )

    def stage(self, *writes: Write) -> None:
        """Write tables concurrently. They are visible only to this instance until ``commit``."""
        run_concurrently(self.spark, *(partial(self._write, write) for write in writes))

    def retire(self, table: str) -> None:
        """Drop a table from the next release, if it exists."""
        self._tables.pop(table, None)

    def commit(self) -> None:
        """Atomically publish the staged tables and ``notes``, if anything has changed."""
        if self.has_changes:
            release_number = self.release_number + 1
            release_json = self._describe(release_number)
            self._folder.create_text(
                f"{_RELEASES_DIR}/{release_number:010}.json", release_json
            )
            self.release_number, self._committed = release_number, release_json
        # Refresh the manifest even with no changes, in case a previous run stopped before this step.
        if any(metadata["format"] == "csv" for metadata in self._tables.values()):
            self._folder.update_text(MANIFEST_FILE, self._list_csv_files())

    def publish(self, *writes: Write) -> None:
        """Stage ``writes`` and commit them."""
        self.stage(*writes)
        self.commit()

    def unused_folders(self) -> list[str]:
        """List the write folders not referenced by this release, for use by a retention policy."""
        unused = []
        for table, metadata in sorted(self._tables.items()):
            referenced = {folder.split("/")[1] for folder in metadata["folders"]}
            write_folders = self._folder.children(table)
            unused += [
                f"{self.root}/{table}/{folder}"
                for folder in write_folders
                if folder not in referenced
            ]
        return unused

    def _describe(self, release_number: int) -> str:
        return json.dumps(
            {"number": release_number, "tables": self._tables, "notes": self.notes}
        )

    def _list_csv_files(self) -> str:
        manifest_rows = [
            (table, f"{folder}/{file_name}")
            for table, metadata in sorted(self._tables.items())
            for folder in sorted(metadata["files"], key=_parse_partition_value)
            for file_name in metadata["files"][folder]
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="\n").writerows(
            [("table", "file"), *manifest_rows]
        )
        return buffer.getvalue()

    def _load(
        self, table: str, folders: list[str], with_segment: bool = False
    ) -> DataFrame:
        metadata = self._tables[table]
        schema = StructType.fromJson(metadata["schema"])
        options = dict(_READ_OPTIONS[metadata["format"]])
        if metadata["partition_by"]:
            options["basePath"] = f"{self.root}/{table}"
            if metadata["is_one_write"] and len(folders) == len(metadata["folders"]):
                # Listing one parent path is faster than listing every partition path.
                folders = list(set(map(dirname, folders)))
        df = self.spark.read.load(folders, metadata["format"], schema, **options)
        hidden_column = (
            SEGMENT_COLUMN
            if metadata["partition_by"] == SEGMENT_COLUMN and not with_segment
            else None
        )
        return df.selectExpr(
            *(identifier(name) for name in schema.names if name != hidden_column)
        )

    def _write(self, write: Write) -> None:
        folder = f"{write.table}/write={self.release_number + 1}-{uuid.uuid4().hex}"
        write.rows.write.save(
            f"{self.root}/{folder}",
            format=write.file_format,
            partitionBy=list(filter(None, (write.partition_by, write.then_by))),
            **_WRITE_OPTIONS[write.file_format],
        )
        new_folders = [folder]
        if write.partition_by:
            new_folders = [
                f"{folder}/{partition}" for partition in self._folder.children(folder)
            ]
        retained_folders = self._surviving_folders(write, new_folders)
        files_by_folder = {}
        if write.file_format == "csv":
            files_by_folder = {
                path: self._tables[write.table]["files"][path]
                for path in retained_folders
            }
            # Sort by name length so part numbers with fewer digits come first.
            files_by_folder |= {
                path: sorted(self._folder.children(path), key=len)
                for path in new_folders
            }
        self._tables[write.table] = {
            "format": write.file_format,
            "schema": write.rows.schema.jsonValue(),
            "partition_by": write.partition_by,
            "layout": write.layout,
            "folders": retained_folders + new_folders,
            "is_one_write": not retained_folders,
            "files": files_by_folder,
        }

    def _surviving_folders(self, write: Write, new_folders: list[str]) -> list[str]:
        existing_folders = self._tables.get(write.table, {}).get("folders", [])
        if write.mode == "append":
            return existing_folders
        if write.mode == "replace":
            return [
                folder
                for folder in existing_folders
                if _parse_partition_value(folder) in write.keep
            ]
        replaced_partitions = set(map(_parse_partition_value, new_folders))
        return [
            folder
            for folder in existing_folders
            if _parse_partition_value(folder) not in replaced_partitions
        ]


def open_store(
    spark: SparkSession, root: str | None, scratch_prefix: str
) -> TableStore:
    """Open the store at ``root``, or an empty one in the scratch directory if ``root`` is unset."""
    return TableStore(spark, root or new_scratch_path(spark, scratch_prefix))


def require_separate_stores(state_path: str | None, output_path: str | None) -> None:
    """Raise ``ValueError`` if state and outputs share a store, where table names would collide."""
    if (
        state_path
        and output_path
        and str(state_path).rstrip("/") == str(output_path).rstrip("/")
    ):
        raise ValueError("State and outputs need different locations")


def publish(output_path: str | None, write: Write, *extra_writes: Write) -> DataFrame:
    """Publish a table with any extra tables, such as a quarantine, and read the main table back."""
    store = open_store(write.rows.sparkSession, output_path, write.table)
    store.publish(write, *extra_writes)
    return store.read(write.table)


def cluster_for_write(
    df: DataFrame,
    partition_by: str,
    *order_by: Column | str,
    then_by: str | None = None,
) -> DataFrame:
    """Rebalance and sort ``df`` for a partitioned write, avoiding small files and skewed tasks."""
    partition_columns = list(filter(None, (partition_by, then_by)))
    return df.hint("rebalance", *partition_columns).sortWithinPartitions(
        *partition_columns, *order_by
    )


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]
