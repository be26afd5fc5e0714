"""Tests for table publishing and the shared scratch directory used by jobs."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import SparkRuntimeException

from afterbell.runtime import (
    CHECKPOINT_DIR_KEY,
    materialize,
    prepare_lookup,
    new_scratch_path,
    get_scratch_dir,
)
from afterbell.sinks.store import TableStore, Write, publish
from tests.comparing import to_sorted_rows


def test_staged_tables_are_invisible_to_other_readers_until_commit(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.stage(Write("a", spark.range(2)), Write("b", spark.range(3)))
    store.notes["day"] = "monday"
    assert store.read("b").count() == 3
    assert TableStore(spark, tmp_path).tables == []
    store.commit()
    reader = TableStore(spark, tmp_path)
    assert (reader.tables, reader.notes) == (["a", "b"], {"day": "monday"})


def test_failed_publish_leaves_existing_tables_unchanged(spark, tmp_path):
    TableStore(spark, tmp_path).publish(
        Write("a", spark.range(1)), Write("b", spark.range(1))
    )
    failing_df = spark.range(5).selectExpr(
        "if(id < 4, id, raise_error('stopped')) AS id"
    )
    with pytest.raises(SparkRuntimeException, match="stopped"):
        TableStore(spark, tmp_path).publish(
            Write("a", spark.range(5)), Write("b", failing_df)
        )
    reader = TableStore(spark, tmp_path)
    assert [reader.read(table).count() for table in "ab"] == [1, 1]


def test_replace_retains_old_data_and_lists_unused_folders(spark, tmp_path):
    store = TableStore(spark, tmp_path)
    store.publish(Write("a", spark.range(1)))
    previous_df = store.read("a")
    previous_folders = store.folders("a")
    store.publish(Write("a", spark.range(5, 7)))
    assert to_sorted_rows(store.read("a")) == [(5,), (6,)]
    assert to_sorted_rows(previous_df) == [(0,)]
    assert store.unused_folders() == previous_folders


@pytest.mark.parametrize(
    ("mode", "values"),
    [("replace", {3, 4}), ("replace_partitions", {1, 3, 4}), ("append", {1, 2, 3, 4})],
)
def test_write_modes(spark, tmp_path, mode, values):
    day_by_value = {
        1: date(2024, 1, 1),
        2: date(2024, 1, 2),
        3: date(2024, 1, 2),
        4: date(2024, 1, 3),
    }
    for batch in ((1, 2), (3, 4)):
        df = spark.createDataFrame(
            [(day_by_value[value], value) for value in batch], "day date, x int"
        )
        published_df = publish(tmp_path, Write("t", df, mode, partition_by="day"))
    assert set(to_sorted_rows(published_df)) == {
        (day_by_value[value], value) for value in values
    }


def test_second_concurrent_writer_is_rejected(spark, tmp_path):
    first_writer = TableStore(spark, tmp_path)
    second_writer = TableStore(spark, tmp_path)
    first_writer.publish(Write("a", spark.range(1)))
    with pytest.raises(FileExistsError):
        second_writer.publish(Write("a", spark.range(2)))
    assert TableStore(spark, tmp_path).read("a").count() == 1


def test_csv_round_trip_preserves_values(spark, tmp_path):
    names = [
        'A, "B"',
        " padded\t",
        "two\nlines",
        "cr\rand\r\nlf",
        "back\\slash\\",
        "#1",
        "",
        None,
    ]
    names += ["उद्योग ▲ 𝔸", '""', "\\N", "nul\x00inside", "﻿mark", "x" * 30_000]
    rows = [(name, 0.1 + n * 1e17, date(2024, 2, 29)) for n, name in enumerate(names)]
    rows.append((None, None, None))
    df = spark.createDataFrame(rows, "name string, `p/e (x.y)` double, day date")
    assert to_sorted_rows(
        publish(tmp_path, Write("t", df, file_format="csv"))
    ) == to_sorted_rows(rows)


def test_scratch_paths_and_checkpoints_use_session_directory(spark):
    assert new_scratch_path(spark, "job").startswith(get_scratch_dir(spark))
    materialized_df = materialize(spark.range(3))
    assert any(
        Path(spark.sparkContext.getCheckpointDir().removeprefix("file:")).glob("rdd-*")
    )
    assert materialized_df.count() == 3


def test_cluster_without_checkpoint_dir_raises():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        get_scratch_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_lookup_is_broadcast_only_within_size_threshold(spark, monkeypatch):
    monkeypatch.setattr("afterbell.runtime.SURELY_SMALL_BYTES", 0)
    monkeypatch.setattr("afterbell.runtime.BROADCAST_BYTES", 400)
    assert prepare_lookup(spark.range(10)).is_broadcast
    assert not prepare_lookup(spark.range(11)).is_broadcast
    for large_value_expr in ("repeat('x', 400)", "struct(array(repeat('x', 400)))"):
        assert not prepare_lookup(
            spark.range(1).selectExpr(f"{large_value_expr} AS name")
        ).is_broadcast
