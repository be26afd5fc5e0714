"""Test decontamination against reference SQL and hand-computed results."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array_join, sha2, size

from afterbell.llm import decontamination, scratch
from afterbell.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from afterbell.llm.jobs import audit_contamination
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    generate_words,
    run_reference_sql,
    make_documents_with_ids,
)


def make_benchmark(spark, *items: tuple):
    return spark.createDataFrame(list(items), "item_id long, text string")


def test_sample_documents_match_reference_sql(spark, data_root):
    data_dir = data_root / "sf0.001"
    table_names = ("documents", "benchmark")
    tables = {name: pq.read_table(data_dir / f"{name}.parquet") for name in table_names}
    expected = run_reference_sql("contamination_audit", **tables)
    assert any(expected["contaminated"].to_pylist())
    assert_same_rows(
        audit_contamination(spark, data_dir).select(expected.column_names), expected
    )


@pytest.mark.parametrize("slice_bytes", [10**6, 300])
def test_overlapping_items_match_reference_sql_across_slice_sizes(spark, slice_bytes):
    rng = random.Random(10)
    items = [
        generate_words(rng, length, 4)
        for length in (3, 4, 5, 5, 12, 13, 14, 30, 60, 60)
    ]
    items.append(items[-1][10:40])

    def generate_text() -> str:
        excerpt = rng.choice(items)[rng.randrange(4) :]
        return ", ".join(
            [*generate_words(rng, 20, 6), *excerpt, *generate_words(rng, 300)]
        ).upper()

    docs = make_documents(spark, [generate_text() for _ in range(60)] + EDGE_CASE_TEXTS)
    edge_case_items = [
        (None, "one"),
        (50, None),
        (51, "--"),
        (52, "çödé 日本語"),
        (52, "çödé 日本語"),
    ]
    benchmark = make_benchmark(
        spark, *enumerate(map(" ".join, items)), *edge_case_items
    )
    actual = find_contamination(docs, benchmark, slice_bytes=slice_bytes).withColumns(
        {
            "n_items": size("item_ids"),
            "items_sha256": sha2(array_join("item_ids", ","), 256),
        }
    )
    tables = {"documents": docs.toArrow(), "benchmark": benchmark.toArrow()}
    expected = run_reference_sql("contamination_audit", **tables)
    assert_same_rows(actual.select(expected.column_names), expected)


def test_only_matches_are_persisted_between_slices(spark, monkeypatch, as_if_large):
    writes, original_write = [], scratch._write

    def write_spy(df, path):
        saved_df = original_write(df, path)
        writes.append((saved_df.columns, saved_df.count()))
        return saved_df

    items = [f"item number {number}" for number in range(6)]
    contaminated_texts = [" and ".join(items)] * 3 + items
    docs = make_documents(
        spark, [*contaminated_texts, None, *["clean"] * 50], "digest", "found", "hits"
    ).coalesce(2)
    benchmark = make_benchmark(spark, *enumerate(items)).coalesce(1)
    monkeypatch.setattr(scratch, "_write", write_spy)
    sliced = find_contamination(docs, benchmark, slice_bytes=30)
    assert sorted(sliced.collect()) == sorted(
        find_contamination(docs, benchmark).collect()
    )
    assert writes and all(
        "text" not in columns and row_count <= len(contaminated_texts)
        for columns, row_count in writes
    )


def test_spans_use_character_offsets_and_can_be_removed(spark):
    texts = ["é😀 Red FOX, red fox! và red-fox", "red", "fox", None, "red fox"]
    docs = make_documents(spark, texts).coalesce(1)
    benchmark = make_benchmark(spark, (1, "red fox"))
    assert collect_column_by_id(find_contamination(docs, benchmark), "spans") == [
        [(3, 19), (24, 31)],
        [],
        [],
        [],
        [(0, 7)],
    ]
    assert collect_column_by_id(remove_contaminated_spans(docs, benchmark), "text") == [
        "é😀 ! và ",
        *texts[1:4],
        "",
    ]


def test_five_percent_threshold_is_inclusive_and_long_texts_are_fully_scanned(spark):
    texts = ["x " * 19 + "leak", "x " * 20 + "leak", "x " * 2_000_000 + "leak"]
    docs = make_documents(spark, texts, "n_hit", "spans")
    benchmark = make_benchmark(spark, (1, "leak"))
    assert collect_column_by_id(find_contamination(docs, benchmark), "n_hit") == [
        1,
        1,
        1,
    ]
    assert_same_rows(drop_contaminated(docs, benchmark), docs.filter("doc_id > 0"))


def test_matches_are_verified_when_hashes_collide(spark, monkeypatch):
    monkeypatch.setattr(
        decontamination,
        "window_hashes",
        lambda _, starts, width: np.zeros(len(starts), np.uint64),
    )
    benchmark = make_benchmark(spark, (1, "a b"), (2, "b c"))
    actual = find_contamination(make_documents(spark, ["c b a", "b c"]), benchmark)
    assert collect_column_by_id(actual, "item_ids") == [[], ["2"]]


def test_handles_empty_input_null_ids_and_duplicate_rows(spark):
    docs = make_documents_with_ids(spark, [(None, "a"), (1, "a"), (1, "a")])
    benchmark = make_benchmark(spark, (1, "a"))
    assert find_contamination(docs, benchmark).filter("contaminated").count() == 3
    assert_same_rows(drop_contaminated(docs, make_benchmark(spark)), docs)
    assert find_contamination(make_documents(spark, []), benchmark).isEmpty()
