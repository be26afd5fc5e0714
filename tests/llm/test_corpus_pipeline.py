"""Pipeline tests using a synthetic corpus that exercises every stage."""

import random

import pytest
from pyspark.sql.functions import length, lit

import corpus_pipeline
from afterbell.llm.pieces import decode_tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents,
    generate_words,
    make_documents_with_ids,
)

JUNK = range(40, 60)
EXACT_COPY = 60
REWRAPPED = 61
LEAK = 62


@pytest.fixture(scope="module")
def texts() -> list[str]:
    rng = random.Random(14)
    bodies = [generate_words(rng, 150) for _ in range(41)]
    high_quality = [f"Welcome to our site\n{' '.join(words)}" for words in bodies[:40]]
    low_quality = ["$$$ ".join(generate_words(rng, 100)).upper() for _ in JUNK]
    rewrapped = "\n".join(" ".join(bodies[1][n : n + 50]) for n in (2, 52, 102))
    return [
        *high_quality,
        *low_quality,
        high_quality[0],
        rewrapped,
        " ".join(bodies[40]),
    ]


@pytest.fixture(scope="module")
def data_dir(spark, texts, tmp_path_factory) -> str:
    corpus_dir = tmp_path_factory.mktemp("corpus")
    docs = make_documents(spark, texts, "lang").withColumn(
        "n_chars", length("text").cast("long")
    )
    labels = docs.filter("doc_id < 60").selectExpr(
        "doc_id", "int(doc_id < 40) AS quality"
    )
    benchmark = spark.createDataFrame(
        [(1, texts[LEAK][100:300])], "item_id long, text string"
    )
    for name, df in {
        "documents": docs,
        "labels": labels,
        "benchmark": benchmark,
    }.items():
        df.write.parquet(f"{corpus_dir}/{name}.parquet")
    return str(corpus_dir)


def test_each_stage_processes_previous_stage_output(spark, texts, data_dir, tmp_path):
    tokens = corpus_pipeline.run(spark, data_dir, str(tmp_path))
    expected_ids = set(range(len(texts)))
    dropped_ids_by_stage = (JUNK, [EXACT_COPY], [REWRAPPED], [LEAK])
    for (name, _), dropped_ids in zip(corpus_pipeline.STAGES, dropped_ids_by_stage):
        expected_ids -= set(dropped_ids)
        stage_output = spark.read.parquet(f"{tmp_path}/{name}")
        assert (
            stage_output.dtypes
            == spark.read.parquet(f"{data_dir}/documents.parquet").dtypes
        )
        assert sorted(row.doc_id for row in stage_output.collect()) == sorted(
            expected_ids
        )
        assert stage_output.filter("n_chars != length(text)").isEmpty()
    decoded = [row.text for row in sorted(decode_tokens(tokens).collect())]
    assert decoded == [texts[0], *(text.partition("\n")[2] for text in texts[1:40])]


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_edge_cases_column_name_collisions_and_empty_input(
    spark, data_dir, stage
):
    rows = [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (None, "no id"),
        (200, "twice"),
        (200, "twice"),
    ]
    colliding_columns = (
        "score",
        "kept",
        "n_removed_lines",
        "contaminated",
        "n_tokens",
        "document",
    )
    docs = make_documents_with_ids(spark, rows).withColumns(
        dict.fromkeys(colliding_columns, lit("own"))
    )
    docs = docs.withColumn("n_chars", lit(None).cast("long"))
    result = stage(spark, docs, data_dir)
    assert result.count() == len(rows)
    assert stage is corpus_pipeline.tokenize or result.exceptAll(docs).isEmpty()
    assert stage(spark, docs.limit(0), data_dir).isEmpty()
