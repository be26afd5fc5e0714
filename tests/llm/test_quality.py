"""Test the factorisation machine's margins, feature interactions and held-out accuracy."""

import random
from itertools import combinations

import numpy as np
import pytest

from afterbell.llm.jobs import train_quality_model, read_table, score_quality
from afterbell.llm.quality import (
    Features,
    QualityModel,
    TrainingConfig,
    fit_quality_model,
)
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    generate_words,
    make_documents_with_ids,
)

SHORT_TRAINING = TrainingConfig(steps=200)


def make_labels(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id long, label int")


def test_sum_of_squares_identity_matches_explicit_pairwise_sum():
    rng = np.random.default_rng(0)
    indices = np.arange(12) * 2
    weights = rng.normal(size=(5, 30))
    values = rng.normal(size=12)
    model = QualityModel((), np.zeros(1), np.ones(1), np.array([0.5]), weights)
    margins, _ = model.margins(Features(np.array([0, 1, 12]), indices, values))
    terms = weights[:, indices] * values
    for margin, positions in zip(margins, ([0], range(1, 12))):
        pairwise_sum = sum(
            terms[1:, a] @ terms[1:, b] for a, b in combinations(positions, 2)
        )
        assert margin == pytest.approx(0.5 + terms[0, positions].sum() + pairwise_sum)


def test_learns_nonlinear_interaction_between_word_and_metadata(spark):
    docs = spark.range(200).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'cat', 'dog') AS text",
        "string(id DIV 2 % 2) AS site",
    )
    labels = [int(n % 2 == n // 2 % 2) for n in range(200)]
    model = fit_quality_model(
        docs, make_labels(spark, enumerate(labels[:100])), ["site"]
    )
    assert [
        round(score) for score in collect_column_by_id(model.score(docs), "score")
    ] == labels


def test_classifies_held_out_sample_documents_accurately(spark, sample_dir):
    labels = read_table(spark, sample_dir, "labels")
    scores = score_quality(spark, sample_dir).join(labels, "doc_id")
    positive_rate_by_label = dict(
        scores.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rate_by_label[1] > 0.97 and positive_rate_by_label[0] < 0.2


def test_weights_are_independent_of_held_out_labels_language_source_and_partitioning(
    spark, sample_dir
):
    docs, labels = (
        read_table(spark, sample_dir, name) for name in ("documents", "labels")
    )
    flipped_labels = labels.selectExpr(
        "doc_id", "if(crc32(string(doc_id)) % 5 = 0, 1 - quality, quality) AS quality"
    )
    perturbed_model = train_quality_model(
        docs.drop("lang", "source").repartition(3), flipped_labels
    )
    assert np.array_equal(
        train_quality_model(docs, labels).weights, perturbed_model.weights
    )


def test_edge_case_rows_are_scored_independently(spark):
    long_text = " ".join(generate_words(random.Random(11), 500_000))
    texts = [*EDGE_CASE_TEXTS, long_text, long_text + " ###" * 200_000]
    docs = make_documents(spark, texts * 2, "score", "label", "metadata")
    labels = [(None, 1), (0, None), (3, 1), (3, 0), (6, 0), (8, 1), (9, 0), (999, 1)]
    model = fit_quality_model(docs, make_labels(spark, labels), training=SHORT_TRAINING)
    scores = collect_column_by_id(model.score(docs), "score")
    assert scores[:10] == scores[10:] and scores[0] == scores[1]
    assert all(0 < score < 1 for score in scores) and scores[9] < 0.3 < scores[8]
    assert model.keep_good(docs, 0.3).columns == docs.columns


def test_empty_training_set_gives_neutral_scores_and_keeps_all_rows(spark):
    docs = make_documents_with_ids(
        spark, [(None, "a"), (1, None), (1, None)]
    ).selectExpr("*", "int(NULL) AS size")
    model = fit_quality_model(docs, make_labels(spark, []), ["size"])
    assert {row.score for row in model.score(docs).collect()} == {0.5}
    assert_same_rows(model.keep_good(docs, 0.5), docs)
    assert model.score(docs.limit(0)).isEmpty()
