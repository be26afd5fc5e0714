"""Test near-duplicate detection against a brute-force pairwise comparison of shingle sets."""

import random

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq

from afterbell.llm.jobs import group_near_duplicate_documents
from afterbell.llm.minhash import MinHash, drop_near_duplicates, find_near_duplicates
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    apply_random_edits,
    generate_words,
    brute_force_components,
    make_documents_with_ids,
    tokenize,
)


def make_shingles(text: str | None, width: int) -> set:
    words = tokenize(text)
    starts = range(max(len(words) - width + 1, bool(words)))
    return {tuple(words[start : start + width]) for start in starts}


def brute_force_dedup(texts: list, width: int) -> list[tuple]:
    shingle_sets = [make_shingles(text, width) for text in texts]

    def is_match(a: int, b: int) -> bool:
        n_shared = len(shingle_sets[a] & shingle_sets[b])
        return n_shared > 0 and 100 * n_shared >= 80 * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - n_shared
        )

    component_ids = brute_force_components(len(texts), is_match)
    return [
        (n, len(shingle_sets[n]), component_id, component_id == n)
        for n, component_id in enumerate(component_ids)
    ]


def test_sample_documents_match_brute_force(spark, sample_dir):
    table = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    expected = brute_force_dedup(table["text"].to_pylist(), 4)
    assert_same_rows(group_near_duplicate_documents(spark, sample_dir), expected)


def test_clusters_chains_and_near_misses_match_brute_force_with_low_cell_weight(
    spark, as_if_large
):
    rng = random.Random(3)
    cluster_base = generate_words(rng, 120)
    shared_prefix = generate_words(rng, 100)
    chain = [generate_words(rng, 150)]
    for _ in range(25):
        chain.append(apply_random_edits(rng, chain[-1], 2))
    long_doc = generate_words(rng, 60_000)
    texts = [
        *(apply_random_edits(rng, cluster_base, rng.randrange(5)) for _ in range(150)),
        *(shared_prefix + generate_words(rng, rng.randrange(8, 30)) for _ in range(60)),
        *chain,
        long_doc,
        apply_random_edits(rng, long_doc, 200),
        long_doc[:40_000] + generate_words(rng, 20_000),
    ]
    texts = [
        *map(" ".join, texts),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b",
        "A\tb",
        "b a",
    ]
    rng.shuffle(texts)
    actual = find_near_duplicates(make_documents(spark, texts), MinHash(cell_weight=24))
    assert_same_rows(actual, brute_force_dedup(texts, 5))


def test_jaccard_threshold_is_inclusive(spark):
    words_a = [f"a{n}" for n in range(104)]
    words_b = [f"b{n}" for n in range(104)]
    texts = map(" ".join, (words_a, words_a[:84], words_b, words_b[:83]))
    assert collect_column_by_id(
        find_near_duplicates(make_documents(spark, texts)), "component_id"
    ) == [0, 0, 2, 3]


def test_odd_sketches_accurately_estimate_high_jaccard_similarity():
    rng, minhash = random.Random(4), MinHash()
    base = generate_words(rng, 1000)
    texts = [" ".join(apply_random_edits(rng, base, n_edits)) for n_edits in range(25)]
    sketches = minhash.odd_sketches(
        minhash.samples(*minhash.shingle_sets(pa.array(texts)))
    )
    hamming_distances = np.bitwise_count((sketches ^ sketches[0]).view(np.uint64)).sum(
        axis=1
    )
    shingle_sets = [make_shingles(text, 5) for text in texts]
    expected = [
        len(shingles & shingle_sets[0]) / len(shingles | shingle_sets[0])
        for shingles in shingle_sets
    ]
    assert (
        np.abs(minhash.estimate_similarity(hamming_distances) - expected).mean() < 0.025
    )


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "a b"), (2, "a b"), (2, "c d"), (3, None)]
    docs = make_documents_with_ids(spark, rows).selectExpr(
        "*", "7 AS kept", "8 AS document"
    )
    expected = [(*row, 7, 8) for row in rows if row != (2, "a b")]
    assert_same_rows(drop_near_duplicates(docs), expected)


def test_handles_empty_input(spark):
    assert find_near_duplicates(make_documents(spark, [])).isEmpty()
