"""Test NN-descent against the full cosine similarity matrix."""

from dataclasses import replace

import numpy as np
import pytest

from afterbell.llm.neighbours import NNDescent, find_near_duplicate_vectors
from tests.comparing import assert_same_rows
from tests.llm.corpora import collect_column_by_id, brute_force_components

VECTOR_SCHEMA = "vec_id long, embedding array<double>"


def brute_force_dedup(vectors: np.ndarray) -> list[tuple]:
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    adjacency = unit_vectors @ unit_vectors.T >= 0.95
    component_ids = brute_force_components(
        len(unit_vectors), lambda a, b: adjacency[a, b]
    )
    return [
        (n, int(adjacency[n].sum()) - 1, component_id, component_id == n)
        for n, component_id in enumerate(component_ids)
    ]


def make_vectors_df(spark, vectors: np.ndarray):
    return spark.createDataFrame(list(enumerate(vectors.tolist())), VECTOR_SCHEMA)


def generate_clustered_vectors(
    seed: int, cluster_sizes: list[int], noise: float
) -> np.ndarray:
    rng = np.random.default_rng(seed)
    centres = np.repeat(
        rng.normal(size=(len(cluster_sizes), 32)), cluster_sizes, axis=0
    )
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    return rng.permutation(centres + noise / 32**0.5 * rng.normal(size=centres.shape))


def test_clusters_chains_and_duplicates_match_brute_force_with_saturated_neighbour_lists(
    spark, as_if_large
):
    angles = np.arange(12)[:, None] * 0.25
    chain = np.cos(angles) * np.eye(32)[0] + np.sin(angles) * np.eye(32)[1]
    clustered = generate_clustered_vectors(0, [1] * 400 + [2] * 40 + [9, 25, 300], 0.1)
    duplicates = [clustered[:30], 3 * clustered[:5], [chain[0]] * 200]
    vectors = np.concatenate([clustered, chain, *duplicates])
    config = NNDescent(max_neighbours=40, max_pool=90)
    actual = find_near_duplicate_vectors(make_vectors_df(spark, vectors), config)
    assert_same_rows(actual, [(*row, 1.0) for row in brute_force_dedup(vectors)])


def test_descent_improves_recall_after_poor_seeding_and_audit_estimates_recall(spark):
    vectors = generate_clustered_vectors(1, [30] * 30, 0.22)
    expected_links = sum(n_links for _, n_links, *_ in brute_force_dedup(vectors))
    low_recall_config = NNDescent(
        seed_tables=2, fresh_tables=0, seed_pool=4, neighbours=10, min_recall=0.9
    )
    with pytest.warns(UserWarning, match="recall"):
        seeded = find_near_duplicate_vectors(
            make_vectors_df(spark, vectors), replace(low_recall_config, max_passes=0)
        )
    refined = find_near_duplicate_vectors(
        make_vectors_df(spark, vectors), replace(low_recall_config, max_passes=4)
    )
    recalls = [
        sum(collect_column_by_id(df, "n_links")) / expected_links
        for df in (seeded, refined)
    ]
    assert recalls[0] < 0.8 and 0.93 < recalls[1] <= 1
    audited_recalls = [df.first().audited_recall for df in (seeded, refined)]
    assert audited_recalls == pytest.approx(recalls, abs=0.05)


def test_splitting_dense_non_clique_pool_preserves_all_links(spark, as_if_large):
    noisy_cluster = generate_clustered_vectors(2, [500], 0.33)
    near_duplicates = noisy_cluster[:60] + 0.02 * np.random.default_rng(3).normal(
        size=(60, 32)
    )
    vectors = np.concatenate([noisy_cluster, near_duplicates])
    single_pool_config = NNDescent(
        seed_tables=1, fresh_tables=0, seed_pool=1000, max_pool=40, max_passes=1
    )
    actual = find_near_duplicate_vectors(
        make_vectors_df(spark, vectors), single_pool_config
    )
    expected = brute_force_dedup(vectors)
    assert sum(collect_column_by_id(actual, "n_links")) == sum(
        n_links for _, n_links, *_ in expected
    )
    assert_same_rows(actual.drop("audited_recall"), expected)


@pytest.mark.parametrize("max_neighbours", [64, 256])
def test_large_clusters_do_not_cause_premature_convergence(spark, max_neighbours):
    vectors = np.concatenate(
        [
            generate_clustered_vectors(4, [200] * 10, 0.001),
            generate_clustered_vectors(5, [2] * 20, 0.2),
        ]
    )
    config = NNDescent(
        seed_tables=1, fresh_tables=2, seed_pool=8, max_neighbours=max_neighbours
    )
    actual = find_near_duplicate_vectors(make_vectors_df(spark, vectors), config)
    expected = brute_force_dedup(vectors)
    missed_links = sum(n_links for _, n_links, *_ in expected) - sum(
        collect_column_by_id(actual, "n_links")
    )
    assert missed_links == 0
    assert_same_rows(actual, [(*row, 1.0) for row in expected])


def test_audit_sample_grows_to_include_links_and_recall_is_null_without_links(spark):
    vectors = generate_clustered_vectors(6, [1] * 600 + [2] * 8, 0.2)
    low_recall_config = NNDescent(
        seed_tables=1, seed_pool=2, audit_vectors=10, max_passes=0
    )
    with pytest.warns(UserWarning, match="recall"):
        actual = find_near_duplicate_vectors(
            make_vectors_df(spark, vectors), low_recall_config
        )
    recall = sum(collect_column_by_id(actual, "n_links")) / sum(
        n_links for _, n_links, *_ in brute_force_dedup(vectors)
    )
    assert actual.first().audited_recall == pytest.approx(recall)
    assert (
        find_near_duplicate_vectors(make_vectors_df(spark, np.eye(32)))
        .first()
        .audited_recall
        is None
    )


def test_lsh_miss_probability_at_threshold_is_stable_across_hash_widths():
    bit_collision_prob = 1 - np.arccos(0.95) / np.pi
    for bits in range(8, 30):
        assert (
            0.0005
            < (1 - bit_collision_prob**bits) ** NNDescent().tables(12, bits)
            < 0.0013
        )


def test_handles_edge_case_vectors_ids_and_column_name_collisions(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [1.0, float("inf")],
    ] * 2
    rows = [*enumerate(invalid_vectors), (None, [1.0, 0.0]), (20, [1.0, 0.0, 0.0])]
    rows += [
        (21, [1e300, 0.0]),
        (22, [1e-300, 0.0]),
        (23, [0.0, 1.0]),
        (23, [0.0, 1.0]),
    ]
    vectors_df = spark.createDataFrame(rows, VECTOR_SCHEMA).selectExpr(
        "*", "1 AS node", "2 AS kept"
    )
    unmatched_rows = [(vec_id, 0, vec_id, True) for vec_id, _ in rows[:14]]
    matched_rows = [(21, 1, 21, True), (22, 1, 21, False), *[(23, 1, 23, True)] * 2]
    actual = find_near_duplicate_vectors(vectors_df, NNDescent(min_cosine=1.0))
    assert_same_rows(actual.drop("audited_recall"), unmatched_rows + matched_rows)


def test_handles_empty_input(spark):
    assert find_near_duplicate_vectors(
        spark.createDataFrame([], VECTOR_SCHEMA)
    ).isEmpty()
