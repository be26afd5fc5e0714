"""Test the utilities shared by the LLM data operators."""

import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from afterbell.llm.arrays import pack_arrays, unpack_arrays
from afterbell.llm.batches import rebatch_by_bytes, rebatch_by_group
from afterbell.llm.components import connected_components
from afterbell.llm.edit_distance import edit_distance, within_distance
from afterbell.llm.matching import find_match_components
from afterbell.llm.scratch import ScratchSpace
from afterbell.llm.words import split_words
from tests.llm.corpora import brute_force_components, tokenize

deterministic_settings = settings(deadline=None, derandomize=True)


def get_duplicate_groups(assignments) -> set[frozenset]:
    groups = {}
    for node, component in assignments:
        groups.setdefault(component, set()).add(node)
    return {frozenset(group) for group in groups.values() if len(group) > 1}


@deterministic_settings
@given(st.lists(st.none() | st.text("aB é\t\n\x00É"), min_size=1))
def test_split_words_matches_reference_tokenizer(texts):
    words = split_words(pa.array(["cut off", *texts], pa.string())[1:])
    decoded = [word.decode() for word in words.vocabulary.take(words.codes).to_pylist()]
    actual = [
        decoded[start:end] for start, end in zip(words.offsets, words.offsets[1:])
    ]
    assert actual == [tokenize(text) for text in texts]


@deterministic_settings
@given(st.text("abé", max_size=150), st.text("abé", max_size=150))
def test_edit_distance_matches_levenshtein_recurrence(left, right):
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j] + (left_char != right_char),
                    prev_row[j + 1] + 1,
                    row[-1] + 1,
                )
            )
    assert edit_distance(left, right) == row[-1]
    assert within_distance(left, right, row[-1]) and not within_distance(
        left, right, row[-1] - 1
    )


def test_pack_and_unpack_arrays_round_trip():
    arrays = [
        np.array([0, 2**64 - 1], np.uint64),
        np.arange(0),
        np.arange(300),
        np.float32([0.1]),
    ]
    for actual, expected in zip(
        unpack_arrays(pack_arrays(*arrays)), arrays, strict=True
    ):
        assert actual.astype(expected.dtype).tolist() == expected.tolist()


def test_rebatch_by_bytes_is_independent_of_input_batch_size():
    rows = pa.record_batch({"text": ["x" * (n * 37 % 500) for n in range(200)]})
    output_sizes = [
        [
            len(batch)
            for batch in rebatch_by_bytes(
                (rows[n : n + size] for n in range(0, 200, size)), 2000
            )
        ]
        for size in (1, 7, 200)
    ]
    assert (
        output_sizes[0] == output_sizes[1] == output_sizes[2]
        and sum(output_sizes[0]) == 200
    )


def test_rebatch_by_group_does_not_split_groups():
    rows = pa.record_batch({"key": np.arange(100) // 7})
    batches = list(
        rebatch_by_group((rows[n : n + 5] for n in range(0, 100, 5)), "key", 100)
    )
    assert len(batches) > 1 and pa.concat_batches(batches) == rows
    assert sum(len(batch["key"].unique()) for batch in batches) == 15


def test_connected_components_contracts_chains_and_hubs_over_multiple_levels(spark):
    chain = random.Random(1).sample(range(400), 400)
    edges = [
        *zip(chain, chain[1:]),
        *((1000, 1001 + n) for n in range(300)),
        (-5, 2**62),
    ]
    edges_df = spark.createDataFrame(edges, "node long, other long").repartition(8)
    with ScratchSpace(spark) as scratch:
        actual = connected_components(edges_df, scratch, task_links=40).collect()
    assert len(actual) == 703
    assert get_duplicate_groups(actual) == set(
        map(frozenset, (chain, range(1000, 1301), (-5, 2**62)))
    )


def test_finds_all_matches_when_bucket_exceeds_cell_weight(spark, as_if_large):
    rng = random.Random(2)
    values = [0] * 150 + [rng.randrange(1, 400) for _ in range(150)]

    def make_matcher(batch):
        assert max(np.unique(batch["cell"].to_numpy(), return_counts=True)[1]) < 80
        batch_values = batch["value"].to_numpy()
        return lambda left, right: abs(batch_values[left] - batch_values[right]) <= 1

    items = spark.createDataFrame(list(enumerate(values)), "node long, value long")
    items = items.selectExpr("*", "array(7L) AS buckets", "1 AS weight")
    with ScratchSpace(spark) as scratch:
        actual = find_match_components(
            items, make_matcher, scratch, cell_weight=20
        ).collect()
    expected = brute_force_components(
        len(values), lambda a, b: abs(values[a] - values[b]) <= 1
    )
    assert get_duplicate_groups(actual) == get_duplicate_groups(enumerate(expected))


def test_scratch_tables_are_deleted_on_exception(spark):
    with pytest.raises(ZeroDivisionError), ScratchSpace(spark) as scratch:
        file = Path(scratch.save(spark.range(3)).inputFiles()[0].removeprefix("file:"))
        assert file.exists()
        raise ZeroDivisionError
    assert not file.parent.parent.exists()
