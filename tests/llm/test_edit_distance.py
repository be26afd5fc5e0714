"""Test batched edit distance threshold checks against the exact distance of each pair."""

import random

import pytest

from afterbell.llm.edit_distance import batch_within_distance, edit_distance


def add_typos(rng: random.Random, text: str, alphabet: str) -> str:
    for _ in range(rng.choice([0, 1, 3, 10, 40])):
        position = rng.randint(0, len(text))
        inserted = "".join(rng.choices(alphabet, k=rng.randrange(4)))
        text = text[:position] + inserted + text[position + rng.randrange(4) :]
    return text


@pytest.mark.parametrize("alphabet", ["ab", "a \0", "abcdefgh é😀"])
def test_threshold_check_matches_exact_edit_distance(alphabet):
    rng, cases, expected = random.Random(3), [], []
    for length in [*range(12), 30, 64, 65, 200, 700, 2500] * 12:
        left = "".join(rng.choices(alphabet, k=length))
        right = add_typos(rng, left, alphabet)
        distance = edit_distance(left, right)
        for max_distance in (
            0,
            distance // 2,
            max(distance - 1, 0),
            distance,
            distance + 7,
        ):
            cases.append((left, right, max_distance))
            expected.append(distance <= max_distance)
    assert batch_within_distance(cases).tolist() == expected
    assert [batch_within_distance([case])[0] for case in cases] == expected


def test_dissimilar_pairs_do_not_affect_other_pairs_in_batch():
    cases = [("a" * 1000, "b" * 990, 10), ("c" * 1000, "c" * 1000, 0)] * 300
    assert batch_within_distance(cases).tolist() == [False, True] * 300


def test_handles_empty_batch():
    assert batch_within_distance([]).tolist() == []
