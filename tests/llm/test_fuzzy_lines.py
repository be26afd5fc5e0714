"""Test line deduplication against a brute-force pairwise comparison."""

import random
import re

import numpy as np
import pyarrow as pa
import pytest

from afterbell.llm.arrays import mix64
from afterbell.llm.edit_distance import edit_distance
from afterbell.llm.fuzzy_lines import SimHash, remove_duplicate_lines
from afterbell.llm.words import split_words
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    apply_random_edits,
    generate_words,
    brute_force_components,
    make_documents_with_ids,
)


def normalised(line: str) -> str:
    return " ".join(re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", line.lower()))


def compute_signatures(lines: list[str]) -> np.ndarray:
    return SimHash().signatures(split_words(pa.array(lines))).view(np.uint32)


def brute_force_dedup(texts: list) -> list:
    lines = [normalised(line) for text in texts for line in (text or "").split("\n")]
    distinct = list(dict.fromkeys(filter(None, lines)))
    signatures = compute_signatures(distinct)

    def is_match(a: int, b: int) -> bool:
        hamming_distances = np.bitwise_count(signatures[a] ^ signatures[b])
        both_short = all(len(distinct[index].split(" ")) < 12 for index in (a, b))
        if not both_short and (
            hamming_distances.min() > 0 or hamming_distances.sum() > 128
        ):
            return False
        max_length = max(len(distinct[a]), len(distinct[b]))
        return 10 * edit_distance(distinct[a], distinct[b]) <= max_length

    component_by_line = dict(
        zip(distinct, brute_force_components(len(distinct), is_match))
    )
    seen = set()

    def is_first_occurrence(line: str) -> bool:
        component = component_by_line.get(normalised(line))
        is_new = component is None or component not in seen
        seen.add(component)
        return is_new

    return [
        text and "\n".join(filter(is_first_occurrence, text.split("\n")))
        for text in texts
    ]


def test_removes_exact_and_near_duplicate_lines(spark):
    boilerplate = " ".join(generate_words(random.Random(5), 200))
    texts = [
        f"Home | About\n{boilerplate}\n\nfirst\n---",
        f"HOME -- about!\r\nsecond\n\n{boilerplate.replace(' ', 'x ', 1)}\nSecond\n---",
        "about home\nÉté",
        "été",
    ]
    actual = remove_duplicate_lines(make_documents(spark, texts))
    assert_same_rows(
        actual,
        [(0, texts[0], 0), (1, "second\n\n---", 3), (2, texts[2], 0), (3, "", 1)],
    )


def test_matches_brute_force_when_skewed_buckets_exceed_cell_weight(spark, as_if_large):
    rng = random.Random(6)
    templates = [generate_words(rng, length) for length in (3, 12, 40, 40, 80, 300)]

    def generate_line() -> str:
        words = rng.choice([*templates, templates[2], generate_words(rng, 20)])
        if rng.random() < 0.1:
            return " ".join(rng.sample(words, len(words)))
        return " ".join(apply_random_edits(rng, words, rng.randrange(3)))

    texts = [
        "\n".join(generate_line() for _ in range(4)) for _ in range(120)
    ] + EDGE_CASE_TEXTS * 2
    actual = remove_duplicate_lines(
        make_documents(spark, texts), SimHash(cell_weight=16)
    )
    assert collect_column_by_id(actual, "text") == brute_force_dedup(texts)


def test_short_lines_with_one_edited_span_are_matched_by_edit_distance_only(spark):
    # These footers and their typos are synthetic test data.
    lines = ["copyright 2019 example press", "copyright 2020 example press"]
    rng = random.Random(10)
    for n_words in [*range(1, 12)] * 15:
        word_length = max(12 // n_words, 4)
        line = " ".join(
            "".join(rng.choices("abcdeé日", k=word_length)) for _ in range(n_words)
        )
        width = rng.randint(1, len(line) // 10)
        start, (deleted, inserted) = rng.randrange(len(line)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        lines += [
            line,
            line[:start] + "x" * width * inserted + line[start + width * deleted :],
            line[::-1],
        ]
    normalised_lines = list(map(normalised, lines))

    def is_match(a: int, b: int) -> bool:
        return 10 * edit_distance(normalised_lines[a], normalised_lines[b]) <= max(
            len(normalised_lines[a]), len(normalised_lines[b])
        )

    expected = [
        int(n != component_id)
        for n, component_id in enumerate(brute_force_components(len(lines), is_match))
    ]
    actual = collect_column_by_id(
        remove_duplicate_lines(make_documents(spark, lines)), "n_removed_lines"
    )
    assert sum(actual) == sum(expected)
    assert actual == expected


def test_long_lines_are_compared_without_truncation(spark):
    rng = random.Random(7)
    long_line = generate_words(rng, 100_000, vocabulary=10**6)
    texts = [
        " ".join(words)
        for words in (
            long_line,
            apply_random_edits(rng, long_line, 50),
            long_line[:80_000],
        )
    ]
    assert collect_column_by_id(
        remove_duplicate_lines(make_documents(spark, texts)), "n_removed_lines"
    ) == [0, 1, 0]


def test_dense_blocks_match_bitwise_majority_of_distinct_word_hashes():
    lines = [
        " ".join(generate_words(random.Random(n), n, 900))
        for n in (1, 2, 7, 254, 300, 2000)
    ]
    for line, signature in zip(lines, compute_signatures(lines)):
        hashes = split_words(pa.array([line])).vocabulary_hashes
        hash_bytes = np.stack([mix64(hashes, lane) for lane in range(4)], axis=1).view(
            np.uint8
        )
        majority = 2 * np.unpackbits(hash_bytes, axis=1).sum(axis=0) > len(hashes)
        popcounts = np.bitwise_count(signature[:8].view(np.uint64))
        assert popcounts.tolist() == majority.reshape(4, 64).sum(axis=1).tolist()


def test_signature_is_independent_of_other_lines_in_batch():
    lines = [
        "one",
        "one two",
        "two one",
        " ".join(generate_words(random.Random(9), 500)),
    ]
    unbatched = np.vstack([compute_signatures([line]) for line in lines])
    assert (compute_signatures(lines) == unbatched).all()


@pytest.mark.parametrize(
    "length, changes", [(10, 1), (20, 1), (40, 3), (80, 1), (80, 6)]
)
def test_most_near_duplicate_lines_share_a_signature_block(length, changes):
    rng = random.Random(8)
    lines = [generate_words(rng, length) for _ in range(300)]
    before = compute_signatures([" ".join(words) for words in lines])
    after = compute_signatures(
        [" ".join(apply_random_edits(rng, words, changes)) for words in lines]
    )
    assert (before == after).any(axis=1).mean() > 0.9
    assert not (before == np.roll(before, 1, axis=0)).any()


def test_handles_null_ids_duplicate_ids_and_column_name_collisions(spark):
    rows = [(None, "a"), (1, "a\na"), (1, "a\na"), (2, "a\nb"), (2, "c\na")]
    docs = make_documents_with_ids(spark, rows).selectExpr(
        "*", "'x' AS n_removed_lines", "7 AS document"
    )
    expected = [(None, "a", 0), (1, "a", 1), (1, "a", 1), (2, "b", 1), (2, "c", 1)]
    assert_same_rows(remove_duplicate_lines(docs), [(*row, 7) for row in expected])


def test_input_without_words_is_unchanged(spark):
    for texts in ([], [None, "", "?"]):
        assert (
            collect_column_by_id(
                remove_duplicate_lines(make_documents(spark, texts)), "text"
            )
            == texts
        )
