"""Test the suffix tree against a pure-Python reference implementation."""

import math
import random
import zlib
from collections import Counter, defaultdict

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from afterbell.llm.jobs import score_language
from afterbell.llm.suffix_tree import SuffixTreeConfig, fit_suffix_tree
from tests.comparing import assert_same_rows
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_column_by_id,
    make_documents,
    run_reference_sql,
    make_documents_with_ids,
    tokenize,
)

END_TOKEN = " "


class ReferenceSuffixTree:
    def __init__(self, texts: list, config: SuffixTreeConfig):
        self.growth = config
        self.after = defaultdict(Counter)
        for context, word in (step for text in texts for step in self.steps(text)):
            for start in range(len(context) + 1):
                self.after[context[start:]][word] += 1
        self.totals = {
            context: counts.total() for context, counts in self.after.items()
        }
        min_count = max(config.min_count, config.min_share * self.totals[()])
        frequent = [
            context
            for context, total in self.totals.items()
            if context and total >= min_count
        ]
        retained = [
            context for context in frequent if self.gain(context) > config.min_gain
        ]
        self.states = {
            (),
            *(context[start:] for context in retained for start in range(len(context))),
        }

    def steps(self, text):
        tokens = (END_TOKEN, *tokenize(text), END_TOKEN)
        for position in range(1, len(tokens)):
            yield tokens[max(position - self.growth.max_depth, 0) : position], tokens[
                position
            ]

    def probability(self, context: tuple, word: str, n_held_out: int = 0) -> float:
        count = self.after[context][word] - n_held_out
        total = self.totals[context] - n_held_out
        if not context:
            return (count + 0.5) / (total + 0.5 * (len(self.after[()]) + 1))
        prior = self.growth.smoothing * max(
            len(self.after[context]) - (n_held_out and not count), 1
        )
        return (count + prior * self.probability(context[1:], word, n_held_out)) / (
            total + prior
        )

    def gain(self, context: tuple) -> float:
        return sum(
            count * math.log(self.probability(context, word, 1))
            - count * math.log(self.probability(context[1:], word, 1))
            for word, count in self.after[context].items()
        )

    def score(self, text) -> float:
        log_likelihood = 0.0
        for context, word in self.steps(text):
            while context not in self.states:
                context = context[1:]
            log_likelihood += math.log10(self.probability(context, word))
        return log_likelihood


def generate_phrases(rng: random.Random, count: int) -> str:
    phrases = [
        "salt and pepper",
        "black and white",
        "The cat",
        "the dog",
        "to be or not to be",
    ]
    return " ".join(
        rng.choice([*phrases, f"w{rng.randrange(400)}"]) for _ in range(count)
    )


@pytest.mark.parametrize("sizes", [{}, {"block_bytes": 3000, "shard_tokens": 700}])
def test_scores_match_reference_across_block_and_shard_sizes(spark, sizes):
    rng = random.Random(9)
    config = SuffixTreeConfig(min_share=1e-3, **sizes)
    train_texts = [
        generate_phrases(rng, rng.randrange(60)) for _ in range(200)
    ] + EDGE_CASE_TEXTS
    eval_texts = [
        generate_phrases(rng, 30) + " unseen",
        generate_phrases(rng, 20_000),
        *train_texts[:20],
        *EDGE_CASE_TEXTS,
    ]
    tree = fit_suffix_tree(make_documents(spark, train_texts), config)
    reference = ReferenceSuffixTree(train_texts, config)
    assert {("salt", "and"), ("not", "to", "be")} <= reference.states
    assert (
        tree.states.retained.sum() == len(reference.states) < len(tree.states.keys) / 2
    )
    actual = collect_column_by_id(
        tree.score(make_documents(spark, eval_texts, "score", "row", "block")), "score"
    )
    assert actual == pytest.approx(
        [reference.score(text) for text in eval_texts], rel=1e-6
    )
    for state in reference.states:
        probabilities = (
            reference.probability(state, word)
            for word in [*reference.after[()], "unseen"]
        )
        assert math.fsum(probabilities) == pytest.approx(1)


def test_sample_documents_match_reference_sql_and_tree_outperforms_unigram_baseline(
    spark, sample_dir
):
    table = pq.read_table(f"{sample_dir}/documents.parquet")
    held_out_mask = [
        zlib.crc32(str(doc_id).encode()) % 5 == 1
        for doc_id in table["doc_id"].to_pylist()
    ]
    table_with_split = table.append_column("held_out", pa.array(held_out_mask))
    expected = run_reference_sql("unigram_scores", documents=table_with_split)
    scores = score_language(spark, sample_dir).toArrow()
    assert_same_rows(scores.select(expected.column_names), expected)
    held_out_scores = scores.filter(scores["held_out"]).to_pandas()
    assert (held_out_scores.score > held_out_scores.base_score).mean() > 0.8


def test_handles_null_ids_and_duplicate_rows(spark):
    docs = make_documents_with_ids(
        spark, [(None, "a b"), (-3, "a b"), (-3, "a b"), (2**62, None)]
    )
    scores = (
        fit_suffix_tree(docs).score(docs).select("doc_id", "n_tokens", "train_tokens")
    )
    assert_same_rows(scores, [(None, 3, 10), (-3, 3, 10), (-3, 3, 10), (2**62, 1, 10)])


def test_handles_empty_input(spark):
    tree = fit_suffix_tree(make_documents(spark, []))
    assert tree.score(make_documents(spark, [])).isEmpty()
    assert_same_rows(
        tree.score(make_documents(spark, ["a b"])), [(0, 3, 0, 0, 0.0, 0.0)]
    )
