"""A word-level probabilistic suffix tree (Ron, Singer and Tishby, Machine Learning 25, 1996).

The states of the tree are contexts of up to ``max_depth`` words. A context is retained if it is
frequent and its next-word distribution diverges from that of its parent (the context without its
first word). Distributions are smoothed towards the parent's, and each token is scored using the
longest retained suffix of the preceding words.

Only the states are broadcast, and ``min_share`` bounds their number. The corpus-wide (state, word)
counts stay sharded. Each block of documents sends one packed lookup request per shard for the
pairs it needs and receives one response, so only a few bytes are shuffled per token.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace
from functools import partial
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, monotonically_increasing_id, pmod

from afterbell.llm.arrays import (
    value_counts,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    pack_arrays,
    lookup_indices,
    run_offsets,
    unpack_arrays,
)
from afterbell.llm.batches import MIB, rebatch_by_bytes, map_batches
from afterbell.llm.scratch import save
from afterbell.llm.words import split_words

# End-of-text token, also used as the context of a document's first word.
_BOUNDARY = np.uint64(0)
_ROOT = 0

# To limit skew, words exceeding this fraction of a shard are salted by context across all shards.
_HOT_WORD_FRACTION = 1 / 16

_MESSAGE_SCHEMA = "shard int, block long, packet binary"
_SCORE_SCHEMA = """doc_id long, n_tokens long, n_known long, train_tokens long,
             base_score double, score double"""

# Sentinel block ID for a shard's counts, so that they sort before all lookup requests.
_COUNTS_BLOCK = -1


@dataclass(frozen=True)
class SuffixTreeConfig:
    """Hyperparameters and memory limits for fitting a suffix tree.

    A context must precede at least a ``min_share`` fraction of all tokens and occur at least
    ``min_count`` times. It passes the divergence test if its total leave-one-out log-likelihood
    gain over its parent exceeds ``min_gain`` nats. The parent distribution is weighted by
    ``smoothing`` pseudo-counts per distinct next word, as in Witten-Bell smoothing.

    ``block_bytes`` and ``shard_tokens`` bound task memory and do not affect the model. A message
    covers ``block_bytes * shard_tokens / corpus_bytes`` tokens and is inefficient below 100.
    The defaults need 200 MB per task and suit up to 100 GB; increase both for larger corpora.
    """

    max_depth: int = 4
    min_share: float = 2e-5
    min_count: int = 4
    min_gain: float = 2.0
    smoothing: float = 4.0
    block_bytes: int = 8 * MIB
    shard_tokens: int = 1_500_000


class ContextStates(NamedTuple):
    """The tree's contexts sorted by depth, starting with the empty root context."""

    keys: np.ndarray
    ancestors: np.ndarray
    """Row ``d`` holds the ID of each state's ``d``-word suffix, or -1 if the state is shorter."""
    hot: np.ndarray
    """Single-word state IDs of the hot words, which are salted across all shards."""
    shards: int
    totals: np.ndarray | None = None
    followers: np.ndarray | None = None
    retained: np.ndarray | None = None

    @property
    def depths(self) -> np.ndarray:
        """The number of words in each context."""
        return (self.ancestors[1:] >= 0).sum(axis=0)


class _BroadcastStates:
    """States broadcast as plain arrays, so executors can deserialise them without this package."""

    def __init__(self, spark: SparkSession, states: ContextStates):
        self._fields = spark.sparkContext.broadcast(tuple(states))

    @property
    def value(self) -> ContextStates:
        return ContextStates(*self._fields.value)


@dataclass(frozen=True)
class SuffixTree:
    """A fitted model: context states and a table of next-word counts in shared storage."""

    growth: SuffixTreeConfig
    states: ContextStates
    counts: DataFrame

    def score(self, docs: DataFrame) -> DataFrame:
        """Return one row per input row, with the log10 probability of its full text.

        Tokens are the words, with A-Z lower-cased, plus an end-of-text token. Output columns are
        ``doc_id``, ``n_tokens``, ``n_known`` (tokens seen in training), ``train_tokens``,
        ``base_score`` (from the root alone, an add-half unigram model) and ``score``. All
        out-of-vocabulary words count as the same word. Null or empty text has only the end-of-text
        token. Null IDs and duplicate rows are scored normally, and extra columns are ignored.
        """
        shared = _BroadcastStates(docs.sparkSession, self.states)
        texts = docs.select("text", col("doc_id").cast("long"))
        # Sort so that a retried task produces the same blocks as the failed attempt.
        sorted_df = texts.sortWithinPartitions("doc_id", "text")
        indexed_df = sorted_df.withColumn("row", monotonically_increasing_id())
        requests = map_batches(
            indexed_df,
            partial(_build_lookup_requests, shared, self.growth),
            _MESSAGE_SCHEMA,
        )
        by_shard = _repartition_by_shard(
            requests.unionByName(self.counts), self.states.shards
        )
        responses = map_batches(
            by_shard,
            partial(_resolve_lookup_requests, shared, self.growth),
            _MESSAGE_SCHEMA,
        )
        by_block = responses.repartition("block").sortWithinPartitions("block", "shard")
        return map_batches(
            by_block, partial(_aggregate_document_scores, shared), _SCORE_SCHEMA
        )


def fit_suffix_tree(
    docs: DataFrame, growth: SuffixTreeConfig = SuffixTreeConfig()
) -> SuffixTree:
    """Fit a suffix tree on all tokens in ``docs``, without deduplicating rows.

    Empty input gives a model with an empty vocabulary that assigns probability 1 to every text.
    """
    texts = docs.select("text")
    states = _find_candidate_contexts(texts, growth)
    shared = _BroadcastStates(docs.sparkSession, states)
    partial_counts = map_batches(
        texts, partial(_count, shared, growth), _MESSAGE_SCHEMA
    )
    merged_counts = map_batches(
        _repartition_by_shard(partial_counts, states.shards),
        partial(_merge_counts, shared),
        _MESSAGE_SCHEMA,
    )
    tree = SuffixTree(growth, states, save(merged_counts))

    totals, n_followers = _sum_by_state(tree, _pair_count_statistics, 2).astype(
        np.int64
    )
    n_followers[_ROOT] += len(states.hot)
    tree = replace(tree, states=states._replace(totals=totals, followers=n_followers))

    (gains,) = _sum_by_state(
        tree, partial(_divergence_gains, smoothing=growth.smoothing), 1
    )
    is_frequent = totals >= max(growth.min_count, growth.min_share * totals[_ROOT])
    suffixes = states.ancestors[:, is_frequent & (gains > growth.min_gain)]
    is_retained = np.isin(np.arange(len(totals)), np.append(suffixes, _ROOT))
    return replace(tree, states=tree.states._replace(retained=is_retained))


def _hash_tokens(texts: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token hashes of all texts and the token count per text."""
    tokens, counts = [], []
    for chunk in rebatch_by_bytes([texts]):
        words = split_words(chunk["text"])
        tokens.append(np.insert(words.hashes(), words.offsets[1:], _BOUNDARY))
        counts.append(np.diff(words.offsets) + 1)
    return np.concatenate(tokens), np.concatenate(counts)


def _extend_contexts(
    tokens: np.ndarray, positions: np.ndarray, keys: np.ndarray, depth: int
):
    """Extend contexts at ``positions`` to ``depth`` tokens, dropping any that would span documents."""
    if depth > 1:
        can_extend = tokens[positions - depth + 1] != _BOUNDARY
        positions = positions[can_extend]
        keys = keys[can_extend]
        return positions, mix64(keys) + tokens[positions - depth], keys
    return positions, tokens[positions - 1], keys


def _find_candidate_contexts(
    texts: DataFrame, growth: SuffixTreeConfig
) -> ContextStates:
    """Find a superset of the frequent contexts, with at most ``2 / min_share`` per depth.

    Each block emits only contexts with a local frequency of at least ``min_share / 2``. This
    undercounts by less than half the threshold, so frequent contexts still reach the other half.
    """
    schema = "depth int, key long, parent long, seen long"
    local_counts = map_batches(
        texts, partial(_find_locally_frequent_contexts, growth), schema
    )
    global_counts = save(
        local_counts.groupBy("depth", "key", "parent").agg(F.sum("seen").alias("seen"))
    )
    n_tokens = global_counts.filter("depth = 0").agg(F.sum("seen")).first()[0] or 0
    half_threshold = growth.min_share * n_tokens / 2
    min_support = max(half_threshold, growth.min_count - half_threshold)
    candidates = global_counts.filter(
        (col("depth") > 0) & (col("seen") >= min_support)
    ).toArrow()
    candidates = candidates.sort_by([("depth", "ascending"), ("key", "ascending")])
    depths, keys, parent_keys, counts = (
        np.append(0, column.to_numpy()) for column in candidates.columns
    )

    ancestors = np.full((growth.max_depth + 1, len(keys)), -1, np.int32)
    ancestors[0] = _ROOT
    for depth in range(1, growth.max_depth + 1):
        level = np.flatnonzero(depths == depth)
        if depth > 1:
            parent_level = np.flatnonzero(depths == depth - 1)
            ancestors[:, level] = ancestors[
                :, parent_level[lookup_indices(parent_keys[level], keys[parent_level])]
            ]
        ancestors[depth, level] = level
    n_partitions = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    n_shards = max(n_partitions, -(-n_tokens // growth.shard_tokens))
    hot_state_ids = np.flatnonzero(
        (depths == 1) & (counts >= _HOT_WORD_FRACTION * n_tokens / n_shards)
    )
    return ContextStates(keys.view(np.uint64), ancestors, hot_state_ids, n_shards)


def _find_locally_frequent_contexts(
    growth: SuffixTreeConfig, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def build_count_batch(
        depth: int, keys: np.ndarray, parent_keys: np.ndarray, counts
    ) -> pa.RecordBatch:
        columns = [
            np.full(len(keys), depth, np.int32),
            keys.view(np.int64),
            parent_keys.view(np.int64),
        ]
        return pa.record_batch(
            [*columns, counts], names=["depth", "key", "parent", "seen"]
        )

    for block in rebatch_by_bytes(batches, growth.block_bytes):
        tokens, _ = _hash_tokens(block)
        positions, keys = np.arange(len(tokens)), np.zeros_like(tokens)
        yield build_count_batch(0, keys[:1], keys[:1], [len(tokens)])
        for depth in range(1, growth.max_depth + 1):
            positions, keys, parent_keys = _extend_contexts(
                tokens, positions, keys, depth
            )
            distinct_keys, counts = value_counts(keys)
            is_frequent = counts >= growth.min_share * len(tokens) / 2
            indices = lookup_indices(keys, distinct_keys[is_frequent])
            is_match = indices >= 0
            frequent_parent_keys = np.zeros(is_frequent.sum(), np.uint64)
            frequent_parent_keys[indices[is_match]] = parent_keys[is_match]
            yield build_count_batch(
                depth,
                distinct_keys[is_frequent],
                frequent_parent_keys,
                counts[is_frequent],
            )
            positions, keys = positions[is_match], keys[is_match]


def _match_longest_states(states: ContextStates, tokens: np.ndarray) -> np.ndarray:
    """Return the longest state matching each token's context, skipping pruned states."""
    state_ids = np.full(len(tokens), _ROOT, np.int32)
    positions = np.arange(len(tokens))
    keys = tokens
    depths = states.depths
    is_retained = True if states.retained is None else states.retained
    for depth in range(1, len(states.ancestors)):
        positions, keys, _ = _extend_contexts(tokens, positions, keys, depth)
        level = np.flatnonzero((depths == depth) & is_retained)
        indices = lookup_indices(keys, states.keys[level])
        is_match = indices >= 0
        positions = positions[is_match]
        keys = keys[is_match]
        state_ids[positions] = level[indices[is_match]]
    return state_ids


class _PairCounts(NamedTuple):
    """Distinct (word, state) pairs with their counts, sorted by word and state."""

    words: np.ndarray
    pairs_per_word: np.ndarray
    states: np.ndarray
    counts: np.ndarray | None = None

    @property
    def word_of_pair(self) -> np.ndarray:
        return offsets_to_segment_ids(lengths_to_offsets(self.pairs_per_word))


def _aggregate_pairs(
    words: np.ndarray, word_indices: np.ndarray, states: np.ndarray, counts: np.ndarray
) -> tuple[_PairCounts, np.ndarray]:
    """Sum counts by (word, state) pair; also return the indices that sort the input pairs."""
    packed_keys = word_indices << 32 | states
    sort_order = np.argsort(packed_keys)
    run_starts = run_offsets(packed_keys[sort_order])[:-1]
    distinct_keys = packed_keys[sort_order[run_starts]]
    pairs_per_word = np.bincount(distinct_keys >> 32, minlength=len(words))
    sums = np.add.reduceat(counts[sort_order], run_starts)
    return (
        _PairCounts(words, pairs_per_word, distinct_keys & 0xFFFFFFFF, sums),
        sort_order,
    )


def _shard_pairs(
    states: ContextStates, tokens: np.ndarray
) -> Iterator[tuple[int, _PairCounts, np.ndarray]]:
    """Yield each shard's ID, its pair counts, and its token positions sorted by pair."""
    state_ids = _match_longest_states(states, tokens)
    is_hot = lookup_indices(tokens, states.keys[states.hot]) >= 0
    # Salt hot words by the last context word, so a state's non-root suffixes stay in one shard.
    shard_hashes = mix64(
        tokens + (states.ancestors[1][state_ids] * is_hot).astype(np.uint64)
    )
    shard_ids = (shard_hashes % states.shards).astype(np.min_scalar_type(states.shards))
    shard_order = np.argsort(shard_ids, kind="stable")
    for positions in np.split(shard_order, run_offsets(shard_ids[shard_order])[1:-1]):
        words, word_indices = np.unique(tokens[positions], return_inverse=True)
        pairs, sort_order = _aggregate_pairs(
            words, word_indices, state_ids[positions], np.ones_like(word_indices)
        )
        yield int(shard_ids[positions[0]]), pairs, positions[sort_order]


def _unpack_pairs(payload: bytes) -> _PairCounts:
    words, *rest = unpack_arrays(payload)
    return _PairCounts(words.view(np.uint64), *rest)


def _build_message_batch(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
    fields = [("shard", pa.int32()), ("block", pa.int64()), ("packet", pa.binary())]
    return pa.record_batch(list(zip(*rows)), schema=pa.schema(fields))


def _read_messages(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[int, int, bytes]]:
    for batch in batches:
        for row in zip(*batch.columns):
            yield tuple(value.as_py() for value in row)


def _repartition_by_shard(messages: DataFrame, n_shards: int) -> DataFrame:
    partitioned_df = messages.repartitionById(n_shards, pmod("shard", lit(n_shards)))
    return partitioned_df.sortWithinPartitions("shard", "block")


def _count(
    shared: _BroadcastStates,
    growth: SuffixTreeConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for block in rebatch_by_bytes(batches, growth.block_bytes):
        sharded_pairs = _shard_pairs(shared.value, _hash_tokens(block)[0])
        yield _build_message_batch(
            [
                (shard_id, _COUNTS_BLOCK, pack_arrays(*pairs))
                for shard_id, pairs, _ in sharded_pairs
            ]
        )


def _merge_counts(
    shared: _BroadcastStates, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum each shard's partial counts and roll them up to all suffixes of their states."""
    for shard_id, messages in groupby(_read_messages(batches), itemgetter(0)):
        partial_counts = (_unpack_pairs(payload) for *_, payload in messages)
        pairs = _PairCounts(*map(np.concatenate, zip(*partial_counts)))
        words, word_indices = np.unique(pairs.words, return_inverse=True)
        pairs, _ = _aggregate_pairs(
            words, word_indices[pairs.word_of_pair], pairs.states, pairs.counts
        )
        suffixes = shared.value.ancestors[:, pairs.states]
        _, pair_indices = np.nonzero(suffixes >= 0)
        pairs, _ = _aggregate_pairs(
            words,
            pairs.word_of_pair[pair_indices],
            suffixes[suffixes >= 0],
            pairs.counts[pair_indices],
        )
        yield _build_message_batch([(shard_id, _COUNTS_BLOCK, pack_arrays(*pairs))])


class _Shard:
    """Count lookups and smoothed probabilities for a single shard."""

    def __init__(self, states: ContextStates, pairs: _PairCounts):
        self.states, self.pairs = states, pairs
        # A trailing sentinel with a zero count keeps lookups of missing keys in bounds.
        self._packed = np.append(
            pairs.word_of_pair << 32 | pairs.states, np.iinfo(np.int64).max
        )
        self._counts = np.append(pairs.counts, 0)

    def find(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's index in this shard (-1 if missing) and its corpus count."""
        word_indices = np.searchsorted(self.pairs.words, words)
        word_indices[
            np.searchsorted(self.pairs.words, words, "right") == word_indices
        ] = -1
        counts = self._count(word_indices, _ROOT)
        # Every occurrence of a word is followed by a token, so its count equals its state's total.
        hot_indices = lookup_indices(words, self.states.keys[self.states.hot])
        counts[hot_indices >= 0] = self.states.totals[
            self.states.hot[hot_indices[hot_indices >= 0]]
        ]
        return word_indices, counts

    def probabilities(
        self, query_pairs: _PairCounts, smoothing: float, left_out: int = 0
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the probability of each pair's word given its state, and given the parent state."""
        word_indices, word_counts = (
            values[query_pairs.word_of_pair] for values in self.find(query_pairs.words)
        )
        probs = _root_probabilities(self.states, word_counts, left_out)
        parent_probs = probs.copy()
        active_indices = np.arange(len(probs))
        for level in self.states.ancestors[1:]:
            active_indices = active_indices[
                level[query_pairs.states[active_indices]] >= 0
            ]
            state_ids = level[query_pairs.states[active_indices]]
            pair_counts = (
                self._count(word_indices[active_indices], state_ids) - left_out
            )
            prior_weight = smoothing * np.maximum(
                self.states.followers[state_ids] - left_out * (pair_counts == 0), 1
            )
            parent_probs[active_indices] = probs[active_indices]
            total = self.states.totals[state_ids] - left_out
            probs[active_indices] = (
                pair_counts + prior_weight * probs[active_indices]
            ) / (total + prior_weight)
        return probs, parent_probs

    def _count(self, word_indices: np.ndarray, states: np.ndarray | int) -> np.ndarray:
        lookup_keys = word_indices << 32 | states
        positions = np.searchsorted(self._packed, lookup_keys)
        return self._counts[positions] * (self._packed[positions] == lookup_keys)


def _root_probabilities(
    states: ContextStates, counts: np.ndarray, left_out: int = 0
) -> np.ndarray:
    total = states.totals[_ROOT] - left_out + 0.5 * (states.followers[_ROOT] + 1)
    return (counts - left_out + 0.5) / total


def _pair_count_statistics(
    states: ContextStates, pairs: _PairCounts
) -> list[np.ndarray]:
    """Return pair counts and distinct-follower flags; hot words span shards, so are unflagged at the root."""
    is_hot = np.isin(pairs.words, states.keys[states.hot])[pairs.word_of_pair]
    return [pairs.counts, ~(is_hot & (pairs.states == _ROOT))]


def _divergence_gains(
    states: ContextStates, pairs: _PairCounts, smoothing: float
) -> list[np.ndarray]:
    """Return each pair's contribution to its state's leave-one-out divergence from the parent."""
    probs, parent_probs = _Shard(states, pairs).probabilities(
        pairs, smoothing, left_out=1
    )
    return [pairs.counts * np.log(probs / parent_probs)]


def _sum_by_state(tree: SuffixTree, metrics_fn, n_metrics: int) -> np.ndarray:
    """Sum the ``n_metrics`` per-pair values from ``metrics_fn`` into one column per state."""
    shared = _BroadcastStates(tree.counts.sparkSession, tree.states)
    metric_columns = [f"value_{i}" for i in range(n_metrics)]

    def sum_shards(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((n_metrics, len(shared.value.keys)))
        for *_, payload in _read_messages(batches):
            pairs = _unpack_pairs(payload)
            for row, values in zip(sums, metrics_fn(shared.value, pairs)):
                row += np.bincount(pairs.states, values, len(row))
        state_ids = np.flatnonzero(sums.any(axis=0))
        yield pa.record_batch(
            [state_ids, *sums[:, state_ids]], names=["state", *metric_columns]
        )

    schema = ", ".join(["state long", *(f"{name} double" for name in metric_columns)])
    state_totals = (
        map_batches(tree.counts, sum_shards, schema)
        .groupBy("state")
        .sum(*metric_columns)
        .toArrow()
    )
    state_ids, *values = (column.to_numpy() for column in state_totals.columns)
    sums = np.zeros((n_metrics, len(tree.states.keys)))
    sums[:, state_ids] = values
    return sums


def _build_lookup_requests(
    shared: _BroadcastStates,
    growth: SuffixTreeConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Build per-shard lookup requests, deduplicated so each pair is requested once per block.

    The layout that maps responses back to documents is sent separately, with a negative shard ID.
    """
    for block in rebatch_by_bytes(batches, growth.block_bytes):
        tokens, n_tokens = _hash_tokens(block)
        block_id, doc_ids = block["row"][0].as_py(), block["doc_id"]
        shard_ids, query_pairs, positions = zip(*_shard_pairs(shared.value, tokens))
        layout = pack_arrays(
            doc_ids.fill_null(0).to_numpy().view(np.uint64),
            doc_ids.is_null().to_numpy(zero_copy_only=False).view(np.uint8),
            n_tokens,
            np.concatenate([pairs.counts for pairs in query_pairs]),
            offsets_to_segment_ids(lengths_to_offsets(n_tokens))[
                np.concatenate(positions)
            ],
        )
        requests = [
            (shard_id, block_id, pack_arrays(*pairs[:-1]))
            for shard_id, pairs in zip(shard_ids, query_pairs)
        ]
        yield _build_message_batch(
            [
                (-1 - hash((block_id,)) % shared.value.shards, block_id, layout),
                *requests,
            ]
        )


def _resolve_lookup_requests(
    shared: _BroadcastStates,
    growth: SuffixTreeConfig,
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Resolve each lookup request to its word counts and pair log probabilities."""
    empty = np.zeros(0, np.int64)
    for shard_id, messages in groupby(_read_messages(batches), itemgetter(0)):
        shard = _Shard(
            shared.value, _PairCounts(empty.view(np.uint64), empty, empty, empty)
        )
        for _, block_id, payload in messages:
            if block_id == _COUNTS_BLOCK:
                shard = _Shard(shared.value, _unpack_pairs(payload))
                continue
            if shard_id >= 0:
                query_pairs = _unpack_pairs(payload)
                log_probs = np.log10(
                    shard.probabilities(query_pairs, growth.smoothing)[0]
                ).astype(np.float32)
                payload = pack_arrays(
                    shard.find(query_pairs.words)[1],
                    query_pairs.pairs_per_word,
                    log_probs,
                )
            yield _build_message_batch([(shard_id, block_id, payload)])


def _aggregate_document_scores(
    shared: _BroadcastStates, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Sum scores by document. Expects each block's layout first, then its responses in shard order."""
    for _, messages in groupby(_read_messages(batches), itemgetter(1)):
        (doc_ids, null_mask, n_tokens, pair_counts, doc_indices), *responses = (
            unpack_arrays(m[2]) for m in messages
        )
        word_counts, pairs_per_word, log_probs = map(np.concatenate, zip(*responses))
        word_counts = np.repeat(word_counts, pairs_per_word)
        n_known, base_score, score = (
            np.bincount(doc_indices, np.repeat(pair_values, pair_counts))
            for pair_values in (
                word_counts > 0,
                np.log10(_root_probabilities(shared.value, word_counts)),
                log_probs,
            )
        )
        yield pa.record_batch(
            {
                "doc_id": pa.array(doc_ids, mask=null_mask > 0),
                "n_tokens": n_tokens,
                "n_known": n_known.astype(np.int64),
                "train_tokens": np.full(len(doc_ids), shared.value.totals[_ROOT]),
                "base_score": base_score,
                "score": score,
            }
        )
