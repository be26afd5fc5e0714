"""Document quality classifier based on a factorisation machine (Rendle, ICDM 2010).

Features are hashed words, structural text statistics, and optional metadata columns. Each pairwise
feature interaction is the dot product of two latent vectors. The sum over all pairs equals half
the difference between the squared sum and the sum of squares, so scoring takes linear time.
"""

import string
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    expr,
    lit,
    log2,
    rint,
    struct,
    xxhash64,
)
from pyspark.sql.types import NumericType

from afterbell.llm.arrays import (
    value_counts,
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    reduce_segments,
)
from afterbell.llm.batches import (
    with_arrow_columns,
    to_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
    from_list_array,
    lengths,
    temp_column_name,
)
from afterbell.llm.words import concat_utf8, split_words

# The fraction of a text's bytes in each class is a feature. Other bytes form an implicit class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t",
    "\n",
    ".,;:",
    "!?",
    "\"'()-",
    "#$%&*+/<=>@[\\]^_`{|}~",
)
_CLASS_OF_BYTE = bytes(
    next(
        (
            class_id
            for class_id, chars in enumerate(_BYTE_CLASSES)
            if chr(byte) in chars
        ),
        255,
    )
    for byte in range(256)
)
_NUM_WORD_STATISTICS = 6
_NUM_STATISTICS = len(_BYTE_CLASSES) + _NUM_WORD_STATISTICS

_SHORT_WORD_BYTES = 3
_BATCH_ROWS = 32


@dataclass(frozen=True)
class TrainingConfig:
    """Model dimensions and training hyperparameters.

    Up to ``max_examples`` labelled documents are sampled by ID hash and collected to the driver,
    with their features hashed into ``buckets`` buckets. AdaGrad then runs for ``steps`` steps.
    """

    max_examples: int = 10_000
    buckets: int = 1 << 14
    rank: int = 8
    steps: int = 1000
    learning_rate: float = 0.1
    penalty: float = 2e-3
    seed: int = 0


class Features(NamedTuple):
    """Sparse feature matrix in CSR format: row ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    offsets: np.ndarray
    indices: np.ndarray
    values: np.ndarray

    def take(self, row_indices: np.ndarray) -> "Features":
        """Return the rows at the given indices."""
        counts = self.offsets[row_indices + 1] - self.offsets[row_indices]
        positions = concat_ranges(self.offsets[row_indices], counts)
        return Features(
            lengths_to_offsets(counts), self.indices[positions], self.values[positions]
        )


@dataclass(frozen=True)
class QualityModel:
    """A fitted model. ``weights[0]`` holds the linear weights, ``weights[1:]`` the latent factors."""

    metadata: tuple[str, ...]
    centre: np.ndarray
    spread: np.ndarray
    bias: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame, column: str = "score") -> DataFrame:
        """Add or replace ``column`` with each document's predicted probability of label 1.

        Every row is scored on its full text. Null text is treated as empty, and null metadata is
        treated as a distinct value. Scoring is deterministic.
        """

        def score_batch(texts: pa.Array, metadata: pa.ListArray) -> list[np.ndarray]:
            n_buckets = self.weights.shape[1] - _NUM_STATISTICS
            return [
                _sigmoid(
                    self.margins(
                        self.combine(*extract_features(texts, metadata, n_buckets))
                    )[0]
                )
            ]

        return with_arrow_columns(
            docs, _input_columns(docs, self.metadata), f"`{column}` double", score_batch
        )

    def keep_good(self, docs: DataFrame, min_score: float) -> DataFrame:
        """Filter to rows scoring at least ``min_score``, leaving their columns unchanged."""
        score_column = temp_column_name()
        return (
            self.score(docs, score_column)
            .filter(col(score_column) >= min_score)
            .drop(score_column)
        )

    def combine(self, hashed_features: Features, statistics: np.ndarray) -> Features:
        """Standardise and soft-clip the statistics, then prepend them to each row's hashed features."""
        insert_positions = np.repeat(hashed_features.offsets[:-1], _NUM_STATISTICS)
        statistic_indices = np.tile(np.arange(_NUM_STATISTICS), len(statistics))
        scaled_statistics = 2 * np.tanh((statistics - self.centre) / self.spread / 2)
        return Features(
            lengths_to_offsets(np.diff(hashed_features.offsets) + _NUM_STATISTICS),
            np.insert(
                hashed_features.indices + _NUM_STATISTICS,
                insert_positions,
                statistic_indices,
            ),
            np.insert(
                hashed_features.values, insert_positions, scaled_statistics.ravel()
            ),
        )

    def margins(self, features: Features) -> tuple[np.ndarray, np.ndarray]:
        """Return each example's log-odds and its dot product with each row of ``weights``."""
        terms = self.weights.take(features.indices, axis=1) * features.values
        sums = np.add.reduceat(terms, features.offsets[:-1], axis=1)
        sum_of_squares = np.add.reduceat(
            np.square(terms[1:]).sum(axis=0), features.offsets[:-1]
        )
        return (
            self.bias
            + sums[0]
            + (np.square(sums[1:]).sum(axis=0) - sum_of_squares) / 2,
            sums,
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    training: TrainingConfig = TrainingConfig(),
) -> QualityModel:
    """Train a classifier on the 0/1 ``label`` column of ``labels``, joined to ``docs`` on ``doc_id``.

    ``metadata`` lists columns or SQL expressions of ``docs`` to use as extra features; numeric
    values are bucketed by order of magnitude. Null labels and IDs are ignored, and multiple labels
    for a document are averaged. With no training examples, the model always predicts 0.5.
    """
    targets = labels.groupBy("doc_id").agg(avg("label").alias("label")).dropna()
    targets = targets.join(docs.select("doc_id"), "doc_id", "left_semi")
    sample = targets.orderBy(xxhash64("doc_id"), "doc_id").limit(training.max_examples)
    examples = docs.select("doc_id", *_input_columns(docs, metadata)).join(
        broadcast(sample), "doc_id"
    )

    def extract_batch_features(
        texts: pa.Array, metadata_hashes: pa.ListArray
    ) -> list[pa.Array]:
        features, statistics = extract_features(
            texts, metadata_hashes, training.buckets
        )
        return [
            *(to_list_array(features.offsets, array) for array in features[1:]),
            matrix_to_list_array(statistics),
        ]

    schema = "indices array<int>, values array<float>, statistics array<double>"
    features_df = with_arrow_columns(
        examples, ["text", "metadata"], schema, extract_batch_features
    )
    # Deduplicate to one example per doc_id.
    example = F.min(struct("statistics", "indices", "values", "label")).alias("example")
    table = (
        features_df.groupBy("doc_id")
        .agg(example)
        .select("doc_id", "example.*")
        .toArrow()
    )
    return _fit(table.sort_by("doc_id"), tuple(metadata), training)


def extract_features(
    texts: pa.Array, metadata: pa.ListArray, n_buckets: int
) -> tuple[Features, np.ndarray]:
    """Return each text's hashed word and metadata features, and its structural statistics."""
    words = split_words(texts)
    doc_indices = offsets_to_segment_ids(words.offsets)
    hashes = words.hashes()
    row_indices = np.arange(len(texts) + 1)

    def count_by_document(
        values: np.ndarray,
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        keys, counts = value_counts(doc_indices << 32 | values.astype(np.uint32))
        return np.searchsorted(keys >> 32, row_indices), keys & 0xFFFFFFFF, counts

    offsets, indices, counts = count_by_document(hashes % n_buckets)
    values = np.sqrt(counts / np.repeat(np.diff(words.offsets), np.diff(offsets)))
    metadata_offsets, metadata_hashes = from_list_array(metadata)
    insert_positions = np.repeat(offsets[:-1], np.diff(metadata_offsets))
    hashed_features = Features(
        offsets + metadata_offsets,
        np.insert(indices, insert_positions, metadata_hashes % n_buckets),
        np.insert(values, insert_positions, 0.5).astype(np.float32),
    )

    text_bytes, byte_offsets = concat_utf8(texts)
    byte_classes = np.frombuffer(text_bytes.translate(_CLASS_OF_BYTE), np.uint8)
    n_bytes = np.diff(byte_offsets)
    n_words = np.maximum(np.diff(words.offsets), 1)
    is_short = (lengths(words.vocabulary) <= _SHORT_WORD_BYTES)[words.codes]
    ratios = [
        *(
            np.add.reduceat(byte_classes == class_id, byte_offsets[:-1], dtype=np.int32)
            / n_bytes
            for class_id in range(len(_BYTE_CLASSES))
        ),
        np.diff(count_by_document(words.codes)[0]) / n_words,
        np.diff(count_by_document(_hash_bigrams(hashes, words.offsets))[0]) / n_words,
        reduce_segments(np.maximum, counts, offsets) / n_words,
        reduce_segments(np.add, is_short, words.offsets) / n_words,
    ]
    length_features = [np.log(n_words), np.log(n_bytes / n_words)]
    return hashed_features, np.column_stack([*np.sqrt(ratios), *length_features])


def _hash_bigrams(hashes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Hash each word together with the preceding word in the same document."""
    previous_hashes = np.append(np.uint64(0), hashes)
    previous_hashes[offsets] = 0
    return mix64(previous_hashes[:-1]) + hashes


def _input_columns(docs: DataFrame, metadata: Sequence[str]) -> list[Column]:
    def hash_metadata(expression: str) -> Column:
        value = expr(expression)
        if isinstance(docs.select(value).schema[0].dataType, NumericType):
            value = rint(log2(F.abs(value.cast("double")) + 1))
        return xxhash64(lit(expression), value)

    return [
        col("text"),
        F.array(*map(hash_metadata, metadata)).cast("array<long>").alias("metadata"),
    ]


def _fit(
    examples: pa.Table, metadata: tuple[str, ...], training: TrainingConfig
) -> QualityModel:
    weights = np.zeros((1 + training.rank, _NUM_STATISTICS + training.buckets))
    if not len(examples):
        return QualityModel(metadata, np.zeros(1), np.ones(1), np.zeros(1), weights)
    columns = {name: examples[name].combine_chunks() for name in examples.column_names}
    statistics = list_array_to_matrix(columns["statistics"])
    targets = columns["label"].to_numpy()
    rng = np.random.default_rng(training.seed)
    weights[1:] = rng.normal(0, 0.01, weights[1:].shape)
    prior_log_odds = np.log([(targets.sum() + 1) / (len(targets) - targets.sum() + 1)])
    scale = statistics.std(axis=0) + 0.01
    model = QualityModel(
        metadata, statistics.mean(axis=0), scale, prior_log_odds, weights
    )
    hashed_features = Features(
        *from_list_array(columns["indices"]), from_list_array(columns["values"])[1]
    )
    features = model.combine(hashed_features, statistics)

    # Non-zero initial AdaGrad accumulators keep the first updates of rare features small.
    grad_sq_sum = np.full_like(weights, 0.01)
    bias_grad_sq_sum = 0.01
    for _ in range(training.steps):
        batch_indices = rng.integers(len(targets), size=_BATCH_ROWS)
        active_indices, gradient, bias_gradient = _gradient(
            model, features.take(batch_indices), targets[batch_indices]
        )
        gradient += training.penalty * weights[:, active_indices]
        grad_sq_sum[:, active_indices] = updated_sq_sum = (
            grad_sq_sum[:, active_indices] + gradient**2
        )
        weights[:, active_indices] -= (
            training.learning_rate * gradient / np.sqrt(updated_sq_sum)
        )
        bias_grad_sq_sum += bias_gradient**2
        model.bias[0] -= (
            training.learning_rate * bias_gradient / np.sqrt(bias_grad_sq_sum)
        )
    return model


def _gradient(
    model: QualityModel, features: Features, targets: np.ndarray
) -> tuple[np.ndarray, np.ndarray, float]:
    """Return a batch's active feature indices and the log-loss gradients for their weights and the bias."""
    margins, sums = model.margins(features)
    errors = (_sigmoid(margins) - targets) / len(targets)
    row_indices = offsets_to_segment_ids(features.offsets)
    active_indices, inverse = np.unique(features.indices, return_inverse=True)
    weighted_errors = errors[row_indices] * features.values
    sums[0] = 1
    gradient = np.stack(
        [np.bincount(inverse, weighted_errors * total[row_indices]) for total in sums]
    )
    gradient[1:] -= model.weights[1:, active_indices] * np.bincount(
        inverse, weighted_errors * features.values
    )
    return active_indices, gradient, errors.sum()


def _sigmoid(margins: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -margins))
