"""Near-duplicate document detection with MinHash LSH and odd sketches.

An odd sketch (Mitzenmacher, Pagh and Pham, WWW 2014) hashes a document's MinHash signature into a
parity bitmap. Samples shared by two documents cancel in the XOR of their bitmaps, so its
population count estimates high similarities precisely, from 64 bytes per document.

Documents with identical shingle sets are deduplicated first. LSH bands then generate candidates,
the sketches filter them, and only the documents that pass are re-read and verified on their full
shingle sets.
"""

import math
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, first, monotonically_increasing_id

from afterbell.llm.arrays import (
    mix64,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from afterbell.llm.batches import (
    with_arrow_columns,
    to_list_array,
    list_array_to_matrix,
    matrix_to_list_array,
    from_list_array,
    temp_column_name,
)
from afterbell.llm.components import min_by_component
from afterbell.llm.documents import document_key, select_keyed_texts
from afterbell.llm.matching import CELL_WEIGHT, WEIGHT_BYTES, find_match_components
from afterbell.llm.scratch import ScratchSpace, broadcast_if_small, save
from afterbell.llm.words import content_keys, split_words, window_hashes

_SET_KEY = ["set_high", "set_low"]
_SKETCH_SCHEMA = "n_shingles long, set_high long, set_low long, bands array<long>, sketch array<long>"

# The sketch filter accepts estimates up to this many standard deviations below the threshold.
_SAFETY_DEVIATIONS = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    A document's shingle set holds its distinct n-grams of ``shingle_words`` words, with A-Z
    lower-cased; a shorter document is one shingle. Two documents match if their Jaccard similarity
    is at least ``min_percent`` percent. The default bands miss a pair at exactly 80 percent with
    probability 5e-6, and one at 90 percent with 7e-14; lower thresholds need fewer rows per band.
    """

    shingle_words: int = 5
    min_percent: int = 80
    bands: int = 40
    band_rows: int = 6
    sketch_words: int = 8
    cell_weight: int = CELL_WEIGHT

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the texts' shingle sets as offsets and 64-bit hashes, sorted within each set."""
        words = split_words(texts)
        n_words = np.diff(words.offsets)
        counts = np.maximum(n_words - self.shingle_words + 1, n_words > 0)
        widths = np.repeat(np.minimum(n_words, self.shingle_words), counts)
        starts = concat_ranges(words.offsets[:-1], counts)
        shingles = window_hashes(words.hashes(), starts, widths).view(np.int64)
        offsets = lengths_to_offsets(counts)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        distinct = run_offsets(offsets_to_segment_ids(offsets), shingles)[:-1]
        return np.searchsorted(distinct, offsets), shingles[distinct]

    def samples(self, offsets: np.ndarray, shingles: np.ndarray) -> np.ndarray:
        """Return each set's MinHash signature, hashing each minimum with its permutation index."""
        n_perms = self.bands * self.band_rows
        non_empty = np.flatnonzero(np.diff(offsets))
        starts = offsets[non_empty]
        values = shingles.astype(np.uint32)
        permuted = np.empty_like(values)
        minima = np.zeros((len(offsets) - 1, n_perms), np.uint64)
        for perm_idx, factor in enumerate(
            mix64(np.arange(n_perms)).astype(np.uint32) | 1
        ):
            np.multiply(values, factor, out=permuted)
            minima[non_empty, perm_idx] = np.minimum.reduceat(permuted, starts)
        return mix64(minima | np.arange(n_perms, dtype=np.uint64) << 32)

    def odd_sketches(self, signatures: np.ndarray) -> np.ndarray:
        """Flip one bit per MinHash sample, and return one row of 64-bit words per signature."""
        n_bits = 64 * self.sketch_words
        positions = (signatures % n_bits).astype(np.int64) + n_bits * np.arange(
            len(signatures)
        )[:, None]
        flips = np.bincount(positions.ravel(), minlength=n_bits * len(signatures))
        return (
            np.packbits(flips & 1)
            .view(np.int64)
            .reshape(len(signatures), self.sketch_words)
        )

    def estimate_similarity(self, hamming_distances: np.ndarray) -> np.ndarray:
        """Estimate Jaccard similarities from the Hamming distances between sketches."""
        n_bits = 64 * self.sketch_words
        n_perms = self.bands * self.band_rows
        parity_bias = np.maximum(1 - 2 * hamming_distances / n_bits, 1 / n_bits)
        return np.maximum(1 + n_bits / (4 * n_perms) * np.log(parity_bias), 0)

    def least_estimate(self) -> float:
        """Return a lower confidence bound on the similarity estimate of a pair at the threshold."""
        n_bits = 64 * self.sketch_words
        n_perms = self.bands * self.band_rows
        similarity = self.min_percent / 100
        load = 8 * n_perms * (1 - similarity) / n_bits
        sampling_variance = similarity * (1 - similarity) / n_perms
        sketch_variance = n_bits * (math.expm1(load) - load) / (4 * n_perms) ** 2
        return similarity - _SAFETY_DEVIATIONS * math.sqrt(
            sampling_variance + sketch_variance
        )

    def sketch_texts(self, texts: pa.Array) -> list:
        """Return the size, content key, band keys and odd sketch of each text's shingle set."""
        offsets, shingles = self.shingle_sets(texts)
        signatures = self.samples(offsets, shingles)
        bands = (
            signatures.reshape(len(texts), self.bands, self.band_rows)
            .sum(axis=2)
            .view(np.int64)
        )
        keys = content_keys(shingles, offsets)
        return [
            np.diff(offsets),
            *keys,
            matrix_to_list_array(bands),
            matrix_to_list_array(self.odd_sketches(signatures)),
        ]

    def sketch_test(self, batch: pa.RecordBatch):
        """Return a predicate that flags candidate near-duplicate pairs from their sketches."""
        sketches = list_array_to_matrix(batch["sketch"]).view(np.uint64)
        min_estimate = self.least_estimate()

        def is_candidate(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            hamming_distances = np.bitwise_count(sketches[left] ^ sketches[right]).sum(
                axis=1
            )
            return self.estimate_similarity(hamming_distances) >= min_estimate

        return is_candidate

    def full_test(self, batch: pa.RecordBatch):
        """Return a predicate that applies the sketch filter, then checks exact Jaccard similarity."""
        is_candidate = self.sketch_test(batch)
        offsets, shingles = from_list_array(batch["shingles"])
        sets = np.split(shingles, offsets[1:-1])

        def meets_threshold(set_a: np.ndarray, set_b: np.ndarray) -> bool:
            n_shared = np.count_nonzero(
                set_a.take(set_a.searchsorted(set_b), mode="clip") == set_b
            )
            return 100 * n_shared >= self.min_percent * (
                len(set_a) + len(set_b) - n_shared
            )

        def is_match(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = is_candidate(left, right)
            pairs = zip(left[mask], right[mask])
            mask[mask] = [meets_threshold(sets[a], sets[b]) for a, b in pairs]
            return mask

        return is_match


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Group documents into connected components of near-duplicates.

    Returns one row per input row: ``doc_id``, ``n_shingles``, ``component_id`` (the component's
    smallest id) and ``kept`` (whether that equals ``doc_id``). Other columns are ignored.
    Texts are never truncated. Null texts, texts without words and rows without an id match nothing
    and are kept. Duplicate rows get the same result; different texts with the same id are
    evaluated separately. The similarity threshold is inclusive.
    """
    return _assign_duplicate_groups(docs, minhash).select(
        "document.doc_id", "n_shingles", "component_id", "kept"
    )


def drop_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return the rows of ``docs`` that ``find_near_duplicates`` keeps, with all their columns."""
    join_key = temp_column_name()
    duplicates = (
        _assign_duplicate_groups(docs, minhash)
        .filter("NOT kept")
        .select(col("document").alias(join_key))
    )
    return docs.join(
        broadcast_if_small(duplicates), document_key() == col(join_key), "left_anti"
    )


def _assign_duplicate_groups(docs: DataFrame, minhash: MinHash) -> DataFrame:
    texts = select_keyed_texts(docs)
    with ScratchSpace(docs.sparkSession) as scratch:
        sketches = with_arrow_columns(
            texts, ["text"], _SKETCH_SCHEMA, minhash.sketch_texts
        ).drop("text")
        sketches = scratch.save(sketches)
        distinct_sets = scratch.save(_deduplicate_shingle_sets(sketches))
        banded = distinct_sets.selectExpr(
            "node", "bands AS buckets", "1 AS weight", "sketch"
        )
        candidates = find_match_components(
            banded, minhash.sketch_test, scratch, minhash.cell_weight
        )
        verified = _verify_candidate_groups(
            texts, distinct_sets.join(candidates, "node"), minhash, scratch
        )
        groups = min_by_component(distinct_sets, verified, "document", scratch)
        canonical_ids = distinct_sets.join(groups, "node", "left").filter(
            "copies > 1 OR lowest IS NOT NULL"
        )
        canonical_ids = canonical_ids.selectExpr(
            *_SET_KEY, "coalesce(lowest, document).doc_id AS leader"
        )
        assignments = sketches.join(
            broadcast_if_small(scratch.save(canonical_ids)), _SET_KEY, "left"
        ).selectExpr(
            "document",
            "n_shingles",
            "if(leader < document.doc_id, leader, document.doc_id) AS component_id",
        )
        return save(
            assignments.withColumn("kept", expr("document.doc_id <=> component_id"))
        )


def _deduplicate_shingle_sets(sketches: DataFrame) -> DataFrame:
    """Return one row and node id per shingle set, so exact duplicates add no matching cost."""
    return (
        sketches.filter("n_shingles > 0 AND document.doc_id IS NOT NULL")
        .groupBy(*_SET_KEY)
        .agg(
            F.min("document").alias("document"),
            count("*").alias("copies"),
            *(first(name).alias(name) for name in ("n_shingles", "bands", "sketch")),
        )
        .withColumn("node", monotonically_increasing_id())
    )


def _verify_candidate_groups(
    texts: DataFrame, candidates: DataFrame, minhash: MinHash, scratch: ScratchSpace
) -> DataFrame:
    """Split sketch-based candidate groups into components verified by exact Jaccard similarity."""
    weighted_candidates = candidates.selectExpr(
        "document",
        "node",
        "sketch",
        "array(component) AS buckets",
        f"1 + 8 * n_shingles DIV {WEIGHT_BYTES} AS weight",
    )
    candidate_texts = texts.join(
        broadcast_if_small(scratch.save(weighted_candidates)), "document"
    )
    with_shingles = with_arrow_columns(
        candidate_texts,
        ["text"],
        "shingles array<long>",
        lambda t: [to_list_array(*minhash.shingle_sets(t))],
    )
    items = scratch.save(with_shingles.drop("text", "document"))
    return find_match_components(items, minhash.full_test, scratch, minhash.cell_weight)
