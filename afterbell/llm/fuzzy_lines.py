"""Remove exact and near-duplicate lines across a corpus.

Each distinct normalised line gets a SimHash (Charikar, STOC 2002) of its words, split into 32-bit
blocks. By the pigeonhole principle, two signatures whose Hamming distance is less than the number
of blocks share at least one block. Lines that share a block are candidates, and are linked once
verified by edit distance.

Dense blocks hash all words, so changing one word in twenty flips a bit in most of them. The
signature therefore also has sparse blocks, each computed from just three sampled word bigrams. An
edit only changes the sparse blocks whose sampled bigrams it affects.

Short lines have too few words for a stable SimHash, so they also get gap keys: hashes of the prefix
and suffix around a gap, for gap positions along the whole line. Two short lines that differ in one
contiguous span within the edit threshold always share a gap key, and are compared by edit distance
alone.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_size,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    first,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    sequence,
    struct,
    transform,
    when,
)

from afterbell.llm.arrays import (
    value_counts,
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
    rebatch_by_bytes,
    from_list_array,
    lengths,
    map_batches,
    temp_column_name,
)
from afterbell.llm.components import min_by_component
from afterbell.llm.documents import document_key, select_keyed_texts
from afterbell.llm.edit_distance import DistanceQuery, batch_within_distance
from afterbell.llm.matching import CELL_WEIGHT, WEIGHT_BYTES, find_match_components
from afterbell.llm.scratch import ScratchSpace, broadcast_if_small, save
from afterbell.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    Words,
    content_keys,
    split_words,
)

_LINE_KEY = ["line_high", "line_low"]
_SIGNATURE_SCHEMA = """document struct<doc_id: long, text_hash: long>, line_no long,
             line_high long, line_low long, signature array<int>, short string"""

# Set bits are counted in parallel in the eight bytes of a 64-bit word. Each byte counts up to 255.
_LOWEST_BIT_OF_EACH_BYTE = np.uint64(0x0101010101010101)
_VOTES_PER_BYTE = 255

# Bit counting makes many passes over the hashes, so each chunk must fit in the CPU cache.
_SIGNATURE_CHUNK_BYTES = 1 << 19

# Number of gap positions in a short line. With more positions, each key covers more of the line.
_GAPS = 8

_CHARACTER_CLASSES = 32


@dataclass(frozen=True)
class SimHash:
    """Similarity thresholds and candidate generation for near-duplicate lines.

    A line is normalised to its lower-cased words, without ASCII punctuation, joined by single
    spaces. Its signature has ``dense_blocks`` dense blocks followed by ``sparse_blocks`` sparse
    ones. Two lines match if their signatures share a block, the fraction of differing bits is at
    most ``max_differing``, and their edit similarity, relative to the longer line, is at least
    ``min_percent`` percent. More blocks improve recall at a higher cost. Two lines with fewer than
    ``short_words`` words only need to share a block or gap key and pass the edit distance check.
    """

    min_percent: int = 90
    dense_blocks: int = 8
    sparse_blocks: int = 8
    max_differing: float = 0.25
    cell_weight: int = CELL_WEIGHT
    short_words: int = 12

    @property
    def blocks(self) -> int:
        """The number of blocks in a signature."""
        return self.dense_blocks + self.sparse_blocks

    def signatures(self, words: Words) -> np.ndarray:
        """Return one row of signature blocks per line. Each line must have at least one word."""
        return np.hstack([self._dense_votes(words), self._sparse_votes(words)])

    def _dense_votes(self, words: Words) -> np.ndarray:
        """Return the bitwise majority of the hashes of each line's distinct words."""
        pairs, _ = value_counts(
            offsets_to_segment_ids(words.offsets) << 32 | words.codes
        )
        codes = pairs & 0xFFFFFFFF
        line_offsets = run_offsets(pairs >> 32)
        word_counts = np.diff(line_offsets)
        # Count long lines in chunks and sum afterwards, so the byte counters cannot overflow.
        n_chunks = -(-word_counts // _VOTES_PER_BYTE)
        line_ids = offsets_to_segment_ids(lengths_to_offsets(n_chunks))
        chunk_no = concat_ranges(0, n_chunks)
        starts = line_offsets[line_ids] + _VOTES_PER_BYTE * chunk_no
        lanes = [
            _count_set_bits(mix64(words.vocabulary_hashes, lane).take(codes), starts)
            for lane in range(-(-self.dense_blocks // 2))
        ]
        bit_counts = np.hstack(lanes)[:, : 32 * self.dense_blocks]
        totals = bit_counts[chunk_no == 0].astype(np.min_scalar_type(word_counts.max()))
        np.add.at(totals, line_ids[chunk_no > 0], bit_counts[chunk_no > 0])
        thresholds = (word_counts[:, None] // 2).astype(totals.dtype)
        return np.packbits(totals > thresholds, axis=1).view(np.int32)

    def _sparse_votes(self, words: Words) -> np.ndarray:
        """Return the bitwise majority of three MinHash-sampled bigrams for each sparse block."""
        hash_halves = words.hashes().view(np.uint32)
        starts = words.offsets[:-1]
        previous = np.roll(hash_halves[::2], 1)
        previous[starts] = 0
        bigrams = previous ^ hash_halves[1::2]
        multipliers = mix64(np.arange(3 * self.sparse_blocks)).astype(np.uint32) | 1
        min_hashes = np.empty((len(multipliers), len(starts)), np.uint32)
        for multiplier, row in zip(multipliers, min_hashes):
            np.minimum.reduceat(bigrams * multiplier, starts, out=row)
        a, b, c = np.split(mix64(min_hashes).astype(np.int32), 3)
        return (a & b | a & c | b & c).T

    def gap_keys(self) -> str:
        """Return a SQL expression for the gap keys of the ``short`` column.

        For similar lines that differ in one span, the common prefix and suffix together cover
        ``min_percent`` percent of the longer line. Each combined length that a match could have is
        rounded down to four significant bits and split into prefix and suffix in several ways,
        with slack to cover the split points in between.
        """
        size = "length(short)"
        max_edit_percent = 100 - self.min_percent
        min_shared = f"{size} - {size} * {max_edit_percent}L DIV 100"
        shared_lengths = f"""array_distinct(transform(sequence({min_shared}, {size}),
            n -> n - n % shiftleft(1, greatest(int(log2(n)) - 3, 0))))"""
        prefix = f"left(short, gap * (n + 1) DIV {_GAPS})"
        suffix = f"right(short, n + 1 - (gap + 1) * (n + 1) DIV {_GAPS})"
        keys = (
            f"transform(sequence(0, {_GAPS - 1}), gap -> xxhash64({prefix}, {suffix}))"
        )
        return f"""if(short = '' OR ({size} + 1) * {max_edit_percent}L < 100, array(),
            array_distinct(flatten(transform({shared_lengths}, n -> {keys}))))"""

    def sign_lines(self, batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield the position, exact-match key and signature of each line that contains words.

        The ``short`` column holds the normalised text of short lines and is empty otherwise.
        """
        for lines in rebatch_by_bytes(
            map(_explode_lines, rebatch_by_bytes(batches)), _SIGNATURE_CHUNK_BYTES
        ):
            words = _normalised_words(lines["line"])
            has_words = np.diff(words.offsets) > 0
            if not has_words.any():
                continue
            words = replace(words, offsets=np.unique(words.offsets))
            positional_hashes = words.hashes() + mix64(
                concat_ranges(0, np.diff(words.offsets))
            )
            positions = lines.select(["document", "line_no"]).filter(has_words)
            keys = content_keys(positional_hashes, words.offsets)
            word_counts = np.diff(words.offsets)
            short = _join_words(words, word_counts * (word_counts < self.short_words))
            yield pa.record_batch(
                [
                    *positions.columns,
                    *keys,
                    matrix_to_list_array(self.signatures(words)),
                    short,
                ],
                names=[*positions.column_names, *_LINE_KEY, "signature", "short"],
            )

    def signature_test(self, batch: pa.RecordBatch):
        """Return a predicate for pairs that share a block and are within the Hamming threshold."""
        signatures = list_array_to_matrix(batch["signature"]).view(np.uint32)

        def matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            block_distances = np.bitwise_count(signatures[left] ^ signatures[right])
            is_close = (
                block_distances.sum(axis=1) <= self.max_differing * 32 * self.blocks
            )
            return is_close & (block_distances.min(axis=1) == 0)

        return matches

    def candidate_test(self, batch: pa.RecordBatch):
        """Return a predicate using edit distance if both lines are short, signatures otherwise."""
        signatures_match = self.signature_test(batch)
        lines = batch["short"].to_pylist()
        sizes = pc.utf8_length(batch["short"]).to_numpy().astype(np.int64)
        histograms = _character_histograms(lines, sizes)

        def matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = signatures_match(left, right)
            both_short = (sizes[left] > 0) & (sizes[right] > 0)
            short_left = left[both_short]
            short_right = right[both_short]
            # Lower bound: each surplus character in one line requires at least one edit.
            histogram_diff = np.abs(
                histograms[short_left] - histograms[short_right]
            ).sum(axis=1)
            min_edits = (
                histogram_diff + np.abs(sizes[short_left] - sizes[short_right])
            ) // 2
            is_close = min_edits <= self._allowed(
                np.maximum(sizes[short_left], sizes[short_right])
            )
            is_close[is_close] = self._similar(
                lines, short_left[is_close], short_right[is_close]
            )
            mask[both_short] = is_close
            return mask

        return matches

    def edit_test(self, batch: pa.RecordBatch):
        """Return a predicate that verifies candidate pairs by edit distance."""
        is_candidate = self.candidate_test(batch)
        lines = batch["line"].to_pylist()

        def matches(left: np.ndarray, right: np.ndarray) -> np.ndarray:
            mask = is_candidate(left, right)
            mask[mask] = self._similar(lines, left[mask], right[mask])
            return mask

        return matches

    def _allowed(self, max_length: np.ndarray | int) -> np.ndarray | int:
        return max_length * (100 - self.min_percent) // 100

    def _similar(
        self, lines: list[str], left: np.ndarray, right: np.ndarray
    ) -> np.ndarray:
        pairs = ((lines[i], lines[j]) for i, j in zip(left, right))
        return batch_within_distance(
            [(*pair, self._allowed(max(map(len, pair)))) for pair in pairs]
        )


def remove_duplicate_lines(
    docs: DataFrame, simhash: SimHash = SimHash(), count_column: str = "n_removed_lines"
) -> DataFrame:
    """Deduplicate lines, keeping one per connected component of identical or similar lines.

    The first occurrence by ``doc_id`` and line number is kept. Returns ``docs`` with the duplicates
    removed from ``text`` and their count in ``count_column``, overwriting any existing column of
    that name. Lines are split on line feeds and compared in full, regardless of length.

    Lines without words are always kept, so null and empty texts are unchanged. If every line is
    removed, the text becomes empty. Rows with a null id pass through unchanged. Duplicate rows
    count as one document and get the same result; different texts with the same id count as
    separate documents.
    """
    key_col = temp_column_name()
    removed_col = temp_column_name()
    lines_col = temp_column_name()
    duplicates = _find_duplicate_lines(
        select_keyed_texts(docs.filter("doc_id IS NOT NULL")), simhash
    ).toDF(key_col, removed_col)
    joined = docs.join(
        broadcast_if_small(duplicates), document_key() == col(key_col), "left"
    )
    split = joined.withColumn(
        lines_col, when(isnotnull(removed_col), F.split("text", "\n"))
    )
    keep_indices = array_except(sequence(lit(0), F.size(lines_col) - 1), removed_col)
    deduped_text = array_join(
        transform(keep_indices, lambda i: col(lines_col)[i]), "\n"
    )
    return split.withColumns(
        {
            "text": when(isnull(removed_col), col("text")).otherwise(deduped_text),
            count_column: coalesce(array_size(removed_col), lit(0)).cast("long"),
        }
    ).drop(key_col, removed_col, lines_col)


def normalise_lines(lines: pa.Array) -> pa.Array:
    """Normalise lines to lower-cased, space-separated words without ASCII punctuation."""
    words = _normalised_words(lines)
    return _join_words(words, np.diff(words.offsets))


def _find_duplicate_lines(texts: DataFrame, simhash: SimHash) -> DataFrame:
    """Return each ``document`` that has duplicate lines, with the line numbers to remove."""
    with ScratchSpace(texts.sparkSession) as scratch:
        signatures = scratch.save(
            map_batches(texts, simhash.sign_lines, _SIGNATURE_SCHEMA)
        )
        signatures = signatures.withColumn("place", struct("document", "line_no"))
        distinct = signatures.groupBy(*_LINE_KEY).agg(
            F.min("place").alias("place"),
            count("*").alias("copies"),
            first("signature").alias("signature"),
            first("short").alias("short"),
        )
        distinct = scratch.save(
            distinct.withColumn("node", monotonically_increasing_id())
        )
        blocks = ", ".join(
            f"signature[{n}] + {n << 32}L" for n in range(simhash.blocks)
        )
        buckets = f"concat(array({blocks}), {simhash.gap_keys()}) AS buckets"
        weight = f"1 + octet_length(short) DIV {WEIGHT_BYTES} AS weight"
        items = distinct.selectExpr("node", buckets, weight, "signature", "short")
        candidates = find_match_components(
            items, simhash.candidate_test, scratch, simhash.cell_weight
        )
        candidates = scratch.save(distinct.join(broadcast_if_small(candidates), "node"))
        verified = _verify_candidate_groups(texts, candidates, simhash, scratch)
        groups = scratch.save(min_by_component(candidates, verified, "place", scratch))
        canonical = (
            distinct.join(broadcast_if_small(groups), "node", "left")
            .filter("copies > 1 OR lowest IS NOT NULL")
            .selectExpr(*_LINE_KEY, "coalesce(lowest, place) AS keeper")
        )
        duplicates = signatures.join(
            broadcast_if_small(scratch.save(canonical)), _LINE_KEY
        ).filter("place != keeper")
        return save(
            duplicates.groupBy("document").agg(
                expr("collect_set(int(line_no)) AS cuts")
            )
        )


def _verify_candidate_groups(
    texts: DataFrame, candidates: DataFrame, simhash: SimHash, scratch: ScratchSpace
) -> DataFrame:
    """Split candidate groups into components verified by edit distance on the full line text."""
    line = struct("place.line_no", "node", "signature", "short", "component")
    lines_by_doc = candidates.groupBy("place.document").agg(
        collect_list(line).alias("wanted")
    )
    joined = texts.join(broadcast_if_small(scratch.save(lines_by_doc)), "document")
    selected = with_arrow_columns(
        joined, ["text", "wanted.line_no"], "line array<string>", _select_lines
    )
    full_lines = selected.selectExpr("inline(arrays_zip(wanted, line))").select(
        "wanted.*", "line"
    )
    full_lines = scratch.save(full_lines.dropDuplicates(["node"]))
    weight = f"1 + octet_length(line) DIV {WEIGHT_BYTES} AS weight"
    buckets = "array(component) AS buckets"
    items = full_lines.selectExpr("node", buckets, weight, "signature", "short", "line")
    return find_match_components(items, simhash.edit_test, scratch, simhash.cell_weight)


def _count_set_bits(hashes: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Count the hashes with each of the 64 bits set, per segment beginning at ``starts``."""
    counts = np.empty((len(starts), 8), np.uint64)
    masked = np.empty_like(hashes)
    for bit in range(8):
        np.right_shift(hashes, bit, out=masked)
        masked &= _LOWEST_BIT_OF_EACH_BYTE
        counts[:, bit] = np.add.reduceat(masked, starts)
    return counts.view(np.uint8)


def _character_histograms(lines: list[str], sizes: np.ndarray) -> np.ndarray:
    """Return a character histogram per line, binned by the low bits of each code point."""
    code_points = np.frombuffer("".join(lines).encode("utf-32-le"), np.uint32)
    bins = (
        offsets_to_segment_ids(lengths_to_offsets(sizes)) * _CHARACTER_CLASSES
        + code_points % _CHARACTER_CLASSES
    )
    counts = np.bincount(bins, minlength=len(lines) * _CHARACTER_CLASSES)
    return counts.astype(np.int32).reshape(-1, _CHARACTER_CLASSES)


def _join_words(words: Words, word_counts: np.ndarray) -> pa.Array:
    """Join the first ``word_counts`` words of each line with single spaces."""
    codes = words.codes[concat_ranges(words.offsets[:-1], word_counts)]
    word_lists = to_list_array(
        lengths_to_offsets(word_counts), words.vocabulary.cast(pa.string()).take(codes)
    )
    return pc.binary_join(word_lists, " ")


def _normalised_words(lines: pa.Array) -> Words:
    return split_words(pc.utf8_lower(lines), PUNCTUATION_SPLIT_TABLE)


def _explode_lines(docs: pa.RecordBatch) -> pa.RecordBatch:
    lines = pc.split_pattern(docs["text"], "\n")
    counts = lengths(lines)
    return pa.record_batch(
        {
            "line": lines.flatten(),
            "document": docs["document"].take(
                offsets_to_segment_ids(lengths_to_offsets(counts))
            ),
            "line_no": concat_ranges(0, counts),
        }
    )


def _select_lines(texts: pa.Array, line_numbers: pa.ListArray) -> list:
    lines = pc.split_pattern(texts, "\n")
    offsets, indices = from_list_array(line_numbers)
    selected = lines.flatten().take(
        lengths_to_offsets(lengths(lines))[offsets_to_segment_ids(offsets)] + indices
    )
    return [to_list_array(offsets, normalise_lines(selected))]
