"""Detect benchmark contamination in training documents and remove the affected spans or documents.

The benchmark's normalized n-grams are broadcast as a hash set. Every document n-gram is looked up
in it, and each hit is verified word by word, so no shuffle is needed. A benchmark that is too
large for one broadcast is split into slices, with one scan per slice. Only the hits are
materialized between scans, and the final scan joins them back to the documents.
"""

from collections.abc import Iterable
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    expr,
    flatten,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from afterbell.llm.arrays import (
    value_counts,
    mix64,
    lengths_to_offsets,
    concat_ranges,
    reduce_segments,
)
from afterbell.llm.batches import (
    MIB,
    with_arrow_columns,
    to_list_array,
    from_list_array,
    temp_column_name,
)
from afterbell.llm.scratch import ScratchSpace, broadcast_if_small, save
from afterbell.llm.words import (
    PUNCTUATION_SPLIT_TABLE,
    extract_words,
    concat_utf8,
    split_words,
    window_hashes,
    find_word_boundaries,
)

WINDOW_WORDS = 13

# Bytes of benchmark text per slice. A slice's index takes about ten times as much memory.
SLICE_BYTES = 8 * MIB

_RESULT_COLUMNS = ("n_words", "n_hit", "item_ids", "spans", "contaminated")
_SCAN_RESULT_SCHEMA = """struct<n_words: long, n_hit: long, item_ids: array<string>,
                     word_spans: array<long>, spans: array<struct<start: int, end: int>>>"""
_HIT_FIELDS = ("word_spans", "item_ids")
_NO_HITS = f"CAST(NULL AS {_SCAN_RESULT_SCHEMA})"
_TEXT_DIGEST = "unhex(sha2(text, 256))"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_percent: int = 5,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Annotate ``docs`` with their n-gram overlap with ``benchmark`` (``item_id``, ``text``).

    Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased. An n-gram is
    ``ngram_size`` consecutive words of an item, or the whole item if it is shorter. These columns
    are added, replacing any with the same names:

    - ``n_words``: number of words in the document.
    - ``n_hit``: number of words covered by a matching n-gram.
    - ``item_ids``: IDs of the matched items, as sorted strings.
    - ``spans``: runs of matched words, as zero-based, end-exclusive character offsets.
    - ``contaminated``: true if there is a match and at least ``min_percent`` percent of words match.

    Texts are scanned in full. Null or empty texts have no words, in either input. Items with a
    null ID still match but are omitted from ``item_ids``. Benchmark items are deduplicated, while
    duplicate documents each keep their row. An empty benchmark matches nothing.
    """
    scanned, result_col = _scan(docs, benchmark, ngram_size, slice_bytes)
    result = col(result_col).withField(
        "contaminated", _is_contaminated(result_col, min_percent)
    )
    return scanned.withColumns({name: result[name] for name in _RESULT_COLUMNS}).drop(
        result_col
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_percent: int = 5,
) -> DataFrame:
    """Filter out the rows that ``find_contamination`` flags, leaving the others unchanged."""
    scanned, result_col = _scan(docs, benchmark, ngram_size, SLICE_BYTES)
    return scanned.filter(~_is_contaminated(result_col, min_percent)).drop(result_col)


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Return all rows, with the ``spans`` from ``find_contamination`` removed from ``text``."""
    scanned, result_col = _scan(docs, benchmark, ngram_size, SLICE_BYTES)
    clean_segments = f"""zip_with(array_prepend({result_col}.spans.end, 0),
                        array_append({result_col}.spans.start, length(text)),
                        (opening, closing) -> substr(text, opening + 1, closing - opening))"""
    clean_text = expr(
        f"if({result_col}.n_hit = 0, text, array_join({clean_segments}, ''))"
    )
    return scanned.withColumn("text", clean_text).drop(result_col)


def _is_contaminated(result_col: str, min_percent: int):
    n_hit = col(result_col)["n_hit"]
    n_words = col(result_col)["n_words"]
    return (n_hit > 0) & (100 * n_hit >= min_percent * n_words)


def _scan(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, slice_bytes: int
) -> tuple[DataFrame, str]:
    """Return ``docs`` with an added struct column of scan results, and that column's name."""
    items = benchmark.select(col("item_id").cast("string"), "text").distinct()
    total_bytes = items.agg(F.sum(octet_length("text"))).first()[0] or 1
    num_slices = -(-total_bytes // slice_bytes)
    result_col = temp_column_name()

    def broadcast_index(slice_id: int) -> Broadcast:
        slice_items = items.filter(
            pmod(xxhash64("item_id", "text"), lit(num_slices)) == slice_id
        )
        return docs.sparkSession.sparkContext.broadcast(
            _build_index(slice_items.toArrow(), ngram_size)
        )

    docs_with_hits = docs.withColumn(result_col, expr(_NO_HITS))
    if num_slices > 1:
        digest_col = temp_column_name()
        hits = _materialize_hits(docs, map(broadcast_index, range(1, num_slices))).toDF(
            digest_col, result_col
        )
        join_condition = expr(_TEXT_DIGEST) == col(digest_col)
        docs_with_hits = docs.join(
            broadcast_if_small(hits), join_condition, "left"
        ).drop(digest_col)
    return _scan_slice(docs_with_hits, broadcast_index(0), result_col), result_col


def _scan_slice(docs: DataFrame, index: Broadcast, result_col: str) -> DataFrame:
    """Scan against one slice and merge its hits with those already in ``result_col``."""
    input_cols = ["text", *(f"{result_col}.{name}" for name in _HIT_FIELDS)]
    return with_arrow_columns(
        docs,
        input_cols,
        f"{result_col} {_SCAN_RESULT_SCHEMA}",
        partial(_scan_texts, index),
    )


def _materialize_hits(docs: DataFrame, indexes: Iterable[Broadcast]) -> DataFrame:
    """Return the digest and hits of each matching text, keeping one index in memory at a time."""
    texts = docs.selectExpr("text", f"{_NO_HITS} AS found")
    slice_hits = []
    with ScratchSpace(docs.sparkSession) as scratch:
        for index in indexes:
            hits = _scan_slice(texts, index, "found").filter("found.n_hit > 0")
            hits = hits.selectExpr(f"{_TEXT_DIGEST} AS digest", "found.*")
            slice_hits.append(scratch.save(hits.select("digest", *_HIT_FIELDS)))
            index.destroy()
        # Duplicate texts have identical hits, so each set has at most one entry per slice.
        merged = struct(
            *(flatten(collect_set(name)).alias(name) for name in _HIT_FIELDS)
        )
        return save(
            reduce(DataFrame.union, slice_hits)
            .groupBy("digest")
            .agg(merged.alias("hits"))
        )


def _build_index(items: pa.Table, ngram_size: int) -> dict:
    """Index the distinct n-grams of each width by hash, with their words and source items."""
    words = split_words(items["text"].combine_chunks(), PUNCTUATION_SPLIT_TABLE)
    n_words = np.diff(words.offsets)
    widths = np.minimum(n_words, ngram_size)
    tables = {}
    for width in np.unique(widths[widths > 0]).tolist():
        item_indices = np.flatnonzero(widths == width)
        counts = n_words[item_indices] - width + 1
        starts = concat_ranges(words.offsets[item_indices], counts)
        ngrams = np.lib.stride_tricks.sliding_window_view(words.codes, width)[starts]
        ngram_bytes = ngrams.view(f"V{ngrams.itemsize * width}").ravel()
        _, first_idx, ngram_ids = np.unique(
            ngram_bytes, return_index=True, return_inverse=True
        )
        postings, _ = value_counts(ngram_ids << 32 | np.repeat(item_indices, counts))
        hashes = window_hashes(mix64(words.codes), starts[first_idx], width)
        order = np.argsort(hashes)
        tables[width] = {
            "hashes": hashes[order],
            "windows": order,
            "starts": starts[first_idx],
            "item_offsets": lengths_to_offsets(np.bincount(postings >> 32)),
            "items": postings & 0xFFFFFFFF,
        }
    return {
        "vocabulary": words.vocabulary,
        "codes": words.codes,
        "item_ids": items["item_id"].to_pylist(),
        "tables": tables,
    }


def _scan_texts(
    shared: Broadcast,
    texts: pa.Array,
    earlier_spans: pa.ListArray,
    earlier_items: pa.ListArray,
) -> list[pa.Array]:
    """Match ``texts`` against one slice's index and merge in the hits from earlier slices."""
    index = shared.value
    data, byte_offsets = concat_utf8(texts)
    normalized = data.translate(PUNCTUATION_SPLIT_TABLE)
    word_bounds = find_word_boundaries(normalized)
    words = extract_words(
        normalized, word_bounds, np.searchsorted(word_bounds[::2], byte_offsets), step=2
    )
    vocab_indices = pc.index_in(
        words.vocabulary, value_set=index["vocabulary"]
    ).fill_null(-1)
    codes = vocab_indices.to_numpy()[words.codes]
    offsets = words.offsets

    span_offsets, span_bounds = from_list_array(earlier_spans)
    spans = [
        (span_bounds + np.repeat(offsets[:-1], np.diff(span_offsets))).reshape(-1, 2)
    ]
    matched_ids = [set(ids or ()) for ids in earlier_items.to_pylist()]
    for width, table in index["tables"].items():
        starts, ngram_ids = _verified_hits(codes, offsets, width, table, index["codes"])
        spans.append(np.column_stack([starts, starts + width]))
        pairs, _ = value_counts(
            (np.searchsorted(offsets, starts, "right") - 1) << 32 | ngram_ids
        )
        for text_idx, ngram_id in zip(
            (pairs >> 32).tolist(), (pairs & 0xFFFFFFFF).tolist()
        ):
            postings = table["items"][
                table["item_offsets"][ngram_id] : table["item_offsets"][ngram_id + 1]
            ]
            matched_ids[text_idx].update(
                index["item_ids"][item_idx] for item_idx in postings
            )

    span_starts, span_ends, text_indices = _merge_spans(np.concatenate(spans), offsets)
    merged_offsets = np.searchsorted(text_indices, np.arange(len(offsets)))
    # Convert byte offsets to character offsets by subtracting preceding UTF-8 continuation bytes.
    continuations = np.flatnonzero(np.frombuffer(data, np.int8) < -64)
    byte_positions = np.stack(
        [
            byte_offsets[text_indices],
            word_bounds[2 * span_starts],
            word_bounds[2 * span_ends - 1],
        ]
    )
    text_start, start, end = byte_positions - np.searchsorted(
        continuations, byte_positions
    )
    relative_spans = (
        np.column_stack([span_starts, span_ends]) - offsets[text_indices][:, None]
    )
    result = {
        "n_words": np.diff(offsets),
        "n_hit": reduce_segments(np.add, span_ends - span_starts, merged_offsets),
        "item_ids": pa.array(
            [sorted(ids - {None}) for ids in matched_ids], pa.list_(pa.string())
        ),
        "word_spans": to_list_array(2 * merged_offsets, relative_spans.ravel()),
        "spans": to_list_array(
            merged_offsets,
            pa.StructArray.from_arrays(
                [start - text_start, end - text_start], ["start", "end"]
            ),
        ),
    }
    return [pa.record_batch(result).to_struct_array()]


def _verified_hits(
    codes: np.ndarray,
    offsets: np.ndarray,
    width: int,
    table: dict,
    item_codes: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions and IDs of matching n-grams of one width, verified word by word."""
    counts = np.maximum(np.diff(offsets) - width + 1, 0)
    starts = concat_ranges(offsets[:-1], counts)
    oov_cumsum = lengths_to_offsets(codes < 0)
    starts = starts[oov_cumsum[starts + width] == oov_cumsum[starts]]
    hashes = window_hashes(mix64(codes), starts, width)
    low, high = (
        np.searchsorted(table["hashes"], hashes, side) for side in ("left", "right")
    )
    starts = np.repeat(starts, high - low)
    ngram_ids = table["windows"][concat_ranges(low, high - low)]
    for position in range(width):
        is_match = (
            codes[starts + position]
            == item_codes[table["starts"][ngram_ids] + position]
        )
        starts = starts[is_match]
        ngram_ids = ngram_ids[is_match]
    return starts, ngram_ids


def _merge_spans(spans: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent word spans per text; return starts, ends and text indices."""
    starts, ends = spans[np.argsort(spans[:, 0])].T
    text_indices = np.searchsorted(offsets, starts, "right") - 1
    max_ends = np.maximum.accumulate(ends)
    is_new_span = np.ones(len(starts), bool)
    is_new_span[1:] = (starts[1:] > max_ends[:-1]) | (
        text_indices[1:] != text_indices[:-1]
    )
    return (
        starts[is_new_span],
        max_ends[np.roll(is_new_span, -1)],
        text_indices[is_new_span],
    )
