"""Exact Levenshtein distance checks, optimised for similar strings of any length."""

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

# Two strings and the maximum edit distance allowed between them.
DistanceQuery = tuple[str, str, int]

_ANCHOR_CHARACTERS = 16

# At this length and above, an approximate alignment is cheaper than the banded pass it may avoid.
_LONG_TEXT = 2000

# Bit budget for packing bands into one integer, and the number of character comparisons per chunk.
_PACK_BITS = 1 << 13
_MAX_COMPARISON_CELLS = 1 << 20


def within_distance(left: str, right: str, max_edits: int) -> bool:
    """Return whether the Levenshtein distance between two strings is at most ``max_edits``."""
    return bool(batch_within_distance([(left, right, max_edits)])[0])


def batch_within_distance(queries: Sequence[DistanceQuery]) -> np.ndarray:
    """Evaluate ``within_distance`` for each query, batching queries of similar length."""
    results = np.zeros(len(queries), bool)
    pending = {}
    for index, (left, right, max_edits) in enumerate(queries):
        shorter, longer = sorted((left, right), key=len)
        if len(longer) - len(shorter) > max_edits:
            continue
        if len(longer) >= _LONG_TEXT and _upper_bound(left, right) <= max_edits:
            results[index] = True
        else:
            pending[index] = shorter, longer, min(max_edits, len(longer))
    for group in _group_by_length(pending):
        results[group] = _banded_within_distance([pending[index] for index in group])
    return results


def edit_distance(left: str, right: str) -> int:
    """Return the Levenshtein distance using Myers' bit-parallel algorithm (JACM 1999)."""
    for _ in range(2):
        prefix_length = len(commonprefix([left, right]))
        left = left[prefix_length:][::-1]
        right = right[prefix_length:][::-1]
    char_masks: dict[str, int] = {}
    for position, character in enumerate(left):
        char_masks[character] = char_masks.get(character, 0) | 1 << position
    column_mask = (1 << len(left)) - 1
    vert_pos, vert_neg = column_mask, 0
    for character in right:
        match_mask = char_masks.get(character, 0) | vert_neg
        diag_zero = ((match_mask & vert_pos) + vert_pos ^ vert_pos) | match_mask
        horiz_pos = (vert_neg | ~(diag_zero | vert_pos)) << 1 | 1
        horiz_neg = (vert_pos & diag_zero) << 1
        vert_pos = (horiz_neg | ~(diag_zero | horiz_pos)) & column_mask
        vert_neg = horiz_pos & diag_zero & column_mask
    return len(right) + vert_pos.bit_count() - vert_neg.bit_count()


def _group_by_length(queries: dict[int, DistanceQuery]) -> Iterator[list[int]]:
    """Yield the indices of similar-length queries, in groups sized to fit one packed integer."""
    sizes = {index: len(longer) for index, (_, longer, _) in queries.items()}
    order = sorted(sizes, key=sizes.get, reverse=True)
    start = 0
    while start < len(order):
        longest = order[start]
        candidates = order[
            start : start + 1 + _PACK_BITS // _lane_bits([queries[longest]])
        ]
        group = [index for index in candidates if 2 * sizes[index] >= sizes[longest]]
        start += len(group)
        yield group


def _lane_bits(queries: Sequence[DistanceQuery]) -> int:
    """Return a byte-aligned lane width that fits any band plus a guard bit, or two counters."""
    bits = (
        max(
            max(max_edits, 2 * len(longer).bit_length())
            for _, longer, max_edits in queries
        )
        + 2
    )
    return -(-bits // 8) * 8


def _banded_within_distance(queries: Sequence[DistanceQuery]) -> list[bool]:
    """Run the banded algorithm of Hyyrö (Nordic J. Computing 2003) on all queries at once.

    An alignment with k edits stays within k + 1 diagonals. Each query's diagonals occupy one lane
    of a large integer, and the lane's top bit guards against carries. Each query must list its
    shorter string first.
    """
    width = _lane_bits(queries)
    length_diffs = [len(longer) - len(shorter) for shorter, longer, _ in queries]
    margins = [(width - 2 - length_diff) // 2 for length_diff in length_diffs]
    starts = range(0, width * len(queries), width)
    targets = [sum(offsets) for offsets in zip(starts, margins, length_diffs)]
    band_mask = sum((1 << width - 1) - 1 << start for start in starts)
    vert_neg = sum((1 << margin) - 1 << start for start, margin in zip(starts, margins))
    vert_pos, target_mask, costs = (
        band_mask ^ vert_neg,
        sum(1 << target for target in targets),
        0,
    )
    for matches in _iter_match_masks(queries, margins, width):
        diag_zero = (
            ((matches & vert_pos) + vert_pos ^ vert_pos) | matches | vert_neg
        ) & band_mask
        horiz_pos = vert_neg | band_mask ^ (diag_zero | vert_pos)
        next_diag_zero = diag_zero >> 1 & band_mask
        vert_pos = diag_zero & vert_pos | band_mask ^ (next_diag_zero | horiz_pos)
        vert_neg = next_diag_zero & horiz_pos
        costs += target_mask ^ diag_zero & target_mask
    counter_mask = (1 << width // 2) - 1
    return [
        length_diff + (costs >> target & counter_mask) <= max_edits
        for (*_, max_edits), length_diff, target in zip(queries, length_diffs, targets)
    ]


def _iter_match_masks(
    queries: Sequence[DistanceQuery], margins: Sequence[int], width: int
) -> Iterator[int]:
    """Yield a bitmask of the matching diagonals for each position in the shorter strings.

    Both strings of a query get the same trailing padding, which does not change their distance.
    """
    steps = max(len(shorter) for shorter, *_ in queries) or 1
    shorter_codes = _code_points([shorter for shorter, *_ in queries], steps)
    padded = [" " * margin + longer for margin, (_, longer, _) in zip(margins, queries)]
    windows = sliding_window_view(
        _code_points(padded, steps + width - 1), width, axis=1
    )
    chunk_size = 1 + _MAX_COMPARISON_CELLS // (width * len(queries))
    for start in range(0, steps, chunk_size):
        chunk = slice(start, start + chunk_size)
        bits = np.packbits(
            windows[:, chunk] == shorter_codes[:, chunk, None], bitorder="little"
        )
        lanes = bits.view(f"V{width // 8}").reshape(len(queries), -1)
        for mask_bytes in (
            lanes.T.ravel().view(f"V{width // 8 * len(queries)}").tolist()
        ):
            yield int.from_bytes(mask_bytes, "little")


def _code_points(texts: Sequence[str], length: int) -> np.ndarray:
    points = np.array(texts, f"U{length}").view(np.uint32).reshape(len(texts), length)
    return points.astype(np.min_scalar_type(points.max()))


def _upper_bound(left: str, right: str) -> int:
    """Bound the edit distance by recursively splitting on a common substring near the middle."""
    if left == right:
        return 0
    if len(left) > 4 * _ANCHOR_CHARACTERS:
        for eighth in (4, 3, 5, 2, 6):
            i, expected = len(left) * eighth // 8, len(right) * eighth // 8
            anchor = left[i : i + _ANCHOR_CHARACTERS]
            nearest = right.find(anchor, expected), right.rfind(
                anchor, 0, expected + len(anchor)
            )
            if matches := [position for position in nearest if position >= 0]:
                j = min(matches, key=lambda position: abs(position - expected))
                return _upper_bound(left[:i], right[:j]) + _upper_bound(
                    left[i:], right[j:]
                )
    return edit_distance(left, right)
