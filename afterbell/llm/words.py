"""Vectorised word tokenisation for batches of texts."""

import string
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from afterbell.llm.arrays import mix64, lengths_to_offsets, reduce_segments
from afterbell.llm.batches import lengths

_SPACE = ord(" ")


def _build_translation_table(separators: str) -> bytes:
    """Return a byte translation table that lower-cases A-Z and maps the separators to spaces."""
    lowercased = bytes(range(256)).lower()
    return bytes(_SPACE if chr(byte) in separators else byte for byte in lowercased)


# Split on ASCII whitespace, or on every non-alphanumeric ASCII character, respectively.
WHITESPACE_SPLIT_TABLE = _build_translation_table(string.whitespace)
PUNCTUATION_SPLIT_TABLE = _build_translation_table(
    "".join(chr(code) for code in range(128) if not chr(code).isalnum())
)


@dataclass(frozen=True)
class Words:
    """The dictionary-encoded words of a batch of texts."""

    vocabulary: pa.Array
    """The distinct words, in UTF-8."""
    codes: np.ndarray
    """The vocabulary index of every word."""
    offsets: np.ndarray
    """The start offset of each text in ``codes``, followed by the end offset of the last text."""

    @cached_property
    def vocabulary_hashes(self) -> np.ndarray:
        """A 64-bit hash of each distinct word."""
        distinct_words = self.vocabulary.to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxh3_64_intdigest, distinct_words), np.uint64, len(distinct_words)
        )

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of every word."""
        return self.vocabulary_hashes[self.codes]


def split_words(
    texts: pa.Array, translation_table: bytes = WHITESPACE_SPLIT_TABLE
) -> Words:
    """Split texts into words with A-Z lower-cased. A null text has no words."""
    data, text_offsets = concat_utf8(texts)
    normalised = data.translate(translation_table)
    boundaries = find_word_boundaries(normalised)
    return extract_words(
        normalised, boundaries, np.searchsorted(boundaries[::2], text_offsets), step=2
    )


def concat_utf8(texts: pa.Array, ending: bytes = b" ") -> tuple[bytes, np.ndarray]:
    """Return the texts concatenated as UTF-8, each followed by ``ending``, and their offsets."""
    raw = texts.cast(pa.binary()).fill_null(b"")
    data = pc.binary_join(pa.ListArray.from_arrays([0, len(raw)], raw), ending)[
        0
    ].as_py()
    return data + ending, lengths_to_offsets(lengths(raw) + len(ending))


def find_word_boundaries(normalised: bytes) -> np.ndarray:
    """Return alternating start and end offsets for every run of non-space bytes."""
    is_word_byte = np.frombuffer(normalised, np.uint8) != _SPACE
    return np.flatnonzero(np.diff(is_word_byte, prepend=False, append=False))


def extract_words(
    data: bytes, boundaries: np.ndarray, offsets: np.ndarray, step: int = 1
) -> Words:
    """Split ``data`` at ``boundaries`` and take every ``step``-th segment as a word."""
    if len(boundaries) < 2:
        return Words(pa.array([], pa.large_binary()), np.zeros(0, np.int32), offsets)
    buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
    segments = pa.Array.from_buffers(pa.large_binary(), len(boundaries) - 1, buffers)
    encoded = segments[::step].dictionary_encode()
    return Words(encoded.dictionary, encoded.indices.to_numpy(), offsets)


def window_hashes(
    hashes: np.ndarray, starts: np.ndarray, width: np.ndarray | int
) -> np.ndarray:
    """Hash the window of ``width`` words at each of ``starts``, given the per-word hashes."""
    result = np.zeros(len(starts), np.uint64)
    for position, factor in enumerate(mix64(np.arange(np.max(width, initial=0))) | 1):
        term = hashes.take(starts + position, mode="clip") * factor
        np.add(result, term, out=result, where=position < width)
    return mix64(result)


def content_keys(hashes: np.ndarray, offsets: np.ndarray) -> list[np.ndarray]:
    """Return the two halves of a 128-bit key for the multiset of hashes in each segment."""
    return [
        reduce_segments(np.add, mix64(hashes, seed), offsets).view(np.int64)
        for seed in (1, 2)
    ]
