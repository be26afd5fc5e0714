"""SentencePiece encoding and decoding, with Viterbi state reused across common word prefixes.

A task splits its texts at word boundary markers and sorts the distinct words, which gives a
depth-first traversal of their trie. The forward pass keeps one lattice column per character on a
stack, so it only processes the characters after the prefix shared with the previous word.

For a unigram model, the best path has the highest total score. BPE scores are merge ranks, whose
sums are meaningless. Instead, a transition between two pieces is valid only if applying the merges
to their concatenation yields exactly those two pieces, and the unique valid path is the BPE
encoding (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
"""

import math
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import cached_property
from itertools import chain, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

from afterbell.llm.arrays import lengths_to_offsets
from afterbell.llm.batches import (
    CHUNK_BYTES,
    MIB,
    with_arrow_columns,
    to_list_array,
    rebatch_by_bytes,
    lengths,
    release_memory,
)
from afterbell.llm.words import Words, extract_words, concat_utf8

# SentencePiece replaces spaces with this character, and prepends one to the text.
WORD_BOUNDARY_MARKER = "▁"

DEFAULT_MODEL = "piece_bpe_32k.model"

# The more text a trie covers, the more words and prefixes are searched only once.
_TRIE_BYTES = 8 * MIB
_DECODED_IDS = MIB // 2


def encode_texts(
    docs: DataFrame, model_path: str | None = None, verify: bool = False
) -> DataFrame:
    """Tokenise ``text`` without truncation, adding or replacing ``token_ids`` and ``n_tokens``.

    ``model_path`` is a SentencePiece model on the driver, by default the BPE model in
    ``TOKENIZER_DIR``. With ``verify``, the ids are decoded again and ``round_trip`` reports whether
    the result equals the input. It is false if normalisation changes the text, or if the text has a
    literal word boundary marker, which decodes as a space. A null text gives null ids and zero
    tokens; an empty text gives an empty list. Rows are encoded independently. Ties between paths
    are broken in favour of the longer last piece.
    """
    codec = SentencePieceCodec(model_path)

    def encode_batch(texts: pa.Array) -> list:
        release_memory()
        ids = codec.encode(texts)
        checks = [pc.equal(codec.decode(ids), texts).fill_null(True)] if verify else []
        return [ids, lengths(ids), *checks]

    schema = "token_ids array<int>, n_tokens long" + (
        ", round_trip boolean" if verify else ""
    )
    return with_arrow_columns(docs, ["text"], schema, encode_batch, _TRIE_BYTES)


def decode_tokens(df: DataFrame, model_path: str | None = None) -> DataFrame:
    """Decode ``token_ids``, adding or replacing the ``text`` column.

    A null list gives a null text. Control pieces, null ids and out-of-vocabulary ids are skipped,
    and invalid UTF-8 bytes become replacement characters.
    """
    codec = SentencePieceCodec(model_path)
    return with_arrow_columns(
        df, ["token_ids"], "text string", lambda ids: [codec.decode(ids)], _DECODED_IDS
    )


class SentencePieceCodec:
    """Batch encoder and decoder for a SentencePiece unigram or BPE model."""

    def __init__(self, model_path: str | None = None):
        path = Path(model_path or Path(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL))
        model = sentencepiece_model_pb2.ModelProto.FromString(path.read_bytes())
        piece_types = model.SentencePiece
        trainer = model.trainer_spec
        self._model = model.SerializeToString()
        self._is_bpe = trainer.model_type == trainer.BPE
        self._has_prefix = model.normalizer_spec.add_dummy_prefix
        self._ids = {}
        self._scores = {}
        self._byte_ids = {}
        self._surfaces = []
        for piece_id, entry in enumerate(model.pieces):
            surface = b""
            if entry.type == piece_types.NORMAL:
                self._ids[entry.piece], self._scores[entry.piece] = (
                    piece_id,
                    entry.score,
                )
                surface = entry.piece.replace(WORD_BOUNDARY_MARKER, " ").encode()
            elif entry.type == piece_types.BYTE:
                surface = bytes.fromhex(entry.piece[3:5])
                self._byte_ids[surface[0]] = piece_id
            elif entry.type == piece_types.UNKNOWN:
                self._unknown_id = piece_id
                surface = trainer.unk_surface.encode()
            elif entry.type != piece_types.CONTROL:
                raise ValueError(
                    f"{path}: user-defined and unused pieces are not supported"
                )
            self._surfaces.append(surface)
        spans_words = any(
            re.search(f"[^{WORD_BOUNDARY_MARKER}]{WORD_BOUNDARY_MARKER}", piece)
            for piece in self._ids
        )
        if spans_words or trainer.model_type not in (trainer.BPE, trainer.UNIGRAM):
            raise ValueError(
                f"{path}: not a unigram or BPE model that splits at white space"
            )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        word_chunks = [
            self._marked_words(chunk) for chunk in _iter_chunks(texts, CHUNK_BYTES)
        ]
        merged = pa.concat_arrays(
            [words.vocabulary for words in word_chunks]
        ).dictionary_encode()
        order = pc.sort_indices(merged.dictionary).to_numpy()
        ids_by_word = self._search(
            merged.dictionary.take(order).cast(pa.large_string())
        )
        vocab_ends = np.cumsum([len(words.vocabulary) for words in word_chunks])
        encoded = []
        for words, positions in zip(
            word_chunks, np.split(np.argsort(order)[merged.indices], vocab_ends)
        ):
            word_tokens = ids_by_word.take(positions[words.codes])
            encoded.append(
                to_list_array(
                    word_tokens.offsets.to_numpy()[words.offsets], word_tokens.flatten()
                )
            )
        ids = pa.concat_arrays(encoded)
        return pa.ListArray.from_arrays(ids.offsets, ids.values, mask=texts.is_null())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of token ids to text."""
        return pa.concat_arrays(
            [self._spell(chunk) for chunk in _iter_chunks(ids, _DECODED_IDS)]
        )

    def _spell(self, ids: pa.ListArray) -> pa.Array:
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        flat_ids = np.where(flat_ids < 0, len(self._surfaces), flat_ids).clip(
            max=len(self._surfaces)
        )
        surfaces = pa.array([*self._surfaces, b""]).take(flat_ids)
        joined = pc.binary_join(
            to_list_array(lengths_to_offsets(lengths(ids)), surfaces), b""
        ).to_pylist()
        prefix = " " if self._has_prefix else ""
        texts = [data.decode(errors="replace").removeprefix(prefix) for data in joined]
        return pc.if_else(ids.is_null(), None, pa.array(texts, pa.string()))

    @cached_property
    def _normaliser(self) -> SentencePieceProcessor:
        return SentencePieceProcessor(model_proto=self._model)

    @cached_property
    def _lattice(self) -> "_UnigramLattice | _MergeLattice":
        return (_MergeLattice if self._is_bpe else _UnigramLattice)(self._scores)

    def _marked_words(self, texts: pa.Array) -> Words:
        """Normalise texts and split before each run of boundary markers; no piece spans a split."""
        normalised = [
            self._normaliser.normalize(text or "") for text in texts.to_pylist()
        ]
        data, text_offsets = concat_utf8(pa.array(normalised, pa.string()), ending=b"")
        raw_bytes = np.frombuffer(data, np.uint8)
        marker = WORD_BOUNDARY_MARKER.encode()
        marker_starts = np.flatnonzero(raw_bytes == marker[0])
        marker_starts = marker_starts[
            (raw_bytes[marker_starts + 1] == marker[1])
            & (raw_bytes[marker_starts + 2] == marker[2])
        ]
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[
            marker_starts[
                np.diff(marker_starts, prepend=-1 - len(marker)) > len(marker)
            ]
        ] = is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return extract_words(
            data, boundaries, np.searchsorted(boundaries, text_offsets)
        )

    def _search(self, sorted_words: pa.Array) -> pa.ListArray:
        """Traverse the trie of ``sorted_words`` depth first, and backtrack each word's best path."""
        advance = self._lattice.advance
        last_pieces = self._lattice.last_pieces
        ids = array("i")
        offsets = array("i", [0])
        prev_word = ""
        get_piece_id = self._ids.get
        chunks = (
            chunk.to_numpy(False) for chunk in _iter_chunks(sorted_words, CHUNK_BYTES)
        )
        for word in chain.from_iterable(chunks):
            prefix_len = 0
            for prev_char, char in zip(prev_word, word):
                if prev_char != char:
                    break
                prefix_len += 1
            advance(word, prefix_len)
            path, end, prev_word = [], len(word), word
            while end:
                piece = last_pieces[end]
                end -= len(piece)
                if (piece_id := get_piece_id(piece)) is not None:
                    path.append(piece_id)
                elif self._byte_ids:
                    path += [self._byte_ids[byte] for byte in piece.encode()[::-1]]
                elif path[-1:] != [self._unknown_id]:
                    path.append(self._unknown_id)
            ids.fromlist(path[::-1])
            offsets.append(len(ids))
        return to_list_array(np.asarray(offsets), np.asarray(ids))


def _iter_chunks(values: pa.Array, limit: int) -> Iterator[pa.Array]:
    return (
        chunk.column(0)
        for chunk in rebatch_by_bytes([pa.record_batch({"value": values})], limit)
    )


def _piece_suffixes(pieces: Iterable[str]) -> set[str]:
    return {piece[start:] for piece in pieces for start in range(len(piece))}


class _UnigramLattice:
    """Viterbi lattice with the best path's score and last piece for each prefix of the current word."""

    # An unknown character scores this much below the rarest piece.
    _UNKNOWN_PENALTY = 10

    def __init__(self, scores: dict[str, float]):
        self.last_pieces, self._forward = [""], [0.0]
        self._scores = scores
        self._endings = _piece_suffixes(scores)
        self._unknown = min(scores.values()) - self._UNKNOWN_PENALTY

    def advance(self, word: str, prefix_len: int) -> None:
        """Reuse the lattice columns of the first ``prefix_len`` characters and compute the rest."""
        forward, scores = self._forward, self._scores
        del self.last_pieces[prefix_len + 1 :], forward[prefix_len + 1 :]
        for end in range(prefix_len + 1, len(word) + 1):
            last_piece = word[end - 1]
            best_score = forward[end - 1] + scores.get(last_piece, self._unknown)
            for start in range(end - 2, -1, -1):
                if (piece := word[start:end]) not in self._endings:
                    break
                if (
                    score := forward[start] + scores.get(piece, -math.inf)
                ) >= best_score:
                    best_score, last_piece = score, piece
            forward.append(best_score)
            self.last_pieces.append(last_piece)


class _MergeLattice:
    """BPE lattice with the last piece of the unique valid path to each prefix of the current word."""

    _REMEMBERED_STEPS = 500_000

    def __init__(self, scores: dict[str, float]):
        self.last_pieces, self._scores = [""], scores
        # Maps each piece suffix to (piece, transition cache) if it is itself a piece, else to ().
        self._endings: dict[str, tuple] = dict.fromkeys(_piece_suffixes(scores), ())
        self._forget_steps()

    def advance(self, word: str, prefix_len: int) -> None:
        """Reuse the lattice columns of the first ``prefix_len`` characters and compute the rest."""
        last_pieces = self.last_pieces
        lookup_suffix = self._endings.get
        del last_pieces[prefix_len + 1 :]
        for end in range(prefix_len + 1, len(word) + 1):
            start = end - 1
            # Exactly one piece is valid, so fall back to the single character if no longer piece is.
            last_piece = word[start]
            while (
                start
                and (entry := lookup_suffix(word[(start := start - 1) : end]))
                is not None
            ):
                if entry:
                    piece, transition_cache = entry
                    if (
                        is_valid := transition_cache.get(
                            prev_piece := last_pieces[start]
                        )
                    ) is None:
                        is_valid = transition_cache[prev_piece] = self._is_possible(
                            prev_piece, piece
                        )
                    if is_valid:
                        last_piece = piece
                        break
            last_pieces.append(last_piece)

    def _is_possible(self, prev_piece: str, piece: str) -> bool:
        """Return whether BPE merges, best and leftmost first, recover both concatenated pieces."""
        self._steps_known += 1
        if self._steps_known > self._REMEMBERED_STEPS:
            self._forget_steps()
        symbols = list(prev_piece + piece)
        while len(symbols) > 1:
            merge_scores = [
                self._scores.get(left + right, -math.inf)
                for left, right in pairwise(symbols)
            ]
            if (best_score := max(merge_scores)) == -math.inf:
                break
            merge_idx = merge_scores.index(best_score)
            symbols[merge_idx : merge_idx + 2] = [
                symbols[merge_idx] + symbols[merge_idx + 1]
            ]
        return symbols == ([prev_piece, piece] if prev_piece else [piece])

    def _forget_steps(self) -> None:
        self._endings.update((piece, (piece, {})) for piece in self._scores)
        self._steps_known = 0
