"""Executor-side NumPy helpers shared by several operators."""

import struct

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GAMMA = 0x9E3779B97F4A7C15
_FIRST_MULTIPLIER = np.uint64(0xBF58476D1CE4E5B9)
_SECOND_MULTIPLIER = np.uint64(0x94D049BB133111EB)

_PACKET_HEADER = "<BQ"
_ARRAY_HEADER = "<cI"


def mix64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 mixer; each seed gives a different bijection."""
    mixed = values.astype(np.uint64, copy=False) + np.uint64(
        (seed + 1) * _GAMMA % 2**64
    )
    mixed ^= mixed >> 30
    mixed *= _FIRST_MULTIPLIER
    mixed ^= mixed >> 27
    mixed *= _SECOND_MULTIPLIER
    mixed ^= mixed >> 31
    return mixed


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def offsets_to_segment_ids(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``arange(start, start + length)`` over all pairs."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the offsets of runs of consecutive rows that are equal in all columns."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def reduce_segments(
    ufunc: np.ufunc, values: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Reduce each segment of ``values`` with ``ufunc``; empty segments reduce to zero."""
    is_nonempty = offsets[1:] > offsets[:-1]
    reduced = ufunc.reduceat(values, offsets[:-1][is_nonempty])
    result = np.zeros(len(is_nonempty), reduced.dtype)
    result[is_nonempty] = reduced
    return result


def value_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct values and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def lookup_indices(values, value_set) -> np.ndarray:
    """Return the index of each value in ``value_set``, or -1 if it is not found."""
    return (
        pc.index_in(pa.array(values), value_set=pa.array(value_set))
        .fill_null(-1)
        .to_numpy()
    )


def union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Run union-find on the given pairs; ``roots`` maps each element to its set's minimum."""
    roots = roots.copy()
    while (needs_merge := roots[left] != roots[right]).any():
        left = roots[left[needs_merge]]
        right = roots[right[needs_merge]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots


def pack_arrays(*arrays: np.ndarray) -> bytes:
    """Serialize float or non-negative integer arrays into one compressed value for a shuffle."""
    headers, byte_planes = [], []
    for array in arrays:
        if array.dtype.kind != "f":
            array = array.astype(np.min_scalar_type(array.max(initial=0)))
        headers.append(
            struct.pack(_ARRAY_HEADER, array.dtype.char.encode(), len(array))
        )
        # Byte stream split: bytes of equal significance are similar and compress better together.
        byte_planes.append(array.view(np.uint8).reshape(-1, array.itemsize).T.tobytes())
    body = b"".join(headers + byte_planes)
    header = struct.pack(_PACKET_HEADER, len(arrays), len(body))
    return header + pa.compress(body, "zstd", asbytes=True)


def unpack_arrays(packet: bytes) -> list[np.ndarray]:
    """Deserialize ``pack_arrays`` output. Integers are returned as int64, preserving their bits."""
    count, size = struct.unpack_from(_PACKET_HEADER, packet)
    body = pa.decompress(
        packet[struct.calcsize(_PACKET_HEADER) :], size, "zstd", asbytes=True
    )
    offset = count * struct.calcsize(_ARRAY_HEADER)
    arrays = []
    for type_code, length in struct.iter_unpack(_ARRAY_HEADER, body[:offset]):
        dtype = np.dtype(type_code.decode())
        byte_planes = np.frombuffer(body, np.uint8, length * dtype.itemsize, offset)
        array = byte_planes.reshape(dtype.itemsize, length).T.ravel().view(dtype)
        arrays.append(array if dtype.kind == "f" else array.astype(np.int64))
        offset += len(byte_planes)
    return arrays
