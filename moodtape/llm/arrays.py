"""NumPy and Arrow helpers for vectorized processing of text batches."""

from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def spans(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for every start and length pair."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def segment_ids(lengths: np.ndarray) -> np.ndarray:
    """Return the segment index of each element, given the lengths of consecutive segments."""
    return np.repeat(np.arange(len(lengths)), lengths)


def mix64(keys: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixing function to unsigned 64-bit keys."""
    keys = keys + np.uint64(0x9E3779B97F4A7C15)
    keys ^= keys >> np.uint64(30)
    keys *= np.uint64(0xBF58476D1CE4E5B9)
    keys ^= keys >> np.uint64(27)
    keys *= np.uint64(0x94D049BB133111EB)
    return keys ^ (keys >> np.uint64(31))


def distinct_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted distinct uint64 hashes and the inverse indices, like ``np.unique`` with ``return_inverse``.

    Sorting values is several times faster than an argsort, so each hash's index is packed into its low bits.
    A second sort fixes the order of the few hashes that differ only in those bits.
    """
    index_mask = np.uint64((1 << len(hashes).bit_length()) - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    sort_indices = packed.view(np.int64)
    sorted_hashes = hashes[sort_indices]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        sort_indices = sort_indices[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes.sort(kind="stable")
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = sorted_hashes[1:] != sorted_hashes[:-1]
    dense_ranks = np.cumsum(is_first, dtype=np.int32) - 1
    inverse = np.empty(len(hashes), np.int32)
    inverse[sort_indices] = dense_ranks
    return sorted_hashes[is_first], inverse


def flatten_bytes(values: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and offsets of a string or binary array. Nulls are treated as empty."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    if isinstance(values, pa.ChunkedArray):
        values = values.combine_chunks()
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(values) + 1, 8 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array by slicing ``data`` at ``offsets``, which count elements rather than bytes."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64) * data.itemsize),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def slices_by_size(texts: pa.Array, target_bytes: int) -> Iterator[slice]:
    """Split a batch into evenly sized slices of up to roughly ``target_bytes``. Individual texts are never split."""
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy() + 1)
    boundaries = np.searchsorted(
        offsets, np.linspace(0, offsets[-1], offsets[-1] // target_bytes + 2)
    )
    return (
        slice(start, end) for start, end in pairwise(np.unique(boundaries).tolist())
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Lowercase A-Z and split on ASCII whitespace. Returns the flattened words and the word count per text."""
    tokens = pc.ascii_split_whitespace(pc.ascii_lower(texts.fill_null("")))
    is_word = pc.not_equal(tokens.flatten(), "")
    text_indices = pc.list_parent_indices(tokens).filter(is_word).to_numpy()
    return tokens.flatten().filter(is_word), np.bincount(
        text_indices, minlength=len(texts)
    )


def to_varints(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Encode non-negative integers as varints (7 bits per byte) to save space. Returns the bytes and offsets."""
    data = values.astype(np.uint8)
    multibyte_indices = np.flatnonzero(values > 0x7F)
    if len(multibyte_indices):
        data[multibyte_indices] |= 0x80
        high_bytes, offsets = to_varints(values[multibyte_indices] >> 7)
        data = np.insert(
            data, np.repeat(multibyte_indices + 1, np.diff(offsets)), high_bytes
        )
    return data, np.flatnonzero(np.concatenate(([True], data < 0x80)))


def from_varints(data: np.ndarray) -> np.ndarray:
    """Decode ``to_varints`` output backward from each value's last byte. Only multi-byte values need extra passes."""
    has_continuation = data > 0x7F
    values = data[~has_continuation].astype(np.int64)
    continuation_positions = np.flatnonzero(has_continuation)
    penultimate_indices = np.flatnonzero(~has_continuation[continuation_positions + 1])
    byte_positions = continuation_positions[penultimate_indices]
    multibyte_indices = byte_positions - penultimate_indices
    while len(byte_positions):
        values[multibyte_indices] = (
            values[multibyte_indices] << 7 | data[byte_positions] & 0x7F
        )
        has_more = has_continuation[byte_positions - 1]
        byte_positions = byte_positions[has_more] - 1
        multibyte_indices = multibyte_indices[has_more]
    return values
