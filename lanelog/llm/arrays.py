"""Batches of texts or lists as flat NumPy arrays. Item i spans `offsets[i]:offsets[i + 1]`."""

from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

WHITESPACE = b" \t\n\v\f\r"

# Odd 64-bit Fibonacci hashing constant (2**64 / golden ratio); spreads small values over all bits.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to cumulative offsets starting at 0."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def lengths_to_parent_indices(lengths: np.ndarray) -> np.ndarray:
    """Return the parent item index for each element of the flat array."""
    return np.repeat(np.arange(len(lengths)), lengths)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a mask that marks the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """Sort and deduplicate values. Much faster than `np.unique` for large integer arrays."""
    sorted_values = np.sort(values)
    return sorted_values.compress(is_run_start(sorted_values))


def to_list_array(
    values: np.ndarray | pa.Array, parent_indices: np.ndarray, num_lists: int
) -> pa.ListArray:
    """Group values into `num_lists` lists. Values must be ordered by `parent_indices`."""
    offsets = lengths_to_offsets(np.bincount(parent_indices, minlength=num_lists))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Pack each item's values into one element of an Arrow binary array."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def from_binary_array(
    binary_array: pa.Array, dtype: type
) -> tuple[np.ndarray, np.ndarray]:
    """Unpack the output of `to_binary_array` into flat values and offsets."""
    items = binary_array.to_numpy(zero_copy_only=False)
    values = np.frombuffer(b"".join(items), dtype)
    return (
        values,
        lengths_to_offsets(np.fromiter(map(len, items), np.int64)) // values.itemsize,
    )


def map_characters(text: str, func: Callable[[str], int], dtype: type) -> np.ndarray:
    """Map `func` over the characters of a text, calling it once per distinct character."""
    code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32).astype(np.intp)
    counts = np.bincount(code_points)
    lookup = np.zeros(len(counts), dtype)
    lookup[counts > 0] = [
        func(chr(code_point)) for code_point in np.flatnonzero(counts)
    ]
    return lookup[code_points]


@dataclass(frozen=True)
class TokenizedTexts:
    """Dictionary-encoded words for a batch of texts. Each id is an index into `distinct`."""

    distinct: pa.Array
    ids: np.ndarray
    bounds: np.ndarray
    first_bytes: np.ndarray
    byte_lengths: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)


def split_words(texts: pa.Array, separators: bytes = WHITESPACE) -> TokenizedTexts:
    """Lowercase A-Z and split on runs of ASCII `separators`. Texts must not be null."""
    encoded = texts.cast(pa.large_binary()).to_pylist()
    joined = separators[:1].join([b"", *encoded, b""]).lower()
    is_word_byte = bytes(byte not in separators for byte in range(256))
    word_mask = np.frombuffer(joined.translate(is_word_byte), bool)
    boundaries = np.flatnonzero(word_mask[1:] != word_mask[:-1])
    starts = boundaries[0::2]
    lengths = boundaries[1::2] - boundaries[0::2]
    text_starts = lengths_to_offsets(np.fromiter(map(len, encoded), np.int64) + 1)
    offsets = np.searchsorted(starts, text_starts)
    word_bytes = np.frombuffer(joined.translate(None, separators), np.uint8)
    dict_array = to_binary_array(
        word_bytes, lengths_to_offsets(lengths)
    ).dictionary_encode()
    return TokenizedTexts(
        distinct=dict_array.dictionary.cast(pa.string()),
        ids=dict_array.indices.to_numpy(),
        bounds=offsets,
        first_bytes=(starts - np.repeat(text_starts[:-1], np.diff(offsets))).astype(
            np.int32
        ),
        byte_lengths=lengths.astype(np.int32),
    )
