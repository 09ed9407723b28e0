"""Byte-level BPE as a monoid: encode each half of a string, then re-encode around the boundary.

Two tokens are *compatible* if encoding their bytes in isolation yields the same two tokens. A token
sequence is the encoding of its bytes if and only if all adjacent pairs are compatible: the first
merge to cross a token boundary in the full string would also cross it in the isolated pair. Joining
two encodings therefore only re-encodes a window around the boundary, which expands until it is
compatible with the tokens on both sides.
"""

import base64
import heapq
import struct
from collections.abc import Callable, Mapping
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.llm.arrays import to_binary_array, lengths_to_offsets
from lanelog.llm.batches import BoundedCache, sanitize_text, with_computed_columns
from lanelog.llm.pretokenizer import SPLIT_PATTERN, Pretokenizer

# Recursion cutoff: where joining is plain concatenation, join up to this many leaves in one step.
FLAT_LEAVES = 512

Tokens = tuple[int, ...]


class ByteBpe:
    """A byte-level BPE tokenizer. Each token's rank is both its id and its merge priority."""

    def __init__(
        self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN
    ) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self.ranks, self.pattern = dict(ranks), pattern

    @classmethod
    def from_rank_file(cls, path: str, pattern: str = SPLIT_PATTERN) -> "ByteBpe":
        """Load a `.tiktoken` file, which has one base64-encoded token and its rank per line."""
        with open(path, "rb") as rank_file:
            entries = [line.split() for line in rank_file if line.strip()]
        return cls(
            {base64.b64decode(token): int(rank) for token, rank in entries}, pattern
        )

    def encode(self, text: str) -> np.ndarray:
        """Encode a text as token ids. Special token strings are treated as ordinary text."""
        return np.frombuffer(self._encode_matches(self._split(text)), np.int32)

    def encode_bytes(self, data: bytes) -> Tokens:
        """Encode bytes without pre-tokenization, so any adjacent tokens may merge."""
        if len(data) < 2:
            return (self.ranks[data],) if data else ()
        mid = len(data) // 2
        return self.join(self._subtrees[data[:mid]], self._subtrees[data[mid:]])

    def join(self, left: Tokens, right: Tokens) -> Tokens:
        """Combine the encodings of two strings into the encoding of their concatenation."""
        if not left or not right:
            return left + right
        reencoded = self._windows
        left_width = 1
        right_width = 1
        while True:
            prefix = left[:-left_width]
            suffix = right[right_width:]
            window = reencoded[left[-left_width:] + right[:right_width]]
            if prefix and reencoded[pair := (prefix[-1], window[0])] != pair:
                left_width *= 2
            elif suffix and reencoded[pair := (window[-1], suffix[0])] != pair:
                right_width *= 2
            else:
                return prefix + window + suffix

    def decode(self, ids: list[int]) -> bytes:
        """Decode token ids to bytes. An out-of-vocabulary id raises `KeyError`."""
        if len(ids) <= FLAT_LEAVES:
            return b"".join(map(self._tokens.__getitem__, ids))
        mid = len(ids) // 2
        return self.decode(ids[:mid]) + self.decode(ids[mid:])

    def _encode_matches(self, matches: list[str]) -> bytes:
        """Encode and concatenate pre-tokenizer matches. Merges never cross match boundaries."""
        if len(matches) <= FLAT_LEAVES:
            return b"".join(map(self._matches.__getitem__, matches))
        mid = len(matches) // 2
        return self._encode_matches(matches[:mid]) + self._encode_matches(matches[mid:])

    def _encode_match(self, match: str) -> bytes:
        """Return packed ids. An in-vocabulary match is one token, even if no merges produce it."""
        data = match.encode()
        ids = (self.ranks[data],) if data in self.ranks else self.encode_bytes(data)
        return struct.pack(f"{len(ids)}i", *ids)

    def _encode_window(self, window: Tokens) -> Tokens:
        """Re-encode from single bytes, merging adjacent pairs by lowest rank, leftmost on ties."""
        data = self.decode(window)
        get_rank = self.ranks.get
        size = len(data)
        # Tokens are indexed by start offset; an end of 0 marks one merged into its left neighbour.
        ends = list(range(1, size + 1))
        prev_starts = list(range(-1, size))
        pairs = [
            (get_rank(data[start : start + 2]), start, start + 2)
            for start in range(size - 1)
        ]
        merge_heap = [pair for pair in pairs if pair[0] is not None]
        heapq.heapify(merge_heap)
        while merge_heap:
            _, start, end = heapq.heappop(merge_heap)
            mid = ends[start]
            if not 0 < mid < end or ends[mid] != end:
                continue
            ends[start], ends[mid], prev_starts[end] = end, 0, start
            if start and (rank := get_rank(data[prev_starts[start] : end])) is not None:
                heapq.heappush(merge_heap, (rank, prev_starts[start], end))
            if end < size and (rank := get_rank(data[start : ends[end]])) is not None:
                heapq.heappush(merge_heap, (rank, start, ends[end]))
        return tuple(
            [get_rank(data[start:end]) for start, end in enumerate(ends) if end]
        )

    @cached_property
    def _split(self) -> Callable[[str], list[str]]:
        return Pretokenizer(self.pattern).split

    @cached_property
    def _tokens(self) -> dict[int, bytes]:
        return {rank: token for token, rank in self.ranks.items()}

    @cached_property
    def _matches(self) -> BoundedCache:
        return BoundedCache(self._encode_match)

    @cached_property
    def _subtrees(self) -> BoundedCache:
        return BoundedCache(self.encode_bytes)

    @cached_property
    def _windows(self) -> BoundedCache:
        return BoundedCache(self._encode_window)

    def __getstate__(self) -> dict:
        """Pickle only the ranks and pattern; each task builds its own caches."""
        return {"ranks": self.ranks, "pattern": self.pattern}


def with_token_ids(
    docs: DataFrame, vocabulary: ByteBpe, text_col: str = "text"
) -> DataFrame:
    """Tokenize each text without truncation, adding `token_ids` and the token count `n_tokens`.

    Null and empty texts have no tokens. Each row is encoded independently, including duplicates.
    Existing columns are preserved unless they share a name with one of the two new columns.
    """
    encode = partial(_encode_texts, vocabulary)
    return with_computed_columns(
        docs, sanitize_text(text_col), encode, "token_ids array<int>, n_tokens bigint"
    )


def with_decoded(
    df: DataFrame, vocabulary: ByteBpe, ids_col: str = "token_ids"
) -> DataFrame:
    """Decode each list of token ids into a binary `decoded` column, replacing any existing one.

    The result is null if the list is null or contains a null or out-of-vocabulary id. Bytes are
    returned because a partial token sequence may end inside a multi-byte character.
    """
    return with_computed_columns(
        df,
        F.col(ids_col),
        lambda id_lists: [_decode_lists(vocabulary, id_lists)],
        "decoded binary",
    )


def with_round_trip(
    docs: DataFrame, vocabulary: ByteBpe, text_col: str = "text", packed: bool = False
) -> DataFrame:
    """Fuse `with_token_ids` and `with_decoded` to use one Python worker per task instead of two.

    If `packed`, ids are returned as little-endian 32-bit integers, as read by training loaders.
    """

    def encode_and_decode(texts: pa.Array) -> tuple:
        id_lists, lengths = _encode_texts(vocabulary, texts)
        packed_ids = to_binary_array(
            id_lists.values.to_numpy().astype("<u4"), lengths_to_offsets(lengths)
        )
        return (
            packed_ids if packed else id_lists,
            lengths,
            _decode_lists(vocabulary, id_lists),
        )

    schema = f"token_ids {'binary' if packed else 'array<int>'}, n_tokens bigint, decoded binary"
    return with_computed_columns(
        docs, sanitize_text(text_col), encode_and_decode, schema
    )


def _encode_texts(vocabulary: ByteBpe, texts: pa.Array) -> tuple[pa.Array, list[int]]:
    ids = [vocabulary.encode(text) for text in texts.to_pylist()]
    lengths = list(map(len, ids))
    offsets = pa.array(lengths_to_offsets(lengths), pa.int32())
    return pa.ListArray.from_arrays(offsets, np.concatenate(ids)), lengths


def _decode_lists(vocabulary: ByteBpe, id_lists: pa.Array) -> list[bytes | None]:
    def decode(ids: pa.ListScalar) -> bytes | None:
        if not ids.is_valid or ids.values.null_count:
            return None
        try:
            return vocabulary.decode(ids.values.to_numpy().tolist())
        except KeyError:
            return None

    return list(map(decode, id_lists))
