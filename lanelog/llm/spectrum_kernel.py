"""Blended-spectrum presence kernel: cosine similarity of two texts' sets of character n-grams."""

import unicodedata
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from itertools import batched

import numpy as np

from lanelog.llm.arrays import (
    HASH_MULTIPLIER,
    map_characters,
    is_run_start,
    lengths_to_parent_indices,
    sorted_distinct,
)

MAX_NGRAM = 4

# Dimensions of the presence matrix block in each multiplication, sized to fit in the CPU cache.
_TEXTS_AT_ONCE = 128
_NGRAMS_AT_ONCE = 512

_CHARACTERS_AT_ONCE = 2**20
_HASH_BITS = 56
_SPACE = ord(" ")


def _normalize_character(character: str) -> int:
    """Return the lowercase code point of a letter or mark; map anything else to a space."""
    return (
        ord(character.lower()[0])
        if unicodedata.category(character)[0] in "LM"
        else _SPACE
    )


def compute_ngram_spectra(
    texts: Sequence[str], max_ngram: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the hash, document frequency and text indices of each distinct n-gram in a batch.

    Only the longest n-grams need a full scan. A shorter n-gram is either a prefix of a longer one
    or a suffix of its text, which leaves far fewer candidates than there are characters.
    """
    encoded = _Spelled.of(texts)
    num_texts = len(texts)
    keys = encoded.distinct_keys(max_ngram)
    spectra = []
    for length in range(max_ngram, 0, -1):
        if length == 1:
            # Exclude the space unigram (n-gram 0).
            keys = keys[keys >= num_texts]
        ngrams = keys // num_texts
        text_indices = (keys - ngrams * num_texts).astype(encoded.owners.dtype)
        run_starts = np.flatnonzero(is_run_start(ngrams))
        hashes = _hash_ngrams(ngrams[run_starts], length, encoded.alphabet)
        spectra.append((hashes, np.diff(run_starts, append=len(keys)), text_indices))
        if length > 1:
            prefix_keys = ngrams // len(encoded.alphabet) * num_texts + text_indices
            keys = sorted_distinct(
                np.concatenate([prefix_keys, encoded.last_keys(length - 1)])
            )
    return tuple(map(np.concatenate, zip(*spectra)))


@dataclass(frozen=True)
class _Spelled:
    """Normalized texts, encoded as an `alphabet` index and a text index for each character."""

    alphabet: np.ndarray
    letters: np.ndarray
    owners: np.ndarray
    count: int

    @classmethod
    def of(cls, texts: Sequence[str]) -> "_Spelled":
        """Encode texts, padding each with spaces and collapsing runs of spaces (index 0)."""
        alphabet_index = {_SPACE: 0}
        letters = map_characters(
            "".join(f" {text} " for text in texts),
            lambda character: alphabet_index.setdefault(
                _normalize_character(character), len(alphabet_index)
            ),
            np.uint32,
        )
        text_indices = np.repeat(
            np.arange(len(texts), dtype=np.uint8), [len(text) + 2 for text in texts]
        )
        keep_mask = (letters != 0) | is_run_start(letters) | is_run_start(text_indices)
        return cls(
            np.array(list(alphabet_index), np.uint64),
            letters[keep_mask],
            text_indices[keep_mask],
            len(texts),
        )

    def distinct_keys(self, length: int) -> np.ndarray:
        """Return the sorted, distinct keys of all n-grams of the given length."""
        keys = np.empty(0, np.uint8)
        for start in range(0, len(self.letters), _CHARACTERS_AT_ONCE):
            chunk_keys = self._ngram_keys(
                np.s_[start : start + _CHARACTERS_AT_ONCE + length], length
            )
            keys = sorted_distinct(np.concatenate([keys, chunk_keys]))
        return keys

    def last_keys(self, length: int) -> np.ndarray:
        """Return the key of each text's last n-gram of the given length, if it has one."""
        ends = np.searchsorted(
            self.owners, np.arange(self.count, dtype=np.uint8), "right"
        )
        positions = np.add.outer(ends, np.arange(-length, 0))
        return self._ngram_keys(sorted_distinct(positions[positions >= 0]), length)

    def _ngram_keys(self, positions: np.ndarray | slice, length: int) -> np.ndarray:
        """Encode each n-gram as a mixed-radix integer: its letters followed by its text index.

        Narrow dtypes sort fastest. For keys over 64 bits, NumPy falls back to Python integers.
        """
        dtype = np.min_scalar_type(len(self.alphabet) ** length * self.count)
        letters = self.letters[positions].astype(dtype, copy=False)
        text_indices = self.owners[positions]
        end_text_indices = text_indices[length - 1 :]
        keys = letters[: len(end_text_indices)]
        for offset in range(1, length):
            keys = keys * len(self.alphabet) + letters[offset : offset + len(keys)]
        return (keys * self.count + end_text_indices)[
            text_indices[: len(keys)] == end_text_indices
        ]


def _hash_ngrams(ngrams: np.ndarray, length: int, alphabet: np.ndarray) -> np.ndarray:
    """Hash integer-encoded n-grams by code point, so the hashes do not depend on `alphabet`."""
    hashes = np.zeros(len(ngrams), np.uint64)
    for power in reversed(range(length)):
        place_value = len(alphabet) ** power
        letters = ngrams // place_value
        ngrams = ngrams - letters * place_value
        hashes = (hashes + alphabet[letters.astype(np.intp)]) * HASH_MULTIPLIER
    return hashes >> 64 - _HASH_BITS


@dataclass(frozen=True)
class Landmarks:
    """Reference texts for the kernel, stored as a bit-packed n-gram by landmark presence matrix."""

    max_ngram: int
    ngrams: np.ndarray
    bits: np.ndarray
    norms: np.ndarray

    @classmethod
    def of(cls, texts: Sequence[str], max_ngram: int = MAX_NGRAM) -> "Landmarks":
        """Build landmarks from one or more texts."""
        hashes_per_text = [
            compute_ngram_spectra([text], max_ngram)[0] for text in texts
        ]
        ngrams = sorted_distinct(np.concatenate(hashes_per_text))
        bits = np.zeros((len(ngrams), (len(texts) + 7) // 8), np.uint8)
        for i, hashes in enumerate(hashes_per_text):
            bits[np.searchsorted(ngrams, hashes), i // 8] |= 128 >> i % 8
        return cls(
            max_ngram,
            ngrams,
            bits,
            np.sqrt([max(len(hashes), 1) for hashes in hashes_per_text]),
        )

    def kernel(self, texts: Sequence[str]) -> np.ndarray:
        """Compute the kernel matrix between texts (rows) and landmarks (columns)."""
        return self._presence_times(texts, self._presence, len(self.norms)) / self.norms

    def weighted(self, coefficients: np.ndarray) -> np.ndarray:
        """Multiply the landmarks' normalized presence matrix by `coefficients` for `kernel_times`."""
        scaled = coefficients / self.norms[:, None]
        starts = range(0, len(self.ngrams), _NGRAMS_AT_ONCE)
        return np.vstack(
            [
                self._presence(np.s_[start : start + starts.step]) @ scaled
                for start in starts
            ]
        )

    def kernel_times(
        self, texts: Sequence[str], ngram_weights: np.ndarray
    ) -> np.ndarray:
        """Compute `kernel(texts) @ coefficients` from the precomputed `weighted(coefficients)`."""
        return self._presence_times(
            texts, ngram_weights.__getitem__, ngram_weights.shape[1]
        )

    def _presence(self, ngram_indices: np.ndarray | slice) -> np.ndarray:
        return np.unpackbits(
            self.bits[ngram_indices], axis=1, count=len(self.norms)
        ).astype(np.float32)

    def _presence_times(
        self,
        texts: Sequence[str],
        get_rows: Callable[[np.ndarray], np.ndarray],
        width: int,
    ) -> np.ndarray:
        """Multiply the texts' normalized presence matrix by a matrix with one row per n-gram."""
        products = []
        for batch in batched(texts, _TEXTS_AT_ONCE):
            hashes, counts, text_indices = compute_ngram_spectra(batch, self.max_ngram)
            norms = np.sqrt(
                np.maximum(np.bincount(text_indices, minlength=len(batch)), 1)
            )
            text_indices, columns, ngram_indices = self._shared(
                hashes, counts, text_indices
            )
            product = np.zeros((len(batch), width))
            for start in range(0, len(ngram_indices), _NGRAMS_AT_ONCE):
                block = get_rows(ngram_indices[start : start + _NGRAMS_AT_ONCE])
                block_slice = slice(
                    *np.searchsorted(columns, [start, start + len(block)])
                )
                presence = np.zeros((len(batch), len(block)), block.dtype, order="F")
                presence[text_indices[block_slice], columns[block_slice] - start] = 1
                product += presence @ block
            products.append(product / norms[:, None])
        return np.vstack(products)

    def _shared(
        self, hashes: np.ndarray, counts: np.ndarray, text_indices: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Filter to n-grams present in any landmark and assign them ascending column indices."""
        # Binary search is much faster when the lookup values are sorted.
        order = np.argsort(hashes)
        ngram_indices = np.empty(len(hashes), np.intp)
        ngram_indices[order] = np.searchsorted(self.ngrams, hashes[order]).clip(
            max=len(self.ngrams) - 1
        )
        in_vocabulary = self.ngrams[ngram_indices] == hashes
        return (
            text_indices[np.repeat(in_vocabulary, counts)],
            lengths_to_parent_indices(counts[in_vocabulary]),
            ngram_indices[in_vocabulary],
        )
