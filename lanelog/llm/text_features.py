"""Language-agnostic, document-level features for separating prose from low-quality text."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from lanelog.llm.arrays import (
    HASH_MULTIPLIER,
    TokenizedTexts,
    map_characters,
    is_run_start,
    lengths_to_parent_indices,
    split_words,
)

_CHARACTER_CLASSES = (
    "lower_case",
    "upper_case",
    "digit",
    "space",
    "punctuation",
    "exclamation",
    "symbol",
)

FEATURES = (
    *(f"{char_class}_share" for char_class in _CHARACTER_CLASSES),
    "log_words",
    "log_word_bytes",
    "short_word_share",
    "letterless_word_share",
    "top_word_share",
    "repeated_word_share",
    "repeated_trigram_share",
    "log_line_words",
    "repeated_line_share",
    "finished_line_share",
)

_SHORT_WORD_BYTES = 3

# The text index and a 40-bit value are packed into a single sort key.
_VALUE_BITS = 40


def extract_text_features(texts: pa.Array) -> np.ndarray:
    """Return one row of `FEATURES` per text. All features are 0 for an empty text."""
    words = split_words(texts)
    columns = [
        *_character_features(texts),
        *_word_features(words),
        *_line_features(texts, words.counts),
    ]
    return np.column_stack(columns)


def _classify_character(character: str) -> int:
    if character.isalpha():
        char_class = "upper_case" if character.isupper() else "lower_case"
    elif character.isdigit():
        char_class = "digit"
    elif character.isspace():
        char_class = "space"
    elif character in ".,;:'\"()-":
        char_class = "punctuation"
    else:
        char_class = "exclamation" if character in "!?" else "symbol"
    return _CHARACTER_CLASSES.index(char_class)


def _character_features(texts: pa.Array) -> np.ndarray:
    lengths = pc.utf8_length(texts).to_numpy()
    char_classes = map_characters(
        "".join(texts.to_pylist()), _classify_character, np.uint8
    )
    classes_per_text = np.split(char_classes, np.cumsum(lengths)[:-1])
    counts = np.array(
        [
            np.bincount(classes, minlength=len(_CHARACTER_CLASSES))
            for classes in classes_per_text
        ]
    )
    return _share(counts.T, lengths)


def _word_features(words: TokenizedTexts) -> list[np.ndarray]:
    counts = words.counts
    text_indices = lengths_to_parent_indices(words.counts)
    ids = words.ids.astype(np.uint64)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return _share(np.bincount(text_indices, values, len(counts)), counts)

    word_repeats, top_word_counts = _count_repeats(text_indices, ids, len(counts))
    in_same_text = text_indices[:-2] == text_indices[2:]
    trigram_hashes = (
        (ids[:-2] * HASH_MULTIPLIER + ids[1:-1]) * HASH_MULTIPLIER + ids[2:]
    ) * HASH_MULTIPLIER >> 64 - _VALUE_BITS
    trigram_repeats, _ = _count_repeats(
        text_indices[2:][in_same_text], trigram_hashes[in_same_text], len(counts)
    )
    return [
        np.log1p(counts),
        np.log1p(mean_per_text(words.byte_lengths)),
        mean_per_text(words.byte_lengths <= _SHORT_WORD_BYTES),
        mean_per_text(~_word_match_mask(words, r"\pL")),
        _share(top_word_counts, counts),
        _share(word_repeats, counts),
        _share(trigram_repeats, counts - 2),
    ]


def _line_features(texts: pa.Array, word_counts: np.ndarray) -> list[np.ndarray]:
    lines = split_words(texts, b"\n\r")
    counts = lines.counts
    text_indices = lengths_to_parent_indices(lines.counts)
    line_repeats, _ = _count_repeats(
        text_indices, lines.ids.astype(np.uint64), len(counts)
    )
    terminal_punct_counts = np.bincount(
        text_indices, _word_match_mask(lines, r"""[.!?。]["')\s]*$"""), len(counts)
    )
    words_per_line = _share(word_counts, counts)
    return [
        np.log1p(words_per_line),
        _share(line_repeats, counts),
        _share(terminal_punct_counts, counts),
    ]


def _word_match_mask(words: TokenizedTexts, pattern: str) -> np.ndarray:
    matches = pc.match_substring_regex(words.distinct, pattern)
    return matches.to_numpy(zero_copy_only=False)[words.ids]


def _count_repeats(
    text_indices: np.ndarray, values: np.ndarray, num_texts: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of repeat occurrences and the count of its most frequent value."""
    keys = np.sort(text_indices << _VALUE_BITS | values.view(np.int64))
    run_starts = np.flatnonzero(is_run_start(keys))
    run_text_indices = keys[run_starts] >> _VALUE_BITS
    run_lengths = np.diff(run_starts, append=len(keys))
    max_counts = np.zeros(num_texts, np.int64)
    np.maximum.at(max_counts, run_text_indices, run_lengths)
    return np.bincount(run_text_indices, run_lengths - 1, num_texts), max_counts


def _share(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)
