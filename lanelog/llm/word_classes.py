"""Assign every word of a corpus to a class by exchange clustering (Kneser and Ney, 1993).

Each word is assigned to the class that maximizes the corpus likelihood under a class bigram model.
Frequent words strongly affect the likelihood, so they are reassigned sequentially using global
bigram counts. Rarer words barely affect class counts, so Spark then assigns them in parallel.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lanelog.llm.arrays import (
    TokenizedTexts,
    to_binary_array,
    lengths_to_offsets,
    from_binary_array,
    is_run_start,
    lengths_to_parent_indices,
    split_words,
)
from lanelog.llm.batches import make_batch_builder, map_slices, sanitize_text

CLASSES = 64
FREQUENT_WORDS = 1500
MAX_SWEEPS = 12

# Two classes are reserved: one for document boundaries and one for unassigned words.
BORDER, UNKNOWN, FIRST_WORD_CLASS = 0, 1, 2

# Longer words are never collected or broadcast, so limiting the word count also limits the bytes.
MAX_BROADCAST_WORD_BYTES = 64

# Larger slices pre-aggregate more repeated words, which reduces shuffle volume.
COUNT_BATCH_BYTES = 8 * 2**20

_VOCABULARY_SCHEMA = "word string, count bigint, word_class int"

# Each context is packed into 32 bits: the count in the high bits, side and class in the low bits.
_CONTEXT_BITS = 9
_MAX_PACKED_COUNT = 2 ** (32 - _CONTEXT_BITS) - 1


def learn_word_classes(
    docs: DataFrame,
    text: str = "text",
    classes: int = CLASSES,
    frequent_words: int = FREQUENT_WORDS,
) -> DataFrame:
    """Return each distinct `word` in the corpus with its exact `count` and its `word_class`.

    `classes`, at most 256, includes the two reserved classes. `frequent_words` only limits how many
    words are reassigned sequentially, and thus the size of the matrix collected to the driver.
    """
    if not FIRST_WORD_CLASS < classes <= 256:
        raise ValueError("there must be 3 to 256 classes")
    top_words = _most_frequent_words(docs, text, frequent_words)
    bigrams = _bigram_matrix(docs, text, top_words)
    assignments = run_exchange_clustering(bigrams, classes)
    seeds = _SeedClasses(
        top_words, assignments, aggregate_class_bigrams(bigrams, assignments, classes)
    )
    contexts = map_slices(
        docs,
        sanitize_text(text),
        seeds.contexts,
        "word string, contexts binary",
        COUNT_BATCH_BYTES,
    )
    to_batch = make_batch_builder(_VOCABULARY_SCHEMA)

    def assign_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for words, context_counts in _sum_contexts(batches, classes):
            yield to_batch(seeds.best_classes(words, context_counts))

    return (
        contexts.repartition("word")
        .sortWithinPartitions("word")
        .mapInArrow(assign_classes, _VOCABULARY_SCHEMA)
    )


def _most_frequent_words(docs: DataFrame, text: str, limit: int) -> pa.Array:
    def count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        words = split_words(texts)
        return words.distinct, np.bincount(words.ids)

    counts = map_slices(
        docs,
        sanitize_text(text),
        count_words,
        "word string, count bigint",
        COUNT_BATCH_BYTES,
    )
    short_words = counts.where(F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES)
    totals = short_words.groupBy("word").agg(F.sum("count").alias("count"))
    ranked = select_top_word_candidates(totals, limit).orderBy(F.desc("count"), "word")
    return ranked.limit(limit).toArrow()["word"].combine_chunks()


def frequency_bucket() -> Column:
    """Bucket a word's `count` on a log scale: four buckets per doubling, at most 252 in total."""
    return F.floor(4 * F.log2("count"))


def select_top_word_candidates(word_counts: DataFrame, limit: int) -> DataFrame:
    """Select the words in the highest frequency buckets, using enough buckets to reach `limit`.

    Ranking all words instead would send `limit` rows from every partition to a single task.
    """
    buckets = word_counts.groupBy(frequency_bucket().alias("level")).agg(
        F.count("*").alias("words")
    )
    cumulative = buckets.withColumn(
        "words", F.sum("words").over(Window.orderBy(F.desc("level")))
    )
    min_bucket = cumulative.where(F.col("words") >= limit).agg(
        F.expr("nvl(max(level), 0)")
    )
    return word_counts.where(frequency_bucket() >= min_bucket.scalar())


def _encode_symbols(words: TokenizedTexts, top_words: pa.Array) -> np.ndarray:
    """Encode texts as `BORDER`-delimited IDs, numbering `top_words` after the two reserved IDs."""
    indices = pc.index_in(words.distinct, top_words).fill_null(
        UNKNOWN - FIRST_WORD_CLASS
    )
    return np.insert(
        indices.to_numpy()[words.ids] + FIRST_WORD_CLASS, words.bounds, BORDER
    )


def _bigram_matrix(docs: DataFrame, text: str, top_words: pa.Array) -> np.ndarray:
    def encode(texts: pa.Array) -> np.ndarray:
        return _encode_symbols(split_words(texts), top_words)

    return count_bigrams(
        docs, sanitize_text(text), encode, len(top_words) + FIRST_WORD_CLASS
    )


def count_bigrams(
    df: DataFrame,
    source: Column,
    encode: Callable[[pa.Array], np.ndarray],
    num_symbols: int,
) -> np.ndarray:
    """Return a matrix whose entry (i, j) counts how often symbol i is followed by j across `df`."""

    def count_pairs(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        symbols = encode(values).astype(np.int32)
        return np.unique(symbols[:-1] * num_symbols + symbols[1:], return_counts=True)

    partial_counts = map_slices(
        df, source, count_pairs, "pair int, count bigint", COUNT_BATCH_BYTES
    )
    totals = partial_counts.groupBy("pair").agg(F.sum("count").alias("count")).toArrow()
    matrix = np.zeros((num_symbols, num_symbols))
    matrix.flat[totals["pair"].to_numpy()] = totals["count"].to_numpy()
    return matrix


def aggregate_class_bigrams(
    bigrams: np.ndarray, assignments: np.ndarray, classes: int
) -> np.ndarray:
    """Aggregate symbol bigram counts into class bigram counts according to `assignments`."""
    one_hot = np.eye(classes)[assignments]
    return one_hot.T @ bigrams @ one_hot


def run_exchange_clustering(bigrams: np.ndarray, classes: int) -> np.ndarray:
    """Assign symbols to classes until no single move improves the likelihood, up to `MAX_SWEEPS`.

    Up to a constant, the log-likelihood is the sum of n log n over the class bigram counts, minus
    twice the same sum over the class counts. The reserved symbols stay in their own classes.
    """
    assignments = np.arange(len(bigrams))
    assignments[FIRST_WORD_CLASS:] = np.resize(
        np.arange(FIRST_WORD_CLASS, classes), len(bigrams) - 2
    )
    class_bigrams = aggregate_class_bigrams(bigrams, assignments, classes)
    for _ in range(MAX_SWEEPS):
        previous_assignments = assignments.copy()
        for word in range(FIRST_WORD_CLASS, len(bigrams)):
            current_class = assignments[word]
            self_count = bigrams[word, word]
            left = np.bincount(assignments, bigrams[:, word], classes)
            right = np.bincount(assignments, bigrams[word], classes)
            left[current_class] -= self_count
            right[current_class] -= self_count
            _add_word(class_bigrams, current_class, -left, -right, -self_count)
            gains = _log_likelihood_gains(class_bigrams, left, right, self_count)
            best = FIRST_WORD_CLASS + gains[FIRST_WORD_CLASS:].argmax()
            assignments[word] = (
                best if gains[best] > gains[current_class] + 1e-6 else current_class
            )
            _add_word(class_bigrams, assignments[word], left, right, self_count)
        if (assignments == previous_assignments).all():
            break
    return assignments


def _add_word(
    class_bigrams: np.ndarray,
    word_class: int,
    left: np.ndarray,
    right: np.ndarray,
    self_count: float,
) -> None:
    class_bigrams[:, word_class] += left
    class_bigrams[word_class] += right
    class_bigrams[word_class, word_class] += self_count


def _log_likelihood_gains(
    class_bigrams: np.ndarray, left: np.ndarray, right: np.ndarray, self_count: float
) -> np.ndarray:
    """Return the log-likelihood gain of adding a word with these context counts to each class."""

    def xlogx_delta(counts: np.ndarray, increment: np.ndarray) -> np.ndarray:
        updated = counts + increment
        return updated * np.log(np.maximum(updated, 1)) - counts * np.log(
            np.maximum(counts, 1)
        )

    diagonal = class_bigrams.diagonal()
    bigram_gains = xlogx_delta(class_bigrams, left[:, None]).sum(axis=0) + xlogx_delta(
        class_bigrams, right
    ).sum(axis=1)
    correction = (
        xlogx_delta(diagonal, left + right + self_count)
        - xlogx_delta(diagonal, left)
        - xlogx_delta(diagonal, right)
    )
    return (
        bigram_gains
        + correction
        - 2 * xlogx_delta(class_bigrams.sum(axis=1) + left, right.sum() + self_count)
    )


@dataclass(frozen=True)
class _SeedClasses:
    """Clustering result: the frequent words, class assignments and class bigram counts."""

    frequent: pa.Array
    assigned: np.ndarray
    between: np.ndarray

    def contexts(self, texts: pa.Array) -> tuple[pa.Array, pa.Array]:
        """Return a slice's distinct words with packed left and right context counts per class."""
        words = split_words(texts)
        classes = len(self.between)
        class_ids = self.assigned[_encode_symbols(words, self.frequent)]
        positions = (
            np.arange(len(words.ids)) + lengths_to_parent_indices(words.counts) + 1
        )
        context_ids = np.stack(
            [class_ids[positions - 1], class_ids[positions + 1] + classes]
        )
        keys = np.sort(
            (words.ids.astype(np.int64) << _CONTEXT_BITS | context_ids).ravel()
        )
        run_start_mask = is_run_start(keys)
        run_start_mask[::_MAX_PACKED_COUNT] = True
        run_starts = np.flatnonzero(run_start_mask)
        word_ids, run_contexts = np.divmod(keys[run_starts], 2**_CONTEXT_BITS)
        packed = np.diff(run_starts, append=len(keys)) << _CONTEXT_BITS | run_contexts
        return words.distinct, to_binary_array(
            packed.astype(np.uint32), lengths_to_offsets(np.bincount(word_ids))
        )

    def best_classes(self, words: pa.Array, context_counts: np.ndarray) -> tuple:
        """Return the words with their counts and best classes. Frequent words keep their class.

        To first order, the gain is the pointwise mutual information between the new class and each
        of the word's neighbours. Words seen only once provide too little data and stay `UNKNOWN`.
        """
        class_counts = self.between.sum(axis=1)
        pmi = np.log(
            (self.between + 1)
            / (np.outer(class_counts, class_counts) / class_counts.sum() + 1)
        )
        gains = (context_counts @ np.vstack([pmi, pmi.T])).round(9)
        best = FIRST_WORD_CLASS + gains[:, FIRST_WORD_CLASS:].argmax(axis=1)
        seed_index = pc.index_in(words, self.frequent).fill_null(-1).to_numpy()
        assignments = np.where(
            seed_index < 0, best, self.assigned[seed_index + FIRST_WORD_CLASS]
        )
        word_counts = (
            context_counts[:, : len(class_counts)].sum(axis=1).astype(np.int64)
        )
        return words, word_counts, np.where(word_counts > 1, assignments, UNKNOWN)


def _sum_contexts(
    batches: Iterator[pa.RecordBatch], classes: int
) -> Iterator[tuple[pa.Array, np.ndarray]]:
    """Sum context counts over batches sorted by word, carrying over each batch's last word."""
    width = 2 * classes
    last_word = pa.array([], pa.string())
    last_sums = np.zeros((0, width))
    for batch in batches:
        words = pa.concat_arrays(
            [last_word, batch["word"].cast(pa.string())]
        ).dictionary_encode()
        packed, offsets = from_binary_array(batch["contexts"], np.uint32)
        counts, contexts = np.divmod(packed, 2**_CONTEXT_BITS)
        row_indices = np.repeat(
            words.indices.to_numpy()[len(last_word) :], np.diff(offsets)
        )
        flat_indices = row_indices.astype(np.int64) * width + contexts
        sums = np.bincount(flat_indices, counts, len(words.dictionary) * width).reshape(
            -1, width
        )
        sums[: len(last_sums)] += last_sums
        yield words.dictionary[:-1], sums[:-1]
        last_word = words.dictionary[-1:]
        last_sums = sums[-1:]
    if len(last_word):
        yield last_word, last_sums
