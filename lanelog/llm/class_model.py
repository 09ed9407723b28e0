"""Score texts with a class-based bigram model (Brown et al., 1992).

    P(word | previous word) = P(class | previous class) * P(word | class)

Texts are tokenized by lowercasing A-Z, splitting on ASCII whitespace and appending an end token.
Class transitions are Witten-Bell smoothed towards the class frequencies. Singletons are used to
model out-of-vocabulary words: both share one class with a uniform distribution, in which the number
of unseen words is assumed to be the number of seen words plus one.

The vocabulary table can be any size. Frequent words, which would also be the skewed join keys, are
broadcast to the tasks; the remaining words are looked up with a join.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lanelog.llm.arrays import (
    to_binary_array,
    to_list_array,
    from_binary_array,
    lengths_to_parent_indices,
    split_words,
)
from lanelog.llm.batches import sanitize_text, with_computed_columns
from lanelog.llm.word_classes import (
    BORDER,
    CLASSES,
    FREQUENT_WORDS,
    MAX_BROADCAST_WORD_BYTES,
    UNKNOWN,
    frequency_bucket,
    count_bigrams,
    learn_word_classes,
)
from lanelog.operators.joins import join_lookup
from lanelog.sources.scratch import checkpointed, staged

MAX_BROADCAST_WORDS = 500_000

_SLICE_BYTES = 4 * 2**20
_LOOKUP_SCHEMA = (
    "classes binary, n_known bigint, log_counts double, log_add_one double, "
    "rare_words array<string>, rare_places array<int>"
)


@dataclass(frozen=True)
class Vocabulary:
    """The `words` table (`word`, `count`, `word_class`) with per-class token and type counts.

    `is_shared` is the predicate that selects the frequent words to broadcast.
    """

    words: DataFrame
    tokens: np.ndarray
    types: np.ndarray
    is_shared: Column

    @classmethod
    def of(
        cls, words: DataFrame, classes: int, max_broadcast_words: int
    ) -> "Vocabulary":
        """Checkpoint `words` and select the top frequency buckets that fit the broadcast limit."""
        words = checkpointed(words)
        bucket = frequency_bucket()
        summary = (
            words.groupBy("word_class", bucket)
            .agg(F.sum("count"), F.count("*"))
            .collect()
        )
        word_class, buckets, tokens, types = (
            np.array(summary, np.int64).reshape(-1, 4).T
        )
        cumulative_types = np.bincount(buckets, types)[::-1].cumsum()[::-1]
        min_bucket = int((cumulative_types > max_broadcast_words).sum())
        is_broadcast = (bucket >= min_bucket) & (
            F.octet_length("word") <= MAX_BROADCAST_WORD_BYTES
        )
        class_totals = (
            np.bincount(word_class, totals, classes) for totals in (tokens, types)
        )
        return cls(words, *class_totals, is_broadcast)

    def look_up(self, docs: DataFrame) -> DataFrame:
        """Replace `text` with `classes` (one byte per word) and three aggregates over in-vocabulary
        words: `n_known`, the sum of log10(count) and the sum of log10(count + 1)."""
        indexed = docs.withColumn("row_no", F.monotonically_increasing_id())
        kernel = partial(
            _look_up_broadcast_words, shared=self.words.where(self.is_shared).toArrow()
        )
        first_pass = with_computed_columns(
            indexed, F.col("text"), kernel, _LOOKUP_SCHEMA, _SLICE_BYTES
        )
        # Stage the rows so that `row_no` stays stable if tasks are retried.
        with staged(first_pass.drop("text")) as staged_df:
            unmatched = staged_df.selectExpr(
                "row_no", "inline(arrays_zip(rare_words, rare_places))"
            )
            rare_words = self.words.where(~self.is_shared)
            rare_matches = (
                join_lookup(
                    unmatched.toDF("row_no", "word", "place"), rare_words, ["word"]
                )
                .groupBy("row_no")
                .agg(
                    F.expr(
                        "collect_list(shiftleft(bigint(place), 8) + word_class) AS patches"
                    ),
                    F.expr("count(1) AS rare_n_known"),
                    F.expr("sum(log10(count)) AS rare_log_counts"),
                    F.expr("sum(log10(count + 1)) AS rare_log_add_one"),
                )
            )
            sums = [
                F.expr(f"{name} + nvl(rare_{name}, 0) AS {name}")
                for name in ("n_known", "log_counts", "log_add_one")
            ]
            patched = F.arrow_udf(_patch_classes, "binary")("classes", "patches").alias(
                "classes"
            )
            passthrough_cols = docs.drop("text").columns
            return checkpointed(
                staged_df.join(rare_matches, "row_no", "left").select(
                    *passthrough_cols, patched, *sums
                )
            )


def _look_up_broadcast_words(texts: pa.Array, shared: pa.Table) -> list:
    words = split_words(texts)
    doc_indices = lengths_to_parent_indices(words.counts)
    vocab_indices = pc.index_in(words.distinct, shared["word"])
    counts = shared["count"].take(vocab_indices).fill_null(0).to_numpy()
    classes = (
        shared["word_class"]
        .take(vocab_indices)
        .fill_null(UNKNOWN)
        .to_numpy()
        .astype(np.uint8)
    )
    terms = (counts > 0, np.log10(counts.clip(1)), np.log10(counts + 1))
    n_known, *log_sums = (
        np.bincount(doc_indices, term[words.ids], len(texts)) for term in terms
    )
    unmatched = np.flatnonzero((counts == 0)[words.ids])
    return [
        to_binary_array(classes[words.ids], words.bounds),
        n_known.astype(np.int64),
        *log_sums,
        to_list_array(
            words.distinct.take(words.ids[unmatched]),
            doc_indices[unmatched],
            len(texts),
        ),
        to_list_array(
            unmatched - words.bounds[doc_indices[unmatched]],
            doc_indices[unmatched],
            len(texts),
        ),
    ]


def _patch_classes(classes: pa.Array, patches: pa.Array) -> pa.Array:
    values, offsets = from_binary_array(classes, np.uint8)
    positions, class_ids = np.divmod(patches.flatten().to_numpy(), 256)
    values = values.copy()
    values[
        np.repeat(offsets[:-1], patches.value_lengths().fill_null(0).to_numpy())
        + positions
    ] = class_ids
    return to_binary_array(values, offsets).cast(pa.binary())


def _insert_boundary_tokens(classes: pa.Array) -> np.ndarray:
    values, offsets = from_binary_array(classes, np.uint8)
    return np.insert(values, offsets, BORDER)


@dataclass(frozen=True)
class ClassModel:
    """A class-based bigram model: a `vocabulary` and the counts of its class `transitions`."""

    vocabulary: Vocabulary
    transitions: np.ndarray

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Score every row of `docs`, including duplicates. Return only `doc_id` and these columns:

        - `n_tokens` and `n_known`: the text's token count, and how many were seen in training
        - `train_tokens`: the total token count of the training texts
        - `base_score`: the text's log10 probability under an add-one smoothed unigram baseline
        - `score` and `perplexity`: its log10 probability and per-token perplexity under this model

        Texts are never truncated; a null or empty text consists of just the end token. A model
        trained on no data scores 0, and an empty input returns no rows.
        """
        texts = docs.select("doc_id", sanitize_text(text_col).alias("text"))
        return self._scored(self.vocabulary.look_up(texts))

    def _scored(self, encoded_docs: DataFrame, *passthrough_cols: str) -> DataFrame:
        log_probs = self._log_steps()

        def sum_log_probs(classes: pa.Array) -> list[np.ndarray]:
            sequence = _insert_boundary_tokens(classes)
            doc_indices = lengths_to_parent_indices(
                pc.binary_length(classes).to_numpy() + 1
            )
            return [np.bincount(doc_indices, log_probs[sequence[:-1], sequence[1:]])]

        train_tokens = int(self.transitions.sum())
        end_count = int(self.transitions[BORDER].sum())
        has_end_token = int(end_count > 0)
        vocab_size = int(self.vocabulary.types.sum()) + has_end_token
        scored = with_computed_columns(
            encoded_docs, F.col("classes"), sum_log_probs, "log_steps double"
        )
        return scored.selectExpr(
            "doc_id",
            *passthrough_cols,
            "length(classes) + 1L AS n_tokens",
            f"n_known + {has_end_token} AS n_known",
            f"{train_tokens}L AS train_tokens",
            f"log_add_one + log10({end_count + 1}) - n_tokens * log10({train_tokens + vocab_size + 1}) "
            "AS base_score",
            "log_steps + log_counts AS score",
            "power(10, -score / n_tokens) AS perplexity",
        )

    def _log_steps(self) -> np.ndarray:
        """Return the log10 probability of a token with count 1, by previous and current class."""
        counts = self.transitions
        class_totals = self.vocabulary.tokens.copy()
        frequencies = counts.sum(axis=0)
        frequencies[UNKNOWN] += 1
        class_totals[UNKNOWN] += class_totals[UNKNOWN] + 1
        distinct_successors = np.maximum((counts > 0).sum(axis=1, keepdims=True), 1)
        smoothed = counts + distinct_successors * frequencies / frequencies.sum()
        probs = smoothed / smoothed.sum(axis=1, keepdims=True) / class_totals.clip(1)
        return np.log10(probs, out=np.zeros(probs.shape), where=probs > 0)


def fit_and_score(
    docs: DataFrame,
    held_out: Column | None = None,
    text_col: str = "text",
    classes: int = CLASSES,
    num_frequent_words: int = FREQUENT_WORDS,
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
) -> tuple[ClassModel, DataFrame]:
    """Train on every row where `held_out` is not true, including duplicates, and score all rows.

    The scores match `ClassModel.score`, plus a `held_out` flag. Transition counting and scoring
    share one vocabulary lookup. `max_broadcast_words` affects the query plan, not the result.
    """
    is_held_out = (
        F.lit(False) if held_out is None else F.coalesce(held_out, F.lit(False))
    )
    texts = docs.select(
        "doc_id", is_held_out.alias("held_out"), sanitize_text(text_col).alias("text")
    )
    words = learn_word_classes(
        texts.where("NOT held_out"), "text", classes, num_frequent_words
    )
    vocabulary = Vocabulary.of(words, classes, max_broadcast_words)
    encoded_docs = vocabulary.look_up(texts)
    train_df = encoded_docs.where("NOT held_out")
    transitions = count_bigrams(
        train_df, F.col("classes"), _insert_boundary_tokens, classes
    )
    model = ClassModel(vocabulary, transitions)
    return model, model._scored(encoded_docs, "held_out")
