"""Tests for word clustering and class-based scoring against a count-based reference."""

import math
import zlib
from collections import Counter
from itertools import pairwise
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanelog.llm import queries
from lanelog.llm.class_model import fit_and_score
from lanelog.llm.word_classes import (
    BORDER,
    FIRST_WORD_CLASS,
    UNKNOWN,
    aggregate_class_bigrams,
    select_top_word_candidates,
    run_exchange_clustering,
    learn_word_classes,
)
from tests.builders import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    ascii_words,
    collect_by_doc,
    documents,
    prose,
    read_sample_column,
    with_conflicting_columns,
)
from tests.support import assert_same_rows, settings

COUNT_COLUMNS = ("doc_id", "n_tokens", "n_known", "train_tokens", "base_score")


def tokenize(text: str | None) -> list[bytes | None]:
    return [*ascii_words(text), None]


def reference_counts(texts: dict, train_texts: list[str | None]) -> list[tuple]:
    counts = Counter(token for text in train_texts for token in tokenize(text))
    total, rows = counts.total(), []
    for doc_id, text in texts.items():
        freqs = [counts[token] for token in tokenize(text)]
        base_score = sum(
            math.log10((count + 1) / (total + len(counts) + 1)) for count in freqs
        )
        rows.append((doc_id, len(freqs), sum(map(bool, freqs)), total, base_score))
    return rows


def reference_scores(texts: list, train_texts: list, classes: dict) -> list[float]:
    def to_class_ids(text: str | None) -> list[int]:
        return [
            BORDER,
            *(classes.get(word, UNKNOWN) for word in ascii_words(text)),
            BORDER,
        ]

    counts = Counter(token for text in train_texts for token in tokenize(text))
    bigrams = Counter(
        bigram for text in train_texts for bigram in pairwise(to_class_ids(text))
    )
    class_counts = Counter(curr for _, curr in bigrams.elements())
    distinct_successors = Counter(prev for prev, _ in bigrams)

    def token_prob(token: bytes | None, prev: int, curr: int) -> float:
        prior = (class_counts[curr] + (curr == UNKNOWN)) / (counts.total() + 1)
        smoothing = max(distinct_successors[prev], 1)
        transition = (bigrams[prev, curr] + smoothing * prior) / (
            class_counts[prev] + smoothing
        )
        emission = (
            1 / (2 * class_counts[curr] + 1)
            if curr == UNKNOWN
            else counts[token] / class_counts[curr]
        )
        return transition * emission

    return [
        sum(
            map(
                math.log10,
                map(
                    token_prob,
                    tokenize(text),
                    to_class_ids(text),
                    to_class_ids(text)[1:],
                ),
            )
        )
        for text in texts
    ]


def test_exchange_clustering_converges_to_local_optimum():
    def log_likelihood(assignments: np.ndarray) -> float:
        counts = aggregate_class_bigrams(bigrams, assignments, 6)
        totals = counts.sum(axis=1)
        return (counts * np.log(counts.clip(1))).sum() - 2 * (
            totals * np.log(totals.clip(1))
        ).sum()

    word_ids = np.random.default_rng(5).integers(20, size=800)
    bigrams = np.zeros((20, 20))
    np.add.at(bigrams, (word_ids, np.roll(word_ids, -1)), 1)
    assignments = run_exchange_clustering(bigrams, 6)
    for word in range(FIRST_WORD_CLASS, 20):
        for target_class in range(FIRST_WORD_CLASS, 6):
            reassigned = np.where(np.arange(20) == word, target_class, assignments)
            assert log_likelihood(reassigned) <= log_likelihood(assignments) + 1e-6


@pytest.mark.parametrize(
    ("limit", "kept"), [(1, 1), (2, 3), (3, 3), (4, 4), (5, 104), (500, 104)]
)
def test_top_word_candidates_are_most_frequent_words_including_ties(limit, kept):
    counts = [900, 70, 70, 9] + [1] * 100
    counts_df = make_df(
        "word string, count bigint", [(f"w{i}", n) for i, n in enumerate(counts)]
    )
    actual = [
        row["count"] for row in select_top_word_candidates(counts_df, limit).collect()
    ]
    assert sorted(actual, reverse=True) == counts[:kept]


def test_clusters_frequent_and_rare_words_by_part_of_speech():
    rng = Random(2)

    def sample_word(tag: str) -> str:
        return (
            f"{tag}{rng.randrange(4) if rng.random() < 0.9 else rng.randrange(4, 30)}"
        )

    texts = [
        " ".join(map(sample_word, ["det", "noun", "verb"] * 5)) for _ in range(400)
    ]
    with settings({"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        words = learn_word_classes(
            documents(texts), classes=5, frequent_words=12
        ).collect()
    assert {row.word: row["count"] for row in words} == Counter(" ".join(texts).split())
    tag_class_pairs = {(row.word.rstrip("0123456789"), row.word_class) for row in words}
    assert len(tag_class_pairs) == len(set(dict(tag_class_pairs).values())) == 3


@pytest.mark.parametrize("max_shared_words", [0, 40, 10**6])
def test_scores_match_reference_for_any_lookup_strategy(max_shared_words):
    train_texts = [*EDGE_CASE_TEXTS[::2], *(prose(seed % 25, 60) for seed in range(30))]
    texts = [*train_texts, *EDGE_CASE_TEXTS, prose(99, 40_000)]
    docs = with_conflicting_columns(
        documents(texts), "held_out", "classes", "score", "row_no"
    )
    held_out = F.when(F.col("doc_id") >= len(train_texts), True)
    model, scored_df = fit_and_score(docs, held_out, "text", 8, 30, max_shared_words)
    expected_counts = reference_counts(dict(enumerate(texts)), train_texts)
    assert_same_rows(scored_df.select(*COUNT_COLUMNS).collect(), expected_counts)
    classes = {
        row.word.encode(): row.word_class for row in model.vocabulary.words.collect()
    }
    expected_scores = enumerate(reference_scores(texts, train_texts, classes))
    assert_same_rows(scored_df.select("doc_id", "score").collect(), expected_scores)


def test_fitted_model_scores_every_unseen_row_and_prefers_training_word_order():
    model, _ = fit_and_score(
        documents(["the cat sleeps", "a dog barks"] * 20), classes=5
    )
    unseen_docs = documents(["a cat barks", "barks cat a", "x y z"])
    rows = sorted(model.score(unseen_docs.union(unseen_docs)).collect())
    assert [row.doc_id for row in rows] == [0, 0, 1, 1, 2, 2] and rows[0] == rows[1]
    assert rows[0].base_score == pytest.approx(rows[2].base_score)
    assert (
        rows[0].perplexity < 2.5 and rows[2].perplexity > 20 and rows[4].perplexity > 20
    )


def test_fit_and_score_handles_empty_or_null_training_data():
    _, scored_df = fit_and_score(documents(["some text", None]), F.lit(True))
    assert collect_by_doc(scored_df, *COUNT_COLUMNS[1:], "score") == {
        0: (3, 0, 0, 0, 0),
        1: (1, 0, 0, 0, 0),
    }
    assert fit_and_score(documents([]))[1].collect() == []
    assert collect_by_doc(
        fit_and_score(documents([None]))[1], "n_known", "score < 0"
    ) == {0: (1, True)}


def test_class_model_outperforms_unigram_baseline_on_held_out_sample_data(
    spark, sample_data
):
    texts = read_sample_column(sample_data, "documents", "text")
    train_texts = [
        text for i, text in texts.items() if zlib.crc32(str(i).encode()) % 7 != 2
    ]
    scored_df = queries.class_model_scores(spark, sample_data)
    assert_same_rows(
        scored_df.select(*COUNT_COLUMNS).collect(), reference_counts(texts, train_texts)
    )
    gains = collect_by_doc(scored_df.where("held_out"), "score - base_score")
    assert len(gains) == len(texts) - len(train_texts)
    assert np.mean([gain > 0 for gain in gains.values()]) > 0.95
