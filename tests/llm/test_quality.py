"""Tests for the additive model and quality classifier, evaluated by held-out accuracy."""

import numpy as np
import pyarrow as pa
import pytest

from lanelog.llm import queries
from lanelog.llm.additive_model import AdditiveModel
from lanelog.llm.quality import drop_low_quality, train_quality_model, with_quality
from lanelog.llm.text_features import FEATURES, extract_text_features
from tests.builders import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc,
    documents,
    prose,
    read_sample_column,
    with_conflicting_columns,
)

LABEL_SCHEMA = "doc_id bigint, quality int"


def junk(seed: int, words: int) -> str:
    """Generate low-quality text in one of three styles, selected by the seed."""
    text = prose(seed, words)
    return [text.upper().replace(" ", "!! "), text.replace(" ", " | "), "buy " * words][
        seed % 3
    ]


@pytest.fixture(scope="module")
def model():
    texts = [
        (junk if doc_id % 4 == 0 else prose)(doc_id, 10 + doc_id)
        for doc_id in range(240)
    ]
    labels = [(doc_id, int(doc_id % 4 > 0)) for doc_id in range(240)]
    labels += [labels[0], (None, 0), (1, None), (2, 7), (999, 0)]
    return train_quality_model(
        with_conflicting_columns(documents(texts), "label"),
        make_df(LABEL_SCHEMA, labels),
    )


def test_text_features_match_hand_computed_values():
    features, empty_features = extract_text_features(
        pa.array(["Ab ab ab ab!\nAb ab ab ab!\n12 #", ""])
    )
    assert dict(zip(FEATURES, features)) == pytest.approx(
        {
            "lower_case_share": 14 / 30,
            "upper_case_share": 2 / 30,
            "digit_share": 2 / 30,
            "space_share": 9 / 30,
            "punctuation_share": 0,
            "exclamation_share": 2 / 30,
            "symbol_share": 1 / 30,
            "log_words": np.log1p(10),
            "log_word_bytes": np.log1p(2.1),
            "short_word_share": 1,
            "letterless_word_share": 0.2,
            "top_word_share": 0.6,
            "repeated_word_share": 0.6,
            "repeated_trigram_share": 2 / 8,
            "log_line_words": np.log1p(10 / 3),
            "repeated_line_share": 1 / 3,
            "finished_line_share": 2 / 3,
        }
    )
    assert not empty_features.any()


def test_learning_xor_requires_pairwise_interactions():
    features = np.random.default_rng(1).random((4000, 4))
    labels = ((features[:, 1] > 0.5) ^ (features[:, 3] > 0.5)).astype(float)

    def accuracy(model: AdditiveModel) -> float:
        return np.mean((model.probabilities(features[3000:]) > 0.5) == labels[3000:])

    additive_model, pairwise_model = (
        AdditiveModel.fit(features[:3000], labels[:3000], n) for n in (0, 1)
    )
    assert list(pairwise_model.tables)[-1] == (1, 3)
    assert accuracy(additive_model) < 0.6 and accuracy(pairwise_model) > 0.95


def test_drops_unseen_low_quality_text_and_keeps_prose_of_any_length(model):
    high_quality = [
        prose(1000 + word_count, word_count) for word_count in (20, 100, 400, 60_000)
    ]
    low_quality = [
        *(junk(seed, 80) for seed in range(1000, 1006)),
        f"{prose(1, 50)} {junk(3, 50_000)}",
    ]
    docs = with_conflicting_columns(
        documents(high_quality + low_quality), "score", "predicted"
    )
    filtered_df = drop_low_quality(docs, model)
    assert filtered_df.columns == docs.columns
    assert collect_by_doc(filtered_df, "score") == dict.fromkeys(
        range(len(high_quality)), "mine"
    )


def test_edge_case_scores_depend_only_on_text(model):
    scored_df = with_quality(
        with_conflicting_columns(
            documents(EDGE_CASE_TEXTS + EDGE_CASE_TEXTS[::-1]), "score"
        ),
        model,
    )
    rows = [
        row
        for _, row in sorted(collect_by_doc(scored_df, "score", "predicted").items())
    ]
    assert rows == rows[::-1] and rows[0] == rows[1]
    assert all(
        0 <= score <= 1 and predicted == (score >= 0.3) for score, predicted in rows
    )
    assert with_quality(documents([]), model).collect() == []


def test_scores_default_to_one_half_without_labels():
    docs = documents(["some text", None])
    scored_df = with_quality(docs, train_quality_model(docs, make_df(LABEL_SCHEMA, [])))
    assert collect_by_doc(scored_df, "score") == {0: 0.5, 1: 0.5}


def test_held_out_accuracy_is_high_without_label_leakage(spark, sample_data, tmp_path):
    scores = collect_by_doc(
        queries.quality_scores(spark, sample_data), "held_out", "predicted", "score"
    )
    labels = read_sample_column(sample_data, "labels", "quality")
    assert (
        np.mean([scores[i][1] == label for i, label in labels.items() if scores[i][0]])
        > 0.97
    )

    flipped_labels = [(i, label ^ scores[i][0]) for i, label in labels.items()]
    make_df(LABEL_SCHEMA, flipped_labels).write.parquet(f"{tmp_path}/labels.parquet")
    (tmp_path / "documents.parquet").symlink_to(f"{sample_data}/documents.parquet")
    rescored_df = queries.quality_scores(spark, str(tmp_path))
    assert collect_by_doc(rescored_df, "held_out", "predicted", "score") == scores
