"""Tests for the string kernel against substring sets, and for held-out classifier accuracy."""

import unicodedata

import numpy as np
import pytest
from pyspark.sql import functions as F

from lanelog.llm import queries, spectrum_kernel
from lanelog.llm.language_id import (
    filter_by_language,
    train_language_model,
    with_language,
)
from lanelog.llm.sampling import in_fold
from lanelog.llm.spectrum_kernel import Landmarks
from tests.builders import make_df
from tests.llm.texts import (
    EDGE_CASE_TEXTS,
    collect_by_doc,
    documents,
    prose,
    read_sample_column,
    with_conflicting_columns,
)

LABELLED_TEXT_SCHEMA = "text string, lang string"

# Syllables for three synthetic languages.
SYLLABLES = {"aa": "ta ri mo sen ul", "bb": "ti ra me son ül sch", "cc": "да не ко ли"}


@pytest.fixture(scope="module")
def model():
    languages = ["aa"] * 60 + ["bb"] * 20 + ["cc"] * 5
    rows = [
        (prose(seed, 5 + seed, SYLLABLES[lang]), lang)
        for seed, lang in enumerate(languages)
    ]
    rows += [rows[0]] * 50 + [(None, "dd"), ("123", "dd"), ("no label", None)]
    labelled_df = with_conflicting_columns(
        make_df(LABELLED_TEXT_SCHEMA, rows), "language", "ticket"
    )
    return train_language_model(labelled_df, max_texts_per_language=30, landmarks=45)


def test_kernel_equals_cosine_similarity_of_ngram_sets(monkeypatch):
    def extract_ngrams(text: str) -> set[str]:
        words = "".join(
            char if char.isalpha() else " " for char in text.lower()
        ).split()
        padded = " ".join(["", *words, ""])
        return {padded[i : i + n] for n in range(1, 5) for i in range(len(padded))} - {
            " "
        }

    monkeypatch.setattr(spectrum_kernel, "_CHARACTERS_AT_ONCE", 50)
    monkeypatch.setattr(spectrum_kernel, "_NGRAMS_AT_ONCE", 16)
    landmark_texts = [
        prose(seed, 20, syllables) for seed, syllables in enumerate(SYLLABLES.values())
    ]
    texts = [
        "Ta, 12 RI!",
        "x",
        *(prose(seed, 9, SYLLABLES["bb"]) for seed in range(140)),
    ]
    pairs = [
        [
            (extract_ngrams(text), extract_ngrams(landmark))
            for landmark in landmark_texts
        ]
        for text in texts
    ]
    expected = np.array(
        [[len(a & b) / np.sqrt(len(a) * len(b)) for a, b in row] for row in pairs]
    )
    landmarks = Landmarks.of(landmark_texts)
    coefficients = np.arange(6.0).reshape(3, 2)
    assert landmarks.kernel(texts) == pytest.approx(expected)
    products = landmarks.kernel_times(texts, landmarks.weighted(coefficients))
    assert products == pytest.approx(expected @ coefficients)


def test_ngram_hashes_are_deduplicated_within_batch():
    hashes, counts, text_indices = spectrum_kernel.compute_ngram_spectra(
        ["ta ta"] * 50, 2
    )
    assert len(hashes) == len(set(hashes)) == len(["t", "a", " t", "ta", "a "])
    assert counts.tolist() == [50] * 5 and text_indices.tolist() == [*range(50)] * 5


@pytest.mark.parametrize("max_ngram", [1, 2, 4, 6])
@pytest.mark.parametrize("further_letters", [0, 300, 40_000])
def test_kernel_is_exact_for_short_edge_case_and_duplicate_texts(
    max_ngram, further_letters
):
    def extract_ngrams(text: str) -> set[str]:
        folded = (
            char.lower()[0] if unicodedata.category(char)[0] in "LM" else " "
            for char in text
        )
        padded = " ".join(["", *"".join(folded).split(), ""])
        lengths = range(1, max_ngram + 1)
        return {padded[i : i + n] for n in lengths for i in range(len(padded))} - {" "}

    # Synthetic run of rare ideographs, used only to increase the alphabet size.
    rare_chars = "".join(map(chr, range(0x20000, 0x20000 + further_letters)))
    texts = [*(text or "" for text in EDGE_CASE_TEXTS * 2), rare_chars, "ab", ""]
    landmark_texts = ["a", "", "two same words", rare_chars[-50:]]
    text_ngrams, landmark_ngrams = (
        [*map(extract_ngrams, batch)] for batch in (texts, landmark_texts)
    )
    expected = [
        [len(a & b) / np.sqrt(max(len(a) * len(b), 1)) for b in landmark_ngrams]
        for a in text_ngrams
    ]
    landmarks = Landmarks.of(landmark_texts, max_ngram)
    batch_kernel = landmarks.kernel(texts)
    assert batch_kernel == pytest.approx(np.array(expected), rel=1e-12)
    assert np.array_equal(
        batch_kernel, np.vstack([landmarks.kernel([text]) for text in texts])
    )


def test_detects_rare_languages_and_handles_long_texts(model):
    cases = [(lang, n_words) for lang in SYLLABLES for n_words in (4, 80, 200_000)]
    docs = documents(
        prose(500, n_words, SYLLABLES[lang]).upper() for lang, n_words in cases
    )
    assert collect_by_doc(with_language(docs, model), "lang_pred") == dict(
        enumerate(lang for lang, _ in cases)
    )


def test_edge_case_texts_get_known_language_unless_they_have_no_letters(model):
    texts = [*EDGE_CASE_TEXTS, "אבג"]
    docs = with_conflicting_columns(documents(texts + texts), "lang_pred", "score")
    predictions = collect_by_doc(with_language(docs, model), "lang_pred", "score")
    for doc_id, text in enumerate(texts):
        language, score = predictions[doc_id]
        assert (
            predictions[doc_id + len(texts)] == predictions[doc_id] and 0 <= score <= 1
        )
        assert language in (SYLLABLES if any(map(str.isalpha, text or "")) else ["und"])
    assert predictions[len(texts) - 1] == ("aa", 0)
    assert with_language(documents([]), model).collect() == []


def test_filter_by_language_keeps_requested_languages_and_preserves_columns(model):
    texts = [
        *(prose(7, 30, syllables) for syllables in SYLLABLES.values()),
        None,
        "42",
        "אבג",
    ]
    docs = with_conflicting_columns(documents(texts), "score")
    assert collect_by_doc(filter_by_language(docs, model), "score") == dict.fromkeys(
        range(3), "mine"
    )
    assert list(collect_by_doc(filter_by_language(docs, model, ["bb"]), "score")) == [1]


def test_predicts_undetermined_without_labelled_training_data():
    empty_model = train_language_model(make_df(LABELLED_TEXT_SCHEMA, [("text", None)]))
    assert collect_by_doc(
        with_language(documents(["text"]), empty_model), "lang_pred"
    ) == {0: "und"}


def test_held_out_predictions_are_accurate_without_label_leakage(
    spark, sample_data, tmp_path
):
    predictions = collect_by_doc(
        queries.language_predictions(spark, sample_data), "held_out", "lang_pred"
    )
    labels = read_sample_column(sample_data, "documents", "lang")
    assert (
        np.mean(
            [
                predictions[i][1] == label
                for i, label in labels.items()
                if predictions[i][0]
            ]
        )
        > 0.98
    )

    masked_lang = F.when(in_fold("doc_id", *queries.LANGUAGE_FOLD), "xx").otherwise(
        F.col("lang")
    )
    docs = spark.read.parquet(f"{sample_data}/documents.parquet")
    docs.withColumn("lang", masked_lang).write.parquet(f"{tmp_path}/documents.parquet")
    masked_predictions_df = queries.language_predictions(spark, str(tmp_path))
    assert collect_by_doc(masked_predictions_df, "held_out", "lang_pred") == predictions
