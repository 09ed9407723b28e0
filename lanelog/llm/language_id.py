"""Identify languages by one-versus-rest kernel ridge regression with a string kernel.

The Nystrom method restricts the regression to a few landmark texts. Tasks then reduce their
training texts to one small matrix each, and scoring a batch of texts is a matrix product.
"""

from collections.abc import Collection, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lanelog.llm.batches import (
    SLICE_BYTES,
    pack_rows_with_text,
    iter_slices,
    sanitize_text,
    with_computed_columns,
)
from lanelog.llm.sampling import passes_sample_prefilter
from lanelog.llm.spectrum_kernel import Landmarks
from lanelog.sources.scratch import checkpointed

UNDETERMINED = "und"
MAX_TEXTS_PER_LANGUAGE = 4000
LANDMARKS = 512
LANDMARK_CHARACTERS = 1000
RIDGE = 0.05
MIN_SCORE = 0.4

# The sample is bounded, so a fixed task count suffices and caps the data sent to the driver.
_TRAINING_TASKS = 8


@dataclass(frozen=True)
class LanguageModel:
    """One regression per language, most frequent first. See `Landmarks.weighted` for `weights`."""

    languages: Sequence[str] = ()
    landmarks: Landmarks | None = None
    weights: np.ndarray | None = None

    def predict(self, texts: Sequence[str]) -> tuple[list[str], np.ndarray]:
        """Return each text's top language and its share of the sum of positive outputs."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        # Round off floating-point noise, which depends on the other texts in the batch.
        outputs = self.landmarks.kernel_times(texts, self.weights).round(9)
        clipped = outputs.clip(min=0)
        scores = clipped.max(axis=1) / np.maximum(clipped.sum(axis=1), 1e-9)
        has_letter = np.array([any(map(str.isalpha, text)) for text in texts])
        labels = np.array([*self.languages, UNDETERMINED], object)
        label_indices = np.where(has_letter, outputs.argmax(axis=1), -1)
        return labels[label_indices].tolist(), (scores * has_letter).round(6)


def train_language_model(
    docs: DataFrame,
    language_col: str = "lang",
    text_col: str = "text",
    max_texts_per_language: int = MAX_TEXTS_PER_LANGUAGE,
    landmarks: int = LANDMARKS,
    ridge: float = RIDGE,
) -> LanguageModel:
    """Train on the full texts that contain a letter and have a non-null `language_col`.

    The regression is fitted to a deterministic sample of at most `max_texts_per_language` distinct
    texts per language, so frequent languages and duplicates do not dominate. Up to `landmarks`
    passages are taken from the sample, with an equal quota per language. With no training data,
    the model predicts `UNDETERMINED` for every text.
    """
    labelled = docs.select(
        F.col(language_col).cast("string").alias("language"),
        sanitize_text(text_col).alias("text"),
    ).where(r"language IS NOT NULL AND text RLIKE r'\p{L}'")
    labelled = labelled.withColumn("ticket", F.xxhash64("text"))
    language_counts = labelled.groupBy("language").agg(
        F.approx_count_distinct("ticket").alias("texts")
    )
    count_rows = (
        language_counts.orderBy(F.desc("texts"), "language")
        .limit(landmarks + 1)
        .collect()
    )
    if len(count_rows) > landmarks:
        raise ValueError(f"there are more languages than the {landmarks} landmarks")
    if not count_rows:
        return LanguageModel()
    languages, totals = map(list, zip(*count_rows))
    sample = _sample_per_language(labelled, languages, totals, max_texts_per_language)
    passages = _extract_passages(
        sample.where(F.col("draw") <= landmarks // len(languages))
    )
    basis = Landmarks.of(passages)
    gram, moments = _compute_normal_equations(sample, basis, len(languages))
    coefficients = _solve_ridge(basis.kernel(passages), gram, moments, ridge)
    return LanguageModel(languages, basis, basis.weighted(coefficients))


def _sample_per_language(
    labelled: DataFrame, languages: list[str], totals: list[int], limit: int
) -> DataFrame:
    """Sample texts per language, adding the language index `target` and the rank in it `draw`."""
    target = F.array_position(F.lit(languages), F.col("language")).cast("int") - 1
    total = F.greatest(F.get(F.lit(totals), target), F.lit(1))
    prefiltered = labelled.where(passes_sample_prefilter(F.col("ticket"), limit, total))
    sample = (
        prefiltered.select(target.alias("target"), "ticket", "text")
        .distinct()
        .withColumn(
            "draw", F.row_number().over(Window.partitionBy("target").orderBy("ticket"))
        )
        .where(F.col("draw") <= limit)
    )
    return checkpointed(sample.repartition(_TRAINING_TASKS))


def _extract_passages(sample: DataFrame) -> list[str]:
    """Extract one passage at a pseudorandom offset in each text to bound the model size."""
    start = f"pmod(ticket, greatest(length(text) - {LANDMARK_CHARACTERS}, 0) + 1) + 1"
    passage = f"substr(text, int({start}), {LANDMARK_CHARACTERS})"
    # A passage of a mostly numeric text may have no letters; fall back to the first run of letters.
    letters = rf"regexp_extract(text, r'\p{{L}}{{1,{LANDMARK_CHARACTERS}}}', 0)"
    rows = sample.selectExpr(
        rf"IF({passage} RLIKE r'\p{{L}}', {passage}, {letters})"
    ).collect()
    return sorted(row[0] for row in rows)


def _compute_normal_equations(
    sample: DataFrame, basis: Landmarks, num_targets: int
) -> list[np.ndarray]:
    """Compute K'K and K'Y, where K is the sample-by-landmark kernel and Y the one-hot targets."""
    num_landmarks = len(basis.norms)

    def accumulate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((num_landmarks, num_landmarks + num_targets))
        for batch in batches:
            chunks = iter_slices(batch["text"], SLICE_BYTES)
            kernel = np.vstack([basis.kernel(chunk.to_pylist()) for chunk in chunks])
            sums += kernel.T @ np.hstack(
                [kernel, np.eye(num_targets)[batch["target"].to_numpy()]]
            )
        yield pa.record_batch({"sums": [sums.tobytes()]})

    partial_sums = (
        sample.select("text", "target").mapInArrow(accumulate, "sums binary").collect()
    )
    total = sum(np.frombuffer(row["sums"]) for row in partial_sums)
    return np.hsplit(total.reshape(num_landmarks, -1), [num_landmarks])


def _solve_ridge(
    landmark_kernel: np.ndarray, gram: np.ndarray, moments: np.ndarray, ridge: float
) -> np.ndarray:
    """Solve ridge regression on Nystrom features, given the landmarks' kernel matrix."""
    eigenvalues, eigenvectors = np.linalg.eigh(landmark_kernel)
    above_tolerance = eigenvalues > 1e-8 * eigenvalues[-1]
    whitening = eigenvectors[:, above_tolerance] / np.sqrt(eigenvalues[above_tolerance])
    regularised = whitening.T @ gram @ whitening + ridge * np.eye(above_tolerance.sum())
    return whitening @ np.linalg.solve(regularised, whitening.T @ moments)


def with_language(
    docs: DataFrame, model: LanguageModel, text_col: str = "text"
) -> DataFrame:
    """Add each full text's predicted language, `lang_pred`, and a `score` from 0 to 1.

    Null texts and texts without letters get 'und' with score 0. Ties go to the most frequent
    language, as for a text in an unknown script, which also scores 0. Predictions depend only on
    the text, so duplicate rows get identical results. Existing columns with these names are replaced.
    """
    return with_computed_columns(
        docs,
        sanitize_text(text_col),
        lambda texts: model.predict(texts.to_pylist()),
        "lang_pred string, score double",
    )


def filter_by_language(
    docs: DataFrame,
    model: LanguageModel,
    languages: Collection[str] | None = None,
    text_col: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Keep rows predicted to be in one of `languages` with a score of at least `min_score`.

    `languages` defaults to all of the model's languages. All columns are unchanged.
    """
    allowed_languages = list(model.languages if languages is None else languages)
    packed = pack_rows_with_text(docs, text_col)
    is_accepted = F.col("lang_pred").isin(allowed_languages) & (
        F.col("score") >= min_score
    )
    return with_language(packed, model).where(is_accepted).select("row.*")
