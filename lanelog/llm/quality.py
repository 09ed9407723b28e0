"""Score text quality with an interpretable additive model whose lookup tables can be inspected."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.llm.additive_model import AdditiveModel
from lanelog.llm.batches import (
    pack_rows_with_text,
    sanitize_text,
    with_computed_columns,
)
from lanelog.llm.sampling import bounded_sample
from lanelog.llm.text_features import FEATURES, extract_text_features

MAX_TRAINING_ROWS = 100_000
MIN_SCORE = 0.3


def with_quality_features(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add a column for each of `FEATURES`, replacing existing columns with the same names."""
    schema = ", ".join(f"{name} double" for name in FEATURES)
    return with_computed_columns(
        docs, sanitize_text(text), lambda texts: extract_text_features(texts).T, schema
    )


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    label: str = "quality",
    text: str = "text",
    max_training_rows: int = MAX_TRAINING_ROWS,
) -> AdditiveModel:
    """Train on the documents that have a `label` of 0 or 1 in `labels`, joined on `doc_id`.

    The model is fitted on a deterministic sample of at most `max_training_rows`. Sampled ids are
    broadcast and their features collected, so no text is shuffled. Null ids and other label values
    are ignored, and rows are deduplicated. With no labels, the model scores everything 0.5.
    """
    numeric_labels = labels.select(
        "doc_id", F.col(label).try_cast("double").alias("label")
    )
    valid_labels = numeric_labels.where("label IN (0, 1)").join(
        docs.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_labels = bounded_sample(valid_labels.distinct(), max_training_rows)
    examples = docs.select("doc_id", F.col(text).alias("text")).join(
        F.broadcast(sampled_labels), "doc_id"
    )
    columns = ["doc_id", "label", *FEATURES]
    features_df = with_quality_features(examples).select(*columns).distinct()
    table = features_df.orderBy(*columns).limit(max_training_rows).toArrow()
    features = np.column_stack([table[name].to_numpy() for name in FEATURES])
    return AdditiveModel.fit(features, table["label"].to_numpy())


def with_quality(
    docs: DataFrame,
    model: AdditiveModel,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add `score` (probability of high quality) and `predicted` (1 if `score >= min_score`).

    The score depends only on the full text, so duplicate rows score the same. Null text is scored
    as empty. Existing `score` and `predicted` columns are replaced.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        scores = model.probabilities(extract_text_features(texts))
        return scores, (scores >= min_score).astype(np.int32)

    return with_computed_columns(
        docs, sanitize_text(text), score_batch, "score double, predicted int"
    )


def drop_low_quality(
    docs: DataFrame,
    model: AdditiveModel,
    text: str = "text",
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Return the rows that score at least `min_score`, with all their columns unchanged."""
    packed = pack_rows_with_text(docs, text)
    return (
        with_quality(packed, model, min_score=min_score)
        .where("predicted = 1")
        .select("row.*")
    )
