"""Classify events by description when their type is missing from the category mapping.

Naive Bayes over hashed words trains in one pass, and the model size does not grow with the data.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import NaiveBayes
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.operators.categories import with_category_lookup
from lanelog.schemas import CATEGORIES

# Lowercasing and then uppercasing also case-folds letters such as the German sharp s.
_WORDS_EXPR = r"regexp_extract_all(upper(nvl(lower(description), '')), r'\p{L}+', 0)"


def with_label(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `label`: the mapped category for the event's type, or null if the type is unmapped."""
    return with_category_lookup(events, categories).withColumnRenamed("mapped", "label")


def train_category_model(labelled_events: DataFrame) -> PipelineModel:
    """Train a classifier using only the `description` and `label` columns.

    One empty example is added per category, so the model includes all three classes even if one is
    missing from the training data.
    """
    examples = labelled_events.selectExpr(
        "description",
        f"double(array_position(array{CATEGORIES}, label) - 1) AS class_no",
    )
    class_ids = labelled_events.sparkSession.range(len(CATEGORIES), numPartitions=1)
    prior_examples = class_ids.selectExpr("'' AS description", "double(id) AS class_no")
    stages = [
        SQLTransformer(statement=f"SELECT *, {_WORDS_EXPR} AS words FROM __THIS__"),
        HashingTF(
            inputCol="words", outputCol="features", numFeatures=2**15, binary=True
        ),
        NaiveBayes(labelCol="class_no", smoothing=0.5),
    ]
    return Pipeline(stages=stages).fit(examples.union(prior_examples))


def with_predicted_category(events: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `predicted_category`, which is never null."""
    return model.transform(events).selectExpr(
        *events.columns, f"array{CATEGORIES}[int(prediction)] AS predicted_category"
    )


def evaluate_category_predictions(predictions: DataFrame) -> dict[str, float | None]:
    """Return the accuracy of the model and of a majority-class baseline on labelled rows."""
    label_counts = (
        predictions.where("label IS NOT NULL")
        .groupBy("label")
        .agg(
            F.expr("count(1) AS events"),
            F.expr("count_if(predicted_category = label) AS hits"),
        )
    )
    metrics = label_counts.selectExpr(
        "nvl(sum(events), 0) AS events",
        "sum(hits) / sum(events) AS accuracy",
        "max(events) / sum(events) AS baseline_accuracy",
    )
    return metrics.first().asDict()
