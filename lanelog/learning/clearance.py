"""Predict an event's duration from the features available when it starts.

Durations span minutes to months, so the model is a ridge regression on ln(1 + minutes). The hashed
feature space is small enough to solve by normal equations, in a single pass over the events.
"""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import HashingTF, SQLTransformer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from lanelog.functions.events import IS_CLOSED, DURATION_MICROS
from lanelog.functions.times import MINUTE

# Default prediction when the training set is empty.
PRIOR_MINUTES = 60

_EVENT_TYPE_EXPR = "trim(lower(nvl(event_type, '')))"
_FEATURES_EXPR = rf"""array_compact(concat(
    array('type=' || {_EVENT_TYPE_EXPR}, 'category=' || event_category, 'shift=' || (hour(creation) DIV 6)),
    regexp_extract_all({_EVENT_TYPE_EXPR}, r'\p{{L}}+', 0)))"""


def with_actual_minutes(events: DataFrame) -> DataFrame:
    """Add `actual_minutes`, which is null unless the event is closed."""
    minutes_expr = f"IF({IS_CLOSED}, {DURATION_MICROS} / {MINUTE}, NULL)"
    return events.selectExpr("*", f"{minutes_expr} AS actual_minutes")


def train_clearance_model(closed_events: DataFrame) -> PipelineModel:
    """Train a model to predict `actual_minutes` from event type, category and time of day."""
    examples = closed_events.selectExpr(
        "event_type",
        "event_category",
        "creation",
        "log1p(actual_minutes) AS log_minutes",
    )
    prior = closed_events.sparkSession.range(1, numPartitions=1).selectExpr(
        f"log1p({PRIOR_MINUTES}) AS log_minutes"
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {_FEATURES_EXPR} AS traits FROM __THIS__"),
        HashingTF(inputCol="traits", outputCol="features", numFeatures=1024),
        LinearRegression(
            labelCol="log_minutes",
            solver="normal",
            regParam=1e-3,
            standardization=False,
        ),
    ]
    return Pipeline(stages=stages).fit(
        examples.unionByName(prior, allowMissingColumns=True)
    )


def with_predicted_minutes(events: DataFrame, model: PipelineModel) -> DataFrame:
    """Add `predicted_minutes`, which is finite, non-negative and never null."""
    return model.transform(events).selectExpr(
        *events.columns,
        "expm1(least(25D, greatest(0D, prediction))) AS predicted_minutes",
    )


def evaluate_clearance_predictions(
    predictions: DataFrame, train_df: DataFrame
) -> dict[str, float | None]:
    """Return the mean absolute error in ln(1 + minutes), with a training-median baseline."""
    median = train_df.selectExpr(
        f"nvl(approx_percentile(actual_minutes, 0.5), {PRIOR_MINUTES})"
    )
    metrics = predictions.withColumn("baseline", median.scalar()).selectExpr(
        "count(actual_minutes) AS events",
        "avg(abs(log1p(actual_minutes) - log1p(predicted_minutes))) AS error",
        "avg(abs(log1p(actual_minutes) - log1p(baseline))) AS baseline_error",
    )
    return metrics.first().asDict()
