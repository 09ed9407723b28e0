"""Train each model on a dataset's events before the cutoff and apply it to the later ones."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelog.functions.events import IS_ACCIDENT, IS_CLOSED
from lanelog.functions.times import literal
from lanelog.learning import category, clearance, risk
from lanelog.learning.store import save_model
from lanelog.operators.segments import get_valid_segments
from lanelog.sources.dataset import Dataset
from lanelog.sources.scratch import new_scratch_path

CUTOFF = datetime(2018, 9, 1)
HORIZON_MONTHS = 3

_IS_EARLIER = f"creation < {literal(CUTOFF)}"


def learn_event_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the category model; return predictions for events outside the training set."""
    dataset = Dataset(spark, data_dir)
    events = category.with_label(dataset["stored_events"], dataset["type_categories"])
    is_train = f"(label IS NOT NULL AND {_IS_EARLIER})"
    model = category.train_category_model(events.where(is_train))
    test_df = events.where(f"{is_train} IS NOT TRUE").select(
        "event_id", "label", "description"
    )
    predictions = category.with_predicted_category(test_df, model).drop("description")
    metrics = category.evaluate_category_predictions(predictions)
    save_model(spark, model, metrics, new_scratch_path(spark, "category-model"))
    return predictions


def learn_clearance_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and save the clearance model; return predicted and actual minutes for events created
    on or after the cutoff."""
    events = clearance.with_actual_minutes(Dataset(spark, data_dir)["stored_events"])
    train_df = events.where(f"{IS_CLOSED} AND {_IS_EARLIER}")
    model = clearance.train_clearance_model(train_df)
    predictions = clearance.with_predicted_minutes(
        events.where(f"NOT {_IS_EARLIER}"), model
    )
    metrics = clearance.evaluate_clearance_predictions(predictions, train_df)
    save_model(spark, model, metrics, new_scratch_path(spark, "clearance-model"))
    return predictions.select("event_id", "actual_minutes", "predicted_minutes")


def learn_segment_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return expected and actual accidents per segment for the three months from the cutoff."""
    dataset = Dataset(spark, data_dir)
    events = dataset["stored_events"]
    segments = get_valid_segments(dataset["road_segments"])
    horizon_end = f"{literal(CUTOFF)} + INTERVAL {HORIZON_MONTHS} MONTHS"
    actual_counts = (
        events.where(
            f"{IS_ACCIDENT} AND NOT {_IS_EARLIER} AND creation < {horizon_end}"
        )
        .groupBy("tmc")
        .agg(F.expr("count(1) AS actual_accidents"))
    )
    return (
        risk.expected_accidents(events, segments, CUTOFF, HORIZON_MONTHS)
        .join(actual_counts, "tmc", "left")
        .fillna({"actual_accidents": 0})
        .select("tmc", "past_accidents", "actual_accidents", "expected_accidents")
    )
