"""Predict accidents per segment with the empirical Bayes method from road safety analysis.

A Poisson regression estimates the accident count for similar segments. That estimate is averaged
with the segment's observed count, which gets more weight as overdispersion increases
(Hauer, Harwood, Council and Griffith, 2002).
"""

from datetime import datetime, timedelta
from statistics import median

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.events import IS_ACCIDENT
from lanelog.functions.geo import length_m
from lanelog.functions.times import literal, truncate_to_month
from lanelog.operators.joins import join_lookup
from lanelog.operators.segments import deduplicate_by_tmc
from lanelog.sources.scratch import checkpointed, checkpoint_with_count

# The network-wide rate is the median over this many recent months, so a sparse one cannot skew it.
RECENT_MONTHS = 6


def expected_accidents(
    events: DataFrame, valid_segments: DataFrame, cutoff: datetime, months: int = 3
) -> DataFrame:
    """Return `past_accidents` per TMC code and a forecast for `months` months from `cutoff`."""
    history = events.where(f"tmc IS NOT NULL AND creation < {literal(cutoff)}")
    segment_features = _build_segment_features(history, valid_segments)
    segments, num_with_accidents = checkpoint_with_count(
        segment_features, "past_accidents > 0"
    )
    if not num_with_accidents:
        return segments.selectExpr("tmc", "past_accidents", "0D AS expected_accidents")

    model = GeneralizedLinearRegression(
        family="poisson",
        labelCol="past_accidents",
        predictionCol="typical",
        regParam=0.01,
        tol=0.01,
    ).fit(segments)
    fitted = checkpointed(model.transform(segments).drop("features"))
    dispersion = fitted.selectExpr(
        "greatest(0D, sum(pow(past_accidents - typical, 2) - typical) / sum(typical * typical))"
    ).first()[0]
    weight = f"(1 / (1 + {dispersion}D * typical))"
    risk_df = fitted.selectExpr(
        "*", f"{weight} * typical + (1 - {weight}) * past_accidents AS risk"
    )
    total = months * _median_monthly_accidents(
        history.join(segments, "tmc", "left_semi"), cutoff
    )
    return risk_df.withColumn(
        "all_risk", risk_df.agg(F.sum("risk")).scalar()
    ).selectExpr(
        "tmc", "past_accidents", f"{total}D * risk / all_risk AS expected_accidents"
    )


def _build_segment_features(history: DataFrame, valid_segments: DataFrame) -> DataFrame:
    """Build each segment's features: its length, its non-accident event count (a proxy for traffic)
    and the mean accident count of the other segments on its road."""
    counts = history.groupBy("tmc").agg(
        F.expr(f"count_if({IS_ACCIDENT}) AS past_accidents"),
        F.expr("count(1) AS past_events"),
    )
    segment_lengths = valid_segments.selectExpr(
        "tmc",
        "segment_id",
        "nvl(road_name, tmc) AS road",
        f"{length_m('polylines')} AS length_m",
    )
    segments = deduplicate_by_tmc(segment_lengths).join(counts, "tmc", "left").fillna(0)
    road_totals = segments.groupBy("road").agg(
        F.expr("sum(past_accidents) AS road_accidents"),
        F.expr("count(1) AS road_segments"),
    )
    features = F.expr(
        "array(log1p(length_m), log1p(past_events - past_accidents), "
        "log1p((road_accidents - past_accidents) / greatest(1, road_segments - 1)))"
    )
    return join_lookup(segments, road_totals, ["road"]).select(
        "tmc", "past_accidents", array_to_vector(features).alias("features")
    )


def _median_monthly_accidents(history: DataFrame, cutoff: datetime) -> float:
    """Return the median accident count of the most recent months before `cutoff`, including months
    with no accidents but excluding those before the first event."""
    last_month = truncate_to_month(literal(cutoff - timedelta(microseconds=1)))
    age = f"least(int(months_between({last_month}, {truncate_to_month('creation')})), {RECENT_MONTHS})"
    counts = dict(
        history.groupBy(F.expr(age)).agg(F.expr(f"count_if({IS_ACCIDENT})")).collect()
    )
    return median(
        counts.get(age, 0) for age in range(min(max(counts) + 1, RECENT_MONTHS))
    )
