"""Entry points that run the reports on a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanelog.operators.segments import get_valid_segments
from lanelog.plans.reports import counts, durations, history, sketches
from lanelog.sources.dataset import Dataset
from lanelog.sources.scratch import new_scratch_path

AS_OF = datetime(2018, 10, 1)
OVERDUE_AS_OF = datetime(2018, 12, 15)


def monthly_event_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored events per year and month, broken down by category."""
    return counts.count_events_by_month(Dataset(spark, data_dir)["stored_events"])


def segment_monthly_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events per road segment and month, including accidents per kilometre."""
    dataset = Dataset(spark, data_dir)
    segments = get_valid_segments(dataset["road_segments"])
    return counts.count_events_by_segment_and_month(dataset["stored_events"], segments)


def top_segments_per_county(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five segments with the most accidents in each county."""
    return counts.rank_segments_by_county(Dataset(spark, data_dir)["stored_events"])


def weekday_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count event starts by category, weekday and hour."""
    return counts.count_starts_by_weekday_and_hour(
        Dataset(spark, data_dir)["stored_events"]
    )


def clearance_time_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact event duration statistics per road and category."""
    return durations.summarize_clearance_times(
        Dataset(spark, data_dir)["stored_events"]
    )


def segment_blocked_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute blocked time per segment and month, counting overlapping intervals once."""
    return durations.compute_blocked_time(Dataset(spark, data_dir)["stored_events"])


def segment_day_epochs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each segment's five-minute epochs affected by events, for joining to travel times."""
    return durations.compute_affected_epochs(Dataset(spark, data_dir)["stored_events"])


def overdue_open_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return open events that have probably ended, with an estimated close time."""
    return durations.find_overdue_events(
        Dataset(spark, data_dir)["stored_events"], OVERDUE_AS_OF
    )


def open_events_by_hour(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an hourly time series of active events by category."""
    return durations.count_active_events_by_hour(
        Dataset(spark, data_dir)["stored_events"]
    )


def event_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the history table of event versions and their validity periods."""
    table = history.get_history_table(spark, new_scratch_path(spark, "history"))
    return table.overwrite(
        history.build_version_history(Dataset(spark, data_dir)["feed_records"])
    ).rows


def event_table_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a snapshot of events as of 1 October 2018, flagging those revised later."""
    dataset = Dataset(spark, data_dir)
    return history.get_events_as_of(
        dataset["feed_records"], dataset["type_categories"], AS_OF
    )


def approx_distinct_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate monthly and cumulative distinct event counts from stored sketches."""
    table = sketches.get_sketch_table(spark, new_scratch_path(spark, "sketches"))
    sketches.add_to_sketches(Dataset(spark, data_dir)["feed_records"], table)
    return sketches.estimate_distinct_events(table.read())


def approx_feed_delay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the delay between an update and its arrival."""
    return sketches.estimate_arrival_delays(Dataset(spark, data_dir)["feed_records"])


def approx_frequent_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the most frequent ids, roads, event types and counties in the feed."""
    return sketches.estimate_frequent_values(Dataset(spark, data_dir)["feed_records"])
