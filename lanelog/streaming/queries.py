"""Run each streaming job over the available data in a folder, and return its output table."""

from pyspark.sql import DataFrame, SparkSession

from lanelog.operators.normalize import flatten_point
from lanelog.sources.dataset import Dataset
from lanelog.sources.list_files import with_file_names
from lanelog.sources.scratch import new_scratch_path
from lanelog.streaming import loads, monitors


def _stream_feed_records(data: Dataset) -> DataFrame:
    return data.stream("feed_records")


def stream_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event table after upserting each event's record from the latest poll."""
    data = Dataset(spark, data_dir)
    table = data.working_table()
    query = loads.upsert_polls(
        _stream_feed_records(data), table, data["type_categories"]
    )
    query.awaitTermination()
    return flatten_point(table.read())


def stream_assign_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each event's segment, assigned by the first poll that showed it closed near a road."""
    data = Dataset(spark, data_dir)
    table = loads.assignment_table(spark, new_scratch_path(spark, "assignments"))
    query = loads.assign_on_close(
        _stream_feed_records(data), table, data["stored_events"], data.roads()
    )
    query.awaitTermination()
    return table.read().where("tmc IS NOT NULL")


def stream_list_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the saved list files and return the latest record for each event."""
    data = Dataset(spark, data_dir)
    table = loads.listed_event_table(spark, new_scratch_path(spark, "events"))
    file_stream = with_file_names(data.stream("list_files"))
    query = loads.watch_list_files(file_stream, table, data["type_categories"])
    query.awaitTermination()
    return table.read().select(
        "event_id",
        "file_id",
        "event_type",
        "creation",
        "open_time",
        "close_time",
        "event_category",
        "files",
    )


def stream_distinct_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct event versions in the stream."""
    table = loads.version_table(spark, new_scratch_path(spark, "versions"))
    query = loads.keep_distinct_versions(
        _stream_feed_records(Dataset(spark, data_dir)), table
    )
    query.awaitTermination()
    return table.read().select(
        "event_id", "event_type", "creation", "open_time", "close_time", "description"
    )


def stream_hourly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total, closing and late update counts per issue hour and category."""
    data = Dataset(spark, data_dir)
    table = monitors.hourly_count_table(spark, new_scratch_path(spark, "hourly-counts"))
    query = monitors.count_hourly(
        _stream_feed_records(data), table, data["type_categories"]
    )
    query.awaitTermination()
    return table.read()


def stream_event_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the status of each event in the stream: open, closed or reopened."""
    table = monitors.lifecycle_table(spark, new_scratch_path(spark, "lifecycle"))
    query = monitors.track_lifecycle(
        _stream_feed_records(Dataset(spark, data_dir)), table
    )
    query.awaitTermination()
    return table.read()


def stream_facility_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return episodes of accidents reported on the same road in quick succession."""
    data = Dataset(spark, data_dir)
    slots = monitors.accident_slot_table(
        spark, new_scratch_path(spark, "accident-slots")
    )
    query = monitors.collect_accident_reports(
        _stream_feed_records(data), slots, data["type_categories"]
    )
    query.awaitTermination()
    return monitors.sessionize_reports(slots.read())


def stream_work_zone_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts raised for accidents near active work zones."""
    data = Dataset(spark, data_dir)
    alerts = monitors.alert_table(spark, new_scratch_path(spark, "alerts"))
    query = monitors.alert_on_work_zones(
        _stream_feed_records(data), alerts, data["type_categories"]
    )
    query.awaitTermination()
    return alerts.read()
