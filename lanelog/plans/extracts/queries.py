"""Run the extract jobs on a data directory, publishing extracts to new scratch paths."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelog.errors import InvalidResponseError, InvalidRangeError
from lanelog.functions.json_text import parse_record
from lanelog.operators.marks import high_water_mark
from lanelog.operators.requests import (
    FILTERS,
    split_into_month_windows,
    resolve_requests,
    service_requests,
)
from lanelog.plans.extracts import archive, coverage, publish, serve
from lanelog.sources.dataset import Dataset
from lanelog.sources.extracts import read_lines
from lanelog.sources.scratch import empty_dataframe, new_scratch_path

DOWNLOAD_TIME = datetime(2019, 4, 1, 6, 30)
HISTORY_RANGE = "2017-08-01 00:00:00", "2019-02-28 23:59:59"


def _get_valid_requests(data: Dataset) -> DataFrame:
    return serve.resolve_valid_requests(data["extract_requests"], data["stored_events"])


def historical_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the history service extract and return its lines, or no rows on an invalid response."""
    responses = Dataset(spark, data_dir)["archive_responses"]
    folder = new_scratch_path(spark, "extracts")
    try:
        extract = publish.publish_extract(
            responses, folder, *HISTORY_RANGE, DOWNLOAD_TIME
        )
        lines = read_lines(spark, extract.path).withColumn(
            "extract_name", F.lit(extract.name)
        )
    except InvalidResponseError:
        lines = empty_dataframe(spark, "line string, extract_name string")
    output_fields = (
        "id",
        "event_type",
        "start_date_time",
        "last_update",
        "summary_description",
    )
    return lines.selectExpr("*", f"{parse_record('line')} AS record").selectExpr(
        "extract_name",
        *(f"record.{name}" for name in output_fields),
        "array_size(array_distinct(json_object_keys(line))) AS key_count",
    )


def incremental_extract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish an extract from the event table's high-water mark and return its monthly counts.

    Returns no rows if the table has no high-water mark.
    """
    data = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "extracts")
    try:
        extract = publish.extract_feed(
            data["feed_records"],
            data["stored_events"],
            folder,
            downloaded_at=DOWNLOAD_TIME,
        )
    except InvalidRangeError:
        return empty_dataframe(
            spark,
            "window_start timestamp_ntz, window_end timestamp_ntz, lines bigint, "
            "distinct_ids bigint, extract_name string",
        )
    return publish.count_lines_per_window(spark, extract).withColumn(
        "extract_name", F.lit(extract.name)
    )


def compact_extracts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact existing extracts into an archive with one line per event and read it back."""
    lines = Dataset(spark, data_dir)["extract_lines"]
    path = archive.compact_into_archive(
        lines, new_scratch_path(spark, "archives"), "events"
    )
    return archive.read_archive(spark, path)


def extract_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which published extracts cover each month and how many seconds are uncovered."""
    return coverage.compute_monthly_coverage(Dataset(spark, data_dir)["extract_lines"])


def extract_request_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each extract request's resolved bounds, validation status and output name."""
    data = Dataset(spark, data_dir)
    resolved = resolve_requests(
        data["extract_requests"], high_water_mark(data["stored_events"])
    )
    return resolved.select(
        "request_id", "start_text", "end_text", "status", "months", "extract_name"
    )


def extract_month_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and read back the service request table, with one row per valid request and month."""
    columns = [
        "request_id",
        "window_no",
        "start_date_time",
        "end_date_time",
        *FILTERS,
        "org_id",
        "event_category_ids",
        "is_event_by_weekday",
    ]
    windows = service_requests(
        split_into_month_windows(_get_valid_requests(Dataset(spark, data_dir)))
    )
    requests = windows.select(*columns, "window_start", "window_end", "request_body")
    path = new_scratch_path(spark, "service-requests")
    requests.write.parquet(path)
    return spark.read.schema(requests.schema).parquet(path).select(*columns)


def extract_publish_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each valid request for missing months and malformed responses."""
    data = Dataset(spark, data_dir)
    return serve.check_request_completeness(
        _get_valid_requests(data), data["archive_responses"]
    )


def filtered_event_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run each valid request as a search over the feed and summarize the matches."""
    data = Dataset(spark, data_dir)
    return serve.search_feed(_get_valid_requests(data), data["feed_records"])
