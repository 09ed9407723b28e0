"""Validate extract requests, split them into monthly windows and build the service payloads."""

import re
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelog.errors import InvalidRangeError
from lanelog.functions import times

EXTRACT_SUFFIX = ".ndjson.gz"
FILTERS = ("event_type", "state", "county", "city", "facility")

# Format of a user-supplied range bound; month and day may be unpadded.
BOUND_PATTERN = "[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}"

# Values that the history service expects in every request.
ORG_ID = "15"
EVENT_CATEGORY_IDS = "1,2,3,4,13"
IS_EVENT_BY_WEEKDAY = 1

# Maps request columns to the service's string filters; an empty value disables the filter.
SERVICE_FILTERS = {
    "event_status": "eventStatus",
    "event_type": "eventType",
    "state": "state",
    "county": "county",
    "city": "city",
    "reporting_org": "reportingOrg",
    "facility": "facility",
    "primary_location": "primaryLoc",
    "secondary_location": "secondaryLoc",
    "direction": "direction",
    "trip_ids": "tripIds",
}

Bound = datetime | str


def parse_bound(bound: Bound) -> datetime:
    """Parse a bound from a datetime or a valid timestamp string matching `BOUND_PATTERN`."""
    if isinstance(bound, datetime):
        return bound.replace(microsecond=0)
    if not re.fullmatch(BOUND_PATTERN, bound):
        raise InvalidRangeError(f"{bound!r} is not of the form yyyy-MM-dd HH:mm:ss")
    try:
        return datetime(*map(int, re.split("[- :]", bound)))
    except ValueError as error:
        raise InvalidRangeError(f"{bound!r} names no real time") from error


def parse_range(start: Bound, end: Bound) -> tuple[datetime, datetime]:
    """Parse both bounds of an inclusive range and check that `start` is not after `end`."""
    start_time = parse_bound(start)
    end_time = parse_bound(end)
    if start_time > end_time:
        raise InvalidRangeError(f"the start {start_time} is after the end {end_time}")
    return start_time, end_time


def create_range_df(spark: SparkSession, start: Bound, end: Bound) -> DataFrame:
    """Create a single-row DataFrame with the validated bounds as `range_start` and `range_end`."""
    start_literal, end_literal = map(times.literal, parse_range(start, end))
    return spark.sql(
        f"SELECT {start_literal} AS range_start, {end_literal} AS range_end"
    )


def extract_name(start: datetime, end: datetime, downloaded_at: datetime) -> str:
    """Return the extract's filename, formatted as START-END.DOWNLOAD.ndjson.gz."""
    return f"{times.stamp(start)}-{times.stamp(end)}.{times.stamp(downloaded_at)}{EXTRACT_SUFFIX}"


def parse_extract_name(name_expr: str) -> list[str]:
    """Return SQL expressions for the three timestamps in an extract's filename; null if invalid."""
    stamp_pattern = r"(\d{8}T\d{6})"
    parts_pattern = r"(\d{4})(\d\d)(\d\d)T(\d\d)(\d\d)(\d\d)"
    name_pattern = rf"\A{stamp_pattern}-{stamp_pattern}\.{stamp_pattern}{re.escape(EXTRACT_SUFFIX)}\z"
    stamps = (
        f"regexp_extract({name_expr}, r'{name_pattern}', {group})"
        for group in (1, 2, 3)
    )
    formatted = (
        f"regexp_replace({stamp}, r'{parts_pattern}', '$1-$2-$3 $4:$5:$6')"
        for stamp in stamps
    )
    return list(map(times.time_or_null, formatted))


def resolve_requests(requests: DataFrame, watermark: datetime | None) -> DataFrame:
    """Fill in default bounds, validate each request and build extract filenames for valid ones.

    A null start defaults to the event table's `watermark` and a null end to the request time.
    Adds `start_text`, `end_text`, `range_start`, `range_end`, `status`, `months`, `extract_name`.
    """
    default_start = (
        times.format_dashed_time(times.literal(watermark)) if watermark else "NULL"
    )
    request_time = times.format_dashed_time("requested_at")
    pattern = rf"r'\A{BOUND_PATTERN}\z'"
    status = f"""CASE
        WHEN (start_text != '' AND end_text != '') IS NOT TRUE THEN 'missing'
        WHEN NOT (start_text RLIKE {pattern} AND end_text RLIKE {pattern}) THEN 'bad_format'
        WHEN (year(range_start) > 0 AND year(range_end) > 0) IS NOT TRUE THEN 'bad_date'
        WHEN range_start > range_end THEN 'reversed'
        ELSE 'ok' END"""
    month_count = times.count_months_spanned("range_start", "range_end")
    name_expr = (
        f"concat({times.to_compact_time_text('start_text')}, '-', {times.to_compact_time_text('end_text')}, '.', "
        f"{times.to_compact_time_text(request_time)}, '{EXTRACT_SUFFIX}')"
    )
    return (
        requests.selectExpr(
            "*",
            f"coalesce(start_timestamp, {default_start}) AS start_text",
            f"coalesce(end_timestamp, {request_time}) AS end_text",
        )
        .selectExpr(
            "*",
            "try_cast(start_text AS timestamp_ntz) AS range_start",
            "try_cast(end_text AS timestamp_ntz) AS range_end",
        )
        .selectExpr("*", f"{status} AS status")
        .selectExpr(
            "*",
            f"IF(status = 'ok', {month_count}, NULL) AS months",
            f"IF(status = 'ok', {name_expr}, NULL) AS extract_name",
        )
    )


def split_into_month_windows(ranges: DataFrame) -> DataFrame:
    """Split each row's range, `range_start` through `range_end`, at calendar month boundaries.

    Adds a 1-based `window_no`, `month_start`, and the inclusive `window_start` and `window_end`.
    """
    month_count = times.count_months_spanned("range_start", "range_end")
    first_month = times.truncate_to_month("range_start")
    return (
        ranges.selectExpr("*", f"explode(sequence(1, {month_count})) AS window_no")
        .selectExpr("*", f"add_months({first_month}, window_no - 1) AS month_start")
        .selectExpr(
            "*",
            f"greatest(range_start, {times.first_second_of_month('month_start')}) AS window_start",
            f"least(range_end, {times.last_second_of_month('month_start')}) AS window_end",
        )
    )


def split_into_request_windows(
    ranges: DataFrame, max_hours: int | None = None
) -> DataFrame:
    """Split ranges by month, then into chunks of at most `max_hours` to limit response size.

    With chunking, `window_no` still increases with time but may have gaps.
    """
    month_windows = split_into_month_windows(ranges)
    if max_hours is None:
        return month_windows
    interval = f"INTERVAL {max_hours} HOURS"
    chunks_per_month = 31 * 24 // max_hours + 1
    last_chunk = f"{times.micros_between('window_start', 'window_end')} DIV {max_hours * times.HOUR}"
    chunk_end = f"window_start + (piece + 1) * {interval} - INTERVAL 1 SECOND"
    return month_windows.selectExpr(
        "*", f"explode(sequence(0, {last_chunk})) AS piece"
    ).selectExpr(
        "* EXCEPT (window_no, window_start, window_end, piece)",
        f"int((window_no - 1) * {chunks_per_month} + piece + 1) AS window_no",
        f"window_start + piece * {interval} AS window_start",
        f"least(window_end, {chunk_end}) AS window_end",
    )


def service_requests(windows: DataFrame) -> DataFrame:
    """Add the history service's request parameters and JSON `request_body` for each window.

    The `SERVICE_FILTERS` columns and the numeric `duration` column are optional inputs.
    """
    input_columns = set(windows.columns)
    payload_fields = [
        ("start_date_time", "startDateTime", times.format_dashed_time("window_start")),
        ("end_date_time", "endDateTime", times.format_dashed_time("window_end")),
        *(
            (
                column,
                key,
                f"coalesce({column}, '')" if column in input_columns else "''",
            )
            for column, key in SERVICE_FILTERS.items()
        ),
        (
            "duration",
            "eventDuration",
            "duration" if "duration" in input_columns else "int(NULL)",
        ),
        ("org_id", "orgID", f"'{ORG_ID}'"),
        ("event_category_ids", "eventCategoryIds", f"'{EVENT_CATEGORY_IDS}'"),
        ("is_event_by_weekday", "iseventbyweekday", str(IS_EVENT_BY_WEEKDAY)),
    ]
    requests = windows.withColumns(
        {column: F.expr(expr) for column, _, expr in payload_fields}
    )
    struct_args = ", ".join(f"'{key}', {column}" for column, key, _ in payload_fields)
    return requests.selectExpr(
        "*",
        f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false')) AS request_body",
    )


def build_live_requests(windows: DataFrame, state: str | None) -> DataFrame:
    """Add the live service's JSON `request_body` for each window, with an optional state filter."""
    body = F.struct(
        F.lit(ORG_ID).alias("orgID"),
        F.expr(times.format_slashed_time("window_start")).alias("startDateTime"),
        F.expr(times.format_slashed_time("window_end")).alias("endDateTime"),
        F.lit(state or "").alias("state"),
    )
    return windows.withColumn("request_body", F.to_json(body))
