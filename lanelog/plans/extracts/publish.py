"""Publish the raw records for a time range as one compressed JSON Lines extract.

All months are written in parallel to a hidden staging directory, which is renamed to the extract's
name only once every month is complete. Records are not validated, deduplicated or shuffled.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelog.errors import InvalidResponseError
from lanelog.functions import times
from lanelog.functions.json_text import array_elements, is_json, pushdown_barrier
from lanelog.operators.marks import get_resume_time
from lanelog.operators.normalize import filter_by_load_range
from lanelog.operators.requests import (
    Bound,
    extract_name,
    split_into_month_windows,
    create_range_df,
    parse_range,
)
from lanelog.schemas import FIELDS
from lanelog.sources.extracts import read_lines, write_lines
from lanelog.sources.folders import Folder
from lanelog.sources.scratch import observe_metrics


@dataclass(frozen=True)
class Extract:
    """A published extract and the inclusive range that it covers."""

    name: str
    path: str
    start: datetime
    end: datetime


def with_response_elements(responses: DataFrame) -> DataFrame:
    """Add `elements` (the response's data array, if any) and `is_broken` (invalid JSON flag)."""
    elements_expr = pushdown_barrier(array_elements("body", "data"))
    parsed = responses.selectExpr("*", f"{elements_expr} AS elements")
    return parsed.selectExpr(
        "*", f"elements IS NULL AND NOT {is_json('body')} AS is_broken"
    )


def publish_extract(
    responses: DataFrame,
    output_folder: str,
    start: Bound,
    end: Bound,
    downloaded_at: datetime | None = None,
) -> Extract:
    """Publish the records from history service responses whose windows start in the range.

    Any response with invalid JSON fails the entire extract, since it would leave a silent data gap.
    """
    range_start, range_end = parse_range(start, end)
    folder = Folder(responses.sparkSession, output_folder)
    name = extract_name(range_start, range_end, downloaded_at or datetime.now())
    in_range = f"window_start BETWEEN {times.literal(range_start)} AND {times.literal(range_end)}"
    parsed, get_metrics = observe_metrics(
        with_response_elements(responses.where(in_range)).drop("body"),
        "count_if(is_broken) AS broken",
    )
    month_expr = times.format_month("window_start")
    with folder.publishing(name) as staging_path:
        write_lines(
            parsed.selectExpr(f"{month_expr} AS month", "explode(elements) AS line"),
            staging_path,
        )
        if invalid_count := get_metrics()["broken"]:
            raise InvalidResponseError(
                f"{invalid_count} answers are not valid JSON; {name} is not published"
            )
    return Extract(name, folder / name, range_start, range_end)


def extract_feed(
    records: DataFrame,
    events: DataFrame,
    output_folder: str,
    start: Bound | None = None,
    end: Bound | None = None,
    downloaded_at: datetime | None = None,
) -> Extract:
    """Publish feed records starting in the range (default: the events' high-water mark to now)."""
    now = downloaded_at or datetime.now()
    range_start, range_end = parse_range(
        get_resume_time(events) if start is None else start, now if end is None else end
    )
    folder = Folder(records.sparkSession, output_folder)
    name = extract_name(range_start, range_end, now)
    struct_args = ", ".join(f"'{field.json_key}', {field.feed}" for field in FIELDS)
    lines = (
        filter_by_load_range(records, range_start, range_end)
        .selectExpr("*", f"{times.time_or_null('start_date_time')} AS start_time")
        .where("start_time IS NOT NULL")
        .selectExpr(
            f"{times.format_month('start_time')} AS month",
            f"to_json(named_struct({struct_args}), map('ignoreNullFields', 'false')) AS line",
        )
    )
    with folder.publishing(name) as staging_path:
        write_lines(lines, staging_path)
    return Extract(name, folder / name, range_start, range_end)


def count_lines_per_window(spark: SparkSession, extract: Extract) -> DataFrame:
    """Count the lines and distinct IDs in each month window of a published extract."""
    counts = (
        read_lines(spark, extract.path)
        .groupBy("month", F.expr("nullif(from_json(line, 'id string').id, '') AS id"))
        .agg(F.expr("count(1) AS lines"))
        .groupBy("month")
        .agg(F.expr("sum(lines) AS lines"), F.expr("count(id) AS distinct_ids"))
    )
    return (
        split_into_month_windows(create_range_df(spark, extract.start, extract.end))
        .join(counts, F.expr(f"month = {times.format_month('month_start')}"), "left")
        .select("window_start", "window_end", "lines", "distinct_ids")
        .fillna(0)
    )
