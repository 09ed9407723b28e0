"""Report monthly extract coverage to find gaps and redundant files in the raw archive."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions import times
from lanelog.functions.times import DAY, SECOND
from lanelog.operators.requests import split_into_month_windows, parse_extract_name
from lanelog.operators.spans import find_covering_spans
from lanelog.sources.extracts import parse_extract_lines
from lanelog.sources.scratch import checkpointed


def compute_monthly_coverage(lines: DataFrame) -> DataFrame:
    """Return one row per month and overlapping extract; uncovered months get a null `file_name`.

    An extract covers its range up to its download time. For each second, the latest download is
    current; an extract that is never current is `superseded`. The `lines` column counts its records
    that start in the month, and `gap_seconds` is the part of the month that no extract covers.
    After one pass over the lines, every step operates on one row per extract and month.
    """
    start_month = times.truncate_to_month(times.time_or_null("start_date_time"))
    line_counts = checkpointed(
        parse_extract_lines(lines)
        .groupBy("file_name", F.expr(f"{start_month} AS month_start"))
        .agg(F.expr("count(1) AS lines"))
    )
    extracts = _parse_extract_ranges(line_counts.select("file_name").distinct())
    spans = checkpointed(
        split_into_month_windows(extracts).selectExpr(
            "month_start",
            "file_name",
            "precedence",
            f"{times.to_micros('window_start')} AS span_start",
            f"{times.to_micros('window_end')} + {SECOND} AS span_end",
        )
    )
    full_range = extracts.selectExpr(
        "min(range_start) AS range_start", "max(downloaded) AS range_end"
    )
    month_seconds = f"day(last_day(month_start)) * {DAY // SECOND}L"
    covered_in_month = "sum(current_seconds) OVER (PARTITION BY month_start)"
    return (
        split_into_month_windows(full_range)
        .join(spans, "month_start", "left")
        .join(_compute_current_seconds(spans), ["month_start", "precedence"], "left")
        .join(line_counts, ["month_start", "file_name"], "left")
        .selectExpr("*", "nvl(seconds, 0) AS current_seconds")
        .selectExpr(
            "month_start",
            "file_name",
            f"nvl((span_end - span_start) DIV {SECOND}, 0) AS covered_seconds",
            "current_seconds",
            "nvl(lines, 0) AS lines",
            "file_name IS NOT NULL AND sum(current_seconds) OVER (PARTITION BY file_name) = 0 "
            "AS superseded",
            f"{month_seconds} - {covered_in_month} AS gap_seconds",
        )
    )


def _parse_extract_ranges(file_names: DataFrame) -> DataFrame:
    return (
        file_names.selectExpr("file_name", *parse_extract_name("file_name"))
        .toDF("file_name", "range_start", "end", "downloaded")
        .where("end >= range_start AND downloaded >= range_start")
        .selectExpr(
            "*",
            "least(end, downloaded) AS range_end",
            "row_number() OVER (ORDER BY downloaded DESC, file_name DESC) AS precedence",
        )
    )


def _compute_current_seconds(spans: DataFrame) -> DataFrame:
    """Sum the seconds per month for which each extract is current.

    The current extract can only change at a span boundary.
    """
    boundaries = spans.selectExpr(
        "month_start", "explode(array(span_start, span_end)) AS instant"
    )
    intervals = boundaries.distinct().selectExpr(
        "*",
        "lead(instant) OVER (PARTITION BY month_start ORDER BY instant) - instant AS micros",
    )
    return (
        find_covering_spans(boundaries, spans, ["month_start"], "precedence")
        .join(intervals, ["month_start", "instant"])
        .groupBy("month_start", F.expr("preferred AS precedence"))
        .agg(F.expr(f"sum(micros) DIV {SECOND} AS seconds"))
    )
