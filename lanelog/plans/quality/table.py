"""Freshness, completeness and consistency checks for the event table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions import times
from lanelog.operators.categories import majority_category_by_type, with_mapped_category
from lanelog.operators.marks import high_water_mark
from lanelog.operators.requests import split_into_month_windows
from lanelog.sources.scratch import checkpointed

# Months below this fraction of the median monthly event count are flagged as low volume.
LOW_VOLUME_RATIO = 0.25


def describe_high_water_marks(events: DataFrame) -> DataFrame:
    """Return one row of high-water marks for the next load and extract, formatted per service."""
    watermark = high_water_mark(events)
    is_at_watermark = (
        f"creation >= {times.literal(watermark)}" if watermark else "false"
    )
    return events.selectExpr(
        f"{times.format_slashed_time('max(creation)')} AS load_mark",
        f"{times.format_dashed_time('max(creation)')} AS extract_mark",
        f"{times.format_slashed_time('max(open_time)')} AS update_mark",
        "count(1) AS events",
        f"count_if({is_at_watermark}) AS events_at_mark",
    )


def flag_low_volume_months(events: DataFrame) -> DataFrame:
    """Count events and empty days for every month in the table's date range.

    Low-volume months are flagged and include reload bounds.
    """
    monthly_counts = checkpointed(
        events.where("creation IS NOT NULL")
        .groupBy(F.expr(f"{times.truncate_to_month('creation')} AS month_start"))
        .agg(
            F.expr("count(1) AS events"),
            F.expr("bit_count(bit_or(shiftleft(1L, day(creation)))) AS busy_days"),
        )
    )
    date_range = monthly_counts.selectExpr(
        f"{times.first_second_of_month('min(month_start)')} AS range_start",
        f"{times.last_second_of_month('max(month_start)')} AS range_end",
    )
    months = (
        split_into_month_windows(date_range)
        .join(monthly_counts, "month_start", "left")
        .fillna(0)
    )
    return (
        months.withColumn("median_events", months.agg(F.median("events")).scalar())
        .selectExpr(
            "*",
            f"events = 0 OR events < {LOW_VOLUME_RATIO}D * median_events AS is_thin",
        )
        .selectExpr(
            "month_start",
            "events",
            "day(last_day(month_start)) - busy_days AS empty_days",
            "median_events",
            "is_thin",
            f"IF(is_thin, {times.format_slashed_time('window_start')}, NULL) AS reload_start",
            f"IF(is_thin, {times.format_slashed_time('window_end')}, NULL) AS reload_end",
        )
    )


def compare_category_mappings(events: DataFrame, categories: DataFrame) -> DataFrame:
    """Compare each event type's most frequent stored category with its mapped category.

    A mismatch means that file loads and feed loads categorize the type differently.
    """
    categories_by_type = with_mapped_category(
        majority_category_by_type(events), categories, "mapped_category"
    )
    return categories_by_type.selectExpr(
        "*", "history_category = mapped_category AS agrees"
    )
