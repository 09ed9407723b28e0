"""Event counts aggregated by time and location."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.events import IS_ACCIDENT, IS_CONSTRUCTION
from lanelog.functions.geo import length_m
from lanelog.functions.times import truncate_to_month
from lanelog.operators.joins import join_lookup
from lanelog.operators.segments import deduplicate_by_tmc
from lanelog.schemas import CATEGORIES

_CATEGORY_COUNT_EXPRS = (
    "count(1) AS events",
    f"count_if({IS_ACCIDENT}) AS accidents",
    f"count_if({IS_CONSTRUCTION}) AS constructions",
)


def count_events_by_month(events: DataFrame) -> DataFrame:
    """Count events per creation year and month, broken down by category."""
    return (
        events.groupBy(
            F.expr("year(creation) AS year"), F.expr("month(creation) AS month")
        )
        .agg(
            *map(
                F.expr,
                [
                    *_CATEGORY_COUNT_EXPRS,
                    "count_if(event_category = 'other') AS other_events",
                ],
            )
        )
        .selectExpr(
            "*", "events - accidents - constructions - other_events AS unclassified"
        )
    )


def count_events_by_segment_and_month(
    events: DataFrame, valid_segments: DataFrame
) -> DataFrame:
    """Count events per segment and month, adding road name, length and accidents per kilometre."""
    segment_details = valid_segments.selectExpr(
        "tmc", "segment_id", "road_name", f"{length_m('polylines')} / 1000 AS length_km"
    )
    return (
        events.where("tmc IS NOT NULL AND creation IS NOT NULL")
        .groupBy("tmc", F.expr(f"{truncate_to_month('creation')} AS month_start"))
        .agg(*map(F.expr, _CATEGORY_COUNT_EXPRS))
        .join(deduplicate_by_tmc(segment_details).drop("segment_id"), "tmc", "left")
        .selectExpr("*", "try_divide(accidents, length_km) AS accidents_per_km")
    )


def rank_segments_by_county(events: DataFrame, places: int = 5) -> DataFrame:
    """Return each county's top segments by accident count, with their share of the county total.

    Spark applies the rank limit within each task before the shuffle, so each task shuffles only a
    few rows per county, even for counties with many segments.
    """
    county_keys = ["state", "county"]
    segment_counts = (
        events.where(f"{IS_ACCIDENT} AND tmc IS NOT NULL AND from_count IS NOT NULL")
        .groupBy("state", F.expr("from_count AS county"), "tmc")
        .agg(F.expr("count(1) AS accidents"))
    )
    top_segments = segment_counts.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY state, county ORDER BY accidents DESC, tmc) AS place",
    ).where(f"place <= {places}")
    county_totals = segment_counts.groupBy(*county_keys).agg(
        F.expr("sum(accidents) AS county_accidents")
    )
    return join_lookup(top_segments, county_totals, county_keys).selectExpr(
        *county_keys,
        "place",
        "tmc",
        "accidents",
        "accidents / county_accidents AS county_share",
    )


def count_starts_by_weekday_and_hour(events: DataFrame) -> DataFrame:
    """Count event starts by category, weekday (Monday = 1) and hour, including zero counts."""
    hours_per_week = 7 * 24
    zero_counts = events.sparkSession.range(
        len(CATEGORIES) * hours_per_week, numPartitions=1
    ).selectExpr(
        f"array{CATEGORIES}[id DIV {hours_per_week}] AS event_category",
        f"int(id % {hours_per_week} DIV 24) + 1 AS weekday",
        "int(id % 24) AS hour",
        "0L AS events",
    )
    hourly_counts = (
        events.where(f"creation IS NOT NULL AND event_category IN {CATEGORIES}")
        .selectExpr("event_category", "date(creation) AS day", "hour(creation) AS hour")
        .groupBy("event_category", "day", "hour")
        .agg(F.expr("count(1) AS events"))
        .selectExpr("event_category", "weekday(day) + 1 AS weekday", "hour", "events")
    )
    return (
        hourly_counts.unionByName(zero_counts)
        .groupBy("event_category", "weekday", "hour")
        .agg(F.expr("sum(events) AS events"), F.expr("count_if(events > 0) AS days"))
        .selectExpr(
            "*",
            "try_divide(events, sum(events) OVER (PARTITION BY event_category)) AS share",
        )
    )
