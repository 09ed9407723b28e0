"""Commands to load and maintain the event table and the road map."""

from datetime import date, datetime

from pyspark.sql import SparkSession

from lanelog import schemas
from lanelog.operators.geodesic import GeodesicMatcher
from lanelog.operators.matching import MetreMatcher, RoadMatcher
from lanelog.operators.normalize import HOME_STATE, filter_by_state
from lanelog.plans.loads import feed as feed_loads
from lanelog.plans.loads import files as file_loads
from lanelog.plans.loads.backfill import Backfill
from lanelog.plans.loads.consolidate import (
    RAW_TABLES,
    ConsolidationReport,
    union_raw_sources,
    merge_sources,
)
from lanelog.plans.loads.poll import fetch_and_load, poll_service
from lanelog.plans.loads.recategorize import recategorize as apply_category_map
from lanelog.plans.roads.assignment import assign_pending
from lanelog.plans.roads.road_map import apply_edition, load_road_map
from lanelog.sources.category_map import read_category_map
from lanelog.sources.dataset import Dataset
from lanelog.sources.dumps import DUMP_SUFFIXES, read_road_dump
from lanelog.sources.landing import read_feed
from lanelog.sources.quarantine import quarantine_records
from lanelog.sources.road_index import load_road_index
from lanelog.sources.service import ServiceClient, http_transport
from lanelog.sources.table import event_table, road_table

_OTHER_RULES = {"metres": MetreMatcher, "geodesic": GeodesicMatcher}


def _build_matcher(
    spark: SparkSession, roads: str | None, rule: str = "degrees"
) -> RoadMatcher | None:
    if not roads:
        return None
    table = road_table(spark, roads).require()
    return (
        _OTHER_RULES[rule](table.read())
        if rule in _OTHER_RULES
        else load_road_index(table)
    )


def poll(
    spark: SparkSession,
    url: str,
    feed: str,
    events: str,
    start: datetime | None = None,
    end: datetime | None = None,
    state: str | None = HOME_STATE,
    connections: int = ServiceClient.connections,
    window_hours: int | None = None,
) -> dict:
    """Land records from the live service, by default from the high-water mark to now."""
    bounds = feed_loads.resolve_load_bounds(event_table(spark, events), start, end)
    client = ServiceClient(http_transport(url), connections, window_hours=window_hours)
    return {"landed": poll_service(spark, client, feed, *bounds, state)}


def fetch_load(
    spark: SparkSession,
    url: str,
    feed: str,
    events: str,
    categories: str,
    roads: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    state: str | None = HOME_STATE,
    strict: bool = False,
    connections: int = ServiceClient.connections,
    window_hours: int | None = None,
) -> feed_loads.LoadReport:
    """Poll and load the same time range, by default from the high-water mark to now."""
    client = ServiceClient(http_transport(url), connections, window_hours=window_hours)
    table = event_table(spark, events)
    category_map = read_category_map(spark, categories)
    matcher = _build_matcher(spark, roads)
    return fetch_and_load(
        client, feed, table, category_map, matcher, start, end, state, strict
    )


def load(
    spark: SparkSession,
    feed: str,
    events: str,
    categories: str,
    roads: str | None = None,
    start: datetime | None = None,
    end: datetime | None = None,
    state: str | None = HOME_STATE,
    strict: bool = False,
) -> feed_loads.LoadReport:
    """Upsert records from the high-water mark to now, and assign road segments."""
    feed_df = read_feed(spark, feed)
    table = event_table(spark, events)
    category_map = read_category_map(spark, categories)
    matcher = _build_matcher(spark, roads)
    return feed_loads.incremental_load(
        feed_df, table, category_map, matcher, start, end, state, strict
    )


def load_late(
    spark: SparkSession,
    feed: str,
    events: str,
    categories: str,
    roads: str | None = None,
    state: str | None = HOME_STATE,
) -> dict:
    """Upsert late updates to events that start before the high-water mark, which `load` skips."""
    feed_df = filter_by_state(read_feed(spark, feed), state)
    table = event_table(spark, events)
    category_map = read_category_map(spark, categories)
    matcher = _build_matcher(spark, roads)
    return {
        "written": feed_loads.load_late_updates(
            feed_df, table, category_map, matcher
        ).count()
    }


def rebuild(
    spark: SparkSession,
    feed: str,
    events: str,
    categories: str,
    roads: str | None = None,
    strict: bool = False,
) -> feed_loads.LoadReport:
    """Overwrite the event table with the latest version of every landed event."""
    feed_df = read_feed(spark, feed)
    table = event_table(spark, events)
    category_map = read_category_map(spark, categories)
    matcher = _build_matcher(spark, roads)
    return feed_loads.load_records(
        feed_df, table, category_map, matcher, strict, rebuild=True
    )


def backfill(
    spark: SparkSession,
    name: str,
    months: list[date],
    feed: str,
    events: str,
    categories: str,
    roads: str | None = None,
    state: str | None = HOME_STATE,
    strict: bool = False,
) -> list[dict]:
    """Backfill full calendar months. Rerun with the same name to resume."""
    feed_df = read_feed(spark, feed)
    table = event_table(spark, events)
    category_map = read_category_map(spark, categories)
    matcher = _build_matcher(spark, roads)
    ledger_df = Backfill(
        name, feed_df, table, category_map, matcher, state, strict
    ).run(months)
    return [
        row.asDict() for row in ledger_df.orderBy("run_no", "month_start").collect()
    ]


def load_files(
    spark: SparkSession, source: str, events: str, strict: bool = False
) -> file_loads.FileLoadReport:
    """Upsert saved live service responses, looking up categories in the existing events."""
    return file_loads.load_list_files(source, event_table(spark, events), strict)


def load_extracts(
    spark: SparkSession, source: str, events: str, categories: str
) -> file_loads.FileLoadReport:
    """Upsert a folder of earlier extracts, keeping the latest download where they overlap."""
    category_map = read_category_map(spark, categories)
    return file_loads.load_extracts(source, event_table(spark, events), category_map)


def consolidate(
    spark: SparkSession, data: str, events: str, categories: str
) -> ConsolidationReport:
    """Upsert the latest version of each event across all raw sources in a data folder."""
    raw_df = union_raw_sources(*(Dataset(spark, data)[name] for name in RAW_TABLES))
    return merge_sources(
        raw_df, event_table(spark, events), read_category_map(spark, categories)
    )


def check_feed(
    spark: SparkSession, feed: str, output: str, strict: bool = False
) -> dict:
    """Quarantine malformed records from the landing folder without loading any data."""
    return {"rejected": quarantine_records(read_feed(spark, feed), output, strict)}


def assign(
    spark: SparkSession,
    events: str,
    roads: str,
    closed_since: datetime | None = None,
    rule: str = "degrees",
) -> dict:
    """Assign the nearest road segment to each closed event that has none."""
    matcher = _build_matcher(spark, roads, rule)
    return {
        "assigned": assign_pending(
            event_table(spark, events), matcher, closed_since
        ).count
    }


def recategorize(spark: SparkSession, events: str, categories: str) -> dict:
    """Apply an updated category map to all stored events."""
    category_map = read_category_map(spark, categories)
    return {
        "changed": apply_category_map(event_table(spark, events), category_map).count()
    }


def load_roads(spark: SparkSession, source: str, roads: str) -> dict:
    """Validate a road map from Parquet or a SQL dump, and store it for matching."""
    if source.endswith(DUMP_SUFFIXES):
        segments_df = read_road_dump(spark, source)
    else:
        segments_df = spark.read.schema(schemas.ROAD_SEGMENT).parquet(source)
    status_df = load_road_map(segments_df, road_table(spark, roads))
    return dict(status_df.groupBy("status").count().collect())


def revise_roads(spark: SparkSession, source: str, roads: str, events: str) -> dict:
    """Merge revisions into the road map and rematch the events on revised segments."""
    revisions_df = spark.read.schema(schemas.ROAD_REVISION).parquet(source)
    road_map = road_table(spark, roads).require()
    rematched_df = apply_edition(revisions_df, road_map, event_table(spark, events))
    return {"edition": road_map.head.version, "rematched": rematched_df.count()}
