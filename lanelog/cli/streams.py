"""Commands to stream the landing folder. Without `--every` they process the backlog and exit."""

from pyspark.sql import SparkSession

from lanelog.operators.normalize import HOME_STATE
from lanelog.sources.category_map import read_category_map
from lanelog.sources.landing import stream_feed
from lanelog.sources.table import Table, event_table
from lanelog.streaming import loads, monitors

# View name -> (table factory, streaming job, whether the job needs the category map).
VIEWS = {
    "accident-slots": (
        monitors.accident_slot_table,
        monitors.collect_accident_reports,
        True,
    ),
    "hourly-counts": (monitors.hourly_count_table, monitors.count_hourly, True),
    "lifecycle": (monitors.lifecycle_table, monitors.track_lifecycle, False),
    "versions": (loads.version_table, loads.keep_distinct_versions, False),
    "work-zone-alerts": (monitors.alert_table, monitors.alert_on_work_zones, True),
}


def stream(
    spark: SparkSession,
    feed: str,
    events: str,
    categories: str,
    state: str | None = HOME_STATE,
    every: str | None = None,
) -> dict:
    """Upsert records landed since the last run, either once or on a trigger interval."""
    table = event_table(spark, events)
    category_map = read_category_map(spark, categories)
    loads.upsert_polls(
        stream_feed(spark, feed), table, category_map, state, every
    ).awaitTermination()
    return _get_stream_progress(table)


def monitor(
    spark: SparkSession,
    view: str,
    feed: str,
    categories: str,
    output: str,
    every: str | None = None,
) -> dict:
    """Maintain a streaming view of the feed, such as hourly counts or alerts, in its own table."""
    table_factory, start_query, needs_category_map = VIEWS[view]
    table = table_factory(spark, output)
    extra_args = [read_category_map(spark, categories)] if needs_category_map else []
    start_query(
        stream_feed(spark, feed), table, *extra_args, every=every
    ).awaitTermination()
    return _get_stream_progress(table)


def _get_stream_progress(table: Table) -> dict:
    return {"version": table.head.version, "last_batch": table.head.last_batch}
