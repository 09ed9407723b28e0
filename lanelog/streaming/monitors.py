"""Live views of the feed. Each function that takes a stream returns the query that it started."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanelog import schemas
from lanelog.functions import times
from lanelog.functions.events import IS_ACCIDENT, IS_CONSTRUCTION
from lanelog.operators.categories import with_mapped_category
from lanelog.operators.joins import anti_join_stored
from lanelog.operators.latest import VERSION_ORDER
from lanelog.operators.normalize import get_typed_records, with_point
from lanelog.operators.proximity import join_nearby_spans
from lanelog.sources.scratch import staged
from lanelog.sources.table import Table
from lanelog.streaming.runner import (
    merge_aggregates,
    start_upsert_stream,
    deduplicate_stream,
)

LATE_AFTER = times.DAY
EPISODE_GAP = 30 * times.MINUTE
ALERT_RADIUS_M = 200


def hourly_count_table(spark: SparkSession, path: str) -> Table:
    """Open the table of total, closing and late update counts per issue hour and category."""
    schema = (
        "hour_start timestamp_ntz, event_category string, updates bigint, closings bigint, "
        "late_updates bigint"
    )
    return Table(spark, path, schema, ["hour_start", "event_category"])


def count_hourly(
    records: DataFrame, table: Table, categories: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Count each record once, in the hour it was issued; late records update that hour's row."""
    timestamped = get_typed_records(records).where("open_time IS NOT NULL")
    updates = with_mapped_category(timestamped, categories).selectExpr(
        "record_no",
        f"{times.truncate_to_hour('open_time')} AS hour_start",
        "event_category",
        "1L AS updates",
        "bigint(close_time IS NOT NULL) AS closings",
        f"bigint({times.micros_between('open_time', 'fetched_at')} > {LATE_AFTER}) AS late_updates",
    )
    agg_exprs = [
        f"sum({name}) AS {name}" for name in ("updates", "closings", "late_updates")
    ]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_aggregates(table, batch, agg_exprs, batch_id)

    return start_upsert_stream(deduplicate_stream(updates), table, write_batch, every)


def lifecycle_table(spark: SparkSession, path: str) -> Table:
    """Open the table of each event's status (open, closed or reopened) and when it was seen."""
    schema = (
        "event_id string, status string, close_time timestamp_ntz, first_seen timestamp_ntz, "
        "last_seen timestamp_ntz, first_closed_seen timestamp_ntz"
    )
    return Table(spark, path, schema, ["event_id"])


def track_lifecycle(
    records: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Keep each event's status up to date, using a small, fixed amount of state per event."""
    statuses = (
        get_typed_records(records)
        .groupBy("event_id")
        .agg(
            F.expr(
                f"max_by(close_time, struct({', '.join(VERSION_ORDER)})) AS close_time"
            ),
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
            F.expr(
                "min(IF(close_time IS NULL, NULL, fetched_at)) AS first_closed_seen"
            ),
        )
        .selectExpr(
            "*",
            "CASE WHEN close_time IS NOT NULL THEN 'closed' "
            "WHEN first_closed_seen IS NOT NULL THEN 'reopened' ELSE 'open' END AS status",
        )
    )
    return start_upsert_stream(statuses, table, table.upsert, every)


def accident_slot_table(spark: SparkSession, path: str) -> Table:
    """Open the table of accident report counts per road and time slot of length `EPISODE_GAP`.

    `sessionize_reports` groups its rows into episodes.
    """
    schema = (
        "facility string, slot bigint, first_start timestamp_ntz, last_start timestamp_ntz, "
        "reports bigint"
    )
    return Table(spark, path, schema, ["facility", "slot"])


def collect_accident_reports(
    records: DataFrame, slots: Table, categories: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Aggregate distinct accident reports by road and time slot.

    Reports in one slot always belong to one episode, so a late report updates a single row, even
    when it merges two episodes.
    """
    valid = get_typed_records(records).where(
        "facility IS NOT NULL AND creation IS NOT NULL"
    )
    reports = with_mapped_category(valid, categories).where(IS_ACCIDENT)
    agg_exprs = [
        "min(first_start) AS first_start",
        "max(last_start) AS last_start",
        "sum(reports) AS reports",
    ]

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        slot_rows = batch.selectExpr(
            "facility",
            f"{times.slot_index(times.to_micros('creation'), EPISODE_GAP)} AS slot",
            "creation AS first_start",
            "creation AS last_start",
            "1L AS reports",
        )
        merge_aggregates(slots, slot_rows, agg_exprs, batch_id)

    distinct_reports = deduplicate_stream(
        reports.select("facility", "event_id", "creation")
    )
    return start_upsert_stream(distinct_reports, slots, write_batch, every)


def sessionize_reports(slots: DataFrame) -> DataFrame:
    """Sessionize each road's reports into episodes, splitting at gaps longer than `EPISODE_GAP`.

    A road has at most 48 slots a day, however many reports it gets.
    """
    over_clause = "OVER (PARTITION BY facility ORDER BY slot)"
    gap = times.micros_between(f"lag(last_start) {over_clause}", "first_start")
    return (
        slots.selectExpr("*", f"{gap} > {EPISODE_GAP} AS after_pause")
        .selectExpr("*", f"count_if(after_pause) {over_clause} AS episode")
        .groupBy("facility", "episode")
        .agg(
            F.expr("min(first_start) AS first_start"),
            F.expr("max(last_start) AS last_start"),
            F.expr("sum(reports) AS reports"),
        )
        .drop("episode")
    )


def alert_table(spark: SparkSession, path: str) -> Table:
    """Open the table of distinct pairs of an accident and a work zone that it occurred in."""
    return Table(
        spark, path, "accident_id string, zone_id string", ["accident_id", "zone_id"]
    )


def alert_on_work_zones(
    records: DataFrame, alerts: Table, categories: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Raise an alert for an accident near construction that any version shows as active.

    Either side of the join may arrive first, so both are kept in a state table. A batch's new
    accidents are joined to all zones, and its new zones to previously seen accidents.
    """
    state_table = Table(
        alerts.spark,
        alerts.folder / "seen",
        f"event_id string, is_zone boolean, begins bigint, ends bigint, point {schemas.POINT}",
        ["event_id", "is_zone", "begins", "ends", "point"],
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(batch.distinct(), alerts.spark) as staged_batch:
            min_start, max_end = staged_batch.selectExpr(
                "nvl(min(begins), 0)", "nvl(max(ends), 0)"
            ).first()
            stored_reports = state_table.read().where(
                f"ends >= {min_start} AND begins <= {max_end}"
            )
            new_reports = anti_join_stored(
                staged_batch, stored_reports, state_table.key
            )
            matches = _match_accidents_to_zones(
                new_reports, new_reports.unionByName(stored_reports)
            )
            if state_table.head.version:
                matches = matches.union(
                    _match_accidents_to_zones(stored_reports, new_reports)
                )
            with staged(matches.distinct()) as batch_alerts:
                alerts.upsert(
                    anti_join_stored(batch_alerts, alerts.read(), alerts.key), batch_id
                )
            state_table.upsert(new_reports, batch_id)

    reports = (
        with_mapped_category(with_point(get_typed_records(records)), categories)
        .where("creation IS NOT NULL AND point_geom IS NOT NULL")
        .where(f"{IS_ACCIDENT} OR ({IS_CONSTRUCTION} AND close_time > creation)")
        .selectExpr(
            "event_id",
            f"{IS_CONSTRUCTION} AS is_zone",
            f"{times.to_micros('creation')} AS begins",
            f"{times.to_micros(f'IF({IS_CONSTRUCTION}, close_time, creation)')} AS ends",
            "point_geom AS point",
        )
    )
    return start_upsert_stream(reports, state_table, write_batch, every)


def _match_accidents_to_zones(
    accident_source: DataFrame, zone_source: DataFrame
) -> DataFrame:
    accidents = accident_source.where("NOT is_zone").selectExpr(
        "event_id AS accident_id", "begins AS instant", "point"
    )
    zones = (
        zone_source.where("is_zone")
        .groupBy("event_id", "point", "begins")
        .agg(F.max("ends"))
        .toDF("zone_id", "span_point", "span_start", "span_end")
    )
    matches = join_nearby_spans(accidents, zones, ALERT_RADIUS_M)
    return matches.where("accident_id != zone_id").select("accident_id", "zone_id")
