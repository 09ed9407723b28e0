"""Data quality checks for polled feed records."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.records import is_malformed, is_missing, is_well_formed
from lanelog.functions.times import literal, truncate_to_month
from lanelog.operators.categories import with_category_lookup
from lanelog.operators.latest import VERSION_ORDER, latest_per_key
from lanelog.operators.normalize import get_typed_records, with_point
from lanelog.operators.upsert import filter_newer_than_stored
from lanelog.schemas import FEED_COLUMNS, FIELDS, NUMBER, TIME


def compute_poll_metrics(records: DataFrame) -> DataFrame:
    """Count records, events and new events per poll, and flag polls that would fail a strict load.

    Grouping sets aggregate by poll and by event in a single scan of the feed. Each event counts as
    new in the first poll that returned it.
    """
    per_event_and_poll = (
        records.groupBy(
            "record_no",
            F.expr("fetched_at AS poll"),
            F.expr(f"IF({is_well_formed()}, id, NULL) AS event_id"),
            F.expr(f"{is_missing('event_type')} AS is_untyped"),
        )
        .agg(F.expr("count(1) AS copies"))
        .groupBy("poll", "event_id")
        .agg(
            F.expr("sum(copies) AS records"),
            F.expr("count(1) AS distinct_records"),
            F.expr("count_if(event_id IS NULL) AS bad_records"),
            F.expr("count_if(event_id IS NOT NULL AND is_untyped) AS untyped"),
        )
        .selectExpr("*", "int(event_id IS NOT NULL) AS events", "poll AS fetched_at")
    )
    count_columns = ("records", "distinct_records", "bad_records", "untyped", "events")
    return (
        per_event_and_poll.groupingSets([["poll"], ["event_id"]], "poll", "event_id")
        .agg(
            F.expr("min(fetched_at) AS fetched_at"),
            *(F.expr(f"sum({c}) AS {c}") for c in count_columns),
        )
        .groupBy("fetched_at")
        .agg(
            *(
                F.expr(f"sum(IF(poll IS NULL, 0, {name})) AS {name}")
                for name in count_columns
            ),
            F.expr("count(event_id) AS new_events"),
        )
        .selectExpr("*", "bad_records + untyped > 0 AS would_abort")
    )


def profile_fields(records: DataFrame) -> DataFrame:
    """Count missing, padded, malformed and distinct values per ingestion month and field.

    Values are counted first, so each check runs once per distinct value rather than once per row.
    """
    malformed_condition = " OR ".join(
        f"(field IN {tuple(field.feed for field in FIELDS if field.kind == kind)} "
        f"AND {is_malformed('value', kind)})"
        for kind in (TIME, NUMBER)
    )
    checks = {
        "null_values": "value IS NULL",
        "empty_values": "value = ''",
        "padded": "startswith(value, ' ') OR endswith(value, ' ')",
        "malformed": malformed_condition,
    }
    return (
        records.selectExpr(
            f"{truncate_to_month('fetched_at')} AS month_start", *FEED_COLUMNS
        )
        .unpivot("month_start", list(FEED_COLUMNS), "field", "value")
        .groupBy("month_start", "field", "value")
        .agg(F.expr("count(1) AS copies"))
        .groupBy("month_start", "field")
        .agg(
            F.expr("sum(copies) AS records"),
            *(
                F.expr(f"sum(IF({condition}, copies, 0)) AS {name}")
                for name, condition in checks.items()
            ),
            F.expr("count_if(value != '') AS distinct_values"),
            F.expr("max(char_length(value)) AS max_length"),
        )
    )


def find_coordinate_issues(records: DataFrame) -> DataFrame:
    """Return well-formed records with suspect coordinates, along with their derived points."""
    flagged_records = with_point(get_typed_records(records)).selectExpr(
        "record_no",
        "event_id",
        """CASE WHEN (longitude IS NULL) != (latitude IS NULL) THEN 'incomplete'
                WHEN longitude = 0 AND latitude = 0 THEN 'zero'
                WHEN abs(latitude) > 90 THEN 'latitude_range'
                WHEN abs(longitude) > 180 THEN 'longitude_range' END AS issue""",
        "longitude",
        "latitude",
        "point_geom.lon AS point_lon",
        "point_geom.lat AS point_lat",
    )
    return flagged_records.where("issue IS NOT NULL").distinct()


def find_unmapped_types(records: DataFrame, categories: DataFrame) -> DataFrame:
    """Return unmapped event types and any mapping entry that matches ignoring case and padding."""
    normalized_lookup = categories.groupBy(
        F.expr("trim(lower(event_type)) AS loose_key")
    ).agg(F.expr("max(entry_no) AS near_entry_no"))
    return (
        with_category_lookup(
            records.where(f"event_type != '' AND {is_well_formed()}"), categories
        )
        .where("mapped IS NULL")
        .selectExpr("lower(event_type) AS type_key", "record_no", "id", "fetched_at")
        .distinct()
        .groupBy("type_key")
        .agg(
            F.expr("count(1) AS records"),
            F.expr("count(DISTINCT id) AS events"),
            F.expr("min(fetched_at) AS first_seen"),
            F.expr("max(fetched_at) AS last_seen"),
        )
        .join(normalized_lookup, F.expr("trim(type_key) = loose_key"), "left")
        .drop("loose_key")
    )


def find_late_updates(
    records: DataFrame, events: DataFrame, watermark: datetime | None
) -> DataFrame:
    """Return events whose latest record is not stored and starts before the high-water mark.

    Incremental loads filter by start time, so these updates require a reload of `reload_month`.
    """
    versions = get_typed_records(records).select(
        "event_id", "record_no", "creation", "open_time", "close_time"
    )
    latest_versions = latest_per_key(versions, ["event_id"], VERSION_ORDER)
    before_watermark = latest_versions.where(
        f"creation < {literal(watermark)}" if watermark else "false"
    )
    return filter_newer_than_stored(before_watermark, events).selectExpr(
        "event_id",
        "IF(is_stored, 'stale', 'never_loaded') AS reason",
        f"{truncate_to_month('creation')} AS reload_month",
        "stored_update",
        "open_time AS feed_update",
        "close_time IS NOT NULL AND stored_close IS NULL AS closes_event",
    )
