"""Normalize raw feed records to the event table schema."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions import times
from lanelog.functions.geo import make_point
from lanelog.functions.records import faults, is_missing, is_well_formed, cast_field
from lanelog.operators.categories import with_mapped_category
from lanelog.operators.latest import VERSION_ORDER, latest_per_key
from lanelog.schemas import (
    EVENT_COLUMNS,
    FEED_COLUMNS,
    FIELDS,
    LANDED_COLUMNS,
    TYPED_COLUMNS,
)

# Default state filter for loads.
HOME_STATE = "NY"

# A feed record is assigned to a load by its start time. If that cannot be parsed, fall back to the
# fetch time so that an invalid record is still picked up and quarantined by a load.
LOAD_TIME = f"coalesce({times.time_or_null('start_date_time')}, fetched_at)"


def filter_by_state(records: DataFrame, state: str | None) -> DataFrame:
    """Return the records that match `state` exactly, or all records if it is None."""
    return records if state is None else records.where(F.col("state") == state)


def with_load_month(records: DataFrame) -> DataFrame:
    """Add the partition column `load_month`, the month of `LOAD_TIME`, if it is missing."""
    if "load_month" in records.columns:
        return records
    return records.selectExpr(
        "*", f"{times.truncate_to_month(LOAD_TIME)} AS load_month"
    )


def filter_by_load_range(
    records: DataFrame, start: datetime, end: datetime
) -> DataFrame:
    """Return the feed records that a load from `start` through `end` must store or quarantine.

    If the landing folder is partitioned by `load_month`, months outside the range are pruned.
    Otherwise, predicate pushdown lets the scan skip row groups based on their statistics.
    """
    if "load_month" in records.columns:
        partition_filter = F.col("load_month").between(
            start.date().replace(day=1), end.date()
        )
        records = records.where(partition_filter)
    between = f"BETWEEN {times.literal(start)} AND {times.literal(end)}"
    start_filter = f"start_date_time BETWEEN '{start}' AND '{end}'"
    prefiltered = records.where(
        f"{start_filter} OR {start_filter.replace('-', '/')} OR fetched_at {between}"
    )
    in_range = prefiltered.where(f"{LOAD_TIME} {between}")
    return in_range.where(f"start_date_time != '' OR NOT {is_well_formed()}")


def with_validation_errors(records: DataFrame) -> DataFrame:
    """Add `faults`, an array of each record's validation errors."""
    return records.selectExpr("*", f"{faults()} AS faults")


def get_invalid_records(records: DataFrame) -> DataFrame:
    """Return the records that fail validation."""
    return records.where(f"NOT {is_well_formed()}")


def cast_feed_columns(records: DataFrame) -> DataFrame:
    """Cast and rename feed columns to the storage schema, assuming the records are valid."""
    passthrough_columns = [name for name in records.columns if name not in FEED_COLUMNS]
    return records.selectExpr(
        *passthrough_columns,
        *(f"{cast_field(field)} AS {field.column}" for field in FIELDS),
    )


def get_typed_records(records: DataFrame) -> DataFrame:
    """Return the valid records cast to the storage schema; other columns pass through."""
    return cast_feed_columns(records.where(is_well_formed()))


def validate_records(records: DataFrame) -> DataFrame:
    """Cast all records, preserving the raw fields of invalid ones in a `rejected` struct."""
    rejected_expr = (
        f"IF({is_well_formed()}, NULL, struct({', '.join(LANDED_COLUMNS)})) AS rejected"
    )
    return cast_feed_columns(records.selectExpr("*", rejected_expr))


def get_latest_versions(records: DataFrame) -> DataFrame:
    """Return the latest valid feed record for each event, cast to the storage schema."""
    versions = get_typed_records(records).select("record_no", *TYPED_COLUMNS)
    return latest_per_key(versions, ["event_id"], VERSION_ORDER).drop("record_no")


def validate_and_deduplicate(
    records: DataFrame, extra_keys: Sequence[str] = (), first_by: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate like `get_latest_versions`, capturing invalid records in the same pass.

    Materialize the result, then split it with `split_valid_and_rejected`. `copies` counts a row's
    source records and `untyped` counts those without an event type. `extra_keys` extends the
    deduplication key, and the `first_by` columns take precedence over recency in the ordering.
    """
    flagged = records.selectExpr(
        *LANDED_COLUMNS,
        *extra_keys,
        f"IF({is_well_formed()}, NULL, record_no) AS faulty_no",
    )
    deduplicated = latest_per_key(
        flagged,
        ["id", "faulty_no", *extra_keys],
        [*first_by, times.to_sortable_time_text("last_update"), "record_no"],
        ["count(1) AS copies", f"count_if({is_missing('event_type')}) AS untyped"],
    )
    rejected_expr = (
        f"IF(faulty_no IS NULL, NULL, struct({', '.join(LANDED_COLUMNS)})) AS rejected"
    )
    return cast_feed_columns(deduplicated.selectExpr("*", rejected_expr))


def split_valid_and_rejected(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split into valid typed rows and raw rejected records with their `copies` and `faults`."""
    valid = validated.where("faulty_no IS NULL").drop(
        "faulty_no", "rejected", "untyped"
    )
    rejected = validated.where("faulty_no IS NOT NULL").select("rejected.*", "copies")
    return valid, with_validation_errors(rejected)


def with_point(typed_records: DataFrame) -> DataFrame:
    """Add `point_geom`, leaving the reported coordinates unchanged."""
    return typed_records.withColumn(
        "point_geom", F.expr(make_point("longitude", "latitude"))
    )


def to_event_rows(typed_records: DataFrame, categories: DataFrame) -> DataFrame:
    """Convert typed records to event rows by adding the mapped category, point and a null `tmc`."""
    enriched = with_point(with_mapped_category(typed_records, categories))
    return enriched.selectExpr("*", "CAST(NULL AS string) AS tmc")


def flatten_point(events: DataFrame, *leading_columns: str) -> DataFrame:
    """Flatten `point_geom` to `point_lon` and `point_lat`, for tools without struct support."""
    columns_before_point = EVENT_COLUMNS[: EVENT_COLUMNS.index("point_geom")]
    return events.selectExpr(
        *leading_columns,
        *columns_before_point,
        "point_geom.lon AS point_lon",
        "point_geom.lat AS point_lat",
        "tmc",
    )
