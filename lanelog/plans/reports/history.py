"""Rebuild past event states from the feed, since the event table overwrites them."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelog.functions.times import literal
from lanelog.operators.categories import with_mapped_category
from lanelog.operators.latest import VERSION_ORDER, latest_per_key
from lanelog.operators.normalize import get_typed_records
from lanelog.sources.scratch import checkpointed
from lanelog.sources.table import Table

# A change in any of these columns creates a new version.
TRACKED = ("event_type", "facility", "creation", "close_time", "latitude", "longitude")

# Maximum rows per event that one task sorts. Also the maximum updates per day, at one per second.
MAX_EVENT_ROWS = 86_400

# Limit on the number of skewed event ids collected to the driver.
MAX_LISTED_EVENTS = 10_000

VERSION = (
    "event_id string, version_no int, valid_from timestamp_ntz, valid_to timestamp_ntz, "
    "event_type string, facility string, creation timestamp_ntz, close_time timestamp_ntz, "
    "latitude double, longitude double"
)

_UPDATE_KEY = ("event_id", "valid_from")


def get_history_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores the output of `build_version_history`."""
    return Table(spark, path, VERSION, ["event_id", "version_no"])


def build_version_history(records: DataFrame) -> DataFrame:
    """Build an SCD Type 2 history of each event, with version numbers and validity periods.

    Most events are windowed by event id after a single shuffle. Skewed events are windowed by event
    id and day, which takes more shuffles. Either way, no window partition exceeds `MAX_EVENT_ROWS`
    rows.
    """
    is_skewed = _is_skewed_event(records)
    non_skewed = _build_versions_by_event(_select_updates(records.where(~is_skewed)))
    return non_skewed.unionByName(
        _build_versions_by_day(_select_updates(records.where(is_skewed)))
    )


def _is_skewed_event(records: DataFrame) -> Column:
    """Return a predicate matching records whose event has more than `MAX_EVENT_ROWS` records.

    If there are too many such events to collect, every event is treated as skewed.
    """
    record_counts = records.where("id != ''").groupBy("id").count()
    skewed_rows = record_counts.where(F.col("count") > MAX_EVENT_ROWS).take(
        MAX_LISTED_EVENTS + 1
    )
    if len(skewed_rows) > MAX_LISTED_EVENTS:
        return F.lit(True)
    return F.col("id").isin([row["id"] for row in skewed_rows])


def _select_updates(records: DataFrame) -> DataFrame:
    return (
        get_typed_records(records)
        .where("open_time IS NOT NULL")
        .selectExpr(
            "event_id",
            "open_time AS valid_from",
            "record_no",
            f"struct({', '.join(TRACKED)}) AS state",
        )
    )


def _build_versions_by_event(updates: DataFrame) -> DataFrame:
    """Build versions with a single shuffle by event id, shared by deduplication and windowing."""
    latest = latest_per_key(updates.repartition("event_id"), _UPDATE_KEY, ["record_no"])
    return _detect_state_changes(latest, "event_id").selectExpr(
        "event_id",
        "change_no AS version_no",
        "valid_from",
        "next_change AS valid_to",
        "state.*",
    )


def _build_versions_by_day(updates: DataFrame) -> DataFrame:
    """Deduplicate map-side, build versions per day, then link days using one summary row each."""
    latest = latest_per_key(updates, _UPDATE_KEY, ["record_no"])
    with_day = latest.selectExpr("*", "date(valid_from) AS day")
    changes = checkpointed(_detect_state_changes(with_day, "event_id", "day"))
    return (
        changes.join(_compute_cross_day_context(changes), ["event_id", "day"])
        .where("change_no > carried_over")
        .selectExpr(
            "event_id",
            "int(earlier_versions + change_no - carried_over) AS version_no",
            "valid_from",
            "coalesce(next_change, next_after_day) AS valid_to",
            "state.*",
        )
    )


def _detect_state_changes(updates: DataFrame, *partition_cols: str) -> DataFrame:
    """Return each partition's state changes, with a sequence number and the next change time."""
    window = f"OVER (PARTITION BY {', '.join(partition_cols)} ORDER BY valid_from)"
    return (
        updates.selectExpr("*", f"state <=> lag(state) {window} AS repeats")
        .where("NOT repeats")
        .selectExpr(
            *partition_cols,
            "valid_from",
            "state",
            f"row_number() {window} AS change_no",
            f"lead(valid_from) {window} AS next_change",
        )
    )


def _compute_cross_day_context(changes: DataFrame) -> DataFrame:
    """Compute the prior version count and the next change on a later day, per event and day.

    `carried_over` is 1 if the day's first state equals the last state before that day.
    """
    window = "PARTITION BY event_id ORDER BY day"
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return (
        changes.groupBy("event_id", "day")
        .agg(
            F.expr("count(1) AS changes"),
            F.expr(
                "min_by(struct(state, valid_from, next_change), change_no) AS opening"
            ),
            F.expr("max_by(state, change_no) AS closing_state"),
        )
        .selectExpr("*", f"lag(closing_state) OVER ({window}) AS state_before")
        .selectExpr("*", "int(opening.state <=> state_before) AS carried_over")
        .selectExpr(
            "event_id",
            "day",
            "carried_over",
            f"nvl(sum(changes - carried_over) OVER ({window} {frame}), 0) AS earlier_versions",
            "min(IF(carried_over = 1, opening.next_change, opening.valid_from)) "
            f"OVER ({window} DESC {frame}) AS next_after_day",
        )
    )


def get_events_as_of(
    records: DataFrame, categories: DataFrame, as_of: datetime
) -> DataFrame:
    """Snapshot events from records fetched by `as_of`, with a revision flag and final close time."""
    rank = f"struct({', '.join(VERSION_ORDER)})"
    is_known = f"fetched_at <= {literal(as_of)}"
    columns = ("record_no", "event_type", "creation", "open_time", "close_time")
    events = (
        get_typed_records(records)
        .groupBy("event_id")
        .agg(
            F.expr(
                f"max_by(struct({', '.join(columns)}), IF({is_known}, {rank}, NULL)) AS shown"
            ),
            F.expr(f"max(IF({is_known}, NULL, open_time)) AS later_update"),
            F.expr(f"max_by(close_time, {rank}) AS final_close_time"),
        )
        .where("shown IS NOT NULL")
        .select("event_id", "shown.*", "later_update", "final_close_time")
    )
    return with_mapped_category(events, categories).selectExpr(
        "event_id",
        *columns,
        "event_category",
        "coalesce(later_update > open_time, later_update IS NOT NULL) AS revised_later",
        "final_close_time",
    )
