"""Record and table schemas, declared in one place to avoid schema inference."""

from typing import NamedTuple

TEXT = "string"
TIME = "timestamp_ntz"
NUMBER = "double"


class Field(NamedTuple):
    """A raw record field's names in the feed, JSON and event table, and its data type."""

    feed: str
    json_key: str
    column: str
    kind: str


# The sixteen fields of a record: feed column, JSON key, event-table column and stored type.
# `open_time` is when a version was issued and `from_count` is the county.
FIELDS = (
    Field("id", "id", "event_id", TEXT),
    Field("event_type", "eventType", "event_type", TEXT),
    Field("facility", "facility", "facility", TEXT),
    Field("start_date_time", "startDateTime", "creation", TIME),
    Field("last_update", "lastUpdate", "open_time", TIME),
    Field("manual_close_date", "manualCloseDate", "close_time", TIME),
    Field("event_duration", "eventDuration", "duration", TEXT),
    Field("summary_description", "summaryDescription", "description", TEXT),
    Field("from_city", "FromCity", "from_city", TEXT),
    Field("county", "county", "from_count", TEXT),
    Field("to_city", "ToCity", "to_city", TEXT),
    Field("state", "state", "state", TEXT),
    Field("primary_marker", "PrimaryMarker", "from_mile_marker", NUMBER),
    Field("secondary_marker", "secondaryMarker", "to_mile_marker", NUMBER),
    Field("point_lat", "pointLAT", "latitude", NUMBER),
    Field("point_lon", "pointLON", "longitude", NUMBER),
)

CATEGORIES = ("accident", "construction", "other")

FEED_COLUMNS = tuple(field.feed for field in FIELDS)
LANDED_COLUMNS = ("record_no", "fetched_at", *FEED_COLUMNS)
TYPED_COLUMNS = tuple(field.column for field in FIELDS)
EVENT_COLUMNS = (*TYPED_COLUMNS, "event_category", "point_geom", "tmc")

POINT = "struct<lon: double, lat: double>"
POLYLINES = f"array<array<{POINT}>>"
RAW_RECORD = ", ".join(f"{field.feed} string" for field in FIELDS)
TYPED_RECORD = ", ".join(f"{field.column} {field.kind}" for field in FIELDS)
EVENT = f"{TYPED_RECORD}, event_category string, point_geom {POINT}, tmc string"

FEED_RECORD = f"record_no bigint, fetched_at timestamp_ntz, {RAW_RECORD}"
VALIDATION_ERROR = "struct<field: string, reason: string, value: string>"
REJECTED_RECORD = f"{FEED_RECORD}, copies bigint, faults array<{VALIDATION_ERROR}>"
QUARANTINED_RECORD = f"{REJECTED_RECORD}, quarantined_at timestamp_ntz"
CATEGORY_ENTRY = "entry_no bigint, event_type string, event_category string"
ROAD_SEGMENT = (
    "segment_id bigint, tmc string, road_name string, direction string, county string, "
    f"polylines {POLYLINES}"
)
PREPARED_SEGMENT = (
    f"{ROAD_SEGMENT}, min_lon double, min_lat double, max_lon double, max_lat double"
)
ROAD_REVISION = (
    f"revision_id bigint, tmc string, retired boolean, polylines {POLYLINES}"
)
SEGMENT_MARKER = (
    "segment_id bigint, carriageway_id bigint, start_mile double, end_mile double"
)
POLL = "poll_id bigint, poller string, polled_at timestamp_ntz, http_status int, records bigint"
LIST_FILE = "file_id bigint, saved_at timestamp_ntz, body string"
ARCHIVE_RESPONSE = "response_id bigint, window_start timestamp_ntz, window_end timestamp_ntz, body string"
EXTRACT_LINE = "line_id bigint, file_name string, line string"
EXTRACT_REQUEST = (
    "request_id bigint, requested_at timestamp_ntz, start_timestamp string, end_timestamp string, "
    "event_type string, state string, county string, city string, facility string"
)
BACKUP_FILE = "file_name string, finished boolean"
BACKUP_ROW = f"file_name string, {EVENT}"
