"""DuckDB reference queries defining the expected output of each load."""

from collections.abc import Sequence

from lanelog.plans import sql_parts as parts
from lanelog.plans.sql_parts import FEED, FLAT_EVENT_COLUMNS_SQL, NEEDS_SEGMENT, ROADS

_END = "2019-04-01 00:00:00"
_BACKFILL_MONTHS = [
    f"{2017 + month // 12}-{month % 12 + 1:02}-01" for month in range(9, 23)
]
_GAP_MONTHS = ["2018-01-01", "2018-02-01", "2018-04-01"]


def _monthly_load_ctes(months: Sequence[str]) -> str:
    """Build CTEs for each month's deduplicated batch (`batch_N`) and load result (`table_N`)."""
    ctes = ["table_0 AS (SELECT * FROM stored_events)"]
    for batch_no, month in enumerate(months, 1):
        batch_filter = (
            f"state = 'NY' AND date_trunc('month', creation) = DATE '{month}'"
        )
        upsert_sql = parts.upserted(f"table_{batch_no - 1}", f"batch_{batch_no}")
        ctes += [
            f"batch_{batch_no} AS MATERIALIZED {parts.first_row_per_event('feed', batch_filter)}",
            f"loaded_{batch_no} AS MATERIALIZED {upsert_sql}",
            f"table_{batch_no} AS MATERIALIZED {parts.assigned(f'loaded_{batch_no}')}",
        ]
    return ",\n".join(ctes)


def _gap_month_sql(batch_no: int, month: str) -> str:
    in_month = f"date_trunc('month', creation) = DATE '{month}'"
    batch = f"batch_{batch_no}"
    previous_table = f"table_{batch_no - 1}"
    final_table = f"table_{len(_GAP_MONTHS)}"
    return f"""
    SELECT DATE '{month}' AS month_start,
        (SELECT count(*) FROM feed WHERE state = 'NY' AND {in_month}) AS records,
        (SELECT count(*) FROM {batch} ANTI JOIN {previous_table} USING (event_id)) AS inserted,
        (SELECT count(*) FROM {batch} SEMI JOIN {previous_table} USING (event_id)) AS replaced,
        (SELECT count(*) FROM stored_events WHERE {in_month}) AS events_before,
        (SELECT count(*) FROM {final_table} WHERE {in_month}) AS events_after,
        (SELECT count(tmc) FROM {final_table} WHERE {in_month}) AS assigned_after"""


INCREMENTAL_LOAD = f"""
WITH {FEED}, {ROADS},
batch AS {parts.incremental_batch("stored_events", _END)},
loaded AS {parts.upserted("stored_events", "batch")}
SELECT {FLAT_EVENT_COLUMNS_SQL} FROM {parts.assigned("loaded")}"""

FULL_REBUILD = f"""
WITH {FEED}, {ROADS},
loaded AS (SELECT *, CAST(NULL AS VARCHAR) AS tmc FROM {parts.first_row_per_event("feed")})
SELECT {FLAT_EVENT_COLUMNS_SQL} FROM {parts.assigned("loaded")}"""

LOAD_RECOVERY = f"""
WITH {FEED}, {ROADS},
batch_1 AS {parts.incremental_batch("stored_events", "2019-01-31 23:59:59")},
table_1 AS {parts.upserted("stored_events", "batch_1")},
batch_2 AS {parts.incremental_batch("table_1", _END)},
table_2 AS {parts.upserted("table_1", "batch_2")}
SELECT event_id, creation, open_time, event_category, tmc,
    CASE WHEN event_id IN (SELECT event_id FROM batch_2) THEN 2
         WHEN event_id IN (SELECT event_id FROM batch_1) THEN 1 ELSE 0 END AS written_by
FROM {parts.assigned("table_2")}"""

RESTORE_AND_CATCH_UP = f"""
WITH {FEED}, {ROADS}, {parts.BACKUP},
batch AS {parts.incremental_batch("backup", _END)},
loaded AS {parts.upserted("backup", "batch")}
SELECT {FLAT_EVENT_COLUMNS_SQL} FROM {parts.assigned("loaded")}"""

MONTHLY_BACKFILL = f"""
WITH {FEED}, {ROADS}, {_monthly_load_ctes(_BACKFILL_MONTHS)}
SELECT {FLAT_EVENT_COLUMNS_SQL} FROM table_{len(_BACKFILL_MONTHS)}"""

GAP_MONTH_RELOAD = f"""
WITH {FEED}, {ROADS}, {_monthly_load_ctes(_GAP_MONTHS)}
{" UNION ALL ".join(_gap_month_sql(*indexed_month) for indexed_month in enumerate(_GAP_MONTHS, 1))}"""

BACKFILL_RESUME = f"""
WITH {FEED},
months AS (SELECT CAST(unnest({_BACKFILL_MONTHS}) AS DATE) AS month_start),
taken AS (
    SELECT event_id, month_start,
        month_start = min(month_start) OVER (PARTITION BY event_id)
            AND event_id NOT IN (SELECT event_id FROM stored_events) AS is_new
    FROM feed JOIN months ON date_trunc('month', creation) = month_start WHERE state = 'NY'),
counted AS (
    SELECT month_start, if(month_start < DATE '2018-04-01', 1, 2) AS run_no,
        count(event_id) AS records, count(DISTINCT event_id) FILTER (is_new) AS inserted,
        count(DISTINCT event_id) FILTER (NOT is_new) AS replaced
    FROM months LEFT JOIN taken USING (month_start) GROUP BY month_start)
SELECT *, CAST((SELECT count(*) FROM stored_events) + sum(inserted) OVER (ORDER BY month_start)
    AS BIGINT) AS table_rows
FROM counted"""

FILE_LOAD = f"""
WITH {parts.LIST_RECORDS},
history AS (
    SELECT event_type, event_category FROM stored_events WHERE event_category <> 'null'
    GROUP BY event_type, event_category
    QUALIFY row_number() OVER (PARTITION BY event_type ORDER BY count(*) DESC, event_category) = 1),
batch AS (
    SELECT * REPLACE (CASE WHEN event_category IS NOT NULL THEN point_geom END AS point_geom)
    FROM {parts.first_row_per_event("accepted", order=parts.LATEST_LISTED_ORDER)} LEFT JOIN history USING (event_type))
SELECT {FLAT_EVENT_COLUMNS_SQL} FROM {parts.upserted("stored_events", "batch")}"""

LOAD_EXTRACT_FILES = f"""
WITH {parts.EXTRACT_RECORDS},
versions AS {parts.add_category(parts.cast_records("extracted", "stamp, line_id"))},
batch AS {parts.first_row_per_event("versions", order="stamp DESC, open_time DESC NULLS LAST, line_id DESC")}
SELECT {FLAT_EVENT_COLUMNS_SQL} FROM {parts.upserted("stored_events", "batch")}"""

_ARCHIVED = parts.elements(parts.quote_json_numbers("archive_responses"), "data")
_RAW_VERSIONS = " UNION ALL ".join(
    parts.cast_records(
        records, f"{source_no} AS source_no, {origin} AS origin, {position} AS place"
    )
    for source_no, records, origin, position in (
        (2, "feed_records", "record_no", "0"),
        (3, "listed", "file_id", "position"),
        (4, "extracted", "line_id", "0"),
        (5, parts.json_records(_ARCHIVED), "response_id", "position"),
    )
)

CONSOLIDATE_SOURCES = f"""
WITH {parts.LIST_RECORDS}, {parts.EXTRACT_RECORDS},
versions AS (
    SELECT *, 1 AS source_no FROM stored_events
    UNION ALL BY NAME FROM {parts.add_category(f"({_RAW_VERSIONS})")}),
counted AS (
    SELECT * REPLACE (max(tmc) OVER (PARTITION BY event_id) AS tmc),
        count(DISTINCT source_no) OVER (PARTITION BY event_id)::INTEGER AS sources
    FROM versions)
SELECT {FLAT_EVENT_COLUMNS_SQL}, ['stored', 'feed', 'list', 'extract', 'archive'][source_no] AS source, sources
FROM {parts.first_row_per_event("counted", order="open_time DESC, source_no, origin DESC, place DESC")}"""

ASSIGN_SINCE_LAST_UPDATE = f"""
WITH {FEED}, {ROADS},
batch AS {parts.first_row_per_event("feed", "state = 'NY'")},
considered AS (
    SELECT * FROM {parts.upserted("stored_events", "batch")}
    WHERE tmc IS NULL AND {parts.has_point()} AND close_time >= (
        SELECT coalesce(date_trunc('second', max(open_time)), TIMESTAMP '1900-01-01')
        FROM stored_events))
SELECT event_id, close_time, found AS tmc
FROM considered LEFT JOIN {parts.nearest_segment("considered")} USING (event_id)"""

UPSERT_RESET_ON_MOVE = f"""
WITH {FEED}, {ROADS},
moved AS (
    SELECT new.*, old.tmc AS old_tmc, CAST(NULL AS VARCHAR) AS tmc
    FROM {parts.first_row_per_event("feed")} new JOIN stored_events old USING (event_id)
    WHERE {parts.has_point("new.point_geom")} <> {parts.has_point("old.point_geom")}
        OR ({parts.has_point("old.point_geom")}
            AND (abs(new.point_geom.lon - old.point_geom.lon) > 1e-9
                 OR abs(new.point_geom.lat - old.point_geom.lat) > 1e-9)))
SELECT event_id, old_tmc, found AS new_tmc, point_geom.lon AS point_lon, point_geom.lat AS point_lat
FROM moved LEFT JOIN {parts.nearest_segment(f"moved WHERE {NEEDS_SEGMENT}")} USING (event_id)"""

_COMPARED_COLUMNS = [
    name.strip() for name in parts.TYPED_COLUMNS_SQL.split(",")[1:]
] + ["event_category"]
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(new.{c} IS DISTINCT FROM old.{c}, '{c}', NULL)" for c in _COMPARED_COLUMNS
)
_NULLED_COUNT_EXPR = " + ".join(
    f"if(new.{c} IS NULL AND old.{c} IS NOT NULL, 1, 0)" for c in _COMPARED_COLUMNS
)

UPSERT_CHANGE_LOG = f"""
WITH {FEED},
compared AS (
    SELECT new.event_id, old.event_id IS NULL AS is_new, concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS differing,
        {_NULLED_COUNT_EXPR} AS nulled, coalesce(new.open_time < old.open_time, false) AS goes_back
    FROM {parts.first_row_per_event("feed")} new LEFT JOIN stored_events old ON new.event_id = old.event_id)
SELECT event_id,
    CASE WHEN is_new THEN 'insert' WHEN differing = '' THEN 'unchanged' ELSE 'update' END AS action,
    if(is_new, '', differing) AS changed_columns, nulled, goes_back
FROM compared"""

RECATEGORIZE_EVENTS = f"""
SELECT * FROM (
    SELECT event_id, event_type, event_category AS old_category,
        {parts.mapped("e.event_type")} AS new_category
    FROM stored_events e)
WHERE old_category IS DISTINCT FROM new_category"""

NORMALIZE_RECORDS = f"""
WITH {FEED}
SELECT record_no, {FLAT_EVENT_COLUMNS_SQL} FROM (SELECT *, CAST(NULL AS VARCHAR) AS tmc FROM feed)"""

REJECT_RECORDS = f"""
WITH fields AS (
    FROM (SELECT *, id AS record_id FROM feed_records)
    UNPIVOT INCLUDE NULLS (value FOR field IN (
        id, start_date_time, last_update, manual_close_date,
        primary_marker, secondary_marker, point_lat, point_lon))),
judged AS (
    SELECT *, CASE
        WHEN field = 'id' THEN if(coalesce(value, '') = '', 'missing_id', NULL)
        WHEN coalesce(value, '') = '' THEN NULL
        WHEN field IN ('start_date_time', 'last_update', 'manual_close_date')
            THEN if({parts.time_value("value")} IS NULL, 'bad_time', NULL)
        ELSE if({parts.number_value("value")} IS NULL, 'bad_number', NULL) END AS reason
    FROM fields)
SELECT record_no, field, reason, value, record_id AS id, count(*) AS copies
FROM judged WHERE reason IS NOT NULL GROUP BY ALL"""

TSV_STAGING_ROUNDTRIP = f"""
SELECT coalesce(id, '') AS event_id, nullif(f.event_type, '') AS event_type,
    nullif(facility, '') AS facility, nullif(start_date_time, '') AS creation,
    nullif(last_update, '') AS open_time, nullif(manual_close_date, '') AS close_time,
    nullif(event_duration, '') AS duration, nullif(summary_description, '') AS description,
    nullif(from_city, '') AS from_city, nullif(county, '') AS from_count,
    nullif(to_city, '') AS to_city, nullif(state, '') AS state,
    nullif(primary_marker, '') AS from_mile_marker, nullif(secondary_marker, '') AS to_mile_marker,
    nullif(point_lat, '') AS latitude, nullif(point_lon, '') AS longitude,
    {parts.mapped("f.event_type")} AS event_category
FROM feed_records f"""

LATE_UPDATE_LOAD = f"""
WITH {FEED}, {ROADS},
batch AS (
    SELECT new.* FROM {parts.first_row_per_event("feed", "state = 'NY'")} new
    LEFT JOIN stored_events old ON new.event_id = old.event_id
    WHERE old.event_id IS NULL OR new.open_time > coalesce(old.open_time, '-infinity')),
loaded AS {parts.upserted("stored_events", "batch")}
SELECT {FLAT_EVENT_COLUMNS_SQL} FROM {parts.assigned("loaded")}
WHERE event_id IN (SELECT event_id FROM batch)
    OR (tmc IS NOT NULL AND event_id IN (SELECT event_id FROM stored_events WHERE tmc IS NULL))"""

LAND_LIST_ANSWERS = f"""
SELECT row_number() OVER (ORDER BY file_id, position) AS record_no, saved_at AS fetched_at,
    * EXCLUDE (file_id, saved_at, element, position)
FROM {parts.json_records(parts.elements(parts.quote_json_numbers("list_files"), "list"))}"""

_TIMESTAMP_FIELDS = ("start_date_time", "last_update", "manual_close_date")
_NUMERIC_FIELDS = ("primary_marker", "secondary_marker", "point_lat", "point_lon")


def _is_invalid_sql(name: str) -> str:
    parsed_value = (
        parts.time_value(name)
        if name in _TIMESTAMP_FIELDS
        else parts.number_value(name)
    )
    return f"({name} <> '' AND {parsed_value} IS NULL)"


def _repair_sql(name: str) -> str:
    trimmed = f"trim({name}, ' ')"
    date_pattern = "[0-9]{4}[-/][0-9]{2}[-/][0-9]{2}"
    unprefixed = f"regexp_replace({trimmed}, '^MM ?', '')"
    timestamp_cases = f"""
        WHEN {trimmed} SIMILAR TO '{date_pattern}' THEN {trimmed} || ' 00:00:00'
        WHEN {trimmed} SIMILAR TO '{date_pattern}[ T]..:..' THEN replace({trimmed}, 'T', ' ') || ':00'
        ELSE replace({trimmed}, 'T', ' ')"""
    numeric_cases = f"""
        WHEN {unprefixed} SIMILAR TO '-?[0-9]+,[0-9]+' AND {unprefixed} NOT LIKE '%,___'
        THEN replace({unprefixed}, ',', '.') ELSE {unprefixed}"""
    return f"""CASE WHEN NOT {_is_invalid_sql(name)} THEN {name}
        WHEN lower({trimmed}) IN ('', '-', 'n/a', 'nan', 'null', 'tbd', '0000-00-00 00:00:00')
        THEN NULL {timestamp_cases if name in _TIMESTAMP_FIELDS else numeric_cases} END AS {name}"""


_INVALID_FIELD_EXPRS = ", ".join(
    f"if({_is_invalid_sql(name)}, '{name}', NULL)"
    for name in _TIMESTAMP_FIELDS + _NUMERIC_FIELDS
)

REPAIR_REJECTED_RECORDS = f"""
WITH faulty AS (
    SELECT DISTINCT *, concat_ws(',', {_INVALID_FIELD_EXPRS}) AS repaired_fields FROM feed_records
    WHERE repaired_fields <> ''),
repaired AS (SELECT * REPLACE ({", ".join(map(_repair_sql, _TIMESTAMP_FIELDS + _NUMERIC_FIELDS))}) FROM faulty)
SELECT * EXCLUDE (point_geom) FROM {parts.cast_records("repaired", "record_no, repaired_fields")}"""
