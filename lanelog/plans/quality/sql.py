"""DuckDB reference queries defining the expected output of each data quality check."""

from lanelog.plans import sql_parts as parts
from lanelog.plans.sql_parts import FEED

POLL_LOAD_METRICS = f"""
SELECT fetched_at, count(*) AS records, count(DISTINCT record_no) AS distinct_records,
    count(DISTINCT record_no) FILTER (NOT well_formed) AS bad_records,
    count(DISTINCT record_no) FILTER (well_formed AND coalesce(event_type, '') = '') AS untyped,
    count(DISTINCT id) FILTER (well_formed) AS events,
    count(DISTINCT id) FILTER (well_formed AND fetched_at = first_poll) AS new_events,
    bad_records > 0 OR untyped > 0 AS would_abort
FROM (
    SELECT *, min(fetched_at) FILTER (well_formed) OVER (PARTITION BY id) AS first_poll
    FROM {parts.flag_well_formed("feed_records")})
GROUP BY fetched_at"""

FEED_FIELD_PROFILE = f"""
SELECT CAST(date_trunc('month', fetched_at) AS DATE) AS month_start, field, count(*) AS records,
    count(*) FILTER (value IS NULL) AS null_values, count(*) FILTER (value = '') AS empty_values,
    count(*) FILTER (value LIKE ' %' OR value LIKE '% ') AS padded,
    count(*) FILTER (value <> '' AND CASE
        WHEN field IN ('start_date_time', 'last_update', 'manual_close_date')
            THEN {parts.time_value("value")} IS NULL
        WHEN field IN ('primary_marker', 'secondary_marker', 'point_lat', 'point_lon')
            THEN {parts.number_value("value")} IS NULL END) AS malformed,
    count(DISTINCT nullif(value, '')) AS distinct_values,
    CAST(max(length(value)) AS INTEGER) AS max_length
FROM feed_records
    UNPIVOT INCLUDE NULLS (value FOR field IN (COLUMNS(* EXCLUDE (record_no, fetched_at))))
GROUP BY month_start, field"""

COORDINATE_AUDIT = f"""
WITH {FEED}
SELECT DISTINCT record_no, event_id,
    CASE WHEN (longitude IS NULL) <> (latitude IS NULL) THEN 'incomplete'
         WHEN longitude = 0 AND latitude = 0 THEN 'zero'
         WHEN latitude NOT BETWEEN -90 AND 90 THEN 'latitude_range'
         WHEN longitude NOT BETWEEN -180 AND 180 THEN 'longitude_range' END AS issue,
    longitude, latitude, point_geom.lon AS point_lon, point_geom.lat AS point_lat
FROM feed WHERE issue IS NOT NULL"""

UNMAPPED_EVENT_TYPES = f"""
WITH {FEED},
unmapped AS (
    SELECT lower(event_type) AS type_key, count(DISTINCT record_no) AS records,
        count(DISTINCT event_id) AS events, min(fetched_at) AS first_seen,
        max(fetched_at) AS last_seen
    FROM feed WHERE event_type IS NOT NULL GROUP BY type_key)
SELECT *, (
    SELECT max(entry_no) FROM type_categories
    WHERE trim(lower(event_type), ' ') = trim(type_key, ' ')) AS near_entry_no
FROM unmapped WHERE type_key NOT IN (SELECT event_type FROM type_categories)"""

MISSED_UPDATES = f"""
WITH {FEED}
SELECT f.event_id, if(s.event_id IS NULL, 'never_loaded', 'stale') AS reason,
    CAST(date_trunc('month', f.creation) AS DATE) AS reload_month, s.open_time AS stored_update,
    f.open_time AS feed_update, f.close_time IS NOT NULL AND s.close_time IS NULL AS closes_event
FROM {parts.first_row_per_event("feed", "state = 'NY'")} f LEFT JOIN stored_events s ON f.event_id = s.event_id
WHERE f.creation < (SELECT date_trunc('second', max(creation)) FROM stored_events)
    AND (s.event_id IS NULL
         OR (f.open_time IS NOT NULL AND (s.open_time IS NULL OR s.open_time < f.open_time)))"""

LIST_FILE_AUDIT = f"""
WITH {parts.LIST_RECORDS},
contents AS (
    SELECT file_id, count(*) AS size, count(*) FILTER (NOT well_formed) AS bad,
        count(DISTINCT id) FILTER (well_formed) AS ids
    FROM {parts.flag_well_formed("listed")} GROUP BY file_id)
SELECT file_id,
    CASE WHEN NOT json_valid(body) THEN 'invalid_json'
         WHEN json_type(body, '$.list') IS DISTINCT FROM 'ARRAY' THEN 'no_list'
         WHEN bad > 0 THEN 'bad_records' ELSE 'ok' END AS status,
    if(status IN ('ok', 'bad_records'), coalesce(size, 0), NULL) AS records,
    if(status IN ('ok', 'bad_records'), coalesce(bad, 0), NULL) AS bad_records,
    if(status IN ('ok', 'bad_records'), coalesce(ids, 0), NULL) AS distinct_ids,
    nullif(min(file_id) OVER (PARTITION BY body), file_id) AS same_as
FROM list_files LEFT JOIN contents USING (file_id)"""

ARCHIVE_KEY_DRIFT = f"""
WITH objects AS (
    SELECT CAST(date_trunc('month', window_start) AS DATE) AS month_start, element,
        count(*) OVER (PARTITION BY date_trunc('month', window_start)) AS month_records
    FROM {parts.elements("archive_responses", "data")} WHERE json_type(element) = 'OBJECT')
SELECT month_start, member.key AS json_key,
    CASE WHEN member.type = 'VARCHAR' THEN 'string'
         WHEN member.type IN ('BOOLEAN', 'NULL', 'ARRAY', 'OBJECT') THEN lower(member.type)
         ELSE 'number' END AS json_type,
    count(*) AS records, count(*) / max(month_records) AS share,
    json_key IN ('id', 'eventType', 'facility', 'startDateTime', 'lastUpdate', 'manualCloseDate',
        'eventDuration', 'summaryDescription', 'FromCity', 'county', 'ToCity', 'state',
        'PrimaryMarker', 'secondaryMarker', 'pointLAT', 'pointLON') AS known
FROM objects, json_each(element) member
GROUP BY month_start, json_key, json_type"""

HIGH_WATER_MARKS = """
SELECT strftime(max(creation), '%Y/%m/%d %H:%M:%S') AS load_mark,
    strftime(max(creation), '%Y-%m-%d %H:%M:%S') AS extract_mark,
    strftime(max(open_time), '%Y/%m/%d %H:%M:%S') AS update_mark, count(*) AS events,
    count(*) FILTER (creation >= (SELECT date_trunc('second', max(creation)) FROM stored_events))
        AS events_at_mark
FROM stored_events"""

THIN_MONTH_DETECTION = """
WITH calendar AS (
    SELECT unnest(generate_series(date_trunc('month', earliest), latest, INTERVAL 1 MONTH)) AS m
    FROM (SELECT min(creation) AS earliest, max(creation) AS latest FROM stored_events)),
months AS (
    SELECT CAST(m AS DATE) AS month_start, count(creation) AS events,
        CAST(day(last_day(m)) - count(DISTINCT day(creation)) AS INTEGER) AS empty_days
    FROM calendar LEFT JOIN stored_events ON date_trunc('month', creation) = m GROUP BY m)
SELECT *, events = 0 OR events < median_events / 4 AS is_thin,
    CASE WHEN is_thin THEN strftime(month_start, '%Y/%m/%d 00:00:00') END AS reload_start,
    CASE WHEN is_thin THEN strftime(last_day(month_start), '%Y/%m/%d 23:59:59') END AS reload_end
FROM (SELECT *, median(events) OVER () AS median_events FROM months)"""

CATEGORY_BY_TYPE = f"""
WITH voted AS (
    SELECT event_type, event_category AS history_category, count(*) AS votes,
        CAST(sum(count(*)) OVER (PARTITION BY event_type) AS BIGINT) AS events,
        count(*) OVER (PARTITION BY event_type) AS categories
    FROM stored_events WHERE event_type IS NOT NULL AND event_category <> 'null'
    GROUP BY event_type, event_category
    QUALIFY row_number() OVER (PARTITION BY event_type ORDER BY count(*) DESC, event_category) = 1)
SELECT *, history_category = mapped_category AS agrees
FROM (SELECT *, {parts.mapped("voted.event_type")} AS mapped_category FROM voted)"""

ARCHIVE_RECONCILIATION = f"""
WITH records AS {
    parts.json_records(parts.elements(parts.quote_json_numbers("archive_responses"), "data"))
},
versions AS {parts.cast_records("records", "response_id")},
archived AS {parts.first_row_per_event("versions", order="open_time DESC, creation DESC, state DESC")}
SELECT CAST(date_trunc('month', if(a.event_id IS NULL, s.creation, a.creation)) AS DATE)
        AS month_start,
    if(a.event_id IS NULL, s.state, a.state) AS state, count(a.event_id) AS archived_events,
    count(*) - count(s.event_id) AS not_stored,
    count(s.event_id) FILTER (coalesce(s.open_time, '-infinity') < a.open_time) AS stored_older,
    count(*) - count(a.event_id) AS not_archived
FROM archived a FULL JOIN stored_events s ON a.event_id = s.event_id GROUP BY 1, 2"""

POLL_OUTAGES = """
WITH polls AS (
    SELECT DISTINCT *,
        coalesce(http_status BETWEEN 200 AND 299 AND records IS NOT NULL, false) AS ok
    FROM poll_log),
checkpoints AS (
    SELECT poller, polled_at FROM polls WHERE ok
    UNION SELECT poller, min(polled_at) FROM polls GROUP BY poller
    UNION SELECT poller, (SELECT max(polled_at) FROM polls) FROM polls),
outages AS (
    SELECT poller, polled_at AS outage_start,
        lead(polled_at) OVER (PARTITION BY poller ORDER BY polled_at) AS outage_end
    FROM checkpoints QUALIFY outage_end > outage_start + INTERVAL 30 MINUTE)
SELECT poller, outage_start, outage_end,
    count(*) FILTER (NOT ok AND polled_at BETWEEN outage_start AND outage_end) AS failed_polls,
    NOT bool_or(ok AND polled_at >= outage_end) AS ongoing,
    strftime(outage_start, '%Y/%m/%d %H:%M:%S') AS repoll_start,
    strftime(outage_end + INTERVAL 999999 MICROSECOND, '%Y/%m/%d %H:%M:%S') AS repoll_end
FROM outages JOIN polls USING (poller) GROUP BY poller, outage_start, outage_end"""
