"""DuckDB reference queries for the extract jobs."""

from lanelog.plans import sql_parts as parts

_TIMESTAMP_FORMAT = "'%Y-%m-%d %H:%M:%S'"
_BOUND_PATTERN = "'[0-9]{4}-[0-9]{1,2}-[0-9]{1,2} [0-9]{2}:[0-9]{2}:[0-9]{2}'"


def _parse_bound_sql(text: str) -> str:
    return f"""CASE WHEN regexp_matches({text}, ' ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]$')
        AND {text} NOT LIKE '0000%' THEN try_cast({text} AS TIMESTAMP) END"""


def _compact_timestamp_sql(text: str) -> str:
    return f"replace(replace(replace({text}, '-', ''), ':', ''), ' ', 'T')"


def _windows(ranges: str) -> str:
    return f"""(
    SELECT *, greatest(lower_bound, month_start) AS window_start,
        least(upper_bound, month_start + INTERVAL 1 MONTH - INTERVAL 1 SECOND) AS window_end
    FROM (
        SELECT *, unnest(generate_series(date_trunc('month', lower_bound), upper_bound,
            INTERVAL 1 MONTH)) AS month_start
        FROM {ranges}))"""


_REQUESTS = f"""
texts AS (
    SELECT *,
        coalesce(start_timestamp, (SELECT strftime(max(creation), {_TIMESTAMP_FORMAT}) FROM stored_events))
            AS start_text,
        coalesce(end_timestamp, strftime(requested_at, {_TIMESTAMP_FORMAT})) AS end_text
    FROM extract_requests),
judged AS (
    SELECT *, {_parse_bound_sql("start_text")} AS lower_bound, {_parse_bound_sql("end_text")} AS upper_bound,
        CASE WHEN coalesce(start_text, '') = '' OR coalesce(end_text, '') = '' THEN 'missing'
             WHEN NOT regexp_full_match(start_text, {_BOUND_PATTERN})
                 OR NOT regexp_full_match(end_text, {_BOUND_PATTERN}) THEN 'bad_format'
             WHEN lower_bound IS NULL OR upper_bound IS NULL THEN 'bad_date'
             WHEN lower_bound > upper_bound THEN 'reversed' ELSE 'ok' END AS status
    FROM texts),
requests AS MATERIALIZED (FROM judged WHERE status = 'ok')"""

EXTRACT_REQUEST_CHECK = f"""
WITH {_REQUESTS}
SELECT request_id, start_text, end_text, status,
    CASE WHEN status = 'ok' THEN CAST(date_diff('month', lower_bound, upper_bound) + 1 AS INTEGER)
        END AS months,
    CASE WHEN status = 'ok' THEN {_compact_timestamp_sql("start_text")} || '-' || {_compact_timestamp_sql("end_text")}
        || strftime(requested_at, '.%Y%m%dT%H%M%S.ndjson.gz') END AS extract_name
FROM judged"""

EXTRACT_MONTH_WINDOWS = f"""
WITH {_REQUESTS}
SELECT request_id,
    CAST(row_number() OVER (PARTITION BY request_id ORDER BY month_start) AS INTEGER) AS window_no,
    strftime(window_start, {_TIMESTAMP_FORMAT}) AS start_date_time,
    strftime(window_end, {_TIMESTAMP_FORMAT}) AS end_date_time, coalesce(event_type, '') AS event_type,
    coalesce(state, '') AS state, coalesce(county, '') AS county, coalesce(city, '') AS city,
    coalesce(facility, '') AS facility, '15' AS org_id, '1,2,3,4,13' AS event_category_ids,
    1 AS is_event_by_weekday
FROM {_windows("requests")}"""

EXTRACT_PUBLISH_CHECK = f"""
WITH {_REQUESTS},
sizes AS (
    SELECT response_id, count(*) AS size FROM {parts.elements("archive_responses", "data")}
    GROUP BY response_id)
SELECT request_id, CAST(count(DISTINCT month_start) AS INTEGER) AS months,
    CAST(count(*) FILTER (response_id IS NULL) AS INTEGER) AS absent_months,
    count(response_id) AS responses, count(*) FILTER (NOT json_valid(body)) AS broken_responses,
    CAST(coalesce(sum(size), 0) AS BIGINT) AS records,
    absent_months = 0 AND broken_responses = 0 AS publishable
FROM {_windows("requests")} w
LEFT JOIN archive_responses a ON date_trunc('month', a.window_start) = w.month_start
LEFT JOIN sizes USING (response_id)
GROUP BY request_id"""

FILTERED_EVENT_SEARCH = f"""
WITH {_REQUESTS}, {parts.FEED},
hits AS (
    SELECT request_id, record_no, event_id, creation
    FROM requests r JOIN feed f ON creation BETWEEN lower_bound AND upper_bound
    WHERE (coalesce(r.event_type, '') = '' OR r.event_type = f.event_type)
        AND (coalesce(r.state, '') = '' OR r.state = f.state)
        AND (coalesce(r.county, '') = '' OR r.county = f.from_count)
        AND (coalesce(r.city, '') = '' OR r.city = f.from_city)
        AND (coalesce(r.facility, '') = '' OR r.facility = f.facility))
SELECT request_id, count(DISTINCT record_no) AS records, count(DISTINCT event_id) AS events,
    min(creation) AS first_start, max(creation) AS last_start
FROM requests LEFT JOIN hits USING (request_id) GROUP BY request_id"""

HISTORICAL_EXTRACT = f"""
WITH answers AS (
    FROM archive_responses
    WHERE window_start BETWEEN TIMESTAMP '2017-08-01' AND TIMESTAMP '2019-02-28 23:59:59')
SELECT '20170801T000000-20190228T235959.20190401T063000.ndjson.gz' AS extract_name, id, event_type,
    start_date_time, last_update, summary_description,
    CASE WHEN json_type(element) = 'OBJECT'
        THEN CAST(len(list_distinct(json_keys(element))) AS INTEGER) END AS key_count
FROM {parts.json_records(parts.elements("answers", "data"))}
WHERE NOT EXISTS (FROM answers WHERE NOT json_valid(body))"""

INCREMENTAL_EXTRACT = f"""
WITH bounds AS (
    SELECT date_trunc('second', max(creation)) AS lower_bound,
        TIMESTAMP '2019-04-01 06:30:00' AS upper_bound
    FROM stored_events HAVING lower_bound <= upper_bound),
dated AS (SELECT nullif(id, '') AS id, {parts.time_value("start_date_time")} AS t FROM feed_records)
SELECT window_start, window_end, count(t) AS lines, count(DISTINCT id) AS distinct_ids,
    strftime(lower_bound, '%Y%m%dT%H%M%S-20190401T063000.20190401T063000.ndjson.gz') AS extract_name
FROM {_windows("bounds")} LEFT JOIN dated ON t BETWEEN window_start AND window_end
GROUP BY window_start, window_end, lower_bound"""

COMPACT_EXTRACTS = f"""
WITH {parts.EXTRACT_RECORDS}
SELECT id, line, file_name AS source_file,
    coalesce(strftime({parts.time_value("start_date_time")}, '%Y-%m'), 'unknown') AS month,
    count(*) OVER (PARTITION BY id) AS copies,
    count(DISTINCT file_name) OVER (PARTITION BY id) AS files
FROM extracted WHERE id <> ''
QUALIFY row_number() OVER (PARTITION BY id ORDER BY stamp DESC, line_id DESC) = 1"""

_TIMESTAMP_PATTERN = "[0-9]{8}T([01][0-9]|2[0-3])[0-5][0-9][0-5][0-9]"

EXTRACT_COVERAGE = f"""
WITH {parts.EXTRACT_RECORDS},
named AS (
    SELECT DISTINCT file_name, [epoch(try_strptime(file_name[i:i + 14], '%Y%m%dT%H%M%S'))::BIGINT
        FOR i IN [1, 17, 33]] AS t
    FROM extract_lines
    WHERE regexp_full_match(file_name, '{_TIMESTAMP_PATTERN}-{_TIMESTAMP_PATTERN}[.]{_TIMESTAMP_PATTERN}[.]ndjson[.]gz')),
extracts AS (FROM named WHERE t[2] >= t[1] AND t[3] >= t[1]),
months AS (
    SELECT month, epoch(month)::BIGINT AS opens, epoch(month + INTERVAL 1 MONTH)::BIGINT AS closes
    FROM (SELECT unnest(generate_series(date_trunc('month', epoch_ms(min(t[1]) * 1000)),
        epoch_ms(max(t[3]) * 1000), INTERVAL 1 MONTH)) AS month FROM extracts)),
borders AS (
    SELECT unnest([t[1], least(t[2], t[3]) + 1]) AS second FROM extracts
    UNION SELECT unnest([opens, closes]) FROM months),
pieces AS (
    SELECT month, file_name, seconds,
        row_number() OVER (PARTITION BY second ORDER BY t[3] DESC, file_name DESC) = 1 AS is_current
    FROM (SELECT second, lead(second) OVER (ORDER BY second) - second AS seconds FROM borders)
    JOIN months ON second >= opens AND second < closes
    JOIN extracts ON second BETWEEN t[1] AND least(t[2], t[3])),
sums AS (
    SELECT month, closes - opens AS total, file_name, coalesce(sum(seconds), 0)::BIGINT AS covered,
        coalesce(sum(seconds) FILTER (is_current), 0)::BIGINT AS own
    FROM months LEFT JOIN pieces USING (month) GROUP BY ALL)
SELECT month::DATE AS month_start, file_name, covered AS covered_seconds, own AS current_seconds,
    (SELECT count(*) FROM extracted e WHERE e.file_name = sums.file_name
        AND date_trunc('month', {parts.time_value("start_date_time")}) = month) AS lines,
    file_name IS NOT NULL AND sum(own) OVER (PARTITION BY file_name) = 0 AS superseded,
    (total - sum(own) OVER (PARTITION BY month))::BIGINT AS gap_seconds
FROM sums"""
