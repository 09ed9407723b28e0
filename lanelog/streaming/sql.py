"""DuckDB reference queries for each streaming job's output once all input has been processed."""

from lanelog.plans import sql_parts as parts
from lanelog.plans.sql_parts import FEED, LATEST_FIRST_ORDER

STREAM_UPSERT = f"""
WITH {FEED}, batch AS {parts.first_row_per_event("feed", "state = 'NY'", f"fetched_at DESC, {LATEST_FIRST_ORDER}")}
SELECT {parts.FLAT_EVENT_COLUMNS_SQL} FROM {parts.upserted("stored_events", "batch")}"""

STREAM_ASSIGN_SEGMENTS = f"""
WITH {FEED}, {parts.ROADS},
shown AS (
    SELECT *, CAST(NULL AS VARCHAR) AS tmc FROM feed
    WHERE state = 'NY'
        AND event_id NOT IN (SELECT event_id FROM stored_events WHERE tmc IS NOT NULL)
    QUALIFY row_number() OVER (PARTITION BY event_id, fetched_at ORDER BY {LATEST_FIRST_ORDER}) = 1)
SELECT event_id, arg_min(found, fetched_at) AS tmc, min(fetched_at) AS assigned_at
FROM {parts.nearest_segment(f"shown WHERE {parts.NEEDS_SEGMENT}", "event_id, fetched_at")} GROUP BY event_id"""

STREAM_LIST_FILES = f"""
WITH {parts.LIST_RECORDS}
SELECT event_id, file_id, event_type, creation, open_time, close_time, event_category, files
FROM {parts.add_category(parts.first_row_per_event("accepted", order=parts.LATEST_LISTED_ORDER))}
JOIN (SELECT event_id, count(DISTINCT file_id) AS files FROM accepted GROUP BY ALL)
    USING (event_id)"""

STREAM_DISTINCT_VERSIONS = f"""
WITH {FEED}
SELECT event_id, event_type, creation, open_time, close_time, description
FROM (SELECT DISTINCT {parts.TYPED_COLUMNS_SQL} FROM feed)"""

STREAM_HOURLY_COUNTS = f"""
WITH {FEED}
SELECT date_trunc('hour', open_time) AS hour_start, event_category, count(*) AS updates,
    count(close_time) AS closings,
    count(*) FILTER (fetched_at > open_time + INTERVAL 24 HOUR) AS late_updates
FROM (SELECT DISTINCT * FROM feed) WHERE open_time IS NOT NULL GROUP BY ALL"""

STREAM_EVENT_LIFECYCLE = f"""
WITH {FEED},
sightings AS (
    SELECT event_id, min(fetched_at) AS first_seen, max(fetched_at) AS last_seen,
        min(fetched_at) FILTER (close_time IS NOT NULL) AS first_closed_seen
    FROM feed GROUP BY event_id)
SELECT event_id,
    CASE WHEN close_time IS NOT NULL THEN 'closed'
         WHEN first_closed_seen IS NOT NULL THEN 'reopened' ELSE 'open' END AS status,
    close_time, first_seen, last_seen, first_closed_seen
FROM {parts.first_row_per_event("feed")} JOIN sightings USING (event_id)"""

STREAM_FACILITY_EPISODES = f"""
WITH {FEED},
reports AS (
    SELECT DISTINCT facility, event_id, creation FROM feed
    WHERE event_category = 'accident' AND facility IS NOT NULL AND creation IS NOT NULL),
openings AS (
    SELECT DISTINCT facility, creation AS first_start FROM reports r
    WHERE NOT EXISTS (
        FROM reports e WHERE e.facility = r.facility AND e.creation < r.creation
            AND e.creation >= r.creation - INTERVAL 30 MINUTE))
SELECT r.facility, first_start, max(creation) AS last_start, count(*) AS reports
FROM reports r ASOF JOIN openings o ON r.facility = o.facility AND creation >= first_start
GROUP BY r.facility, first_start"""

STREAM_WORK_ZONE_ALERTS = f"""
WITH {FEED}
SELECT DISTINCT a.event_id AS accident_id, z.event_id AS zone_id
FROM feed a JOIN feed z ON z.creation <= a.creation AND a.creation < z.close_time
WHERE a.event_category = 'accident' AND z.event_category = 'construction'
    AND a.event_id <> z.event_id AND a.point_geom IS NOT NULL AND z.point_geom IS NOT NULL
    AND {parts.metres("a.point_geom", "z.point_geom")} <= 200"""
