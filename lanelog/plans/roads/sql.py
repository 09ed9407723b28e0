"""DuckDB reference queries for the road-map and assignment jobs."""

from lanelog.plans import sql_parts as parts
from lanelog.plans.sql_parts import (
    IN_BOX,
    NEEDS_SEGMENT,
    ROADS,
    has_point,
    nearest_segment,
)

ASSIGN_SEGMENTS = f"""
WITH {ROADS}
SELECT event_id, coalesce(e.tmc, found) AS tmc,
    CASE WHEN e.tmc IS NOT NULL THEN 'kept' WHEN found IS NOT NULL THEN 'assigned'
         WHEN {NEEDS_SEGMENT} THEN 'no_candidate' ELSE 'not_pending' END AS outcome
FROM stored_events e LEFT JOIN {nearest_segment(f"stored_events WHERE {NEEDS_SEGMENT}")} USING (event_id)"""

SEGMENT_CANDIDATES = f"""
WITH {ROADS},
ranked AS (
    SELECT event_id, segment_id, tmc, distance AS own,
        min(distance) OVER (PARTITION BY event_id) AS best,
        count(*) OVER (PARTITION BY event_id) AS candidates
    FROM {parts.candidates(f"stored_events WHERE {NEEDS_SEGMENT}")})
SELECT event_id, segment_id, tmc, if(own < 1e-7, 0, own) AS distance,
    if(best < 1e-7, 0, best) AS min_distance, candidates, own <= best + 1e-12 AS is_nearest
FROM ranked"""

NEAREST_SEGMENT_METRES = f"""
WITH {ROADS},
located AS (
    SELECT event_id, point_geom AS p, 111320 * cos(radians(point_geom.lat)) AS lon_m
    FROM stored_events WHERE {has_point()}),
near AS (
    SELECT event_id, tmc, {parts.ORIGIN_DISTANCE} AS distance
    FROM (
        SELECT event_id, tmc, (a.lon - p.lon) * lon_m AS x1, (a.lat - p.lat) * 110574 AS y1,
            (b.lon - p.lon) * lon_m AS x2, (b.lat - p.lat) * 110574 AS y2
        FROM located JOIN (pieces JOIN roads USING (segment_id))
            ON p.lat BETWEEN least(a.lat, b.lat) - 0.002 AND greatest(a.lat, b.lat) + 0.002)
    WHERE distance <= 150
    QUALIFY distance <= min(distance) OVER (PARTITION BY event_id) + 1e-6)
SELECT event_id, min(tmc) AS tmc, if(min(distance) < 0.01, 0, min(distance)) AS distance_m
FROM located LEFT JOIN near USING (event_id) GROUP BY event_id"""

STALE_SEGMENT_AUDIT = f"""
WITH {ROADS}
SELECT event_id, e.tmc AS stored_tmc, found AS fresh_tmc,
    CASE WHEN NOT {has_point()} THEN 'no_point'
         WHEN e.tmc NOT IN (SELECT tmc FROM roads) THEN 'unknown_code'
         WHEN NOT EXISTS (FROM roads r WHERE r.tmc = e.tmc AND {IN_BOX}) THEN 'out_of_reach'
         ELSE 'not_nearest' END AS reason
FROM stored_events e LEFT JOIN {nearest_segment(f"stored_events WHERE {has_point()}")} USING (event_id)
WHERE e.tmc IS NOT NULL AND found IS DISTINCT FROM e.tmc"""

ASSIGNMENT_COVERAGE = f"""
WITH {ROADS},
classified AS (
    SELECT state, from_count, CASE WHEN e.tmc IS NOT NULL THEN 'assigned'
        WHEN close_time IS NULL OR close_time < TIMESTAMP '1900-01-01' THEN 'still_open'
        WHEN NOT {has_point()} THEN 'no_point'
        WHEN NOT EXISTS (FROM roads WHERE {IN_BOX}) THEN 'off_network'
        ELSE 'assignable' END AS class
    FROM stored_events e)
SELECT level, state, county, count(*) AS events,
    count(*) FILTER (class = 'assigned') AS assigned,
    count(*) FILTER (class = 'still_open') AS still_open,
    count(*) FILTER (class = 'no_point') AS no_point,
    count(*) FILTER (class = 'off_network') AS off_network,
    count(*) FILTER (class = 'assignable') AS assignable, assigned / events AS assigned_share
FROM (
    SELECT 'county' AS level, state, from_count AS county, class FROM classified
    UNION ALL SELECT 'state', state, NULL, class FROM classified
    UNION ALL SELECT 'all', NULL, NULL, class FROM classified)
GROUP BY level, state, county"""

LOCATE_BY_MILE_MARKER = f"""
WITH marked AS MATERIALIZED (
    SELECT *, CAST(round(from_mile_marker * 10) AS INTEGER) AS tenth FROM stored_events
    WHERE facility IS NOT NULL AND from_mile_marker BETWEEN -100000 AND 100000)
SELECT t.event_id, d.tmc AS suggested_tmc, d.event_id AS donor_id,
    abs(t.tenth - d.tenth) AS tenths_apart
FROM marked t LEFT JOIN (FROM marked WHERE tmc IS NOT NULL) d
    ON d.facility = t.facility AND d.tenth BETWEEN t.tenth - 5 AND t.tenth + 5
WHERE t.tmc IS NULL AND NOT {has_point("t.point_geom")}
QUALIFY row_number() OVER (PARTITION BY t.event_id ORDER BY tenths_apart, d.tmc, d.event_id) = 1"""

LOAD_ROAD_SEGMENTS = f"""
WITH {ROADS},
lengths AS (SELECT segment_id, sum({parts.metres("a", "b")}) AS length_m FROM pieces GROUP BY ALL)
SELECT segment_id, s.tmc,
    CASE WHEN coalesce(s.tmc, '') = '' THEN 'no_code' WHEN r.tmc IS NULL THEN 'bad_geometry'
         ELSE 'ok' END AS status,
    CAST(len(r.polylines) AS INTEGER) AS line_count, CAST(vertex_count AS INTEGER) AS vertex_count,
    length_m, min_lon, min_lat, max_lon, max_lat
FROM road_segments s LEFT JOIN roads r USING (segment_id) LEFT JOIN lengths USING (segment_id)"""

ROAD_EDITION_UPDATE = f"""
WITH revised AS (
    FROM road_revisions WHERE tmc <> ''
    QUALIFY row_number() OVER (PARTITION BY tmc ORDER BY revision_id DESC) = 1),
edition AS MATERIALIZED (
    SELECT row_number() OVER () AS segment_id, * FROM (
        SELECT tmc, polylines FROM road_segments ANTI JOIN revised USING (tmc)
        UNION ALL SELECT tmc, polylines FROM revised WHERE NOT retired)),
{parts.roads("edition")},
affected AS (FROM stored_events SEMI JOIN revised USING (tmc))
SELECT event_id, tmc AS old_tmc, found AS new_tmc,
    CASE WHEN found IS NULL THEN 'lost' WHEN found = tmc THEN 'same' ELSE 'moved' END AS outcome
FROM affected LEFT JOIN {nearest_segment(f"affected WHERE {has_point()}")} USING (event_id)"""

ROAD_NETWORK_COMPONENTS = f"""
WITH RECURSIVE {ROADS},
ends AS (SELECT segment_id, unnest([polylines[1][1], polylines[-1][-1]]) AS v FROM roads),
touching AS (SELECT x.segment_id AS a, y.segment_id AS b FROM ends x JOIN ends y USING (v)),
{parts.connected_components("touching")}
SELECT segment_id, tmc, min(label) AS component_id,
    count(*) OVER (PARTITION BY min(label)) AS component_size
FROM roads JOIN labels ON node = segment_id GROUP BY segment_id, tmc"""

DOWNSTREAM_ACCIDENT_EXPOSURE = f"""
WITH RECURSIVE {ROADS},
leads AS (
    SELECT DISTINCT x.tmc AS a, y.tmc AS b
    FROM roads x JOIN roads y ON x.polylines[-1][-1] = y.polylines[1][1]),
walks(origin, tmc, steps) AS (
    SELECT tmc, tmc, 0 FROM roads
    UNION SELECT origin, b, steps + 1 FROM walks JOIN leads ON tmc = a WHERE steps < 5),
reach AS (
    SELECT origin, tmc, min(steps) AS steps, (
        SELECT count(*) FROM stored_events e
        WHERE e.tmc = walks.tmc AND event_category = 'accident') AS accidents
    FROM walks GROUP BY origin, tmc)
SELECT origin AS tmc, count(*) AS reached_codes, max(accidents) FILTER (steps = 0) AS own_accidents,
    CAST(sum(accidents) AS BIGINT) AS reach_accidents,
    min(steps) FILTER (accidents > 0) AS steps_to_accident
FROM reach GROUP BY origin"""

COORDINATE_REPAIRS = f"""
WITH {ROADS},
lost AS (
    SELECT event_id, longitude AS x, latitude AS y FROM stored_events
    WHERE event_id NOT IN (
        SELECT event_id FROM stored_events JOIN roads ON {IN_BOX} WHERE {has_point()})),
attempts AS (
    SELECT event_id, unnest([1, 2, 3, 4]) AS attempt,
        unnest(['as_reported', 'sign_lost', 'swapped', 'swapped_and_sign_lost']) AS repair,
        struct_pack(lon := unnest([x, -x, y, -y]), lat := unnest([y, y, x, x])) AS point_geom
    FROM lost)
SELECT event_id, repair, point_geom.lon AS point_lon, point_geom.lat AS point_lat,
    found AS suggested_tmc
FROM attempts JOIN {nearest_segment(f"attempts WHERE {has_point()}", "event_id, attempt")}
    USING (event_id, attempt)
QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY attempt) = 1"""

DIRECTIONAL_ASSIGNMENT = f"""
WITH {ROADS},
located AS (SELECT * EXCLUDE (tmc) FROM stored_events WHERE {has_point()}),
tiered AS (
    SELECT event_id, tmc, distance,
        lower(trim(facility, ' ')) = nullif(lower(trim(road_name, ' ')), '') AS on_road,
        regexp_extract(lower(description), '(north|south|east|west)bound') AS stated,
        CASE WHEN on_road AND stated <> '' AND stated = lower(direction) THEN 1
             WHEN on_road THEN 2 ELSE 3 END AS tier
    FROM {parts.candidates("located")} JOIN roads USING (segment_id, tmc)
    JOIN located USING (event_id)
    QUALIFY tier = min(tier) OVER (PARTITION BY event_id)),
best AS (FROM tiered QUALIFY distance <= min(distance) OVER (PARTITION BY event_id) + 1e-12)
SELECT event_id, min(tmc) AS tmc, ['road_and_direction', 'road', 'position'][tier] AS matched_on,
    found AS standard_tmc
FROM best JOIN {nearest_segment("located")} USING (event_id) GROUP BY event_id, tier, found"""
