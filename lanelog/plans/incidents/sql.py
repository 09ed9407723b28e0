"""DuckDB SQL reference queries for the incident analyses."""

from lanelog.plans.sql_parts import connected_components, has_point, metres

DUPLICATE_REPORT_GROUPS = f"""
WITH RECURSIVE
reports AS (FROM stored_events WHERE {has_point()}),
linked AS (
    SELECT x.event_id AS a, y.event_id AS b FROM reports x JOIN reports y
        ON x.event_category = y.event_category
        AND y.creation BETWEEN x.creation AND x.creation + INTERVAL 600 SECOND
    WHERE a <> b AND {metres("x.point_geom", "y.point_geom")} <= 100),
{connected_components("linked")}
SELECT event_id, group_id, count(*) OVER (PARTITION BY group_id) AS group_size,
    row_number() OVER (PARTITION BY group_id ORDER BY creation, event_id) = 1 AS is_first
FROM (SELECT node AS event_id, min(label) AS group_id FROM labels GROUP BY node)
JOIN reports USING (event_id)"""

SECONDARY_ACCIDENT_CHAINS = f"""
WITH RECURSIVE
accidents AS (FROM stored_events WHERE event_category = 'accident' AND {has_point()}),
primaries AS MATERIALIZED (
    SELECT b.event_id, a.event_id AS primary_id
    FROM accidents b JOIN accidents a ON a.creation < b.creation AND b.creation < a.close_time
    WHERE {metres("a.point_geom", "b.point_geom")} <= 500
    QUALIFY row_number() OVER (PARTITION BY b.event_id ORDER BY a.creation DESC, a.event_id) = 1),
chains AS (
    SELECT event_id, primary_id, primary_id AS root_id, 1 AS depth FROM primaries
    WHERE primary_id NOT IN (SELECT event_id FROM primaries)
    UNION ALL
    SELECT p.event_id, p.primary_id, root_id, depth + 1
    FROM chains c JOIN primaries p ON p.primary_id = c.event_id)
FROM chains"""

ACCIDENTS_IN_WORK_ZONES = """
SELECT a.event_id, a.tmc, count(*) OVER (PARTITION BY a.event_id) AS zones,
    z.event_id AS zone_event_id,
    (epoch_us(a.creation) - epoch_us(z.creation)) / 1e6 AS seconds_into_zone
FROM stored_events a JOIN stored_events z
    ON a.tmc = z.tmc AND z.creation <= a.creation AND a.creation < z.close_time
WHERE a.event_category = 'accident' AND z.event_category = 'construction'
QUALIFY row_number() OVER (PARTITION BY a.event_id ORDER BY z.creation DESC, z.event_id) = 1"""

ACCIDENT_HOTSPOTS = f"""
WITH RECURSIVE
accidents AS (
    SELECT point_geom.lon AS lon, point_geom.lat AS lat, CAST(floor(lon * 500) AS BIGINT) AS x,
        CAST(floor(lat * 500) AS BIGINT) AS y
    FROM stored_events
    WHERE event_category = 'accident' AND {has_point()} AND NOT (lon = 0 AND lat = 0)),
dense AS MATERIALIZED (
    SELECT x, y, row_number() OVER (ORDER BY x, y) AS node FROM accidents
    GROUP BY x, y HAVING count(*) >= 3),
touching AS (
    SELECT p.node AS a, q.node AS b
    FROM dense p JOIN dense q ON abs(p.x - q.x) <= 1 AND abs(p.y - q.y) <= 1),
{connected_components("touching")}
SELECT arg_min(x, node) AS cell_x, arg_min(y, node) AS cell_y, count(DISTINCT node) AS cells,
    count(*) AS accidents, avg(lon) AS centre_lon, avg(lat) AS centre_lat
FROM accidents JOIN dense USING (x, y)
JOIN (SELECT node, min(label) AS hotspot FROM labels GROUP BY node) USING (node)
GROUP BY hotspot"""
