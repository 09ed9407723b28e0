"""DuckDB SQL reference queries for the exact reports."""

from lanelog.plans import sql_parts as parts

MONTHLY_EVENT_COUNTS = """
SELECT CAST(year(creation) AS INTEGER) AS year, CAST(month(creation) AS INTEGER) AS month,
    count(*) AS events, count(*) FILTER (event_category = 'accident') AS accidents,
    count(*) FILTER (event_category = 'construction') AS constructions,
    count(*) FILTER (event_category = 'other') AS other_events,
    count(*) FILTER (coalesce(event_category, '') NOT IN ('accident', 'construction', 'other'))
        AS unclassified
FROM stored_events GROUP BY ALL"""

SEGMENT_MONTHLY_SUMMARY = f"""
WITH {parts.ROADS},
described AS (
    SELECT tmc, road_name, sum({parts.metres("a", "b")}) / 1000 AS length_km
    FROM roads JOIN pieces USING (segment_id)
    WHERE segment_id IN (SELECT min(segment_id) FROM roads GROUP BY tmc) GROUP BY ALL)
SELECT tmc, CAST(date_trunc('month', creation) AS DATE) AS month_start, count(*) AS events,
    count(*) FILTER (event_category = 'accident') AS accidents,
    count(*) FILTER (event_category = 'construction') AS constructions, road_name, length_km,
    accidents / nullif(length_km, 0) AS accidents_per_km
FROM stored_events LEFT JOIN described USING (tmc)
WHERE tmc IS NOT NULL AND creation IS NOT NULL
GROUP BY tmc, month_start, road_name, length_km"""

TOP_SEGMENTS_PER_COUNTY = """
SELECT state, from_count AS county,
    CAST(row_number() OVER (PARTITION BY state, from_count ORDER BY count(*) DESC, tmc) AS INTEGER)
        AS place,
    tmc, count(*) AS accidents,
    count(*) / sum(count(*)) OVER (PARTITION BY state, from_count) AS county_share
FROM stored_events
WHERE event_category = 'accident' AND tmc IS NOT NULL AND from_count IS NOT NULL
GROUP BY state, from_count, tmc QUALIFY place <= 5"""

WEEKDAY_HOUR_PROFILE = """
SELECT category AS event_category, CAST(d AS INTEGER) AS weekday, CAST(h AS INTEGER) AS hour,
    count(creation) AS events, count(DISTINCT CAST(creation AS DATE)) AS days,
    count(creation) / nullif(sum(count(creation)) OVER (PARTITION BY category), 0) AS share
FROM (
    FROM unnest(['accident', 'construction', 'other']) c(category),
        range(1, 8) w(d), range(24) t(h))
LEFT JOIN stored_events
    ON event_category = category AND isodow(creation) = d AND hour(creation) = h
GROUP BY category, d, h"""

CLEARANCE_TIME_SUMMARY = """
SELECT facility, event_category, count(*) AS events, avg(m) AS mean_minutes,
    quantile_cont(m, 0.5) AS median_minutes, quantile_cont(m, 0.9) AS p90_minutes,
    max(m) AS max_minutes, count(*) FILTER (m > 1440) AS over_a_day
FROM (SELECT *, (epoch_us(close_time) - epoch_us(creation)) / 6e7 AS m FROM stored_events)
WHERE m >= 0 GROUP BY facility, event_category"""

SEGMENT_BLOCKED_TIME = """
WITH cut AS (
    SELECT event_id, tmc, CAST(m AS DATE) AS month_start, epoch_us(greatest(creation, m)) AS s,
        epoch_us(least(close_time, m + INTERVAL 1 MONTH)) AS e
    FROM (
        SELECT *,
            unnest(range(date_trunc('month', creation), close_time, INTERVAL 1 MONTH)) AS m
        FROM stored_events WHERE tmc IS NOT NULL AND close_time > creation))
SELECT tmc, month_start, count(*) AS events, sum(greatest(0, e - greatest(s, covered))) / 1e6
    AS blocked_seconds, max(at_once) AS peak_events
FROM (
    SELECT *,
        max(e) OVER (PARTITION BY tmc, month_start ORDER BY s, event_id
            ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS covered,
        (SELECT count(*) FROM cut o WHERE o.tmc = cut.tmc AND o.s <= cut.s AND cut.s < o.e)
            AS at_once
    FROM cut)
GROUP BY tmc, month_start"""

OPEN_EVENTS_BY_HOUR = """
SELECT event_category, h AS hour_start, count(*) AS active,
    count(*) FILTER (creation >= h) AS started,
    sum(epoch_us(least(close_time, h + INTERVAL 1 HOUR)) - epoch_us(greatest(creation, h))) / 1e6
        AS event_seconds
FROM (
    SELECT *, unnest(range(date_trunc('hour', creation), close_time, INTERVAL 1 HOUR)) AS h
    FROM stored_events WHERE close_time > creation)
GROUP BY event_category, h"""

EVENT_VERSION_HISTORY = f"""
WITH {parts.FEED},
updates AS (
    SELECT *, row(event_type, facility, creation, close_time, latitude, longitude) AS tracked
    FROM feed WHERE open_time IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY event_id, open_time ORDER BY record_no DESC) = 1),
changes AS (
    FROM updates
    QUALIFY tracked IS DISTINCT FROM lag(tracked) OVER (PARTITION BY event_id ORDER BY open_time))
SELECT event_id, CAST(row_number() OVER in_order AS INTEGER) AS version_no, open_time AS valid_from,
    lead(open_time) OVER in_order AS valid_to, event_type, facility, creation, close_time, latitude,
    longitude
FROM changes WINDOW in_order AS (PARTITION BY event_id ORDER BY open_time)"""

EVENT_TABLE_AS_OF = f"""
WITH {parts.FEED}
SELECT event_id, k.record_no, k.event_type, k.creation, k.open_time, k.close_time, k.event_category,
    EXISTS (
        FROM feed l WHERE l.event_id = k.event_id AND l.fetched_at > TIMESTAMP '2018-10-01'
            AND l.open_time > coalesce(k.open_time, TIMESTAMP '-infinity')) AS revised_later,
    newest.close_time AS final_close_time
FROM {parts.first_row_per_event("feed", "fetched_at <= TIMESTAMP '2018-10-01'")} k
JOIN {parts.first_row_per_event("feed")} newest USING (event_id)"""

SEGMENT_DAY_EPOCHS = """
WITH touched AS MATERIALIZED (
    SELECT event_id, tmc, event_category, CAST(moment AS DATE) AS day,
        CAST(hour(moment) * 12 + minute(moment) // 5 AS INTEGER) AS epoch
    FROM (
        SELECT *, unnest(range(time_bucket(INTERVAL 5 MINUTE, creation), close_time,
            INTERVAL 5 MINUTE)) AS moment
        FROM stored_events WHERE tmc IS NOT NULL AND close_time > creation)),
runs AS (
    SELECT *,
        epoch - dense_rank() OVER (PARTITION BY tmc, day, event_category ORDER BY epoch) AS run
    FROM touched)
SELECT tmc, day, event_category, min(epoch) AS first_epoch, max(epoch) AS last_epoch,
    count(DISTINCT event_id) AS events
FROM runs GROUP BY tmc, day, event_category, run"""

OVERDUE_OPEN_EVENTS = """
WITH usual AS (
    SELECT event_category AS category,
        quantile_cont((epoch_us(close_time) - epoch_us(creation)) // 1000000, [0.5, 0.99])
            AS seconds
    FROM stored_events WHERE close_time >= creation GROUP BY ALL),
silent AS (
    SELECT *, greatest(creation, open_time) AS last_heard,
        epoch_us(TIMESTAMP '2018-12-15') - epoch_us(last_heard) AS micros
    FROM stored_events WHERE close_time IS NULL AND creation IS NOT NULL)
SELECT event_id, event_category, last_heard, micros / 86400e6 AS silent_days,
    greatest(last_heard, creation + to_seconds(floor(seconds[1]))) AS suggested_close
FROM silent JOIN usual ON category IS NOT DISTINCT FROM event_category
WHERE micros / 1e6 > seconds[2]"""
