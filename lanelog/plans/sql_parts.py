"""SQL fragments shared by the jobs' DuckDB reference queries.

These use step-by-step, brute-force logic for readability and share no code with the Spark jobs.
They expect the data directory's tables to be registered as views.
"""

TYPED_COLUMNS_SQL = """event_id, event_type, facility, creation, open_time, close_time, duration, description,
    from_city, from_count, to_city, state, from_mile_marker, to_mile_marker, latitude, longitude"""
EVENT_COLUMNS_SQL = f"{TYPED_COLUMNS_SQL}, event_category, point_geom, tmc"
FLAT_EVENT_COLUMNS_SQL = f"""{TYPED_COLUMNS_SQL}, event_category,
    point_geom.lon AS point_lon, point_geom.lat AS point_lat, tmc"""

LATEST_FIRST_ORDER = "open_time DESC NULLS LAST, record_no DESC"


def has_point(point: str = "point_geom") -> str:
    """Check that a point is non-null, finite and in range. Parquet statistics hide NaN from range filters."""
    return f"""coalesce(isfinite({point}.lon + {point}.lat)
        AND {point}.lon BETWEEN -180 AND 180 AND {point}.lat BETWEEN -90 AND 90, false)"""


NEEDS_SEGMENT = (
    f"(tmc IS NULL AND close_time >= TIMESTAMP '1900-01-01' AND {has_point()})"
)


def time_value(text: str) -> str:
    """Parse `text` as a timestamp, or null if invalid."""
    date_pattern = "([0-9]{4}/[0-9]{2}/[0-9]{2}|[0-9]{4}-[0-9]{2}-[0-9]{2})"
    return f"""CASE WHEN regexp_full_match({text}, '{date_pattern} ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]')
        AND {text} NOT LIKE '0000%' THEN try_cast(replace({text}, '/', '-') AS TIMESTAMP) END"""


def number_value(text: str) -> str:
    """Parse `text` as a finite double, or null if invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '-?[0-9]+(\.[0-9]+)?([eE][+-]?[0-9]+)?')
        AND isfinite(try_cast({text} AS DOUBLE)) THEN try_cast({text} AS DOUBLE) END"""


def metres(a: str, b: str) -> str:
    """Compute the great-circle (haversine) distance between two points, in metres."""
    return f"""(2 * 6371000 * asin(least(1, sqrt(pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
          * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)))))"""


def flag_well_formed(records: str) -> str:
    """Add a `well_formed` validation flag to raw records."""
    parse_checks = [
        f"(coalesce({column}, '') = '' OR {parse(column)} IS NOT NULL)"
        for parse, columns in (
            (time_value, ("start_date_time", "last_update", "manual_close_date")),
            (
                number_value,
                ("primary_marker", "secondary_marker", "point_lat", "point_lon"),
            ),
        )
        for column in columns
    ]
    return f"""(SELECT *, coalesce(id, '') <> '' AND {" AND ".join(parse_checks)} AS well_formed
        FROM {records})"""


def cast_records(records: str, extra_columns: str) -> str:
    """Cast well-formed records to typed rows, adding `point_geom` and keeping `extra_columns`."""
    return f"""(
    SELECT * EXCLUDE (lon, lat), CASE WHEN lon IS NOT NULL AND lat IS NOT NULL THEN struct_pack(
        lon := lon,
        lat := CASE WHEN lat > 90 THEN 180 - lat WHEN lat < -90 THEN -180 - lat ELSE lat END
    ) END AS point_geom
    FROM (
        SELECT *,
            longitude - if(abs(longitude) > 180, 360 * ceil((longitude - 180) / 360), 0) AS lon,
            latitude - if(abs(latitude) > 90, 360 * ceil((latitude - 180) / 360), 0) AS lat
        FROM (
            SELECT {extra_columns}, id AS event_id, nullif(event_type, '') AS event_type,
                nullif(facility, '') AS facility, {time_value("start_date_time")} AS creation,
                {time_value("last_update")} AS open_time,
                {time_value("manual_close_date")} AS close_time,
                nullif(event_duration, '') AS duration,
                nullif(summary_description, '') AS description, nullif(from_city, '') AS from_city,
                nullif(county, '') AS from_count, nullif(to_city, '') AS to_city,
                nullif(state, '') AS state, {number_value("primary_marker")} AS from_mile_marker,
                {number_value("secondary_marker")} AS to_mile_marker,
                {number_value("point_lat")} AS latitude, {number_value("point_lon")} AS longitude
            FROM {flag_well_formed(records)} WHERE well_formed)))"""


def mapped(event_type: str) -> str:
    """Look up the category for `event_type`, which must be a table-qualified column name."""
    return f"""coalesce(nullif((
        SELECT entry.event_category FROM type_categories entry
        WHERE entry.event_type = lower({event_type})
        ORDER BY entry_no DESC LIMIT 1), ''), 'other')"""


def add_category(rows: str) -> str:
    """Add the mapped `event_category` to typed rows."""
    return f"(SELECT *, {mapped('t.event_type')} AS event_category FROM {rows} t)"


FEED = f"feed AS MATERIALIZED {add_category(cast_records('feed_records', 'record_no, fetched_at'))}"


def first_row_per_event(
    rows: str, condition: str = "true", order: str = LATEST_FIRST_ORDER
) -> str:
    """Filter by `condition`, then keep the first row per event when sorted by `order`."""
    return f"""(SELECT * FROM {rows} WHERE {condition}
        QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY {order}) = 1)"""


def incremental_batch(table: str, end: str) -> str:
    """Select the latest record per NY event created between the watermark of `table` and `end`."""
    watermark = f"(SELECT date_trunc('second', max(creation)) FROM {table})"
    return first_row_per_event(
        "feed", f"state = 'NY' AND creation BETWEEN {watermark} AND TIMESTAMP '{end}'"
    )


def upserted(table: str, batch: str) -> str:
    """Select the contents of the event table after upserting `batch`."""
    return f"""(
    SELECT {EVENT_COLUMNS_SQL} FROM {table} ANTI JOIN {batch} USING (event_id)
    UNION ALL
    SELECT {EVENT_COLUMNS_SQL} FROM {batch} LEFT JOIN (SELECT event_id, tmc FROM {table}) USING (event_id))"""


def roads(segments: str = "road_segments") -> str:
    """Build CTEs for valid segments with buffered bounding boxes (`roads`) and their edges (`pieces`)."""
    return f"""
    lines AS (
        SELECT segment_id, unnest(polylines) AS line, generate_subscripts(polylines, 1) AS line_no
        FROM {segments} WHERE tmc <> ''),
    vertices AS (
        SELECT segment_id, line_no, unnest(line) AS v, generate_subscripts(line, 1) AS vertex_no
        FROM lines),
    roads AS MATERIALIZED (
        SELECT * FROM {segments} JOIN (
            SELECT segment_id, count(*) AS vertex_count,
                min(v.lon) - 150 / (111320 * cos(radians(max(abs(v.lat))))) AS min_lon,
                min(v.lat) - 150 / 110574 AS min_lat,
                max(v.lon) + 150 / (111320 * cos(radians(max(abs(v.lat))))) AS max_lon,
                max(v.lat) + 150 / 110574 AS max_lat
            FROM vertices GROUP BY segment_id
            HAVING bool_and(coalesce(abs(v.lon) <= 180 AND abs(v.lat) <= 89, false))
        ) USING (segment_id)
        WHERE segment_id NOT IN (SELECT segment_id FROM lines WHERE coalesce(len(line), 0) < 2)),
    pieces AS MATERIALIZED (
        SELECT segment_id, v AS a,
            lead(v) OVER (PARTITION BY segment_id, line_no ORDER BY vertex_no) AS b
        FROM vertices SEMI JOIN roads USING (segment_id) QUALIFY b IS NOT NULL)"""


ROADS = roads()
IN_BOX = "point_geom.lon BETWEEN min_lon AND max_lon AND point_geom.lat BETWEEN min_lat AND max_lat"

# Distance from the origin to the line segment between (x1, y1) and (x2, y2).
ORIGIN_DISTANCE = """CASE
    WHEN x1 * (x2 - x1) + y1 * (y2 - y1) >= 0 THEN sqrt(x1 * x1 + y1 * y1)
    WHEN x2 * (x2 - x1) + y2 * (y2 - y1) <= 0 THEN sqrt(x2 * x2 + y2 * y2)
    ELSE abs(x1 * y2 - x2 * y1) / sqrt(pow(x2 - x1, 2) + pow(y2 - y1, 2)) END"""


def candidates(points: str, key: str = "event_id") -> str:
    """Compute each point's distance to every segment whose buffered bounding box contains it."""
    return f"""(
    SELECT {key}, segment_id, tmc, min({ORIGIN_DISTANCE}) AS distance
    FROM (
        SELECT *, a.lon - point_geom.lon AS x1, a.lat - point_geom.lat AS y1,
            b.lon - point_geom.lon AS x2, b.lat - point_geom.lat AS y2
        FROM (SELECT {key}, point_geom FROM {points}) JOIN roads ON {IN_BOX}
        JOIN pieces USING (segment_id))
    GROUP BY {key}, segment_id, tmc)"""


def nearest_segment(points: str, key: str = "event_id") -> str:
    """Select the TMC code of each point's nearest candidate segment as `found`."""
    return f"""(
    SELECT {key}, min(tmc) AS found FROM (
        SELECT * FROM {candidates(points, key)}
        QUALIFY distance <= min(distance) OVER (PARTITION BY {key}) + 1e-12)
    GROUP BY {key})"""


def assigned(table: str) -> str:
    """Select the contents of the event table after assigning segments to pending events."""
    return f"""(SELECT {TYPED_COLUMNS_SQL}, event_category, point_geom, coalesce(tmc, found) AS tmc
        FROM {table} LEFT JOIN {nearest_segment(f"{table} WHERE {NEEDS_SEGMENT}")} USING (event_id))"""


def elements(documents: str, key: str) -> str:
    """Unnest the JSON array at `key` in each document's `body` into `element` and `position`."""
    return f"""(
    SELECT * EXCLUDE (items), unnest(items) AS element, generate_subscripts(items, 1) AS position
    FROM (
        SELECT * EXCLUDE (body), CASE WHEN json_valid(body) THEN
            CASE WHEN json_type(body, '$.{key}') = 'ARRAY' THEN json_extract(body, '$.{key}[*]') END
        END AS items FROM {documents}))"""


def quote_json_numbers(documents: str) -> str:
    """Quote numeric JSON fields so that DuckDB does not normalise their digits."""
    number_pattern = (
        r"""([A-Za-z]"\s*:\s*)(-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?)(\s*[,}])"""
    )
    quoted_body = rf"""regexp_replace(body, '{number_pattern}', '\1"\2"\3', 'g')"""
    return f"(SELECT * REPLACE ({quoted_body} AS body) FROM {documents})"


def json_records(rows: str) -> str:
    """Extract the feed columns from the JSON value in `element`."""
    return f"""(
    SELECT *, element->>'id' AS id, element->>'eventType' AS event_type,
        element->>'facility' AS facility, element->>'startDateTime' AS start_date_time,
        element->>'lastUpdate' AS last_update, element->>'manualCloseDate' AS manual_close_date,
        element->>'eventDuration' AS event_duration,
        element->>'summaryDescription' AS summary_description, element->>'FromCity' AS from_city,
        element->>'county' AS county, element->>'ToCity' AS to_city, element->>'state' AS state,
        element->>'PrimaryMarker' AS primary_marker,
        element->>'secondaryMarker' AS secondary_marker, element->>'pointLAT' AS point_lat,
        element->>'pointLON' AS point_lon
    FROM {rows})"""


LIST_RECORDS = f"""
    listed AS MATERIALIZED {json_records(elements(quote_json_numbers("list_files"), "list"))},
    accepted AS (
        SELECT * FROM {cast_records("listed", "file_id, position")}
        WHERE file_id NOT IN (SELECT file_id FROM {flag_well_formed("listed")} WHERE NOT well_formed))"""
LATEST_LISTED_ORDER = "file_id DESC, open_time DESC NULLS LAST, position DESC"

_PUBLISHED_LINES = """(
    SELECT *, split_part(file_name, '.', 2) AS stamp,
        CASE WHEN json_valid(line) THEN CAST(line AS JSON) END AS element
    FROM extract_lines WHERE ends_with(file_name, '.ndjson.gz'))"""
EXTRACT_RECORDS = f"extracted AS MATERIALIZED {json_records(_PUBLISHED_LINES)}"

BACKUP = """backup AS (
    SELECT * FROM event_backups WHERE file_name = (
        SELECT max(file_name) FROM backup_files
        WHERE finished AND file_name LIKE 'events.%.sql.gz'))"""


def connected_components(edges: str) -> str:
    """Build a recursive `labels` CTE where `min(label)` per `node` is its connected component ID."""
    return f"""
    both_ways AS MATERIALIZED (SELECT a, b FROM {edges} UNION SELECT b, a FROM {edges}),
    labels(node, label) AS (
        SELECT a, a FROM both_ways GROUP BY a HAVING a <= min(b)
        UNION
        SELECT b, label FROM labels JOIN both_ways ON node = a WHERE label <= b)"""
