"""Match events that span two mile markers to all the segments they cover.

Each event is assigned a route (one road in one direction) from its point, road name and
description. Roads with the same name elsewhere are separate routes and are excluded. The map's
mileage can reset partway along a road while event mile markers keep increasing, so consecutive
carriageways are offset onto one continuous mileage scale.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.events import STATED_DIRECTION
from lanelog.operators.graph import resolve_roots
from lanelog.operators.joins import join_lookup
from lanelog.operators.matching import RoadMatcher
from lanelog.operators.segments import END_VERTEX, START_VERTEX, with_buffered_bbox
from lanelog.sources.scratch import checkpointed

# An event is inconsistent if its markers are farther than this from the mileage at its point.
MAX_DISAGREEMENT_MILES = 2

_ROAD_KEY = ["road_name", "direction"]
_TOLERANCE_MILES = 1e-9


def find_covered_segments(
    events: DataFrame, valid_segments: DataFrame, markers: DataFrame
) -> DataFrame:
    """Return one row per covered segment for each event with two distinct mile markers.

    `position` orders segments from the first marker to the second, `covered_miles` is the event's
    overlap with the segment, and `uncovered_miles` is the event length that no segment covers.
    `is_placed` is true if the route was matched by the event's point; otherwise the road name and
    the direction in the description must identify a unique route. Matched events have `status`
    'covered' or 'partial'. Unmatched events get a single row with no segment and a status of
    'bad_markers', 'unknown_road', 'ambiguous', 'markers_disagree' (with the point) or 'uncovered'.
    """
    segments = build_route_segments(valid_segments, markers)
    routes = checkpointed(
        segments.groupBy("route", *_ROAD_KEY).agg(
            F.expr("min(low_mile) AS route_low"),
            F.expr("max(high_mile) AS route_high"),
            F.expr("(max(high_mile) - min(low_mile)) / count(1) AS slot_miles"),
        )
    )
    mile_ranges = checkpointed(
        _assign_routes(_get_mile_ranges(events), segments, routes)
    )
    overlaps = _compute_segment_overlaps(
        mile_ranges.where("refusal IS NULL"), segments, routes.drop(*_ROAD_KEY)
    )
    event_window = "PARTITION BY event_id"
    position = f"row_number() OVER ({event_window} ORDER BY heading * begins)"
    uncovered_miles = f"high - low - nvl(sum(ends - begins) OVER ({event_window}), 0)"
    return (
        mile_ranges.select("event_id", "low", "high", "heading", "refusal", "is_placed")
        .join(overlaps, "event_id", "left")
        .selectExpr(
            "*", f"greatest(0D, round({uncovered_miles}, 9)) AS uncovered_miles"
        )
        .selectExpr(
            "event_id",
            "CASE WHEN tmc IS NULL THEN nvl(refusal, 'uncovered') "
            "WHEN uncovered_miles > 0 THEN 'partial' ELSE 'covered' END AS status",
            "is_placed",
            "IF(refusal <=> 'bad_markers', NULL, uncovered_miles) AS uncovered_miles",
            f"nvl2(tmc, {position}, NULL) AS position",
            "tmc",
            *_ROAD_KEY,
            "IF(heading > 0, begins, ends) AS from_mile_marker",
            "IF(heading > 0, ends, begins) AS to_mile_marker",
            "ends - begins AS covered_miles",
        )
    )


def build_route_segments(valid_segments: DataFrame, markers: DataFrame) -> DataFrame:
    """Return named segments with distinct, finite start and end miles, adding `route`, `low_mile`
    and `high_mile`. `counts_up` is true if mileage increases in the direction of travel.
    """
    marked_segments = checkpointed(
        valid_segments.join(markers, "segment_id")
        .where("road_name IS NOT NULL AND start_mile != end_mile")
        .where(_is_finite("end_mile - start_mile"))
        .selectExpr("*", "end_mile > start_mile AS counts_up")
        .selectExpr(
            "segment_id",
            "tmc",
            "road_name",
            "lower(direction) AS direction",
            "polylines",
            "carriageway_id",
            "counts_up",
            "least(start_mile, end_mile) AS low_mile",
            "greatest(start_mile, end_mile) AS high_mile",
        )
    )
    joined = join_lookup(
        marked_segments,
        _find_route_continuations(marked_segments),
        ["carriageway_id"],
        "left",
    )
    offset_miles = {
        column: F.expr(f"{column} + nvl(length, 0)")
        for column in ("low_mile", "high_mile")
    }
    route = F.struct(F.coalesce("root", "carriageway_id").alias("first"), *_ROAD_KEY)
    return checkpointed(
        joined.withColumns({"route": route, **offset_miles}).drop("root", "length")
    )


def _find_route_continuations(marked_segments: DataFrame) -> DataFrame:
    """For each carriageway that starts where another on the same road and direction ends, return
    the first carriageway in the chain (`root`) and the mileage offset to add (`length`).
    """
    low_vertex = f"IF(counts_up, {START_VERTEX}, {END_VERTEX})"
    high_vertex = f"IF(counts_up, {END_VERTEX}, {START_VERTEX})"
    endpoints = marked_segments.groupBy("carriageway_id", *_ROAD_KEY).agg(
        F.expr(f"min(struct(low_mile AS mile, {low_vertex} AS vertex)) AS first"),
        F.expr(f"max(struct(high_mile AS mile, {high_vertex} AS vertex)) AS last"),
    )
    edges = (
        endpoints.selectExpr("*", "posexplode(array(first, last)) AS (side, end)")
        .groupBy(*_ROAD_KEY, "end.vertex")
        .agg(
            F.expr(
                "min(IF(side = 0, struct(carriageway_id AS id, end.mile), NULL)) AS begins"
            ),
            F.expr(
                "min(IF(side = 1, struct(carriageway_id AS id, end.mile), NULL)) AS ends"
            ),
        )
        .where("begins.id != ends.id")
        .groupBy(F.expr("begins.id AS node"))
        .agg(
            F.expr(
                "min(struct(ends.id AS parent, ends.mile - begins.mile AS length)) AS link"
            )
        )
    )
    return resolve_roots(edges.select("node", "link.*")).withColumnRenamed(
        "node", "carriageway_id"
    )


def _is_finite(expr: str) -> str:
    return f"abs({expr}) < double('inf')"


def _get_mile_ranges(events: DataFrame) -> DataFrame:
    return events.where("from_mile_marker != to_mile_marker").selectExpr(
        "event_id",
        "facility AS road_name",
        f"{STATED_DIRECTION} AS stated",
        "point_geom",
        "least(from_mile_marker, to_mile_marker) AS low",
        "greatest(from_mile_marker, to_mile_marker) AS high",
        "sign(to_mile_marker - from_mile_marker) AS heading",
    )


def _assign_routes(
    mile_ranges: DataFrame, segments: DataFrame, routes: DataFrame
) -> DataFrame:
    """Assign each mile range a `route`, or a rejection reason in `refusal`.

    Candidate segments on the event's road are ranked by mileage consistent with its markers, then
    by matching stated direction, then by distance, then by mileage running the way its markers do.
    """
    matcher = RoadMatcher(with_buffered_bbox(segments)).agreeing_in("road_name")
    markers_disagree = (
        f"greatest(low - high_mile, low_mile - high) > {MAX_DISAGREEMENT_MILES}"
    )
    sort_keys = "(direction = stated) IS NOT TRUE, round(distance, 9), counts_up != (heading > 0)"
    spatial_matches = (
        matcher.candidates(mile_ranges)
        .select("event_id", "segment_id", "distance")
        .join(segments.drop("road_name"), "segment_id")
        .join(mile_ranges, "event_id")
        .groupBy("event_id")
        .agg(
            F.expr(
                f"min(struct({markers_disagree} AS disagrees, {sort_keys}, route)) AS place"
            )
        )
    )
    routes_by_name = (
        routes.selectExpr(
            "*", "explode(array_distinct(array(direction, NULL))) AS stated"
        )
        .groupBy("road_name", "stated")
        .agg(F.expr("count(1) AS namesakes"), F.expr("min(route) AS named_route"))
    )
    rejection_reason = f"""CASE WHEN NOT {_is_finite("high - low")} THEN 'bad_markers'
        WHEN place IS NOT NULL THEN IF(place.disagrees, 'markers_disagree', NULL)
        WHEN namesakes IS NULL THEN 'unknown_road' WHEN namesakes > 1 THEN 'ambiguous' END"""
    return (
        join_lookup(mile_ranges, routes_by_name, ["road_name", "stated"], "left")
        .join(spatial_matches, "event_id", "left")
        .selectExpr(
            "event_id",
            "low",
            "high",
            "heading",
            "coalesce(place.route, named_route) AS route",
            "place IS NOT NULL AS is_placed",
            f"{rejection_reason} AS refusal",
        )
    )


def _compute_segment_overlaps(
    mile_ranges: DataFrame, segments: DataFrame, routes: DataFrame
) -> DataFrame:
    """Compute the overlap (`begins`, `ends`) of each mile range with each segment on its route.

    Mileage shared by two segments goes to the one that starts lower. This is a binned range join:
    both sides are exploded into the route's mileage bins (`slot`), and each pair is kept only in
    the bin where its overlap begins, to avoid duplicates.
    """

    def explode_bins(df: DataFrame, low_col: str, high_col: str) -> DataFrame:
        first_bin = _mile_bin_expr(f"greatest({low_col}, route_low)")
        last_bin = _mile_bin_expr(f"least({high_col}, route_high)")
        in_range = join_lookup(df, routes, ["route"]).where(
            f"{low_col} < route_high AND {high_col} > route_low"
        )
        return in_range.selectExpr(
            "*", f"explode(sequence({first_bin}, {last_bin})) AS slot"
        )

    previous_max_mile = (
        "max(high_mile) OVER (PARTITION BY route ORDER BY low_mile, segment_id "
        "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    )
    disjoint_segments = segments.selectExpr(
        "route",
        "tmc",
        *_ROAD_KEY,
        "high_mile",
        f"greatest(low_mile, {previous_max_mile}) AS own_from",
    ).where("own_from < high_mile")
    binned_ranges = explode_bins(mile_ranges, "low", "high").select(
        "event_id", "low", "high", "route", "slot"
    )
    return (
        join_lookup(
            binned_ranges,
            explode_bins(disjoint_segments, "own_from", "high_mile"),
            ["route", "slot"],
        )
        .selectExpr(
            "*", "greatest(low, own_from) AS begins", "least(high, high_mile) AS ends"
        )
        .where(
            f"ends - begins > {_TOLERANCE_MILES}D AND {_mile_bin_expr('begins')} = slot"
        )
        .select("event_id", "tmc", *_ROAD_KEY, "begins", "ends")
    )


def _mile_bin_expr(mile: str) -> str:
    return f"floor(({mile} - route_low) / slot_miles)"
