"""Suggest segments for events where standard matching finds no segment or is ambiguous.

Suggestions are for review only and do not modify the event table.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.events import HAS_POINT, HAS_MILE_MARKER, STATED_DIRECTION
from lanelog.operators.joins import join_lookup
from lanelog.operators.latest import latest_per_key
from lanelog.operators.matching import RoadMatcher
from lanelog.sources.scratch import checkpointed

# Candidate (longitude, latitude) expressions for an event's reported coordinates, in priority order.
POINT_REPAIRS = {
    "as_reported": ("longitude", "latitude"),
    "sign_lost": ("-longitude", "latitude"),
    "swapped": ("latitude", "longitude"),
    "swapped_and_sign_lost": ("-latitude", "longitude"),
}


def suggest_by_mile_marker(events: DataFrame, max_tenths: int = 5) -> DataFrame:
    """Suggest a segment for each event with no point or segment, from events at nearby mile markers.

    Donor events are first deduplicated to one per road and tenth of a mile, so the cost per event
    does not grow with the number of events on a road.
    """
    events_with_markers = events.where(HAS_MILE_MARKER).selectExpr(
        "event_id",
        "facility",
        "tmc",
        "point_geom",
        "int(round(from_mile_marker * 10)) AS tenth",
    )
    nearest_donors = (
        events_with_markers.where("tmc IS NOT NULL")
        .groupBy("facility", "tenth")
        .agg(F.expr("min(struct(tmc, event_id)) AS donor"))
        .selectExpr("*", f"explode(sequence({-max_tenths}, {max_tenths})) AS shift")
        .groupBy("facility", F.expr("tenth + shift AS tenth"))
        .agg(F.expr("min(struct(abs(shift) AS apart, donor)) AS offer"))
    )
    targets = events_with_markers.where(f"tmc IS NULL AND NOT {HAS_POINT}")
    return join_lookup(
        targets, nearest_donors, ["facility", "tenth"], "left"
    ).selectExpr(
        "event_id",
        "offer.donor.tmc AS suggested_tmc",
        "offer.donor.event_id AS donor_id",
        "offer.apart AS tenths_apart",
    )


def suggest_points(events: DataFrame, matcher: RoadMatcher) -> DataFrame:
    """For each event with no point on the network, return the first repair that matches a segment.

    The feed can swap coordinates or drop minus signs, and file loads omit some points. Each
    candidate repair of the reported coordinates is validated against the road map.
    """
    events_with_coordinates = events.where(
        "longitude IS NOT NULL AND latitude IS NOT NULL"
    ).select("event_id", "longitude", "latitude", "point_geom")
    repair_structs = ", ".join(
        f"struct('{repair}' AS repair, struct({lon} AS lon, {lat} AS lat) AS point_geom)"
        for repair, (lon, lat) in POINT_REPAIRS.items()
    )
    candidate_points = checkpointed(
        matcher.with_reach(events_with_coordinates)
        .where("NOT in_reach")
        .selectExpr(
            "event_id", f"posexplode(array({repair_structs})) AS (attempt, reading)"
        )
        .select("event_id", "attempt", "reading.*")
    )
    matched = matcher.with_nearest(candidate_points).where("nearest_tmc IS NOT NULL")
    return latest_per_key(matched, ["event_id"], ["-attempt"]).selectExpr(
        "event_id",
        "repair",
        "point_geom.lon AS point_lon",
        "point_geom.lat AS point_lat",
        "nearest_tmc AS suggested_tmc",
    )


def suggest_by_direction(events: DataFrame, prepared_segments: DataFrame) -> DataFrame:
    """Return each geolocated event's nearest segment, preferring its stated road and direction.

    Both directions of a road often share one geometry, and roads cross at junctions, so distance
    alone often picks the wrong carriageway. `matched_on` is the most specific match found (road
    and direction, road only, or position only); `standard_tmc` is what the load jobs would assign.
    """

    def build_match_keys(road: str, direction: str) -> str:
        name = f"nullif(lower(trim({road})), '')"
        return f"array({direction} || ' on ' || {name}, 'on ' || {name}, 'anywhere')"

    event_keys = build_match_keys("facility", STATED_DIRECTION)
    keyed_events = events.where(HAS_POINT).selectExpr(
        "event_id", "point_geom", f"posexplode({event_keys}) AS (tier, lane)"
    )
    keyed_segments = prepared_segments.selectExpr(
        "*", f"explode({build_match_keys('road_name', 'lower(direction)')}) AS lane"
    )
    return (
        RoadMatcher(keyed_segments.where("lane IS NOT NULL"))
        .agreeing_in("lane")
        .with_nearest(checkpointed(keyed_events.where("lane IS NOT NULL")))
        .where("nearest_tmc IS NOT NULL")
        .groupBy("event_id")
        .agg(
            F.expr("min_by(nearest_tmc, tier) AS tmc"),
            F.expr(
                "array('road_and_direction', 'road', 'position')[min(tier)] AS matched_on"
            ),
            F.expr("max_by(nearest_tmc, tier) AS standard_tmc"),
        )
    )
