"""Duplicate reports, secondary accidents, work zone accidents and accident hotspots."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.events import HAS_POINT, IS_ACCIDENT, IS_CONSTRUCTION
from lanelog.functions.times import SECOND, to_micros
from lanelog.operators.graph import resolve_roots, with_components
from lanelog.operators.joins import join_lookup
from lanelog.operators.proximity import find_latest_nearby_span, with_proximity_groups
from lanelog.operators.spans import find_covering_spans
from lanelog.sources.scratch import checkpointed

_START = to_micros("creation")
_END = to_micros("close_time")


def find_duplicate_reports(
    events: DataFrame, radius_m: float = 100, gap_s: int = 600
) -> DataFrame:
    """Find and group events that likely report the same incident under different ids.

    Events of the same category are linked if they start within `radius_m` metres and `gap_s`
    seconds of each other. Each group is a connected component of the resulting graph.
    """
    reports = events.where(
        f"{HAS_POINT} AND creation IS NOT NULL AND event_category IS NOT NULL"
    ).selectExpr(
        "event_id", "event_category", f"{_START} AS instant", "point_geom AS point"
    )
    grouped_reports = checkpointed(
        with_proximity_groups(
            reports, "event_category", radius_m, gap_s * SECOND
        ).select("event_id", "instant", "component")
    )
    group_stats = grouped_reports.groupBy("component").agg(
        F.expr("min(event_id) AS group_id"),
        F.expr("count(1) AS group_size"),
        F.expr("min_by(event_id, struct(instant, event_id)) AS first_id"),
    )
    return join_lookup(
        grouped_reports, group_stats.where("group_size > 1"), ["component"]
    ).selectExpr(
        "event_id", "group_id", "group_size", "event_id = first_id AS is_first"
    )


def find_accident_chains(events: DataFrame, radius_m: float = 500) -> DataFrame:
    """Find secondary accidents and trace each one back to the root of its chain.

    An accident is secondary if it happens near an earlier one that is still open. Its primary is
    the latest such accident; `depth` is the number of hops to the root.
    """
    accidents = events.where(f"{IS_ACCIDENT} AND {HAS_POINT} AND creation IS NOT NULL")
    secondary_candidates = accidents.selectExpr(
        "event_id", f"{_START} AS instant", "point_geom AS point"
    )
    # A primary must be strictly earlier, so its span starts one microsecond after its creation.
    primary_candidates = accidents.where("close_time > creation").selectExpr(
        "event_id AS span_id",
        f"{_START} + 1 AS span_start",
        f"{_END} AS span_end",
        "point_geom AS span_point",
    )
    primaries = find_latest_nearby_span(
        secondary_candidates, primary_candidates, radius_m
    )
    edges = checkpointed(
        join_lookup(secondary_candidates, primaries, ["instant", "point"]).selectExpr(
            "event_id AS node", "span_id AS parent", "1 AS length"
        )
    )
    chains = edges.drop("length").join(resolve_roots(edges), "node")
    return chains.toDF("event_id", "primary_id", "root_id", "depth")


def find_work_zone_accidents(events: DataFrame) -> DataFrame:
    """Find accidents on segments under active construction, each with its latest work zone."""
    assigned_events = events.where("tmc IS NOT NULL AND creation IS NOT NULL")
    accidents = assigned_events.where(IS_ACCIDENT).selectExpr(
        "event_id", "tmc", f"{_START} AS instant"
    )
    work_zones = assigned_events.where(
        f"{IS_CONSTRUCTION} AND close_time > creation"
    ).selectExpr(
        "event_id AS zone_id", "tmc", f"{_START} AS span_start", f"{_END} AS span_end"
    )
    latest_first = "struct(-span_start AS minus_start, zone_id)"
    active_zones = find_covering_spans(accidents, work_zones, ["tmc"], latest_first)
    return join_lookup(accidents, active_zones, ["tmc", "instant"]).selectExpr(
        "event_id",
        "tmc",
        "spans AS zones",
        "preferred.zone_id AS zone_event_id",
        f"(instant + preferred.minus_start) / {SECOND} AS seconds_into_zone",
    )


def find_hotspots(
    events: DataFrame, cells_per_degree: int = 500, min_accidents: int = 3
) -> DataFrame:
    """Find clusters of adjacent grid cells with at least `min_accidents` accidents per cell.

    The point (0, 0) is excluded because the feed uses it as a placeholder for an unknown position.
    """
    dense_cells = checkpointed(
        events.where(f"{IS_ACCIDENT} AND {HAS_POINT}")
        .select("point_geom.*")
        .where("lon != 0 OR lat != 0")
        .groupBy(
            F.expr(f"floor(lon * {cells_per_degree}) AS cell_x"),
            F.expr(f"floor(lat * {cells_per_degree}) AS cell_y"),
        )
        .agg(
            F.expr("count(1) AS accidents"),
            F.expr("sum(lon) AS lon_sum"),
            F.expr("sum(lat) AS lat_sum"),
        )
        .where(f"accidents >= {min_accidents}")
        .selectExpr("*", "shiftleft(cell_x, 32) + cell_y AS node")
    )
    # Edges are undirected, so link each cell only to its north, south-east, east and north-east
    # neighbours; the other four neighbours link to it.
    east_offset = 2**32
    edges = dense_cells.selectExpr(
        "node AS a",
        f"explode(array(node + 1, node + {east_offset - 1}, node + {east_offset}, node + {east_offset + 1})) AS b",
    ).join(dense_cells.selectExpr("node AS b"), "b", "left_semi")
    return (
        with_components(dense_cells, edges)
        .groupBy("component")
        .agg(
            F.expr("min(struct(cell_x, cell_y)) AS corner"),
            F.expr("count(1) AS cells"),
            F.expr("sum(accidents) AS accidents"),
            F.expr("sum(lon_sum) / sum(accidents) AS centre_lon"),
            F.expr("sum(lat_sum) / sum(accidents) AS centre_lat"),
        )
        .select("corner.*", "cells", "accidents", "centre_lon", "centre_lat")
    )
