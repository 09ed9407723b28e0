"""Validate road segments and compute the bounding boxes used to match events to them."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.geo import METRES_PER_DEGREE_LAT, metres_per_degree_lon
from lanelog.operators.latest import latest_per_key

# Events and roads each get a buffer of 75 m, so they can match up to 150 m apart.
BUFFER_M = 75
SEARCH_RADIUS_M = 2 * BUFFER_M

STATUS = """
    CASE WHEN tmc IS NULL OR tmc = '' THEN 'no_code'
         WHEN size(polylines) > 0 AND forall(polylines, line -> size(line) >= 2 AND forall(
              line, vertex -> abs(vertex.lon) <= 180 AND abs(vertex.lat) <= 89)) THEN 'ok'
         ELSE 'bad_geometry' END"""
START_VERTEX = "polylines[0][0]"
END_VERTEX = "element_at(element_at(polylines, -1), -1)"


def get_valid_segments(segments: DataFrame) -> DataFrame:
    """Return segments with a `tmc` and at least one polyline, each of two or more valid vertices."""
    return segments.where(f"{STATUS} = 'ok'")


def get_invalid_segments(segments: DataFrame) -> DataFrame:
    """Return the segments that fail validation, with the reason as `status`."""
    return segments.selectExpr("*", f"{STATUS} AS status").where("status != 'ok'")


def with_buffered_bbox(
    valid_segments: DataFrame, buffer_m: float = SEARCH_RADIUS_M
) -> DataFrame:
    """Add the bounding box of all vertices, expanded on each side by `buffer_m`.

    The longitude margin uses the vertex farthest from the equator, where a degree is shortest.
    """
    with_bbox = valid_segments.withColumns(
        {
            f"{bound}_{axis}": F.expr(f"array_{bound}(flatten(polylines).{axis})")
            for bound in ("min", "max")
            for axis in ("lon", "lat")
        }
    )
    lat_margin = f"{buffer_m}D / {METRES_PER_DEGREE_LAT}D"
    lon_margin = (
        f"{buffer_m}D / {metres_per_degree_lon('greatest(abs(min_lat), abs(max_lat))')}"
    )
    return with_bbox.withColumns(
        {
            "min_lon": F.expr(f"min_lon - {lon_margin}"),
            "min_lat": F.expr(f"min_lat - {lat_margin}"),
            "max_lon": F.expr(f"max_lon + {lon_margin}"),
            "max_lat": F.expr(f"max_lat + {lat_margin}"),
        }
    )


def prepare_segments(segments: DataFrame) -> DataFrame:
    """Prepare a raw road map for matching: keep valid segments and add buffered bounding boxes."""
    return with_buffered_bbox(get_valid_segments(segments))


def explode_polylines(df: DataFrame) -> DataFrame:
    """Explode `polylines` into one row per edge, `tail` to `head`, skipping gaps between lines.

    `line_no` and `piece_no` give the driving order.
    """
    return (
        df.selectExpr("*", "posexplode(polylines) AS (line_no, line)")
        .selectExpr("*", "posexplode(line) AS (piece_no, head)")
        .where("piece_no > 0")
        .selectExpr("* EXCEPT (polylines, line)", "get(line, piece_no - 1) AS tail")
    )


def with_piece_distance(
    edges: DataFrame, lon_scale: str | int = 1, lat_scale: str | int = 1
) -> DataFrame:
    """Add the planar `distance` from `point_geom` to each polyline edge.

    `share` is the fractional position of the closest point: 0 at `tail`, 1 at `head`. `lon_scale`
    and `lat_scale` are the lengths of a degree of longitude and latitude in the output unit.
    """
    projection = "try_divide(px * dx + py * dy, dx * dx + dy * dy)"
    return (
        edges.selectExpr(
            "*",
            f"(head.lon - tail.lon) * {lon_scale} AS dx",
            f"(head.lat - tail.lat) * {lat_scale} AS dy",
            f"(point_geom.lon - tail.lon) * {lon_scale} AS px",
            f"(point_geom.lat - tail.lat) * {lat_scale} AS py",
        )
        .selectExpr("*", f"least(1D, greatest(0D, {projection})) AS share")
        .selectExpr("*", "px - share * dx AS off_x", "py - share * dy AS off_y")
        .selectExpr(
            *edges.columns, "share", "sqrt(off_x * off_x + off_y * off_y) AS distance"
        )
    )


def deduplicate_by_key(segments: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Deduplicate segments on `keys`, keeping the first imported row."""
    return latest_per_key(segments, keys, ["~segment_id"])


def deduplicate_by_tmc(segments: DataFrame) -> DataFrame:
    """Return the first imported segment for each `tmc`."""
    return deduplicate_by_key(segments, ["tmc"])
