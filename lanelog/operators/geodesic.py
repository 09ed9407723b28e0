"""Select candidate segments using geodesic buffers on the spheroid, as a spatial database does."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions import geo
from lanelog.operators.grid import BoxGrid
from lanelog.operators.joins import BROADCAST_LIMIT_BYTES
from lanelog.operators.matching import RoadMatcher
from lanelog.operators.segments import BUFFER_M, explode_polylines

# The WGS 84 spheroid: equatorial radius in metres and squared eccentricity.
_WGS84_RADIUS_M = 6_378_137
_WGS84_ECCENTRICITY_SQUARED = 0.00669437999014

# Upper bound on a buffer's half-extent along any axis.
_MARGIN_M = BUFFER_M + 1

# Long edges curve with the Earth. This sample spacing keeps bounding boxes accurate to 10 cm.
_SAMPLE_DEGREES = 0.02


class GeodesicMatcher(RoadMatcher):
    """Pairs events and segments whose 75 m buffers have overlapping geocentric bounding boxes.

    These boxes are rotated relative to the standard matcher's, so the candidates can differ for
    segments more than 150 m away. Candidates are still ranked by distance in degrees.
    """

    axes = ("x", "y", "z")
    finest_cell = 1500.0

    def __init__(
        self, segments: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
    ) -> None:
        geometries = segments.select("segment_id", "tmc", "polylines")
        super().__init__(
            geometries.join(_buffer_boxes(geometries), "segment_id"), broadcast_limit
        )

    def _pairs(self, points: DataFrame, grid: BoxGrid) -> DataFrame:
        """Join points to the padded segment boxes, then filter by each point's buffer extent."""
        coords = {
            axis: F.expr(value)
            for axis, value in geo.geocentric_m("point_geom").items()
        }
        overlap_condition = " AND ".join(
            f"greatest(min_{axis} - {axis}, {axis} - max_{axis}) + {_MARGIN_M} <= {half_extent}"
            for axis, half_extent in _half_extents("point_geom").items()
        )
        return grid.join(points.withColumns(coords), self._same).where(
            overlap_condition
        )


def _half_extents(point: str) -> dict[str, str]:
    """Return SQL expressions for the half-extent of a point's buffer along each geocentric axis.

    Bounding boxes are computed on the sphere, where a circle on the spheroid becomes a slight
    ellipse whose axes derive from the spheroid's two radii of curvature.
    """
    lon = f"radians({point}.lon)"
    lat = f"radians({point}.lat)"
    curvature_factor = f"(1 - {_WGS84_ECCENTRICITY_SQUARED}D * pow(sin({lat}), 2))"
    east = f"({BUFFER_M * geo.EARTH_RADIUS_M / _WGS84_RADIUS_M}D * sqrt({curvature_factor}))"
    north = f"({east} * {curvature_factor} / {1 - _WGS84_ECCENTRICITY_SQUARED}D)"
    return {
        "x": f"hypot({east} * sin({lon}), {north} * sin({lat}) * cos({lon}))",
        "y": f"hypot({east} * cos({lon}), {north} * sin({lat}) * sin({lon}))",
        "z": f"({north} * cos({lat}))",
    }


def _buffer_boxes(segments: DataFrame) -> DataFrame:
    """Return the buffer's bounding box per `segment_id`, padded to allow for a point's buffer.

    A line's buffer is the union of its points' buffers. Each edge follows a great circle, which is
    sampled by projecting points on the chord between its endpoints onto the sphere.
    """
    length_degrees = "hypot(head.lon - tail.lon, head.lat - tail.lat)"
    tail = geo.geocentric_m("tail")
    head = geo.geocentric_m("head")
    chord = [
        f"{tail[axis]} * (steps - step) + {head[axis]} * step AS {axis}"
        for axis in tail
    ]
    sample = "degrees(atan2(y, x)) AS lon, degrees(atan2(z, hypot(x, y))) AS lat"
    centre = geo.geocentric_m("sample")
    half_extents = _half_extents("sample")
    bounds = [
        f"{agg}({centre[axis]} {sign} {half_extents[axis]}) {sign} {_MARGIN_M} AS {agg}_{axis}"
        for agg, sign in (("min", "-"), ("max", "+"))
        for axis in centre
    ]
    return (
        explode_polylines(segments)
        .selectExpr("*", f"floor({length_degrees} / {_SAMPLE_DEGREES}D) + 1 AS steps")
        .selectExpr("*", "explode(sequence(0, steps)) AS step")
        .selectExpr("segment_id", *chord)
        .selectExpr("segment_id", f"struct({sample}) AS sample")
        .groupBy("segment_id")
        .agg(*map(F.expr, bounds))
    )
