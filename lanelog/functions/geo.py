"""Geospatial SQL expressions. A point is a struct of `lon` and `lat` in degrees."""

EARTH_RADIUS_M = 6_371_000
METRES_PER_DEGREE_LAT = 110_574
METRES_PER_DEGREE_LON = 111_320


def _wrap_angle(angle: str) -> str:
    """Normalize `angle` to the range (-180, 180]."""
    remainder = f"({angle} % 360D)"
    return f"({remainder} + CASE WHEN {remainder} > 180 THEN -360 WHEN {remainder} <= -180 THEN 360 ELSE 0 END)"


def make_point(lon: str, lat: str) -> str:
    """Build a point with normalized coordinates, or null if either coordinate is null.

    Longitudes wrap at the antimeridian; latitudes are reflected at the poles, so 95 becomes 85.
    """
    wrapped_lat = _wrap_angle(lat)
    return f"""
        IF({lon} IS NULL OR {lat} IS NULL, NULL, named_struct(
            'lon', IF(abs({lon}) <= 180, {lon}, {_wrap_angle(lon)}),
            'lat', CASE WHEN abs({lat}) <= 90 THEN {lat}
                        WHEN abs({wrapped_lat}) <= 90 THEN {wrapped_lat}
                        ELSE sign({wrapped_lat}) * 180 - {wrapped_lat} END))"""


def is_valid_point(point: str) -> str:
    """Check whether both coordinates are present and in range. Never returns null."""
    return f"((abs({point}.lon) <= 180 AND abs({point}.lat) <= 90) IS TRUE)"


def metres_per_degree_lon(lat: str) -> str:
    """Return the length in metres of one degree of longitude at latitude `lat`."""
    return f"({METRES_PER_DEGREE_LON}D * cos(radians({lat})))"


def great_circle_m(a: str, b: str) -> str:
    """Compute the haversine distance between two points in metres."""
    return f"""({2 * EARTH_RADIUS_M}D * asin(least(1D, sqrt(
        pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat))
          * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)))))"""


def geocentric_m(point: str) -> dict[str, str]:
    """Convert a point to geocentric x, y, z, which are continuous at the antimeridian and poles."""
    lon = f"radians({point}.lon)"
    lat = f"radians({point}.lat)"
    return {
        "x": f"({EARTH_RADIUS_M}D * cos({lat}) * cos({lon}))",
        "y": f"({EARTH_RADIUS_M}D * cos({lat}) * sin({lon}))",
        "z": f"({EARTH_RADIUS_M}D * sin({lat}))",
    }


def length_m(polylines: str) -> str:
    """Sum the great-circle lengths of the polylines, excluding the gaps between them."""
    edge_lengths = f"""flatten(transform({polylines}, line -> transform(
        slice(line, 2, size(line) - 1), (head, i) -> {great_circle_m("line[i]", "head")})))"""
    return f"aggregate({edge_lengths}, 0D, (total, piece) -> total + piece)"
