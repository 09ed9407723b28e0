"""Parse points and lines from hex-encoded extended WKB (EWKB), the format used in PostGIS dumps.

Only the subset found in road data dumps is supported: 2D, little-endian, with or without an SRID.
Any other input returns null. Offsets are 1-based and measured in hex digits.
"""

from lanelog.schemas import POLYLINES

_POINT, _LINE, _MULTI_LINE = "01", "02", "05"

# Lengths in hex digits.
_HEADER, _COUNT, _DOUBLE, _VERTEX = 10, 8, 16, 32


def point(wkb: str) -> str:
    """Parse a Point into a struct of `lon` and `lat`."""
    return f"IF({_is_geometry_type(wkb, _POINT)}, {_read_vertex(wkb, _body_offset(wkb))}, NULL)"


def polylines(wkb: str) -> str:
    """Parse a LineString or MultiLineString into an array of lines, each an array of points."""
    body_offset = _body_offset(wkb)
    line_offset = f"so_far.position + {_HEADER}"
    lines = f"""aggregate(
        array_repeat(0, {_read_count(wkb, body_offset)}),
        struct({body_offset} + {_COUNT} AS position, CAST(array() AS {POLYLINES}) AS lines),
        (so_far, unused) -> struct(
            {line_offset} + {_COUNT} + {_VERTEX} * {_read_count(wkb, line_offset)} AS position,
            array_append(so_far.lines, {_read_linestring(wkb, line_offset)}) AS lines)).lines"""
    return f"""CASE WHEN {_read_count(wkb, body_offset)} IS NULL THEN NULL
                    WHEN {_is_geometry_type(wkb, _LINE)} THEN array({_read_linestring(wkb, body_offset)})
                    WHEN {_is_geometry_type(wkb, _MULTI_LINE)} THEN {lines} END"""


def _is_geometry_type(wkb: str, type_code: str) -> str:
    return f"left({wkb}, {_HEADER}) IN ('01{type_code}000000', '01{type_code}000020')"


def _body_offset(wkb: str) -> str:
    """Return the offset after the header, also skipping the SRID if its flag is set."""
    return f"({_HEADER + 1} + IF(substr({wkb}, 9, 2) = '20', {_COUNT}, 0))"


def _read_linestring(wkb: str, offset: str) -> str:
    vertex = _read_vertex(wkb, f"{offset} + {_COUNT} + {_VERTEX} * i")
    return (
        f"transform(array_repeat(0, {_read_count(wkb, offset)}), (zero, i) -> {vertex})"
    )


def _read_vertex(wkb: str, offset: str) -> str:
    lon = _read_double(wkb, offset)
    lat = _read_double(wkb, f"{offset} + {_DOUBLE}")
    return f"struct({lon} AS lon, {lat} AS lat)"


def _read_count(wkb: str, offset: str) -> str:
    """Read an element count; null if the input is too short to contain that many elements."""
    count = _read_integer(wkb, offset, _COUNT)
    return f"IF({count} * {_HEADER} < length({wkb}), int({count}), NULL)"


def _read_integer(wkb: str, offset: str, n_digits: int) -> str:
    n_bytes = n_digits // 2
    byte_swap = "".join(f"${byte}" for byte in range(n_bytes, 0, -1))
    hex_str = f"substr({wkb}, {offset}, {n_digits})"
    return f"bigint(conv(regexp_replace({hex_str}, '{'(..)' * n_bytes}', '{byte_swap}'), 16, -10))"


def _read_double(wkb: str, offset: str) -> str:
    """Decode an IEEE 754 double from its sign, exponent and fraction bits without rounding."""
    exponent = "(shiftright(bits, 52) & 2047)"
    significand = f"((bits & {2**52 - 1}) + IF({exponent} = 0, 0, {2**52}))"
    value = (
        f"IF(bits < 0, -1, 1) * {significand} * pow(2, greatest(1, {exponent}) - 1075)"
    )
    return (
        f"transform(array({_read_integer(wkb, offset, _DOUBLE)}), bits -> {value})[0]"
    )
