"""SQL predicates and expressions for the event table."""

from datetime import datetime

from lanelog.functions.geo import is_valid_point
from lanelog.functions.times import literal, micros_between

# Earlier close times are placeholders and do not mean that the event is closed.
MIN_CLOSE_TIME = datetime(1900, 1, 1)

# Larger values are not valid mile markers.
MAX_MILE_MARKER = 100_000

HAS_POINT = is_valid_point("point_geom")
HAS_MILE_MARKER = f"facility IS NOT NULL AND abs(from_mile_marker) <= {MAX_MILE_MARKER}"
IS_ACCIDENT = "event_category = 'accident'"
IS_CONSTRUCTION = "event_category = 'construction'"
IS_CLOSED = "close_time >= creation"
DURATION_MICROS = micros_between("creation", "close_time")

# Direction of travel extracted from the event description, in the road map's format.
STATED_DIRECTION = "regexp_substr(lower(description), '(north|south|east|west)bound')"


def is_pending(closed_since: datetime | None = None) -> str:
    """Check whether an event is closed and has a valid location but no road segment yet."""
    lower_bound = literal(closed_since or MIN_CLOSE_TIME)
    return f"(tmc IS NULL AND close_time >= {lower_bound} AND {HAS_POINT})"
