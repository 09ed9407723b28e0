"""Expressions for local timestamps without a time zone (TIMESTAMP_NTZ).

`date_format`, `date_trunc` and `timestampdiff` convert through the session time zone, which shifts
values around daylight-saving transitions. These helpers avoid that conversion.
"""

from datetime import datetime

SECOND = 1_000_000
MINUTE = 60 * SECOND
HOUR = 60 * MINUTE
DAY = 24 * HOUR

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"
_MICROSECOND = "INTERVAL '0.000001' SECOND"

# The two supported timestamp formats in records: yyyy/MM/dd HH:mm:ss and yyyy-MM-dd HH:mm:ss.
_TIME_PATTERN = r"\A(?!0000)\d{4}([-/])\d\d\1\d\d \d\d:\d\d:\d\d\z"


def literal(moment: datetime) -> str:
    """Convert a Python datetime to a TIMESTAMP_NTZ literal."""
    return f"TIMESTAMP_NTZ '{moment.isoformat(' ')}'"


def parse_time(text: str) -> str:
    """Parse `text` as a timestamp. This is lenient, so validate the format with `is_time_text`."""
    return f"try_cast(replace({text}, '/', '-') AS timestamp_ntz)"


def is_time_text(text: str) -> str:
    """Check whether `text` is a valid timestamp in one of the two supported formats."""
    return f"({text} RLIKE r'{_TIME_PATTERN}' AND {parse_time(text)} IS NOT NULL)"


def time_or_null(text: str) -> str:
    """Parse `text` as a timestamp; null unless it exactly matches a supported format."""
    return f"IF({text} RLIKE r'{_TIME_PATTERN}', {parse_time(text)}, NULL)"


def to_sortable_time_text(text: str) -> str:
    """Normalize a valid or missing timestamp string to sort chronologically, missing first."""
    return f"replace(nvl({text}, ''), '/', '-')"


def format_dashed_time(ts: str) -> str:
    """Format a timestamp as yyyy-MM-dd HH:mm:ss, truncating fractional seconds."""
    return f"substring_index(CAST({ts} AS string), '.', 1)"


def format_slashed_time(ts: str) -> str:
    """Format a timestamp as yyyy/MM/dd HH:mm:ss, truncating fractional seconds."""
    return f"replace({format_dashed_time(ts)}, '-', '/')"


def format_month(ts: str) -> str:
    """Format a timestamp as yyyy-MM."""
    return f"substr(CAST({ts} AS string), 1, 7)"


def to_compact_time_text(text: str) -> str:
    """Convert a yyyy-MM-dd HH:mm:ss string to yyyyMMddTHHmmss for use in file names."""
    return f"translate({text}, ' -:', 'T')"


def stamp(moment: datetime) -> str:
    """Format a Python datetime as yyyyMMddTHHmmss for use in file names."""
    return moment.isoformat("T", "seconds").replace("-", "").replace(":", "")


def to_micros(ts: str) -> str:
    """Convert a timestamp to epoch microseconds for exact arithmetic."""
    return f"(({ts} - {_EPOCH}) DIV {_MICROSECOND})"


def from_micros(micros: str) -> str:
    """Convert epoch microseconds to a timestamp; the inverse of `to_micros`."""
    return f"({_EPOCH} + ({micros}) * {_MICROSECOND})"


def micros_between(start: str, end: str) -> str:
    """Return `end` minus `start` in microseconds."""
    return f"(({end} - {start}) DIV {_MICROSECOND})"


def slot_index(micros: str, width: int | str) -> str:
    """Return the time slot index, floor(`micros` / `width`), including for pre-epoch values."""
    return f"((({micros}) - pmod({micros}, {width})) DIV {width})"


def truncate_to_hour(ts: str) -> str:
    """Truncate a timestamp to the start of the hour."""
    return f"(CAST(CAST({ts} AS date) AS timestamp_ntz) + hour({ts}) * INTERVAL 1 HOUR)"


def truncate_to_month(ts: str) -> str:
    """Truncate a timestamp to the first day of the month, as a date."""
    return f"trunc(CAST({ts} AS date), 'MM')"


def first_second_of_month(month_start: str) -> str:
    """Return 00:00:00 on `month_start`, the first day of a month."""
    return f"CAST({month_start} AS timestamp_ntz)"


def last_second_of_month(month: str) -> str:
    """Return 23:59:59 on the last day of the month."""
    return f"(CAST(last_day({month}) AS timestamp_ntz) + INTERVAL '23:59:59' HOUR TO SECOND)"


def count_months_spanned(start: str, end: str) -> str:
    """Count the calendar months from `start` to `end`, inclusive."""
    return f"((year({end}) - year({start})) * 12 + month({end}) - month({start}) + 1)"
