"""High-water marks for incremental loads of the event table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.errors import MissingHighWaterMarkError


def high_water_mark(events: DataFrame, column: str = "creation") -> datetime | None:
    """Return the latest time in `column`, truncated to seconds so the last second is re-read."""
    latest = events.agg(F.max(column)).first()[0]
    return latest and latest.replace(microsecond=0)


def get_resume_time(events: DataFrame) -> datetime:
    """Return the start time of the next load or extract.

    Raises `MissingHighWaterMarkError` if the table has no high-water mark, in which case an
    explicit start time is required.
    """
    resume_time = high_water_mark(events)
    if resume_time is None:
        raise MissingHighWaterMarkError(
            "the event table has no high-water mark; give a start"
        )
    return resume_time
