"""Select feed records by time range and optional filters, for a single search or a batch."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.times import literal, truncate_to_month
from lanelog.operators.joins import is_broadcastable, estimate_size_bytes
from lanelog.operators.requests import split_into_month_windows

# Maps each request filter to the typed column it applies to, most selective first.
FILTERED_COLUMNS = {
    "facility": "facility",
    "city": "from_city",
    "event_type": "event_type",
    "county": "from_count",
    "state": "state",
}


def filter_events(
    events: DataFrame,
    start: datetime | None = None,
    end: datetime | None = None,
    **filters: str | Collection[str] | None,
) -> DataFrame:
    """Filter events by an inclusive start-time range and one or more allowed values per column.

    Bounds and filters that are None or empty are ignored.
    """
    if start:
        events = events.where(f"creation >= {literal(start)}")
    if end:
        events = events.where(f"creation <= {literal(end)}")
    for column, allowed in filters.items():
        if allowed:
            values = [allowed] if isinstance(allowed, str) else list(allowed)
            events = events.where(F.col(column).isin(values))
    return events


def match_records_to_requests(
    requests: DataFrame, typed_records: DataFrame
) -> DataFrame:
    """Join each typed record to every valid request it matches, adding `request_id`.

    Requests are keyed by month and their most selective filter. Each record is exploded into one
    join key per filterable column plus a catch-all, so it is compared only with candidate requests.
    """
    filter_fields = ", ".join(
        f"nullif({name}, '') AS {name}" for name in FILTERED_COLUMNS
    )
    request_keys = ", ".join(
        f"'{name}=' || nullif({name}, '')" for name in FILTERED_COLUMNS
    )
    keyed_requests = split_into_month_windows(requests).selectExpr(
        "request_id",
        "month_start",
        "window_start",
        "window_end",
        f"struct({filter_fields}) AS wanted",
        f"coalesce({request_keys}, '') AS filed_under",
    )
    record_keys = ", ".join(
        f"'{name}=' || {column}" for name, column in FILTERED_COLUMNS.items()
    )
    keyed_records = typed_records.selectExpr(
        "*", f"{truncate_to_month('creation')} AS month_start"
    ).selectExpr("*", f"explode(array({record_keys}, '')) AS filed_under")
    filter_condition = " AND ".join(
        f"(wanted.{name} IS NULL OR wanted.{name} = {column})"
        for name, column in FILTERED_COLUMNS.items()
    )
    join_strategy = (
        "broadcast"
        if is_broadcastable(estimate_size_bytes(keyed_requests))
        else "merge"
    )
    return (
        keyed_records.join(
            keyed_requests.hint(join_strategy), ["month_start", "filed_under"]
        )
        .where(f"creation BETWEEN window_start AND window_end AND {filter_condition}")
        .select("request_id", *typed_records.columns)
    )
