"""Check whether extract requests are publishable and summarize the records they match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.times import truncate_to_month
from lanelog.operators.joins import join_lookup
from lanelog.operators.marks import high_water_mark
from lanelog.operators.normalize import get_typed_records
from lanelog.operators.requests import split_into_month_windows, resolve_requests
from lanelog.operators.search import FILTERED_COLUMNS, match_records_to_requests
from lanelog.plans.extracts.publish import with_response_elements


def resolve_valid_requests(requests: DataFrame, events: DataFrame) -> DataFrame:
    """Return the valid requests, defaulting a missing start to the event table's high-water mark."""
    return resolve_requests(requests, high_water_mark(events)).where("status = 'ok'")


def check_request_completeness(requests: DataFrame, responses: DataFrame) -> DataFrame:
    """Check whether each valid request has responses for every month and none are malformed.

    Responses are parsed once and aggregated by month, even when several requests share a month.
    """
    monthly_stats = (
        with_response_elements(responses)
        .groupBy(F.expr(f"{truncate_to_month('window_start')} AS month_start"))
        .agg(
            F.expr("count(1) AS responses"),
            F.expr("count_if(is_broken) AS broken_responses"),
            F.expr("sum(array_size(elements)) AS records"),
        )
    )
    return (
        join_lookup(
            split_into_month_windows(requests), monthly_stats, ["month_start"], "left"
        )
        .groupBy("request_id", "months")
        .agg(
            F.expr("int(count_if(responses IS NULL)) AS absent_months"),
            *(
                F.expr(f"coalesce(sum({name}), 0) AS {name}")
                for name in ("responses", "broken_responses", "records")
            ),
        )
        .selectExpr("*", "absent_months = 0 AND broken_responses = 0 AS publishable")
    )


def search_feed(requests: DataFrame, records: DataFrame) -> DataFrame:
    """Count the records and events matching each valid request in a single pass over the feed."""
    searchable = get_typed_records(records).select(
        "record_no", "event_id", "creation", *FILTERED_COLUMNS.values()
    )
    match_stats = (
        match_records_to_requests(requests, searchable.distinct())
        .groupBy("request_id")
        .agg(
            F.expr("count(1) AS records"),
            F.expr("count(DISTINCT event_id) AS events"),
            F.expr("min(creation) AS first_start"),
            F.expr("max(creation) AS last_start"),
        )
    )
    return (
        requests.select("request_id").join(match_stats, "request_id", "left").fillna(0)
    )
