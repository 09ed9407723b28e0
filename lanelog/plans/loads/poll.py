"""Ingest records from the live service into the landing folder for downstream loads."""

from pyspark.sql import DataFrame, SparkSession

from lanelog.errors import InvalidResponseError
from lanelog.functions.json_text import array_records, pushdown_barrier
from lanelog.operators.matching import RoadMatcher
from lanelog.operators.normalize import HOME_STATE
from lanelog.operators.ordered import with_running_total
from lanelog.operators.requests import (
    Bound,
    build_live_requests,
    create_range_df,
    split_into_request_windows,
)
from lanelog.plans.loads.feed import LoadReport, incremental_load, resolve_load_bounds
from lanelog.sources.landing import land_records, last_record_no, read_feed
from lanelog.sources.scratch import staged
from lanelog.sources.service import ServiceClient
from lanelog.sources.table import Table

_RESPONSES_PER_BLOCK = 2**16


def poll_service(
    spark: SparkSession,
    service: ServiceClient,
    landing_path: str,
    start: Bound,
    end: Bound,
    state: str | None = HOME_STATE,
) -> int:
    """Fetch a time range from the live service, one request per window, and land it atomically.

    Returns the number of records landed.
    """
    windows = split_into_request_windows(
        create_range_df(spark, start, end), service.window_hours
    )
    requests = build_live_requests(windows, state)
    responses = service.with_answers(
        requests.select("window_no", "request_body")
    ).selectExpr(
        "window_no AS file_id", "localtimestamp() AS saved_at", "body", "error"
    )
    with staged(_with_records(responses)) as parsed:
        failure = parsed.where("records IS NULL").select("error").first()
        if failure is not None:
            raise InvalidResponseError(
                failure.error or "the answer's list is not an array"
            )
        return _land_records(parsed, landing_path)


def fetch_and_load(
    service: ServiceClient,
    landing_path: str,
    table: Table,
    categories: DataFrame,
    roads: RoadMatcher | None = None,
    start: Bound | None = None,
    end: Bound | None = None,
    state: str | None = HOME_STATE,
    strict: bool = False,
) -> LoadReport:
    """Poll and load a time range, by default from the table's high-water mark until now.

    If the service fails, nothing is landed or loaded.
    """
    start_time, end_time = resolve_load_bounds(table, start, end)
    poll_service(table.spark, service, landing_path, start_time, end_time, state)
    records = read_feed(table.spark, landing_path)
    return incremental_load(
        records, table, categories, roads, start_time, end_time, state, strict
    )


def land_saved_responses(responses: DataFrame, landing_path: str) -> int:
    """Land records from saved responses (`file_id`, `saved_at`, `body`) as if they were polled.

    Unlike a file load, this keeps the valid records of a file that also has invalid ones, because
    the next load validates each record individually. Responses without a record list are skipped.
    """
    with staged(_with_records(responses).where("records IS NOT NULL")) as parsed:
        return _land_records(parsed, landing_path)


def _with_records(responses: DataFrame) -> DataFrame:
    records_expr = pushdown_barrier(array_records("body", "list"))
    return responses.selectExpr("* EXCEPT (body)", f"{records_expr} AS records")


def _land_records(parsed: DataFrame, landing_path: str) -> int:
    """Land the records with consecutive record numbers, ordered by response and list position."""
    record_counts = parsed.selectExpr("file_id", "size(records) AS size")
    running_totals = with_running_total(
        record_counts, [], "file_id", "size", f"file_id DIV {_RESPONSES_PER_BLOCK}"
    )
    first_no_expr = f"{last_record_no(parsed.sparkSession, landing_path) + 1}L + running - size AS first_no"
    records = (
        parsed.join(running_totals.selectExpr("file_id", first_no_expr), "file_id")
        .selectExpr("first_no", "saved_at", "posexplode(records) AS (position, record)")
        .selectExpr(
            "first_no + position AS record_no", "saved_at AS fetched_at", "record.*"
        )
    )
    return land_records(records, landing_path)
