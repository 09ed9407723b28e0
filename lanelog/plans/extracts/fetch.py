"""Fetch month windows from the event service in parallel and store each response once."""

from pyspark.sql import DataFrame, SparkSession

from lanelog.errors import InvalidResponseError
from lanelog.operators.joins import semi_join_batch
from lanelog.operators.requests import (
    Bound,
    create_range_df,
    split_into_request_windows,
    service_requests,
)
from lanelog.plans.extracts.publish import Extract, publish_extract
from lanelog.sources.service import OUTCOME, ServiceClient
from lanelog.sources.table import Table

RESPONSE_SCHEMA = f"request_body string, window_start timestamp_ntz, window_end timestamp_ntz, {OUTCOME}"


def get_response_table(spark: SparkSession, path: str) -> Table:
    """Return the landing table holding each distinct request's response `body` or last `error`."""
    return Table(spark, path, RESPONSE_SCHEMA, ["request_body"])


def fetch_windows(
    windows: DataFrame, response_table: Table, client: ServiceClient
) -> None:
    """Fetch and upsert the response for each row produced by `service_requests`.

    Identical requests are deduplicated and those that already succeeded are skipped, so a rerun
    fetches only the failures. A retried Spark task repeats its requests, but each response is
    still stored only once.
    """
    succeeded = response_table.read().where("error IS NULL").select("request_body")
    pending = (
        windows.select("request_body", "window_start", "window_end")
        .distinct()
        .join(succeeded, "request_body", "left_anti")
    )
    response_table.upsert(client.with_answers(pending))


def download_extract(
    client: ServiceClient,
    response_table: Table,
    output_folder: str,
    start: Bound,
    end: Bound,
) -> Extract:
    """Fetch every month of a range and publish the records as one extract.

    If a month fails, nothing is published, but the others stay in `response_table` for a retry.
    """
    full_range = create_range_df(response_table.spark, start, end)
    windows = service_requests(
        split_into_request_windows(full_range, client.window_hours)
    )
    fetch_windows(windows, response_table, client)
    responses = semi_join_batch(response_table.read(), windows, ["request_body"])
    failure = (
        responses.where("error IS NOT NULL").select("window_start", "error").first()
    )
    if failure is not None:
        raise InvalidResponseError(
            f"no answer from {failure.window_start} on: {failure.error}"
        )
    return publish_extract(responses, output_folder, start, end)
