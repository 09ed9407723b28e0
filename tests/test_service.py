"""Remote service tests. All responses and failures are mocked; no connection is opened."""

import io
import json
import urllib.request
from dataclasses import replace

import pytest

from lanelog import schemas
from lanelog.errors import InvalidResponseError
from lanelog.operators.normalize import filter_by_load_range
from lanelog.plans.extracts.fetch import get_response_table, download_extract
from lanelog.plans.loads.poll import land_saved_responses, poll_service
from lanelog.sources.extracts import read_lines
from lanelog.sources.landing import read_feed
from lanelog.sources.service import ServiceClient, http_transport
from tests.builders import at, make_df, list_body, record
from tests.services import make_echo_service
from tests.support import collect_by_key

QUARTER_RANGE = "2018-01-15 00:00:00", "2018-03-31 23:59:59"


def test_request_is_retried_until_response_is_complete():
    outcomes = iter([ConnectionResetError("reset"), '{"data": [', '{"data": []}'])

    def flaky_transport(request_body: str) -> str:
        if isinstance(outcome := next(outcomes), Exception):
            raise outcome
        return outcome

    assert ServiceClient(flaky_transport, first_pause_s=0).ask("{}") == (
        3,
        '{"data": []}',
        None,
    )


def test_http_transport_posts_json(monkeypatch):
    def fake_urlopen(request, timeout):
        request_info = [
            request.method,
            request.full_url,
            request.get_header("Content-type"),
        ]
        return io.BytesIO(json.dumps([*request_info, request.data.decode()]).encode())

    monkeypatch.setattr(urllib.request, "urlopen", fake_urlopen)
    url = "https://events.invalid/search"
    assert json.loads(http_transport(url)("{}")) == [
        "POST",
        url,
        "application/json",
        "{}",
    ]


def test_incomplete_download_publishes_nothing_and_can_resume(spark, tmp_path):
    responses = get_response_table(spark, str(tmp_path / "answers"))
    output = tmp_path / "extracts"
    with pytest.raises(InvalidResponseError, match="2018-02-01"):
        download_extract(
            make_echo_service("data", "first ", "02"),
            responses,
            str(output),
            *QUARTER_RANGE,
        )
    assert not output.exists()

    extract = download_extract(
        make_echo_service("data", "second "), responses, str(output), *QUARTER_RANGE
    )
    ids = collect_by_key(
        read_lines(spark, extract.path), "get_json_object(line, '$.id')", key="month"
    )
    assert ids == {"2018-01": "first 01", "2018-02": "second 02", "2018-03": "first 03"}


def test_download_splits_range_into_contiguous_request_windows(spark, tmp_path):
    service = replace(make_echo_service("data"), window_hours=12)
    responses = get_response_table(spark, str(tmp_path))
    bounds = "2018-01-31 06:00:00", "2018-02-01 12:00:00"
    lines = read_lines(
        spark, download_extract(service, responses, f"{tmp_path}/out", *bounds).path
    )
    requests = [json.loads(row.line) for row in lines.collect()]
    assert sorted(
        (request["startDateTime"], request["endDateTime"]) for request in requests
    ) == [
        ("2018-01-31 06:00:00", "2018-01-31 17:59:59"),
        ("2018-01-31 18:00:00", "2018-01-31 23:59:59"),
        ("2018-02-01 00:00:00", "2018-02-01 11:59:59"),
        ("2018-02-01 12:00:00", "2018-02-01 12:00:00"),
    ]


def test_landed_records_are_numbered_sequentially_and_loads_prune_partitions(
    spark, tmp_path
):
    landing_dir = str(tmp_path / "landing")
    assert (
        poll_service(spark, make_echo_service("list"), landing_dir, *QUARTER_RANGE) == 3
    )
    saved_responses = make_df(
        schemas.LIST_FILE, [(1, at("2018-07-01"), list_body(record("saved")))]
    )
    assert land_saved_responses(saved_responses, landing_dir) == 1

    records = read_feed(spark, landing_dir)
    assert collect_by_key(
        records, "id", "start_date_time", "state", key="record_no"
    ) == {
        1: ("01", "2018/01/15 00:00:00", "NY"),
        2: ("02", "2018/02/01 00:00:00", "NY"),
        3: ("03", "2018/03/01 00:00:00", "NY"),
        4: ("saved", "2018/06/01 10:00:00", "NY"),
    }
    for part_file in (tmp_path / "landing" / "load_month=2018-01-01").glob("*.parquet"):
        part_file.write_text("spoilt on purpose: reading this month would fail")
    filtered = filter_by_load_range(
        read_feed(spark, landing_dir), at("2018-02-15"), at("2018-03-01")
    )
    assert [row.id for row in filtered.collect()] == ["03"]


@pytest.mark.parametrize(
    "service",
    [make_echo_service("list", failing_month="03"), make_echo_service("other key")],
)
def test_failed_poll_writes_no_partial_output(spark, tmp_path, service):
    with pytest.raises(InvalidResponseError):
        poll_service(spark, service, str(tmp_path / "landing"), *QUARTER_RANGE)
    assert not (tmp_path / "landing").exists()
