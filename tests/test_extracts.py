"""Tests for month windows, extracts and archive compaction. Malformed responses are synthetic."""

import gzip
import json
from pathlib import Path

import pytest

from lanelog import schemas
from lanelog.errors import (
    AlreadyPublishedError,
    InvalidResponseError,
    InvalidRangeError,
    MissingHighWaterMarkError,
)
from lanelog.operators.requests import (
    split_into_month_windows,
    create_range_df,
    parse_range,
    service_requests,
)
from lanelog.operators.search import filter_events
from lanelog.plans.extracts.archive import compact_into_archive, read_archive
from lanelog.plans.extracts.coverage import compute_monthly_coverage
from lanelog.plans.extracts.publish import publish_extract, extract_feed
from lanelog.plans.quality.answers import detect_schema_drift
from lanelog.sources.extracts import read_extracts, read_lines, write_extracts
from tests.builders import at, event, events, feed, make_df, record
from tests.support import collect_by_key

YEAR_RANGE = "2018-1-5 03:04:05", "2018-12-31 23:59:59"
NOW = at("2020-02-03 04:05:06")


def answers(bodies_by_month: dict[str, str]):
    rows = [
        {"window_start": at(month), "body": body}
        for month, body in bodies_by_month.items()
    ]
    return make_df(schemas.ARCHIVE_RESPONSE, rows)


def read_json_values(directory: Path) -> list:
    """Read all part files under `directory` as one gzip stream and parse each line as JSON."""
    compressed = b"".join(
        part.read_bytes() for part in sorted(directory.rglob("part-*.gz"))
    )
    return [json.loads(line) for line in gzip.decompress(compressed).splitlines()]


def test_windows_split_at_month_boundaries(spark):
    windows_df = split_into_month_windows(
        create_range_df(spark, "2019-12-15 06:00:00", "2020-03-01 00:00:00")
    )
    assert windows_df.select("window_start", "window_end").orderBy(
        "window_no"
    ).collect() == [
        (at("2019-12-15 06:00"), at("2019-12-31 23:59:59")),
        (at("2020-01-01"), at("2020-01-31 23:59:59")),
        (at("2020-02-01"), at("2020-02-29 23:59:59")),
        (at("2020-03-01"), at("2020-03-01")),
    ]


def test_request_includes_all_filters_and_leaves_unused_ones_empty(spark):
    ranges_df = create_range_df(spark, YEAR_RANGE[0], YEAR_RANGE[0]).selectExpr(
        "*", "'north' AS direction"
    )
    body = json.loads(
        service_requests(split_into_month_windows(ranges_df)).first().request_body
    )
    assert len(body) == 17
    assert {key: value for key, value in body.items() if value != ""} == {
        "startDateTime": "2018-01-05 03:04:05",
        "endDateTime": "2018-01-05 03:04:05",
        "direction": "north",
        "eventDuration": None,
        "orgID": "15",
        "eventCategoryIds": "1,2,3,4,13",
        "iseventbyweekday": 1,
    }


@pytest.mark.parametrize(
    "start",
    [
        "",
        "2018/01/05 03:04:05",
        "2018-02-30 00:00:00",
        "2018-01-05",
        "2019-01-01 00:00:00",
    ],
)
def test_rejects_invalid_or_reversed_bounds(start):
    with pytest.raises(InvalidRangeError):
        parse_range(start, YEAR_RANGE[1])


def test_extract_preserves_all_values_in_month_order(tmp_path):
    march = [
        {"id": "b", "lanes": [1, {"x": None}]},
        {"id": "a", "note": "two\nlines"},
        "text",
        5,
    ]
    october = [{"id": "a"}, {"id": "a"}, None]
    responses_df = answers(
        {
            "2018-10-01": json.dumps({"data": october}),
            "2018-03-01": json.dumps({"data": march}, indent=2),
            "2018-04-01": '{"data": {}}',
            "2019-01-01": "broken, but outside the range",
        }
    )
    extract = publish_extract(responses_df, str(tmp_path), *YEAR_RANGE, NOW)
    assert extract.name == "20180105T030405-20181231T235959.20200203T040506.ndjson.gz"
    assert read_json_values(tmp_path / extract.name) == march + october
    with pytest.raises(AlreadyPublishedError):
        publish_extract(responses_df, str(tmp_path), *YEAR_RANGE, NOW)


def test_malformed_response_leaves_no_partial_output(tmp_path):
    responses_df = answers(
        {"2018-03-01": '{"data": [{}]}', "2018-04-01": '{"data": [{}'}
    )
    with pytest.raises(InvalidResponseError):
        publish_extract(responses_df, str(tmp_path), *YEAR_RANGE)
    assert list(tmp_path.iterdir()) == []


def test_feed_extract_starts_at_high_water_mark_and_preserves_raw_values(tmp_path):
    feed_df = feed(
        record("", point_lat="n/a", facility=""), record("early", "2018/01/01 00:00:00")
    )
    with pytest.raises(MissingHighWaterMarkError):
        extract_feed(feed_df, events(), str(tmp_path))

    extract = extract_feed(
        feed_df, events(event("E1")), str(tmp_path), downloaded_at=NOW
    )
    assert (extract.start, extract.end) == (at("2018-06-01 09:00"), NOW)
    [line] = read_json_values(tmp_path)
    assert (len(line), line["pointLAT"], line["facility"], line["county"]) == (
        16,
        "n/a",
        "",
        None,
    )


def test_compacts_published_extracts_into_archive(spark, tmp_path):
    extracts_dir = str(tmp_path / "extracts")
    for download_date, facility in (("2019-02-01", "later"), ("2019-01-01", "earlier")):
        feed_df = feed(record("E1", facility=facility), record(""))
        extract_feed(feed_df, events(), extracts_dir, *YEAR_RANGE, at(download_date))

    path = compact_into_archive(
        read_extracts(spark, extracts_dir), str(tmp_path), "archive"
    )
    assert collect_by_key(read_archive(spark, path), "month", "copies", key="id") == {
        "E1": ("2018-06", 2)
    }
    assert [line["facility"] for line in read_json_values(tmp_path / "archive")] == [
        "later"
    ]
    rejected_df = spark.read.parquet(f"{path}/set_aside")
    assert [row.reason for row in rejected_df.collect()] == ["missing_id"] * 2


def test_extract_round_trip_preserves_file_names_and_line_order(spark, tmp_path):
    file_names = ["a=b c+d%41:é.1.ndjson.gz", "plain.1.ndjson.gz"]
    line_ids = [-(2**63), -1, 0, 9, 10, 3_000_000, 2**63 - 1]
    lines = [
        (line_id, file_names[i % 3 == 0], f"line {i}")
        for i, line_id in enumerate(line_ids)
    ]
    write_extracts(
        make_df(schemas.EXTRACT_LINE, reversed(lines)), f"{tmp_path}/un packed"
    )
    result_df = (
        read_extracts(spark, f"{tmp_path}/un packed").orderBy("line_id").drop("line_id")
    )
    assert result_df.collect() == [line[1:] for line in lines]


def test_empty_filters_are_ignored():
    df = events(
        event("hit", state="NY", facility="A"),
        event("other state", state="CT", facility="A"),
        event("too late", "2018-06-01 09:00:01", state="NY", facility="B"),
    )
    result_df = filter_events(
        df, end=at("2018-06-01 09:00"), state="NY", facility=["A", "B"], tmc=""
    )
    assert set(collect_by_key(result_df, "state")) == {"hit"}


def test_raw_archive_preserves_numeric_literals_and_newlines(spark, tmp_path):
    line = '{"id":1.50,"far":1e400,"fine":[0.1234567890123456789012345],"big":12345678901234567.5}'
    responses_df = answers({"2018-02-01": f'{{"data": [{line}]}}'})
    extract = publish_extract(responses_df, f"{tmp_path}/extracts", *YEAR_RANGE, NOW)
    assert [row.line for row in read_lines(spark, extract.path).collect()] == [line]
    assert (
        collect_by_key(detect_schema_drift(responses_df), "json_type", key="json_key")[
            "far"
        ]
        == "number"
    )

    multiline_json = line.replace(",", ",\n\r")
    lines_df = make_df(schemas.EXTRACT_LINE, [(1, extract.name, multiline_json)])
    archive_df = read_archive(
        spark, compact_into_archive(lines_df, str(tmp_path), "archive")
    )
    assert collect_by_key(archive_df, "line", key="id") == {"1.50": multiline_json}


def test_coverage_shows_gaps_and_superseded_downloads():
    old = "20180101T000000-20180110T235959.20180201T000000.ndjson.gz"
    new = "20180101T000000-20180120T235959.20180202T000000.ndjson.gz"
    early = "20180331T000000-20181231T000000.20180401T000009.ndjson.gz"
    jan_record = '{"startDateTime": "2018/01/05 00:00:00"}'
    lines = [
        (old, jan_record),
        (new, jan_record),
        (new, jan_record),
        (new, "{"),
        (early, jan_record),
    ]
    lines += [(f"{new}.tmp", jan_record), (new.replace("0120", "0230"), jan_record)]
    coverage_df = compute_monthly_coverage(
        make_df("file_name string, line string", lines)
    )
    day_seconds = 86400
    result_df = coverage_df.selectExpr("month(month_start)", *coverage_df.columns[1:])
    assert set(result_df.collect()) == {
        (1, old, 10 * day_seconds, 0, 1, True, 11 * day_seconds),
        (1, new, 20 * day_seconds, 20 * day_seconds, 2, False, 11 * day_seconds),
        (2, None, 0, 0, 0, False, 28 * day_seconds),
        (3, early, day_seconds, day_seconds, 0, False, 30 * day_seconds),
        (4, early, 10, 10, 0, False, 30 * day_seconds - 10),
    }
