"""Tests for loading saved responses and extracts from disk. Corrupt files are synthetic."""

import csv
import gzip
import json

import pytest

from lanelog import schemas
from lanelog.errors import InvalidRecordsError
from lanelog.plans.loads.consolidate import (
    union_raw_sources,
    get_event_sources_table,
    merge_sources,
)
from lanelog.plans.loads.files import load_extracts, load_list_files
from tests.builders import (
    as_json,
    at,
    category_map,
    closed_at,
    event,
    feed,
    make_df,
    list_body,
    record,
    stored,
)
from tests.support import collect_by_key


@pytest.fixture
def saved(tmp_path):
    responses_dir = tmp_path / "saved"
    responses_dir.mkdir()
    bodies = {
        "9.json": list_body(record("E1", facility="earlier file")),
        "10.json": list_body(
            record("E1", facility="listed first"),
            record("E1", facility="listed last", **closed_at(-74, 42)),
            record("E2", event_type="crash", **closed_at(-74, 42)),
        ),
        "11.json": list_body(record("good but refused"), record("E3", "TBD")),
        "12.json": '{"list": {}}',
        "13.json": list_body(record("cut off"))[:-1],
        "14.json": list_body(),
        "15.json": "",
        "_SUCCESS": "",
    }
    for file_name, body in bodies.items():
        (responses_dir / file_name).write_text(body)
    return str(responses_dir)


def test_file_load_rejects_entire_invalid_files_and_reuses_stored_categories(
    spark, tmp_path, saved
):
    table = stored(
        tmp_path, event("E1", event_type="Crash", event_category="other", tmc="T1")
    )
    load_list_files(saved, table)
    report = load_list_files(saved, table)

    assert collect_by_key(
        table.read(), "facility", "event_category", "point_geom", "tmc"
    ) == {
        "E1": ("listed last", "other", (-74, 42), "T1"),
        "E2": (None, None, None, None),
    }
    assert (report.stored, report.refused) == (2, 4)
    assert collect_by_key(
        spark.read.parquet(report.quarantine), "reason", key="file_name"
    ) == {
        "11.json": "bad_records",
        "12.json": "no_list",
        "13.json": "invalid_json",
        "15.json": "invalid_json",
    }


@pytest.mark.parametrize("files", ["", "15.json", "1[045].json"])
def test_strict_file_load_writes_nothing_if_any_file_is_invalid(tmp_path, saved, files):
    with pytest.raises(InvalidRecordsError):
        load_list_files(f"{saved}/{files}", stored(tmp_path), strict=True)
    assert stored(tmp_path).read().isEmpty()
    assert load_list_files(f"{saved}/9.json", stored(tmp_path), strict=True).stored == 1


def test_latest_download_takes_precedence_even_with_older_version(spark, tmp_path):
    def make_json_line(**fields) -> str:
        return json.dumps(as_json(record("E1", **fields)))

    extracts = {
        "b-c.20190101T000000.ndjson.gz": [
            make_json_line(last_update="2019/01/01 00:00:00")
        ],
        "a-c.20190201T000000.ndjson.gz": [
            make_json_line(),
            make_json_line(facility="last"),
            "{",
            make_json_line(point_lat="?"),
        ],
        "a-c.20190301T000000.ndjson.gz.tmp": [make_json_line(facility="left over")],
    }
    extracts_dir = tmp_path / "extracts"
    extracts_dir.mkdir()
    for file_name, lines in extracts.items():
        (extracts_dir / file_name).write_bytes(gzip.compress("\n".join(lines).encode()))

    table = stored(tmp_path)
    report = load_extracts(str(extracts_dir), table, category_map())
    assert collect_by_key(table.read(), "facility") == {"E1": "last"}
    rejected = collect_by_key(
        spark.read.parquet(report.quarantine), "file_name", key="reason"
    )
    assert rejected == dict.fromkeys(["unreadable", "faulty_record"], list(extracts)[1])


def test_merge_sources_keeps_latest_version_and_quarantines_invalid_input(
    spark, tmp_path
):
    def make_version(event_id: str, minute: int, facility: str, **fields) -> dict:
        return record(
            event_id,
            last_update=f"2018/06/01 10:0{minute}:00",
            facility=facility,
            **fields,
        )

    archive_response = list_body(
        make_version("newest", 9, "archive"), make_version("tied", 5, "archive")
    )
    extract_line = json.dumps(as_json(make_version("tied", 5, "extract")))
    list_response = list_body(
        make_version("tied", 5, "list"),
        make_version("faulty", 5, "list", point_lat="?"),
    )
    records_df = union_raw_sources(
        feed(make_version("as stored", 5, "feed"), make_version("newest", 6, "feed")),
        make_df(
            "file_id bigint, body string",
            [(1, list_response), (2, ""), (3, "{}"), (4, list_body())],
        ),
        make_df(
            schemas.EXTRACT_LINE,
            [(1, "a.ndjson.gz", extract_line), (2, "a.ndjson.gz", "{")],
        ),
        make_df(
            "response_id bigint, body string",
            [(1, archive_response.replace("list", "data"))],
        ),
    )
    stored_fields = {
        "open_time": at("2018-06-01 10:05"),
        "facility": "stored",
        "tmc": "T1",
    }
    table = stored(
        tmp_path,
        *(
            event(event_id, **stored_fields)
            for event_id in ("as stored", "newest", "alone")
        ),
    )
    report = merge_sources(records_df, table, category_map())

    merged_df = table.read().join(get_event_sources_table(table).read(), "event_id")
    assert collect_by_key(merged_df, "facility", "source", "sources", "tmc") == {
        "alone": ("stored", "stored", 1, "T1"),
        "as stored": ("stored", "stored", 2, "T1"),
        "newest": ("archive", "archive", 3, "T1"),
        "tied": ("list", "list", 3, None),
    }
    rejected_df = spark.read.parquet(report.quarantine).select(
        "source", "origin", "reason"
    )
    assert sorted(rejected_df.collect()) == [
        ("extract", 2, "unreadable"),
        ("list", 1, "faulty_record"),
        ("list", 2, "invalid_json"),
        ("list", 3, "no_array"),
    ]
