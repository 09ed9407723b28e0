"""Tests for data quality checks and audits, using synthetic errors and hand-computed results."""

import json
from datetime import date

from lanelog import schemas
from lanelog.operators.compare import diff_tables, preview_upsert
from lanelog.operators.requests import parse_range
from lanelog.plans.backups.audit import audit_backups
from lanelog.plans.quality import answers, polls, table
from lanelog.plans.quality import feed as checks
from lanelog.sources.backups import BackupFolder
from tests.builders import (
    as_json,
    at,
    category_map,
    event,
    events,
    feed,
    make_df,
    list_body,
    record,
    write_data_folder,
)
from tests.support import collect_by_key

JUNE = date(2018, 6, 1)


def test_computes_poll_metrics_and_field_profiles():
    second_poll = {"fetched_at": at("2018-06-01 10:30")}
    records_df = feed(
        record("E1"),
        record("E1", record_no=1),
        record("E1", **second_poll),
        record("E2", event_type="", point_lat="", **second_poll),
        record("E3", point_lat=" 42", **second_poll),
    )
    assert sorted(
        checks.compute_poll_metrics(records_df).drop("fetched_at").collect()
    ) == [
        (2, 1, 0, 0, 1, 1, False),
        (3, 3, 1, 1, 2, 1, True),
    ]
    profile_df = checks.profile_fields(records_df).where("field = 'point_lat'")
    assert profile_df.collect() == [(JUNE, "point_lat", 5, 3, 1, 1, 1, 1, 3)]


def test_reports_coordinate_issues_and_unmapped_types():
    records_df = feed(
        record("half", point_lon="-74", event_type="Crash "),
        record("zero", point_lon="0", point_lat="0", event_type="Parade"),
        record("polar", point_lon="190", point_lat="95", event_type="PARADE"),
        record("fine", point_lon="-74", point_lat="42"),
    )
    assert collect_by_key(
        checks.find_coordinate_issues(records_df), "issue", "point_lon", "point_lat"
    ) == {
        "half": ("incomplete", None, None),
        "zero": ("zero", 0, 0),
        "polar": ("latitude_range", -170, 85),
    }
    unmapped_df = checks.find_unmapped_types(records_df, category_map())
    actual = collect_by_key(unmapped_df, "events", "near_entry_no", key="type_key")
    assert actual == {"crash ": (1, 1), "parade": (2, None)}


def test_stored_version_with_null_timestamp_is_stale_against_feed_and_archive():
    stored_df = events(
        event("undated", state="NY"),
        event("older", open_time=at("2018-06-01 10:00"), state="NY"),
        event("current", open_time=at("2018-06-01 10:05"), state="NY"),
        event("only stored", state="NY"),
    )
    versions = [
        record(event_id) for event_id in ("undated", "older", "current", "lacking")
    ]
    late_updates_df = checks.find_late_updates(
        feed(*versions), stored_df, at("2018-07-01")
    )
    expected_reasons = {"undated": "stale", "older": "stale", "lacking": "never_loaded"}
    assert collect_by_key(late_updates_df, "reason") == expected_reasons
    responses_df = make_df(
        "body string", [(json.dumps({"data": list(map(as_json, versions))}),)]
    )
    assert answers.reconcile_archive(responses_df, stored_df).collect() == [
        (JUNE, "NY", 4, 1, 2, 1)
    ]


def test_list_files_are_audited_before_loading():
    duplicate_body = list_body(record("E1"), record("E1"))
    bodies = [
        duplicate_body,
        list_body(record("E1"), record(None)),
        "",
        "{}",
        duplicate_body,
    ]
    audit_df = answers.audit_list_files(
        make_df("file_id bigint, body string", enumerate(bodies))
    )
    assert sorted(audit_df.collect()) == [
        (0, "ok", 2, 0, 1, None),
        (1, "bad_records", 2, 1, 1, None),
        (2, "invalid_json", None, None, None, None),
        (3, "no_list", None, None, None, None),
        (4, "ok", 2, 0, 1, 0),
    ]


def test_reports_high_water_marks_low_volume_months_and_category_mismatches():
    crash_columns = {"event_type": "Crash", "event_category": "other"}
    stored_df = events(
        *(
            event(f"E{n}", f"2018-0{1 + n % 2 * 2}-09 10:00:00.5", **crash_columns)
            for n in range(10)
        )
    )
    expected_marks = ("2018/03/09 10:00:00", "2018-03-09 10:00:00", None, 10, 5)
    assert table.describe_high_water_marks(stored_df).collect() == [expected_marks]
    assert table.flag_low_volume_months(stored_df).where("is_thin").collect() == [
        (date(2018, 2, 1), 0, 28, 5, True, "2018/02/01 00:00:00", "2018/02/28 23:59:59")
    ]
    comparison_df = table.compare_category_mappings(stored_df, category_map())
    assert comparison_df.collect() == [("Crash", "other", 10, 10, 1, "accident", False)]


def test_table_diff_and_upsert_preview_list_changed_columns():
    later_open_time = {"open_time": at("2018-06-02")}
    old_df = events(
        event("same"),
        event("gone"),
        event("changed", facility="A", tmc="T1", **later_open_time),
    )
    new_df = events(
        event("same"), event("new"), event("changed", open_time=at("2018-06-01"))
    )
    assert collect_by_key(diff_tables(old_df, new_df), "change", "changed_columns") == {
        "gone": ("removed", None),
        "new": ("added", None),
        "changed": ("changed", "facility,open_time,tmc"),
    }
    assert sorted(preview_upsert(old_df, new_df).collect()) == [
        ("changed", "update", "facility,open_time", 1, True),
        ("new", "insert", "", 0, False),
        ("same", "unchanged", "", 0, False),
    ]


def test_audit_compares_each_backup_with_earlier_backups_and_current_table(
    spark, tmp_path
):
    event_ids_by_backup = {"1": "abx", "2": "a", "3": "", "4": "abc", "5": "a"}
    listed_files = [
        (f"events.{timestamp}.sql.gz", timestamp != "4") for timestamp in "1234"
    ] + [("notes.txt", True)]
    tables = {
        "backup_files": [
            {"file_name": name, "finished": finished} for name, finished in listed_files
        ],
        "event_backups": [
            event(event_id, file_name=f"events.{timestamp}.sql.gz")
            for timestamp, event_ids in event_ids_by_backup.items()
            for event_id in event_ids
        ],
    }
    backups = BackupFolder(spark, write_data_folder(tmp_path, tables))
    audit_df = audit_backups(backups, events(*map(event, "abc"))).drop("mark")
    assert [row[1:] for row in sorted(audit_df.collect())] == [
        ("ok", False, 3, 1, 1),
        ("shrunk", False, 1, 2, 0),
        ("empty", True, 0, 3, 0),
        ("unfinished", False, 3, 0, 0),
        ("not_listed", False, 1, 2, 0),
        ("stray", False, 0, 3, 0),
    ]


def test_outages_are_bounded_by_successful_polls_and_produce_repoll_ranges(tmp_path):
    attempts = [
        ("north", "10:00", 200, 0),
        ("north", "10:30", 200, 4),
        ("north", "10:30", 503, None),
        ("north", "10:45", 200, None),
        ("north", "11:00:00.25", 204, 0),
        ("south", "10:15", None, None),
    ]
    rows = [
        (i, source, at(f"2018-06-01 {t}"), *rest)
        for i, (source, t, *rest) in enumerate(attempts)
    ]
    outages_df = polls.find_outages(make_df(schemas.POLL, rows + rows))
    north, south = sorted(
        polls.write_repoll_ranges(outages_df, f"{tmp_path}/ranges").collect()
    )
    assert [(row.failed_polls, row.ongoing) for row in (north, south)] == [
        (2, False),
        (1, True),
    ]
    expected_bounds = at("2018-06-01 10:30"), at("2018-06-01 11:00:01")
    assert parse_range(north.start, north.end) == expected_bounds
