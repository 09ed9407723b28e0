"""Tests for validating, casting, classifying and repairing raw records.

All corrupted values are synthetic.
"""

import pytest

from lanelog.errors import InvalidRecordsError
from lanelog.operators.categories import majority_category_by_type, with_mapped_category
from lanelog.operators.normalize import (
    get_latest_versions,
    validate_and_deduplicate,
    filter_by_load_range,
    get_typed_records,
    with_validation_errors,
    with_point,
)
from lanelog.operators.repair import repair_records
from lanelog.plans.loads.feed import stage_records
from lanelog.schemas import TYPED_COLUMNS
from lanelog.sources.category_map import read_category_map
from lanelog.sources.dataset import Dataset
from lanelog.sources.quarantine import quarantine_records, read_quarantine
from tests.awkward import BAD_NUMBERS, BAD_TIMES
from tests.builders import at, category_map, event, events, feed, make_df, record
from tests.support import assert_same_rows, collect_by_key


def test_both_timestamp_formats_parse_to_same_local_time_in_dst_gap():
    records_df = feed(
        record("slashed", "2018/03/11 02:30:00"),
        record("dashed", "2018-03-11 02:30:00"),
    )
    assert set(collect_by_key(get_typed_records(records_df), "creation").values()) == {
        at("2018-03-11 02:30")
    }


def test_accepts_valid_boundary_values():
    records_df = feed(
        record("first", "0001/01/01 00:00:00", point_lat="-0"),
        record("leap", "2000-02-29 23:59:59", point_lat="1E308"),
        record("last", "9999-12-31 23:59:59", point_lat="007.50e-1"),
    )
    assert collect_by_key(
        get_typed_records(records_df), "year(creation)", "latitude"
    ) == {
        "first": (1, 0),
        "leap": (2000, 1e308),
        "last": (9999, 0.75),
    }


@pytest.mark.parametrize(
    ("field", "values", "reason"),
    [
        ("last_update", [*BAD_TIMES, "1900/02/29 00:00:00"], "bad_time"),
        ("point_lon", BAD_NUMBERS, "bad_number"),
        ("id", ["", None], "missing_id"),
    ],
)
def test_validation_errors_report_field_reason_and_value(field, values, reason):
    records_df = feed(*({**record("E1"), field: value} for value in values))
    actual = [
        [tuple(error) for error in row.faults]
        for row in with_validation_errors(records_df).collect()
    ]
    assert actual == [[(field, reason, value)] for value in values]
    assert get_typed_records(records_df).isEmpty()


def test_empty_strings_become_null_and_whitespace_is_preserved():
    records_df = feed(record("empty", facility=""), record("blank", facility=" "))
    assert collect_by_key(get_typed_records(records_df), "facility") == {
        "empty": None,
        "blank": " ",
    }


def test_normalizes_out_of_range_coordinates():
    expected = {
        (-180.0, -90.0): (-180, -90),
        (286.0, 95.0): (-74, 85),
        (-540.0, -275.0): (180, 85),
        (0.0, 180.0): (0, 0),
        (None, 42.0): None,
    }
    points_df = with_point(make_df("longitude double, latitude double", expected))
    assert {row[:2]: row.point_geom for row in points_df.collect()} == expected


def test_latest_version_is_selected_by_update_time_then_record_number():
    records_df = feed(
        record("forms", last_update="2018-06-02 00:00:00", facility="newest"),
        record("forms", last_update="2018/06/01 00:00:00"),
        record("forms", last_update=""),
        record("resent", last_update=""),
        record("resent", last_update=None, facility="newest"),
        record("resent", point_lat="n/a"),
    )
    deduplicated_df = validate_and_deduplicate(records_df).where("rejected IS NULL")
    for latest_df in (get_latest_versions(records_df), deduplicated_df):
        assert collect_by_key(latest_df, "facility") == {
            "forms": "newest",
            "resent": "newest",
        }


def test_deduplication_accounts_for_all_records_after_repartitioning(
    spark, awkward_data
):
    records_df = Dataset(spark, awkward_data)["feed_records"]
    deduplicated_df = validate_and_deduplicate(records_df.repartition(5))
    latest_df = deduplicated_df.where("rejected IS NULL").select(*TYPED_COLUMNS)
    assert_same_rows(latest_df.collect(), get_latest_versions(records_df).collect())
    assert deduplicated_df.selectExpr("sum(copies)").first()[0] == records_df.count()


def test_load_range_is_inclusive_and_uses_fetch_time_for_undated_invalid_records():
    records_df = feed(
        record("before", "2018/05/31 23:59:59"),
        record("first", "2018/06/01 00:00:00"),
        record("last", "2018-06-30 23:59:59"),
        record("after", "2018-07-01 00:00:00"),
        record("undated", None),
        record("unreadable", "TBD"),
        record("undated and faulty", "", point_lat="n/a"),
        record("arrived later", "TBD", fetched_at=at("2018-08-01")),
    )
    filtered_df = filter_by_load_range(
        records_df, at("2018-06-01"), at("2018-06-30 23:59:59")
    )
    actual_ids = {row.id for row in filtered_df.collect()}
    assert actual_ids == {"first", "last", "unreadable", "undated and faulty"}


def test_json_category_map_ignores_case_but_not_whitespace_and_keeps_last_duplicate(
    spark, tmp_path
):
    path = tmp_path / "map.json"
    path.write_text(
        '{"crash": "accident",\n "drill": "accident", "drill": "construction"}'
    )
    event_types = ["CRASH", "crash ", "Drill", "unheard of", None]
    types_df = make_df("event_type string", zip(event_types))
    classified_df = with_mapped_category(types_df, read_category_map(spark, str(path)))
    assert collect_by_key(classified_df, "event_category", key="event_type") == dict(
        zip(event_types, ["accident", "other", "construction", "other", "other"])
    )


def test_majority_category_ignores_nulls_and_breaks_ties_by_name():
    categories = ["other", "accident", "null", "null", None, None]
    history_df = events(
        *(
            event(f"E{i}", event_type="X", event_category=category)
            for i, category in enumerate(categories)
        ),
        event("lower", event_type="x", event_category=""),
    )
    actual = collect_by_key(
        majority_category_by_type(history_df), "history_category", key="event_type"
    )
    assert actual == {"X": "accident", "x": ""}


def test_strict_mode_raises_after_quarantining_full_record(spark, tmp_path):
    invalid_record = record("E2", point_lat="NaN", facility="Main St", record_no=7)
    with pytest.raises(InvalidRecordsError):
        quarantine_records(
            feed(record("E1"), invalid_record, invalid_record),
            str(tmp_path),
            strict=True,
        )
    quarantined_df = read_quarantine(spark, str(tmp_path))
    assert collect_by_key(
        quarantined_df, "facility", "copies", "faults.reason", key="id"
    ) == {"E2": ("Main St", 2, ["bad_number"])}


def test_staging_schema_matches_event_schema(spark, tmp_path):
    stage_records(
        feed(record("E1"), record("E1"), record("")), category_map(), str(tmp_path)
    )
    staging_df = spark.read.parquet(str(tmp_path / "staging"))
    assert (staging_df.dtypes, staging_df.count()) == (events().dtypes, 2)
    assert read_quarantine(spark, str(tmp_path / "quarantine")).count() == 1


def test_repairs_only_unambiguous_errors():
    records_df = feed(
        record("date", "2018-09-09", primary_marker="MM 14"),
        record("iso", " 2018-09-09T07:08", primary_marker="12,5"),
        record("placeholders", "TBD", primary_marker="n/a"),
        record("other zone", "2018-09-09T07:08:09Z"),
        record("day or month first", "01/02/2018 10:00"),
        record("comma or thousands", primary_marker="1,250"),
        record(""),
    )
    assert collect_by_key(
        repair_records(records_df), "start_date_time", "primary_marker", key="id"
    ) == {
        "date": ("2018-09-09 00:00:00", "14"),
        "iso": ("2018-09-09 07:08:00", "12.5"),
        "placeholders": (None, None),
    }
