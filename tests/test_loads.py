"""Tests for loading the event table from the feed."""

import pytest

from lanelog.errors import InvalidRecordsError, MissingHighWaterMarkError
from lanelog.plans.loads.feed import (
    LoadReport,
    incremental_load,
    load_and_rematch,
    resolve_load_bounds,
    load_late_updates,
    load_records,
)
from lanelog.sources.quarantine import quarantine_path, read_quarantine
from tests.builders import (
    at,
    category_map,
    closed_at,
    event,
    events,
    feed,
    pending,
    record,
    stored,
    two_road_matcher,
)
from tests.support import assert_same_rows, collect_by_key

END = "2018-12-31 00:00:00"


def test_load_upserts_full_rows_preserves_segments_and_matches_pending_events(
    spark, tmp_path
):
    table = stored(
        tmp_path,
        event("updated", facility="Main St", tmc="KEPT"),
        event("untouched", facility="Main St"),
        pending("left over", -73, 42),
    )
    feed_df = feed(
        record("updated", **closed_at(-74, 42)),
        record("new", event_type="Paving", **closed_at(-74, 42)),
        record("off the map", **closed_at(-75, 42)),
        record("faulty", point_lat="n/a"),
        record("elsewhere", state="CT"),
    )
    report = incremental_load(
        feed_df, table, category_map(), two_road_matcher(), end=END
    )

    assert report == LoadReport(fetched=4, rejected=1, stored=3, assigned=2)
    assert collect_by_key(table.read(), "facility", "event_category", "tmc") == {
        "updated": (None, "accident", "KEPT"),
        "untouched": ("Main St", None, None),
        "left over": (None, None, "EAST"),
        "new": (None, "construction", "WEST"),
        "off the map": (None, "accident", None),
    }
    quarantined_df = read_quarantine(spark, quarantine_path(table))
    assert collect_by_key(quarantined_df, "faults.field", key="id") == {
        "faulty": ["point_lat"]
    }

    first_load_rows = table.read().collect()
    start = "2018-06-01 09:00:00"
    assert (
        incremental_load(
            feed_df, table, category_map(), two_road_matcher(), start, END
        ).rejected
        == 1
    )
    assert_same_rows(table.read().collect(), first_load_rows)
    assert read_quarantine(spark, quarantine_path(table)).count() == 1


def test_committed_high_water_mark_decreases_when_latest_event_is_backdated(tmp_path):
    table = stored(
        tmp_path, event("runner-up", "2018-06-15"), event("latest", "2018-07-01")
    )
    load_records(feed(record("latest")), table, category_map())
    assert table.head.note == {"mark": "2018-06-15 00:00:00"}
    table.upsert(events(event("by hand", "2018-08-01")))
    assert resolve_load_bounds(table, None, END)[0] == at("2018-08-01")


def test_incremental_load_includes_records_in_same_second_as_high_water_mark(tmp_path):
    table = stored(tmp_path, event("latest", "2018-06-01 10:00:00.900"))
    feed_df = feed(record("same second"), record("earlier", "2018/06/01 09:59:59"))
    incremental_load(feed_df, table, category_map(), roads=None)
    assert set(collect_by_key(table.read(), "tmc")) == {"latest", "same second"}


def test_incremental_load_requires_start_without_high_water_mark(tmp_path):
    with pytest.raises(MissingHighWaterMarkError):
        incremental_load(
            feed(record("E1")), stored(tmp_path), category_map(), roads=None
        )


def test_empty_load_reports_zero_counts(tmp_path):
    report = load_records(
        feed(), stored(tmp_path, event("E1")), category_map(), two_road_matcher()
    )
    assert report == LoadReport(0, 0, 0, 0)


@pytest.mark.parametrize("fault", [{"point_lat": "n/a"}, {"event_type": ""}])
def test_strict_load_fails_on_invalid_record_and_leaves_table_unchanged(
    tmp_path, fault
):
    table = stored(tmp_path, event("old"))
    with pytest.raises(InvalidRecordsError):
        load_records(
            feed(record("E1", **fault), record("E1")),
            table,
            category_map(),
            strict=True,
        )
    assert set(collect_by_key(stored(tmp_path).read(), "tmc")) == {"old"}


def test_rebuild_discards_existing_rows_and_segment_assignments(tmp_path):
    table = stored(tmp_path, event("gone"), event("E1", tmc="OLD"))
    feed_df = feed(record("E1", None, state="CT", **closed_at(-73, 42)))
    load_records(feed_df, table, category_map(), two_road_matcher(), rebuild=True)
    assert collect_by_key(table.read(), "tmc") == {"E1": "EAST"}


def test_rematches_only_events_with_changed_location(tmp_path):
    event_ids = ("moved", "still", "lost its point")
    table = stored(
        tmp_path, *(pending(event_id, -74, 42, tmc="OLD") for event_id in event_ids)
    )
    feed_df = feed(
        record("moved", **closed_at(-73, 42)),
        record("still", **closed_at(-74.0000000001, 42)),
        record("lost its point"),
    )
    load_and_rematch(feed_df, table, category_map(), two_road_matcher())
    assert collect_by_key(table.read(), "tmc") == dict(
        zip(event_ids, ("EAST", "OLD", None))
    )


def test_late_updates_do_not_overwrite_newer_versions(tmp_path):
    table = stored(
        tmp_path,
        event("behind", open_time=at("2018-06-01 09:00")),
        event("ahead", open_time=at("2018-06-01 11:00")),
    )
    feed_df = feed(
        *(
            record(event_id, "2017/01/01 00:00:00")
            for event_id in ("behind", "ahead", "new")
        )
    )
    written_df = load_late_updates(feed_df, table, category_map())
    assert set(collect_by_key(written_df, "tmc")) == {"behind", "new"}
    assert load_late_updates(feed_df, table, category_map()).isEmpty()
