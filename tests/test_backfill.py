"""Tests for monthly backfills: load order, failure handling and resuming."""

from datetime import date

import pytest

from lanelog.errors import BackfillError, InvalidRangeError
from lanelog.plans.backups.restore import back_up, restore_latest
from lanelog.plans.loads.backfill import Backfill, months_between
from lanelog.sources.backups import BackupFolder
from tests.builders import (
    at,
    category_map,
    closed_at,
    feed,
    pending,
    record,
    stored,
    two_road_matcher,
)
from tests.support import assert_same_rows, collect_by_key

JANUARY, FEBRUARY, MARCH = MONTHS = months_between(date(2020, 1, 15), date(2020, 3, 1))


def record_started_in(month: date, event_id: str, **fields) -> dict:
    return record(event_id, f"{month} 00:00:00", **fields)


def test_months_between_spans_year_boundary_and_rejects_reversed_range():
    assert len(months_between(date(2017, 10, 1), date(2018, 11, 30))) == 14
    with pytest.raises(InvalidRangeError):
        months_between(MARCH, JANUARY)


def test_event_keeps_segment_from_first_matching_month(tmp_path):
    table = stored(
        tmp_path, pending("matched first", -74, 42), pending("replaced first", -74, 42)
    )
    records = feed(
        record_started_in(JANUARY, "wanderer"),
        record_started_in(FEBRUARY, "wanderer", **closed_at(-74, 42)),
        record_started_in(
            MARCH, "wanderer", last_update="2000/01/01 00:00:00", **closed_at(-73, 42)
        ),
        record_started_in(FEBRUARY, "matched first", **closed_at(-73, 42)),
        record_started_in(JANUARY, "replaced first", **closed_at(-73, 42)),
    )
    Backfill("first", records, table, category_map(), two_road_matcher()).run(MONTHS)
    assert collect_by_key(table.read(), "month(creation)", "tmc") == {
        "wanderer": (3, "WEST"),
        "matched first": (2, "WEST"),
        "replaced first": (1, "EAST"),
    }
    after_january = collect_by_key(table.read(version=2), "month(creation)", "tmc")
    assert (after_january["wanderer"], after_january["matched first"]) == (
        (1, None),
        (6, "WEST"),
    )

    first_run_rows = table.read().collect()
    Backfill("second", records, table, category_map(), two_road_matcher()).run(MONTHS)
    assert_same_rows(table.read().collect(), first_run_rows)


def test_stopped_backfill_leaves_month_uncommitted_and_resumes_from_it(tmp_path):
    records = feed(
        *(record_started_in(month, f"E{month.month}") for month in (JANUARY, FEBRUARY))
    )

    def make_backfill() -> Backfill:
        return Backfill("winter", records, stored(tmp_path), category_map())

    make_backfill().run(MONTHS, should_stop=lambda month: month == FEBRUARY)
    assert set(collect_by_key(stored(tmp_path).read(), "tmc")) == {"E1"}

    ledger = make_backfill().run(MONTHS)
    assert collect_by_key(
        ledger, "run_no", "window_end", "records", "table_rows", key="month_start"
    ) == {
        JANUARY: (1, at("2020-01-31 23:59:59"), 1, 1),
        FEBRUARY: (2, at("2020-02-29 23:59:59"), 1, 2),
        MARCH: (2, at("2020-03-31 23:59:59"), 0, 2),
    }
    assert make_backfill().run(MONTHS).count() == 3


def test_failed_month_is_reported_and_retried_without_blocking_other_months(tmp_path):
    table = stored(tmp_path)
    valid_records = [record_started_in(month, f"E{month.month}") for month in MONTHS]
    records = feed(
        *valid_records, record_started_in(FEBRUARY, "faulty", point_lat="n/a")
    )
    with pytest.raises(BackfillError, match="2020-02"):
        Backfill("winter", records, table, category_map(), strict=True).run(MONTHS)
    assert set(collect_by_key(table.read(), "tmc")) == {"E1", "E3"}

    ledger = Backfill(
        "winter", feed(*valid_records), table, category_map(), strict=True
    ).run(MONTHS)
    assert sorted(ledger.select("run_no", "month_start", "outcome").collect()) == [
        (1, JANUARY, "loaded"),
        (1, FEBRUARY, "failed"),
        (1, MARCH, "loaded"),
        (2, FEBRUARY, "loaded"),
    ]


def test_backfill_reloads_months_after_restore(spark, tmp_path):
    table = stored(tmp_path, pending("old", 0, 0))
    backups = BackupFolder(spark, f"{tmp_path}/b")
    backfill = Backfill(
        "winter", feed(record_started_in(JANUARY, "E1")), table, category_map()
    )
    back_up(table, backups)
    backfill.run([JANUARY])
    restore_latest(backups, table)
    assert backfill.ledger().isEmpty()
    assert backfill.run([JANUARY]).select("inserted", "table_rows").collect() == [
        (1, 2)
    ]
    assert set(collect_by_key(table.read(), "tmc")) == {"old", "E1"}
