"""Tests that version history results are unaffected by skew handling and need few shuffles."""

import re

import pytest

from lanelog.plans.reports import history, queries, sql
from tests.builders import at, feed, record
from tests.support import assert_matches_sql, assert_same_rows, final_plan

SKEW_LIMITS = {
    "none crowded": {},
    "some crowded": {"MAX_EVENT_ROWS": 3},
    "too many to list": {"MAX_EVENT_ROWS": 1, "MAX_LISTED_EVENTS": 1},
}


@pytest.fixture(params=SKEW_LIMITS)
def any_crowding(request, monkeypatch):
    for name, limit in SKEW_LIMITS[request.param].items():
        monkeypatch.setattr(history, name, limit)


def update(event_id: str | None, day_hour: str, facility: str | None, **fields) -> dict:
    """Build a facility-only record last updated at `day_hour` ("DD HH") in June 2018."""
    defaults = {
        "last_update": f"2018-06-{day_hour}:00:00",
        "event_type": None,
        "facility": facility,
    }
    return record(event_id, None, **defaults | fields)


def test_non_skewed_events_use_single_shuffle_and_sort():
    plan = final_plan(
        history.build_version_history(feed(update("E1", "01 10", "A"), record("E2")))
    )
    assert (plan.count("Exchange"), plan.count("Sort [")) == (1, 1)
    assert "Join" not in plan


def test_skewed_event_is_aggregated_before_shuffle_and_avoids_full_sort(monkeypatch):
    captured_dfs = []
    original_checkpointed = history.checkpointed

    def checkpoint_spy(df):
        captured_dfs.append(df)
        return original_checkpointed(df)

    monkeypatch.setattr(history, "MAX_EVENT_ROWS", 3)
    monkeypatch.setattr(history, "checkpointed", checkpoint_spy)
    history_df = history.build_version_history(feed(*[update("E1", "01 10", "A")] * 4))
    assert not re.search(
        r"windowspecdefinition\(event_id#\d+, valid_from", final_plan(history_df)
    )
    assert "partial_max_by" in final_plan(captured_dfs[0]).rpartition("Exchange")[2]


def test_handles_duplicate_blank_and_invalid_records(any_crowding):
    # Synthetic records; the last two contain deliberately unparseable values.
    feed_df = feed(
        update("E1", "03 09", "A"),
        update("E1", "01 10", "replaced"),
        update("E1", "01 10", "A"),
        update("E1", "02 08", "A"),
        *[update("E1", "02 09", None, record_no=99)] * 2,
        update("E2", "01 10", None),
        update("E2", "02 10", ""),
        *[update(None, "01 10", "A"), update("", "01 10", "A")] * 4,
        update("E1", "04 10", "B", last_update=None),
        update("E1", "04 10", "B", last_update="soon"),
        update("E1", "03 09", "B", point_lat="north"),
    )
    history_df = history.build_version_history(feed_df)
    assert_same_rows(
        history_df.select(
            "event_id", "version_no", "facility", "valid_from", "valid_to"
        ).collect(),
        [
            ("E1", 1, "A", at("2018-06-01 10:00"), at("2018-06-02 09:00")),
            ("E1", 2, None, at("2018-06-02 09:00"), at("2018-06-03 09:00")),
            ("E1", 3, "A", at("2018-06-03 09:00"), None),
            ("E2", 1, None, at("2018-06-01 10:00"), None),
        ],
    )
    assert history.build_version_history(feed()).collect() == []


def test_skew_handling_does_not_change_history(any_crowding, spark, awkward_data):
    history_df = queries.event_version_history(spark, awkward_data)
    assert_matches_sql(history_df, sql.EVENT_VERSION_HISTORY, awkward_data)
