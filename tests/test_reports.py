"""Tests for reports and suggestions, using small inputs and hand-computed results."""

from datetime import date

import pytest

from lanelog.learning.risk import expected_accidents
from lanelog.operators.segments import prepare_segments
from lanelog.plans.reports import counts, durations, history
from lanelog.plans.roads import suggestions
from tests.builders import (
    at,
    category_map,
    event,
    events,
    feed,
    pending,
    point,
    record,
    segment,
    segments,
    two_road_matcher,
)
from tests.support import collect_by_key


def make_accident(event_id: str, start: str, end: str | None, **columns) -> dict:
    """Build an accident on segment T1 in June 2018, with times given as "DD HH:MM"."""
    columns = {"tmc": "T1", "event_category": "accident", **columns}
    return event(
        event_id, f"2018-06-{start}", close_time=end and at(f"2018-06-{end}"), **columns
    )


def test_epoch_ranges_merge_for_adjacent_events_and_split_at_midnight():
    events_df = events(
        make_accident("first", "01 00:04", "01 00:10"),
        make_accident("adjoining", "01 00:10", "01 00:11"),
        make_accident("overnight", "01 23:55", "02 00:05"),
        make_accident("until midnight", "02 23:00", "03 00:00"),
        make_accident("open", "01 12:00", None),
    )
    ranges_df = durations.compute_affected_epochs(events_df).selectExpr(
        "day(day)", "* EXCEPT (tmc, day)"
    )
    assert sorted(ranges_df.drop("event_category").collect()) == [
        (1, 0, 2, 2),
        (1, 287, 287, 1),
        (2, 0, 0, 1),
        (2, 276, 287, 1),
    ]


def test_multi_year_event_is_counted_once_per_day():
    long_event_df = events(
        event("typo", "2018-06-01 12:00", close_time=at("2118-06-01"), tmc="T1")
    )
    totals_df = durations.compute_affected_epochs(long_event_df).selectExpr(
        "count(DISTINCT day)", "sum(events)"
    )
    assert totals_df.first() == (36524, 36524)


def test_overdue_events_use_as_of_time_despite_future_timestamps():
    events_df = events(
        make_accident("an hour", "01 00:00", "01 01:00"),
        make_accident(
            "three hours", "01 00:00", "01 03:00", open_time=at("9999-01-01")
        ),
        make_accident("forgotten", "02 00:00", None),
        make_accident(
            "heard of later", "02 00:00", None, open_time=at("2018-06-02 12:00")
        ),
        make_accident("fresh", "02 23:00", None),
    )
    overdue_df = durations.find_overdue_events(events_df, at("2018-06-03"))
    assert collect_by_key(overdue_df, "silent_days", "suggested_close") == {
        "forgotten": (1, at("2018-06-02 02:00")),
        "heard of later": (0.5, at("2018-06-02 12:00")),
    }


def test_overlapping_events_merge_blocked_time_and_count_in_each_active_hour():
    events_df = events(
        make_accident("long", "01 10:30", "01 12:30"),
        make_accident("inside", "01 11:00", "01 11:20"),
        make_accident("after", "01 12:30", "01 13:00"),
    )
    assert durations.compute_blocked_time(events_df).collect() == [
        ("T1", date(2018, 6, 1), 3, 9000, 2)
    ]
    hourly_df = durations.count_active_events_by_hour(events_df)
    assert collect_by_key(
        hourly_df, "active", "started", "event_seconds", key="hour(hour_start)"
    ) == {
        10: (1, 1, 1800),
        11: (2, 1, 4800),
        12: (2, 1, 3600),
    }
    assert durations.summarize_clearance_times(events_df).first()[2:] == pytest.approx(
        (3, 170 / 3, 30, 102, 120, 0)
    )


def test_counts_events_by_month_county_and_hour_of_week():
    tmc_codes = enumerate(["T1", "T2", "T2"])
    events_df = events(
        *(
            make_accident(f"E{i}", "04 08:00", None, from_count="Elm", tmc=tmc)
            for i, tmc in tmc_codes
        ),
        make_accident("roadwork", "10 23:59", None, event_category="construction"),
        make_accident("unclassified", "11 08:00", None, event_category="null"),
    )
    assert counts.count_events_by_month(events_df).collect() == [
        (2018, 6, 5, 3, 1, 0, 1)
    ]
    top_segments_df = counts.rank_segments_by_county(events_df, places=1)
    assert top_segments_df.collect() == [(None, "Elm", 1, "T2", 2, 2 / 3)]
    assert sorted(
        counts.count_starts_by_weekday_and_hour(events_df).where("events > 0").collect()
    ) == [
        ("accident", 1, 8, 3, 1, 1),
        ("construction", 7, 23, 1, 1, 1),
    ]


def test_history_skips_consecutive_duplicates_across_days_and_supports_as_of_queries():
    def make_update(day: int, facility: str) -> dict:
        updated_at = f"2018-06-0{day} 12:00:00"
        return record(
            "E1", last_update=updated_at, facility=facility, fetched_at=at(updated_at)
        )

    records_df = feed(
        make_update(1, "A"),
        make_update(2, "A"),
        make_update(3, "B"),
        make_update(4, "A"),
    )
    versions_df = history.build_version_history(records_df)
    assert collect_by_key(
        versions_df, "facility", "day(valid_from)", "day(valid_to)", key="version_no"
    ) == {
        1: ("A", 1, 3),
        2: ("B", 3, 4),
        3: ("A", 4, None),
    }
    snapshot_df = history.get_events_as_of(
        records_df, category_map(), at("2018-06-02 12:00")
    )
    assert collect_by_key(snapshot_df, "record_no", "revised_later") == {
        "E1": (2, True)
    }


def test_months_without_accidents_lower_expected_count():
    days = [f"2018-0{month}-0{day}" for month in (1, 2, 6) for day in range(1, 5)]
    events_df = events(
        *(event(day, day, tmc="T1", event_category="accident") for day in days)
    )
    segments_df = segments(
        segment("T1", (-74, 42), (-74, 42.1)), segment("T2", (-73, 42), (-73, 42.2))
    )
    forecast_df = expected_accidents(events_df, segments_df, at("2018-07-01"), months=3)
    assert sum(
        row.expected_accidents for row in forecast_df.collect()
    ) == pytest.approx(3 * 2)


def test_suggests_first_coordinate_repair_that_matches_a_road():
    def make_event(event_id: str, lon: float, lat: float) -> dict:
        return event(event_id, longitude=lon, latitude=lat, point_geom=point(lon, lat))

    events_df = events(
        make_event("fine", -74, 42),
        make_event("as_reported", -74, 42) | {"point_geom": None},
        make_event("sign_lost", 73, 42),
        make_event("swapped", 42, -74),
        make_event("swapped_and_sign_lost", 42, 73),
        make_event("hopeless", 0, 0),
    )
    repairs = collect_by_key(
        suggestions.suggest_points(events_df, two_road_matcher()),
        "repair",
        "suggested_tmc",
    )
    expected_matches = zip(suggestions.POINT_REPAIRS, ["WEST", "EAST"] * 2)
    assert repairs == {name: (name, tmc) for name, tmc in expected_matches}


def test_road_name_and_direction_break_ties_between_equidistant_segments():
    south, north = (-74, 41.99), (-74, 42.01)
    segments_df = segments(
        segment(
            "A", (-74.01, 42), (-73.99, 42), road_name="Cross St", direction="eastbound"
        ),
        segment("B", south, north, road_name="Pike", direction="Northbound"),
        segment("C", north, south, road_name="Pike", direction="southbound"),
    )
    events_df = events(
        pending(
            "both", -74, 42, facility=" PIKE", description="Crash on Pike Southbound"
        ),
        pending(
            "road", -74, 42, facility="Pike", description="Crash on Pike westbound"
        ),
        pending("neither", -74, 42, description="southbound"),
        pending("off the map", -75, 42, facility="Pike"),
    )
    result_df = suggestions.suggest_by_direction(
        events_df, prepare_segments(segments_df)
    )
    assert collect_by_key(result_df, "tmc", "matched_on", "standard_tmc") == {
        "both": ("C", "road_and_direction", "A"),
        "road": ("B", "road", "A"),
        "neither": ("A", "position", "A"),
    }


def test_suggests_segment_from_nearest_mile_marker_when_point_is_missing():
    def make_event(event_id: str, mile: float, tmc: str | None = None) -> dict:
        return event(event_id, facility="Pike", from_mile_marker=mile, tmc=tmc)

    matched_events = make_event("low", 10, "T1"), make_event("high", 10.5, "T2")
    events_df = events(
        *matched_events, make_event("near", 10.3), make_event("far", 11.1)
    )
    assert sorted(suggestions.suggest_by_mile_marker(events_df).collect()) == [
        ("far", None, None, None),
        ("near", "T2", "high", 2),
    ]
