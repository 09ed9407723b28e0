"""Tests for matching events to road segments and maintaining the road map."""

from random import Random

import numpy as np
import pytest

from lanelog import schemas
from lanelog.operators.geodesic import GeodesicMatcher
from lanelog.operators.grid import BoxGrid
from lanelog.operators.matching import MetreMatcher, RoadMatcher
from lanelog.operators.segments import prepare_segments
from lanelog.plans.roads import queries
from lanelog.plans.roads.assignment import assign_pending
from lanelog.plans.roads.road_map import (
    apply_edition,
    load_road_map,
    get_rejected_segments_table,
)
from lanelog.sources.dataset import Dataset
from lanelog.sources.road_index import load_road_index
from lanelog.sources.table import road_table
from tests.builders import (
    at,
    events,
    make_df,
    pending,
    segment,
    segments,
    stored,
    two_road_matcher,
)
from tests.support import assert_same_rows, collect_by_key, final_plan


def match_nearest_segment(matcher_cls: type[RoadMatcher], *rows: dict) -> str | None:
    """Return the TMC code of the segment matched to an event at (-74, 42), if any."""
    matcher = matcher_cls(prepare_segments(segments(*rows)))
    return matcher.with_nearest(events(pending("E1", -74, 42))).first().nearest_tmc


def north_south_segment(tmc: str, lon: float) -> dict:
    return segment(tmc, (lon, 41.99), (lon, 42.01))


def test_degree_and_metre_matchers_can_select_different_segments():
    roads = north_south_segment("83 m", -73.999), segment(
        "100 m", (-74.01, 42.0009), (-73.99, 42.0009)
    )
    assert match_nearest_segment(RoadMatcher, *roads) == "100 m"
    assert match_nearest_segment(MetreMatcher, *roads) == "83 m"


def test_standard_matcher_is_limited_only_by_buffered_bounding_box():
    assert (
        match_nearest_segment(RoadMatcher, north_south_segment("140 m", -73.9983))
        == "140 m"
    )
    assert (
        match_nearest_segment(RoadMatcher, north_south_segment("166 m", -73.998))
        is None
    )
    diagonal = segment("30 km", (-74.5, 42), (-74, 42.5))
    assert (
        match_nearest_segment(RoadMatcher, diagonal),
        match_nearest_segment(MetreMatcher, diagonal),
    ) == ("30 km", None)


def test_matcher_breaks_ties_by_smallest_tmc_and_excludes_polyline_gaps():
    lines = [
        segment(None, (-74, lat), (-74, lat + 0.01))["polylines"][0]
        for lat in (41.98, 42.01)
    ]
    with_gap = {"tmc": "T1", "polylines": lines}
    roads = (
        north_south_segment("T3", -74.001),
        north_south_segment("T2", -73.999),
        with_gap,
    )
    assert match_nearest_segment(RoadMatcher, *roads) == "T2"


@pytest.mark.parametrize(
    ("limit", "join"), [(2**30, "BroadcastHashJoin"), (0, "SortMergeJoin")]
)
def test_grid_join_returns_each_pair_once_for_any_box_size(limit, join):
    rng = Random(2)
    points = [
        (i, rng.randint(-50, 50) / 100, rng.uniform(-0.5, 0.5)) for i in range(300)
    ]
    boxes = []
    for box_id in range(200):
        x, y = rng.choice(points)[1:]
        width, height = (rng.choice([0, 0.01, 0.08, 0.3, 170]) for _ in range(2))
        boxes.append((box_id, x, x + width, y - height, y))
    schema = "box int, min_x double, max_x double, min_y double, max_y double"
    grid = BoxGrid(
        make_df(schema, boxes), ["x", "y"], 0.01, "100", broadcast_limit=limit
    )

    pairs_df = grid.join(make_df("point int, x double, y double", points)).select(
        "point", "box"
    )
    assert sorted(pairs_df.collect()) == [
        (point_id, box_id)
        for point_id, x, y in points
        for box_id, west, east, south, north in boxes
        if west <= x <= east and south <= y <= north
    ]
    assert join in final_plan(pairs_df)


def test_shuffle_and_broadcast_joins_return_same_matches(spark, awkward_data):
    dataset = Dataset(spark, awkward_data)
    shuffle_matcher = RoadMatcher(
        prepare_segments(dataset["road_segments"]), broadcast_limit=0
    )
    points_df = dataset["stored_events"].select("event_id", "point_geom")
    expected = collect_by_key(
        dataset.roads().with_nearest(points_df), "nearest_tmc", "distance"
    )
    assert (
        collect_by_key(
            shuffle_matcher.with_nearest(points_df), "nearest_tmc", "distance"
        )
        == expected
    )


def buffer_box(lon: np.ndarray, lat: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the geocentric bounding box of 75 m circles sampled on the WGS 84 spheroid."""
    radius = 6_378_137
    squared_eccentricity = 0.00669437999014
    lon = np.radians(lon)[:, None]
    lat = np.radians(lat)[:, None]
    normal_radius = radius / np.sqrt(1 - squared_eccentricity * np.sin(lat) ** 2)
    meridional_radius = normal_radius**3 * (1 - squared_eccentricity) / radius**2
    bearing = np.linspace(0, 2 * np.pi, 360)
    lon = lon + 75 * np.sin(bearing) / (normal_radius * np.cos(lat))
    lat = lat + 75 * np.cos(bearing) / meridional_radius
    ring = 6_371_000 * np.array(
        [np.cos(lat) * np.cos(lon), np.cos(lat) * np.sin(lon), np.sin(lat)]
    )
    return ring.min(axis=(1, 2)), ring.max(axis=(1, 2))


def test_geodesic_candidates_are_pairs_with_overlapping_buffer_boxes():
    rng = Random(4)

    def add_jitter(lon: float, lat: float) -> tuple[float, float]:
        return lon + rng.uniform(-0.005, 0.005), lat + rng.uniform(-0.005, 0.005)

    centres = [(-74, 42), (179.994, -16), (-179.994, -16), (10, 80)]
    lines = [(add_jitter(*centre), add_jitter(*centre)) for centre in centres * 8]
    points = [add_jitter(*centre) for centre in centres * 50]
    matcher = GeodesicMatcher(
        segments(*(segment(str(i), *endpoints) for i, endpoints in enumerate(lines)))
    )
    candidates_df = matcher.candidates(
        events(*(pending(str(i), *p) for i, p in enumerate(points)))
    )
    actual_pairs = {
        (int(row.event_id), int(row.tmc)) for row in candidates_df.collect()
    }

    line_boxes = [buffer_box(*np.linspace(*endpoints, 20).T) for endpoints in lines]
    for point_id, position in enumerate(points):
        point_min, point_max = buffer_box(*np.array([position]).T)
        for line_id, (line_min, line_max) in enumerate(line_boxes):
            gap_m = np.maximum(line_min - point_max, point_min - line_max).max()
            assert abs(gap_m) < 0.1 or ((point_id, line_id) in actual_pairs) == (
                gap_m < 0
            )
    assert len(actual_pairs) > 200


def test_long_segment_follows_great_circle():
    """The great circle from (-46, 42) to (-44, 42) peaks at latitude atan(tan 42° / cos 1°)."""
    max_lat = np.degrees(np.arctan(np.tan(np.radians(42)) / np.cos(np.radians(1))))
    matcher = GeodesicMatcher(segments(segment("long", (-46, 42), (-44, 42))))
    latitudes = {"110 m north": max_lat + 0.001, "220 m north": max_lat + 0.002}
    result_df = matcher.with_nearest(
        events(*(pending(event_id, -45, lat) for event_id, lat in latitudes.items()))
    )
    assert collect_by_key(result_df, "nearest_tmc") == {
        "110 m north": "long",
        "220 m north": None,
    }


def test_geodesic_and_standard_assignments_agree_near_roads(spark, sample_data):
    nearby_df = queries.segment_candidates(spark, sample_data).where(
        "min_distance < 0.001"
    )
    standard, geodesic = (
        collect_by_key(
            assign(spark, sample_data).join(nearby_df, "event_id", "left_semi"), "tmc"
        )
        for assign in (queries.assign_segments, queries.geodesic_buffer_assignment)
    )
    assert geodesic == standard and len(standard) > 100


def test_assignment_respects_time_cutoff_and_updates_only_tmc(tmp_path):
    table = stored(
        tmp_path,
        pending("recent", -74, 42, description="kept"),
        pending("old", -74, 42, close_time=at("2018-01-01")),
        pending("open", -74, 42, close_time=None),
        pending("blank code", -74, 42, tmc=""),
    )
    original_rows = table.read().drop("tmc").collect()
    matcher = two_road_matcher()
    assert collect_by_key(
        assign_pending(table, matcher, at("2018-06-02")).rows, "tmc"
    ) == {"recent": "WEST"}
    assert collect_by_key(assign_pending(table, matcher).rows, "tmc") == {"old": "WEST"}
    assert assign_pending(table, matcher).count == 0
    assert_same_rows(table.read().drop("tmc").collect(), original_rows)


def test_new_edition_retains_previous_version_and_rematches_only_affected_events(
    spark, tmp_path
):
    roads_table = road_table(spark, str(tmp_path / "roads"))
    for _ in range(2):
        load_road_map(
            segments(north_south_segment("OLD", -74), north_south_segment("", -74)),
            roads_table,
        )
    assert [
        row.status for row in get_rejected_segments_table(roads_table).read().collect()
    ] == ["no_code"]

    events_table = stored(
        tmp_path, pending("on it", -74, 42, tmc="OLD"), pending("not", -74, 42, tmc="X")
    )
    revisions = [
        {"revision_id": 2, "tmc": "OLD", "retired": True},
        {"revision_id": 1, "retired": False, **north_south_segment("OLD", -74)},
        {"revision_id": 3, "retired": False, **north_south_segment("NEW", -74.001)},
    ]
    apply_edition(make_df(schemas.ROAD_REVISION, revisions), roads_table, events_table)
    assert collect_by_key(events_table.read(), "tmc") == {"on it": "NEW", "not": "X"}
    editions = [
        [row.tmc for row in roads_table.read(version).collect()] for version in (2, 3)
    ]
    assert editions == [["OLD"], ["NEW"]]


def test_matching_against_stored_edition_reads_only_index(spark, tmp_path):
    load_road_map(
        segments(north_south_segment("T1", -74)), road_table(spark, f"{tmp_path}/roads")
    )
    for part_file in tmp_path.glob("roads/data/*/*.parquet"):
        part_file.write_text("spoilt on purpose: reading the segments again would fail")
    matcher = load_road_index(road_table(spark, f"{tmp_path}/roads"))
    assert (
        matcher.with_nearest(events(pending("E1", -74, 42))).first().nearest_tmc == "T1"
    )
