"""Tests for graph operators and road network queries, checked against naive searches."""

import math
from collections import defaultdict
from random import Random

import pytest

from lanelog import schemas
from lanelog.operators.graph import resolve_roots, with_components
from lanelog.operators.segments import get_valid_segments
from lanelog.plans.roads import queries, sql
from lanelog.plans.roads.exposure import count_downstream_accidents
from lanelog.plans.roads.extents import find_covered_segments
from lanelog.sources.dataset import Dataset
from tests.builders import event, events, make_df, point, segment, segments
from tests.support import assert_matches_sql, collect_by_key, final_plan


@pytest.mark.parametrize("max_edges_per_task", [0, 20, 10**6])
def test_connected_components_of_chain_star_and_isolated_node(max_edges_per_task):
    nodes = Random(1).sample(range(1000), 201)
    chain = nodes[:100]
    star = nodes[100:200]
    isolated = nodes[200:]
    edges = [*zip(chain, chain[1:]), *((leaf, star[0]) for leaf in star * 2)]
    labelled_df = with_components(
        make_df("node int", zip(nodes)),
        make_df("a int, b int", edges),
        max_edges_per_task,
    )
    components = defaultdict(list)
    for node, component in labelled_df.collect():
        components[component].append(node)
    assert sorted(map(sorted, components.values())) == sorted(
        map(sorted, (chain, star, isolated))
    )


def test_chains_resolve_to_root_and_cycles_to_smallest_node():
    chain = [(node, node - 1, 2) for node in range(1, 41)]
    cycle = [(101, 100, 1), (102, 101, 1), (100, 102, 1)]
    links_df = make_df("node int, parent int, length int", chain + cycle)
    assert collect_by_key(resolve_roots(links_df), "root", "length", key="node") == {
        **{node: (0, 2 * node) for node in range(1, 41)},
        **{node: (100, node - 100) for node in (100, 101, 102)},
    }


@pytest.mark.parametrize("hub_degree", [0, 1, 3, 10**6])
def test_downstream_counts_are_independent_of_hub_threshold(
    spark, awkward_data, hub_degree
):
    dataset = Dataset(spark, awkward_data)
    segments_df = get_valid_segments(dataset["road_segments"])
    downstream_df = count_downstream_accidents(
        segments_df, dataset["stored_events"], hub_degree=hub_degree
    )
    assert_matches_sql(downstream_df, sql.DOWNSTREAM_ACCIDENT_EXPOSURE, awkward_data)


def test_downstream_traversal_runs_at_most_one_hop_per_stage():
    ring_road_df = segments(
        *(segment(f"R{i}", (i, 42), ((i + 1) % 8, 42)) for i in range(8))
    )
    downstream_df = count_downstream_accidents(
        ring_road_df, events(event("E1", event_category="accident", tmc="R7"))
    )
    stages = final_plan(downstream_df).split("Exchange")
    # The last stage has the most aggregates: one to finish a hop, plus partial and final totals.
    assert max(stage.count("Aggregate(") for stage in stages) <= 3
    assert collect_by_key(
        downstream_df, "reached_codes", "steps_to_accident", key="tmc"
    ) == {f"R{i}": (6, 7 - i if i >= 2 else None) for i in range(8)}


def test_extents_stay_on_route_and_every_event_has_status():
    def mile_to_coords(lon: float, mile: float) -> tuple[float, float]:
        return lon, 42 + mile / 69

    def make_event(
        event_id: str,
        from_mile: float,
        to_mile: float,
        lon: float | None = -74,
        **columns,
    ) -> dict:
        columns = {
            "facility": "Pike",
            "point_geom": lon and point(*mile_to_coords(lon, from_mile)),
            **columns,
        }
        return event(
            event_id, from_mile_marker=from_mile, to_mile_marker=to_mile, **columns
        )

    # TMC code, longitude, actual start/end miles, direction, carriageway, map start/end miles.
    segment_specs = [
        ("N0", -74, 0, 1, "northbound", 1, 0, 1.25),
        ("N1", -74, 1, 2, "northbound", 1, 1, 2),
        ("N2", -74, 2, 3, "northbound", 2, 0, 1),
        ("N3", -74, 3, 4, "northbound", 2, None, 2),
        ("N4", -74, 4, 5, "northbound", 2, 2, 3),
        ("S1", -74, 2, 1, "southbound", 3, 2, 1),
        ("S0", -74, 1, 0, "southbound", 3, 1, 0),
        ("FAR0", -79, 0, 1, "northbound", 4, 0, 1),
        ("FAR1", -79, 1, 2, "northbound", 4, 1, 2),
    ]
    segments_df = segments(
        *(
            segment(
                tmc,
                mile_to_coords(lon, start),
                mile_to_coords(lon, end),
                road_name="Pike",
                direction=direction,
            )
            for tmc, lon, start, end, direction, *_ in segment_specs
        )
    )
    markers_df = make_df(
        schemas.SEGMENT_MARKER,
        [(i, *row[5:]) for i, row in enumerate(segment_specs, 1)],
    )
    events_df = events(
        make_event("over the restart", 0.5, 2.25),
        make_event("over the gap", 2.5, 4.5),
        make_event("down the count", 1.5, 0.75),
        make_event("as it says", 0.25, 0.5, description="Southbound"),
        make_event("namesake", 0.5, 1.5, lon=-79),
        make_event("only one way south", 1.5, 1e9, lon=None, description="southbound"),
        make_event("ambiguous", 0.5, 1.5, lon=None),
        make_event(
            "markers_disagree", 40, 41, point_geom=point(*mile_to_coords(-74, 0.5))
        ),
        make_event("uncovered", 3.25, 3.5, point_geom=point(*mile_to_coords(-74, 3))),
        make_event("unknown_road", 0.5, 1.5, facility=None),
        make_event("bad_markers", 0.5, math.inf),
        make_event("no length", 1.5, 1.5),
    )
    output_columns = (
        "status",
        "is_placed",
        "uncovered_miles",
        "position",
        "tmc",
        "covered_miles",
    )
    covered_df = find_covered_segments(events_df, segments_df, markers_df)
    assert sorted(covered_df.select("event_id", *output_columns).collect()) == [
        ("ambiguous", "ambiguous", False, 1, None, None, None),
        ("as it says", "covered", True, 0, 1, "S0", 0.25),
        ("bad_markers", "bad_markers", True, None, None, None, None),
        ("down the count", "covered", True, 0, 1, "S1", 0.5),
        ("down the count", "covered", True, 0, 2, "S0", 0.25),
        ("markers_disagree", "markers_disagree", True, 1, None, None, None),
        ("namesake", "covered", True, 0, 1, "FAR0", 0.5),
        ("namesake", "covered", True, 0, 2, "FAR1", 0.5),
        ("only one way south", "partial", False, 1e9 - 2, 1, "S1", 0.5),
        ("over the gap", "partial", True, 1, 1, "N2", 0.5),
        ("over the gap", "partial", True, 1, 2, "N4", 0.5),
        ("over the restart", "covered", True, 0, 1, "N0", 0.75),
        ("over the restart", "covered", True, 0, 2, "N1", 0.75),
        ("over the restart", "covered", True, 0, 3, "N2", 0.25),
        ("uncovered", "uncovered", True, 0.25, None, None, None),
        ("unknown_road", "unknown_road", False, 1, None, None, None),
    ]


def test_most_extents_start_on_a_candidate_segment(spark, sample_data):
    dataset = Dataset(spark, sample_data)
    first_segments_df = queries.event_extent_segments(spark, sample_data).where(
        "position = 1 AND is_placed"
    )
    start_pairs = set(collect_by_key(first_segments_df, "tmc").items())
    candidate_pairs = (
        dataset.roads()
        .candidates(dataset["stored_events"])
        .select("event_id", "tmc")
        .collect()
    )
    assert len(start_pairs) > 100 and len(
        start_pairs & set(candidate_pairs)
    ) > 0.9 * len(start_pairs)


def test_covered_and_uncovered_miles_sum_to_event_length_on_edge_cases(
    spark, awkward_data
):
    events_df = Dataset(spark, awkward_data)["stored_events"]
    nonzero_length_df = events_df.where("from_mile_marker != to_mile_marker")
    lengths = collect_by_key(
        nonzero_length_df, "abs(to_mile_marker - from_mile_marker)"
    )
    rows_by_event = defaultdict(list)
    for row in queries.event_extent_segments(spark, awkward_data).collect():
        rows_by_event[row.event_id].append(row)
    assert rows_by_event.keys() == lengths.keys() and any(
        rows[0].tmc for rows in rows_by_event.values()
    )
    for event_id, rows in rows_by_event.items():
        if rows[0].tmc:
            assert sorted(row.position for row in rows) == list(range(1, len(rows) + 1))
            covered_miles = sum(row.covered_miles for row in rows)
            assert covered_miles + rows[0].uncovered_miles == pytest.approx(
                lengths[event_id]
            )
