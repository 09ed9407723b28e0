"""Tests for spatial and temporal operators on dense input, checked against brute-force results."""

from collections import defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from lanelog.operators.ordered import compute_exact_quantiles
from lanelog.operators.proximity import find_latest_nearby_span, with_proximity_groups
from lanelog.operators.spans import find_covering_spans
from lanelog.schemas import POINT
from tests.builders import make_df, point
from tests.support import collect_by_key, metres


def random_point(rng: Random) -> dict:
    """Return a random point near (-74, 42), the antimeridian or the North Pole."""
    lon_offset = rng.uniform(-0.004, 0.004)
    lat_offset = rng.uniform(0, 0.004)
    wrapped_lon = (lon_offset + 360) % 360 - 180
    return rng.choice(
        [
            point(-74 + lon_offset, 42 + lat_offset),
            point(wrapped_lon, lat_offset),
            point(lon_offset * 45_000, 90 - lat_offset),
        ]
    )


@pytest.mark.parametrize("crowd", [0, 10**6])
def test_proximity_groups_are_connected_components_of_nearby_events(crowd):
    rng = Random(1)
    rows = [
        (f"E{i}", rng.choice("ab"), rng.randrange(-20, 20) * 5, random_point(rng))
        for i in range(900)
    ]
    expected_groups = {row[0]: {row[0]} for row in rows}
    for left, right in combinations(rows, 2):
        if (
            left[1] == right[1]
            and abs(left[2] - right[2]) <= 20
            and metres(left[3], right[3]) <= 100
        ):
            merged = expected_groups[left[0]] | expected_groups[right[0]]
            expected_groups.update(dict.fromkeys(merged, merged))

    events_df = make_df(
        f"event_id string, kind string, instant bigint, point {POINT}", rows
    )
    actual_groups = defaultdict(set)
    for row in with_proximity_groups(events_df, "kind", 100, 20, crowd).collect():
        actual_groups[row.component].add(row.event_id)
    assert set(map(frozenset, actual_groups.values())) == set(
        map(frozenset, expected_groups.values())
    )
    assert max(map(len, actual_groups.values())) > 20


@pytest.mark.parametrize("crowd", [5, 10**6])
def test_finds_latest_nearby_span_regardless_of_age(crowd):
    rng = Random(2)
    instants = [
        (instant, random_point(rng)) for instant in rng.sample(range(-500, 3000), 200)
    ]
    spans = [
        (f"S{i}", start, start + rng.choice([0, 1, 30, 500, 20_000]), random_point(rng))
        for i, start in enumerate(rng.choices(range(-500, 1000, 10), k=400))
    ]
    expected = {}
    for instant, query_point in instants:
        covering_spans = [
            (-start, span_id)
            for span_id, start, end, span_point in spans
            if start <= instant < end and metres(query_point, span_point) <= 150
        ]
        if covering_spans:
            expected[instant] = min(covering_spans)[1]

    result_df = find_latest_nearby_span(
        make_df(f"instant bigint, point {POINT}", instants),
        make_df(
            f"span_id string, span_start bigint, span_end bigint, span_point {POINT}",
            spans,
        ),
        radius_m=150,
        crowd=crowd,
    )
    assert collect_by_key(result_df, "span_id", key="instant") == expected


def test_covering_span_counts_are_exact_with_heavy_overlap():
    rng, time_scale = Random(3), 10**9
    instants = [
        (rng.choice("aab"), time_scale * rng.randint(-99, 99)) for _ in range(300)
    ]
    spans = [
        (
            rng.choice("aac"),
            span_id,
            *sorted(time_scale * rng.randint(-90, 90) for _ in range(2)),
        )
        for span_id in range(300)
    ]
    expected = set()
    for road, instant in instants:
        covering_ids = [
            span_id
            for key, span_id, start, end in spans
            if key == road and start <= instant < end
        ]
        if covering_ids:
            expected.add((road, instant, len(covering_ids), min(covering_ids)))

    result_df = find_covering_spans(
        make_df("road string, instant bigint", instants),
        make_df("road string, number int, span_start bigint, span_end bigint", spans),
        ["road"],
        "number",
    )
    assert sorted(result_df.collect()) == sorted(expected)


def test_quantiles_are_exact_across_blocks():
    rng = Random(4)
    groups = {
        "spread": [rng.lognormvariate(3, 3) for _ in range(2001)],
        "repeats": [float(rng.randrange(3)) for _ in range(500)],
        None: [7.0],
    }
    values_df = make_df(
        "name string, value double", ((k, v) for k in groups for v in groups[k])
    )
    quantiles_df = compute_exact_quantiles(
        values_df, ["name"], "value", {"low": 0, "third": 1 / 3, "high": 1}
    )
    assert collect_by_key(quantiles_df, "low", "third", "high", key="name") == {
        name: pytest.approx(tuple(np.quantile(values, [0, 1 / 3, 1])), rel=1e-12)
        for name, values in groups.items()
    }
