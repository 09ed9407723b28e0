"""Match events to their nearest road segment: filter by bounding box, then rank by distance.

Events are skewed towards junctions and exits, and both directions of a road share their polylines.
Distances are therefore computed once per distinct point and shape, then joined back to the events.
"""

from collections.abc import Sequence
from copy import copy
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions import geo
from lanelog.functions.events import HAS_POINT
from lanelog.operators.grid import BoxGrid
from lanelog.operators.joins import (
    BROADCAST_LIMIT_BYTES,
    join_lookup,
    materialize_lookup,
)
from lanelog.operators.latest import latest_per_key
from lanelog.operators.segments import (
    SEARCH_RADIUS_M,
    explode_polylines,
    with_piece_distance,
    with_buffered_bbox,
)
from lanelog.operators.tasks import spread
from lanelog.sources.scratch import Materializer, checkpointed_with

# Join key for a point. Hashing a single 64-bit value is collision-free and lets aggregations and
# windows share one shuffle. Double keys would not, because Spark renormalises them at each step.
_POINT_KEY = {
    "lon_key": "xxhash64(point_geom.lon)",
    "lat_key": "xxhash64(point_geom.lat)",
}

_BOX_BYTES = "128"
_SHAPE_BYTES = (
    "240 + octet_length(tmc) + 32 * (size(polylines) + size(flatten(polylines)))"
)


class RoadMatcher:
    """Default nearest-segment matcher, used by all loads.

    An event's candidates are the segments whose buffered bounding box contains its point. The
    nearest by planar distance in degrees is selected, with no cut-off; the lowest `tmc` breaks ties.

    `segments` come from `prepare_segments` or a stored road map. Each method matches the events
    that satisfy `condition`, which must imply that they have a valid `point_geom`.
    """

    axes = ("lon", "lat")
    finest_cell = 0.01
    tie = 1e-12

    def __init__(
        self, segments: DataFrame, broadcast_limit: int = BROADCAST_LIMIT_BYTES
    ) -> None:
        self.segments = segments
        self._broadcast_limit = broadcast_limit
        self._same: Sequence[str] = ()
        self._shapes: BoxGrid | None = None

    def agreeing_in(self, *columns: str) -> Self:
        """Return a copy of this matcher that uses these string columns as additional join keys."""
        matcher = copy(self)
        matcher._same, matcher._shapes = columns, None
        return matcher

    def indexed(self, materializer: Materializer = checkpointed_with) -> Self:
        """Eagerly build the grid index of distinct shapes, unless `materializer` already has it."""
        # Segments with identical polylines always tie, so only the lowest `tmc` can be selected.
        grouped = self.segments.groupBy(*self._box_columns, "polylines", *self._same)
        self._shapes = self._grid(
            grouped.agg(F.expr("min(tmc) AS tmc")), _SHAPE_BYTES, materializer
        )
        return self

    def with_nearest(self, events: DataFrame, condition: str = HAS_POINT) -> DataFrame:
        """Add `nearest_tmc` and the minimum `distance`; both are null if there is no candidate."""
        if self._shapes is None:
            self.indexed()
        nearest = (
            self._ranked(self._spots(events, condition), self._shapes, ["tmc"])
            .where("is_nearest")
            .groupBy(*self._spot)
            .agg(F.expr("min(tmc) AS nearest_tmc"), F.expr("min(distance) AS distance"))
        )
        return self._attached(events, condition, materialize_lookup(nearest), "left")

    def candidates(self, events: DataFrame, condition: str = HAS_POINT) -> DataFrame:
        """Return one row per `event_id` and candidate (`segment_id`, `tmc`), with its `distance`.

        `min_distance` and `candidates` are per-event aggregates; `is_nearest` includes ties.
        """
        hashed_segments = self.segments.selectExpr(
            "*", "unhex(sha2(to_json(polylines), 256)) AS shape"
        )
        shapes = latest_per_key(
            hashed_segments.select(
                "shape", "tmc", "polylines", *self._box_columns, *self._same
            ),
            ["shape", *self._same],
            ["tmc"],
            ["count(1) AS copies"],
        )
        ranked = self._ranked(
            self._spots(events, condition),
            self._grid(shapes, _SHAPE_BYTES),
            ["shape", "copies"],
        ).selectExpr("*", f"sum(copies) {self._of_spot} AS candidates")
        eligible_events = events.where(condition).select(
            "event_id", "point_geom", *self._same
        )
        return join_lookup(
            self._attached(eligible_events, "true", ranked, "inner"),
            hashed_segments.select("shape", "segment_id", "tmc", *self._same),
            ["shape", *self._same],
        ).drop("point_geom", "shape", "copies")

    def with_reach(self, events: DataFrame, condition: str = HAS_POINT) -> DataFrame:
        """Add `in_reach`: whether the event has any candidate."""
        boxes = self.segments.select(*self._box_columns, *self._same).distinct()
        pairs = self._pairs(
            self._spots(events, condition), self._grid(boxes, _BOX_BYTES)
        )
        matched_points = materialize_lookup(
            pairs.selectExpr(*self._spot, "true AS in_reach").distinct()
        )
        return self._attached(events, condition, matched_points, "left").fillna(
            {"in_reach": False}
        )

    def _spots(self, events: DataFrame, condition: str) -> DataFrame:
        """Return the distinct points of the events that satisfy `condition`."""
        point_expr = "struct(min(point_geom.lon) AS lon, min(point_geom.lat) AS lat) AS point_geom"
        points = (
            _with_point_key(events.where(condition))
            .groupBy(*self._spot)
            .agg(F.expr(point_expr))
        )
        return spread(points, self._spot)

    def _pairs(self, points: DataFrame, grid: BoxGrid) -> DataFrame:
        """Join each point to its candidates in the grid index."""
        return grid.join(points.select("*", "point_geom.*"), self._same)

    def _distances(self, pairs: DataFrame, pair_key: Sequence[str]) -> DataFrame:
        """Compute the `distance` of each eligible pair, identified by the `pair_key` columns."""
        return _min_distance_per_pair(
            with_piece_distance(explode_polylines(pairs)), pair_key
        )

    def _ranked(
        self, points: DataFrame, grid: BoxGrid, candidate_columns: Sequence[str]
    ) -> DataFrame:
        return (
            self._distances(
                self._pairs(points, grid), [*self._spot, *candidate_columns]
            )
            .selectExpr("*", f"min(distance) {self._of_spot} AS min_distance")
            .selectExpr("*", f"distance - min_distance <= {self.tie}D AS is_nearest")
        )

    def _attached(
        self, events: DataFrame, condition: str, matches: DataFrame, how: str
    ) -> DataFrame:
        keyed_events = _with_point_key(events).selectExpr(
            "*", f"({condition}) AS is_asked"
        )
        lookup = matches.selectExpr("*", "true AS is_asked")
        return join_lookup(keyed_events, lookup, [*self._spot, "is_asked"], how).drop(
            *_POINT_KEY, "is_asked"
        )

    def _grid(
        self,
        boxes: DataFrame,
        row_bytes: str,
        materializer: Materializer = checkpointed_with,
    ) -> BoxGrid:
        size_expr = " + ".join(
            [row_bytes, *(f"nvl(octet_length({name}), 0)" for name in self._same)]
        )
        return BoxGrid(
            boxes,
            self.axes,
            self.finest_cell,
            size_expr,
            self._broadcast_limit,
            materializer,
        )

    @property
    def _spot(self) -> list[str]:
        return [*_POINT_KEY, *self._same]

    @property
    def _of_spot(self) -> str:
        return f"OVER (PARTITION BY {', '.join(self._spot)})"

    @property
    def _box_columns(self) -> list[str]:
        return [f"{bound}_{axis}" for bound in ("min", "max") for axis in self.axes]


class MetreMatcher(RoadMatcher):
    """Nearest-segment matcher that measures in metres, up to a maximum distance.

    Distances in degrees overstate east-west offsets away from the equator. This matcher uses a
    local planar projection that is true to scale at the event.
    """

    tie = 1e-6

    def __init__(
        self,
        segments: DataFrame,
        limit_m: float = SEARCH_RADIUS_M,
        broadcast_limit: int = BROADCAST_LIMIT_BYTES,
    ) -> None:
        super().__init__(self._with_limit_box(segments, limit_m + 1), broadcast_limit)
        self.limit_m = limit_m

    @staticmethod
    def _with_limit_box(segments: DataFrame, buffer_m: float) -> DataFrame:
        """Buffer each bounding box, allowing for shorter longitude degrees at its poleward edge."""
        poleward_lat = "least(90D, greatest(abs(min_lat), abs(max_lat)))"
        lon_margin = (
            f"least(360D, {buffer_m}D / {geo.metres_per_degree_lon(poleward_lat)})"
        )
        return with_buffered_bbox(segments, buffer_m).withColumns(
            {
                "min_lon": F.expr(f"array_min(flatten(polylines).lon) - {lon_margin}"),
                "max_lon": F.expr(f"array_max(flatten(polylines).lon) + {lon_margin}"),
            }
        )

    def _distances(self, pairs: DataFrame, pair_key: Sequence[str]) -> DataFrame:
        scaled = pairs.selectExpr("*", f"{geo.metres_per_degree_lon('lat')} AS east_m")
        edges = with_piece_distance(
            explode_polylines(scaled), "east_m", geo.METRES_PER_DEGREE_LAT
        )
        return _min_distance_per_pair(edges, pair_key).where(
            f"distance <= {self.limit_m}D"
        )


def _min_distance_per_pair(edges: DataFrame, pair_key: Sequence[str]) -> DataFrame:
    return edges.groupBy(*pair_key).agg(F.expr("min(distance) AS distance"))


def _with_point_key(events: DataFrame) -> DataFrame:
    return events.selectExpr(
        "*", *(f"{expr} AS {name}" for name, expr in _POINT_KEY.items())
    )
