"""Compute the rows that a load must upsert into the event table.

A load writes its batch plus any existing events it assigns a segment to, so write cost scales with
the load rather than the table. An incoming row overwrites the entire stored row, including with
nulls and even if nothing changed. The exception is `tmc`, which the feed does not provide.
"""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.events import is_pending
from lanelog.functions.geo import is_valid_point
from lanelog.functions.times import format_dashed_time
from lanelog.operators.joins import (
    broadcast_if_small,
    materialize_lookup,
    size_estimate_expr,
    semi_join_batch,
)
from lanelog.operators.matching import RoadMatcher
from lanelog.sources.scratch import checkpointed_with

MOVE_TOLERANCE_DEGREES = 1e-9

# Sentinel step for an event's stored state; load steps start at 0.
_STORED = -1

_MOVED = f"""
    IF({is_valid_point("old_point")} AND {is_valid_point("point_geom")},
       greatest(abs(old_point.lon - point_geom.lon), abs(old_point.lat - point_geom.lat))
           > {MOVE_TOLERANCE_DEGREES}D,
       {is_valid_point("old_point")} != {is_valid_point("point_geom")})"""


def lookup_stored_rows(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the stored rows for the batch's events, avoiding a shuffle if the key set is small."""
    return semi_join_batch(stored, materialize_lookup(batch.select("event_id")))


def with_stored_segments(stored: DataFrame, batch: DataFrame) -> DataFrame:
    """Replace each batch row's `tmc` with the event's stored value, or null if there is none."""
    assigned = stored.where("tmc IS NOT NULL").select("event_id", "tmc")
    return batch.drop("tmc").join(
        lookup_stored_rows(batch, assigned), "event_id", "left"
    )


def filter_newer_than_stored(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Keep batch rows that are missing from the table or newer than the stored version.

    Adds `is_stored`, plus `stored_update` and `stored_close` from the stored row.
    """
    stored_versions = stored.selectExpr(
        "event_id",
        "open_time AS stored_update",
        "close_time AS stored_close",
        "true AS is_stored",
    )
    return batch.join(
        lookup_stored_rows(batch, stored_versions), "event_id", "left"
    ).where(
        "is_stored IS NULL OR coalesce(open_time > stored_update, open_time IS NOT NULL)"
    )


def with_assignments(
    events: DataFrame, matcher: RoadMatcher, pending_condition: str
) -> DataFrame:
    """Assign the nearest segment where `pending_condition` holds; `is_matched` flags success."""
    return (
        matcher.with_nearest(events, pending_condition)
        .withColumn("is_matched", F.expr("nearest_tmc IS NOT NULL"))
        .withColumn("tmc", F.expr("coalesce(tmc, nearest_tmc)"))
        .drop("nearest_tmc", "distance")
    )


def get_new_assignments(
    events: DataFrame, matcher: RoadMatcher, closed_since: datetime | None = None
) -> DataFrame:
    """Return the full rows of pending events that match a road segment, with `tmc` populated."""
    pending = events.where(is_pending(closed_since))
    return with_assignments(pending, matcher, "true").where("is_matched")


@dataclass(frozen=True)
class Merge:
    """A merge of one or more loads into the table, planned with a single column-pruned scan.

    `batches` has one row per `event_id` and `step` (the zero-based load index). `states` is a narrow
    projection of those rows and of the stored events pending segment assignment. `table_rows` is
    the row count before the first load, and `mark` is the high-water mark (latest start time) after
    the last.
    """

    stored: DataFrame
    batches: DataFrame
    states: DataFrame
    pending: int
    table_rows: int
    mark: str | None

    @classmethod
    def of(cls, stored: DataFrame, batches: DataFrame, key_bytes: int) -> "Merge":
        """Plan the merge. `key_bytes` is the measured size of the batches' event IDs."""
        state_columns = ["event_id", "close_time", "point_geom", "tmc"]
        batch_keys = batches.selectExpr("event_id", "true AS is_touched").distinct()
        # Rows unaffected by the loads are aggregated into a single row with a null event ID.
        is_affected = f"is_touched OR {is_pending()}"
        stored_states = (
            stored.join(broadcast_if_small(batch_keys, key_bytes), "event_id", "left")
            .groupBy(F.when(F.expr(is_affected), F.struct(*state_columns)).alias("row"))
            .agg(F.expr("max(creation) AS creation"), F.expr("count(1) AS table_rows"))
            .selectExpr("row.*", "creation", "table_rows", f"{_STORED} AS step")
        )
        event_window = "OVER (PARTITION BY event_id ORDER BY step)"
        is_candidate = f"(step >= 0 OR ({is_pending()} AND NOT next_step <=> 0))"
        states, metrics = checkpointed_with(
            stored_states.union(
                batches.selectExpr(*state_columns, "creation", "0L", "step")
            ).selectExpr(
                "* EXCEPT (tmc)",
                f"first_value(IF(step = {_STORED}, tmc, NULL)) {event_window} AS tmc",
                f"step >= 0 AND lag(step) {event_window} IS NULL AS is_new",
                f"lead(step) {event_window} AS next_step",
            ),
            f"count_if({is_candidate} AND {is_pending()}) AS pending",
            "nvl(sum(table_rows), 0) AS table_rows",
            f"{format_dashed_time('max(IF(next_step IS NULL, creation, NULL))')} AS mark",
        )
        return cls(stored, batches, states.where(is_candidate), **metrics)

    def changes(self, matcher: RoadMatcher | None) -> DataFrame:
        """Compute, for all loads at once, the rows each would write if they ran sequentially.

        With a `matcher`, every load ends by assigning segments to all pending events, stored or new.
        `is_loaded` and `is_matched` indicate why a row is written. The road map is read only if an
        event is pending. The table's remaining columns are read only if a stored event needs a
        segment backfill, which does not happen in normal operation.
        """
        segments, metrics = checkpointed_with(
            self._first_segments(matcher),
            "count_if(NOT first.is_loaded) AS healed",
            size_estimate_expr(["event_id", "first"]),
        )
        segments = broadcast_if_small(segments, metrics["bytes"])
        rows = self.batches.selectExpr("*", "true AS is_loaded").join(
            segments, "event_id", "left"
        )
        if metrics["healed"]:
            pending_events = self.stored.where(is_pending())
            backfilled = pending_events.join(
                segments.where("NOT first.is_loaded"), "event_id"
            )
            # Match the batch's partitioning so these rows add few files to a bucketed write.
            backfilled = backfilled.repartition("event_id")
            rows = rows.unionByName(
                backfilled.selectExpr("*", "0 AS step", "false AS is_loaded")
            )
        return rows.selectExpr(
            "* EXCEPT (tmc, first)",
            "IF(step >= first.step, first.tmc, NULL) AS tmc",
            "(step = first.step AND first.is_matched) IS TRUE AS is_matched",
        )

    def _first_segments(self, matcher: RoadMatcher | None) -> DataFrame:
        """Return each event's `first` state with a segment; later states inherit that segment."""
        if matcher is not None and self.pending:
            states = with_assignments(self.states, matcher, is_pending())
        else:
            states = self.states.selectExpr("*", "false AS is_matched")
        state_expr = (
            "struct(greatest(step, 0) AS step, tmc, step >= 0 AS is_loaded, is_matched)"
        )
        assigned = states.where("tmc IS NOT NULL")
        return assigned.groupBy("event_id").agg(F.expr(f"min({state_expr}) AS first"))


def find_moved_events(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the rows of `after` whose point was added, removed or changed, with their `old_tmc`."""
    old_locations = before.selectExpr(
        "event_id", "point_geom AS old_point", "tmc AS old_tmc"
    )
    return after.join(old_locations, "event_id").where(_MOVED)


def rematch_moved_events(
    stored: DataFrame, batch: DataFrame, matcher: RoadMatcher
) -> DataFrame:
    """Like `with_stored_segments`, but clear and rematch the segment of events that moved.

    Segments are resolved on a narrow projection, so a batch bucketed by event ID is not shuffled.
    """
    old_locations = stored.selectExpr("event_id", "point_geom AS old_point", "tmc")
    compared = (
        batch.select("event_id", "close_time", "point_geom")
        .join(lookup_stored_rows(batch, old_locations), "event_id")
        .selectExpr("*", f"{_MOVED} AS moved")
        .withColumn("tmc", F.expr("IF(moved, NULL, tmc)"))
    )
    assignments = with_assignments(compared, matcher, f"moved AND {is_pending()}")
    rows = batch.drop("tmc").join(
        assignments.select("event_id", "tmc"), "event_id", "left"
    )
    return rows.select(*stored.columns)
