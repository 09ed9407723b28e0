"""Assign road segments to events and audit existing assignments."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.events import MIN_CLOSE_TIME, HAS_POINT, is_pending
from lanelog.functions.times import literal
from lanelog.operators.joins import join_lookup
from lanelog.operators.matching import RoadMatcher
from lanelog.operators.upsert import get_new_assignments
from lanelog.sources.scratch import checkpointed
from lanelog.sources.table import Table, WriteResult


def assign_pending(
    table: Table, matcher: RoadMatcher, closed_since: datetime | None = None
) -> WriteResult:
    """Atomically upsert a segment for every closed, unassigned event that has one within range.

    Set `closed_since` to avoid reprocessing old events that are off the road network.
    """
    return table.upsert(get_new_assignments(table.read(), matcher, closed_since))


def get_assignment_outcomes(
    events_before: DataFrame, assignments: DataFrame
) -> DataFrame:
    """Return each event's `tmc` and outcome after an assignment run."""
    matches = assignments.selectExpr("event_id", "tmc AS new_tmc")
    return events_before.join(matches, "event_id", "left").selectExpr(
        "event_id",
        "coalesce(tmc, new_tmc) AS tmc",
        f"""CASE WHEN tmc IS NOT NULL THEN 'kept'
                 WHEN new_tmc IS NOT NULL THEN 'assigned'
                 WHEN {is_pending()} THEN 'no_candidate'
                 ELSE 'not_pending' END AS outcome""",
    )


def find_stale_assignments(events: DataFrame, matcher: RoadMatcher) -> DataFrame:
    """Return events whose stored segment differs from the current match, with the reason.

    Loads never overwrite an assignment, so it goes stale when the event moves or the map changes.
    """
    assigned = events.where("tmc IS NOT NULL").select("event_id", "tmc", "point_geom")
    stale = checkpointed(
        matcher.with_nearest(assigned).where("NOT tmc <=> nearest_tmc")
    )
    known_codes = matcher.segments.selectExpr("tmc", "true AS is_known").distinct()
    stale_with_reach = matcher.agreeing_in("tmc").with_reach(stale)
    return join_lookup(stale_with_reach, known_codes, ["tmc"], "left").selectExpr(
        "event_id",
        "tmc AS stored_tmc",
        "nearest_tmc AS fresh_tmc",
        f"""CASE WHEN NOT {HAS_POINT} THEN 'no_point'
                 WHEN is_known IS NULL THEN 'unknown_code'
                 WHEN NOT in_reach THEN 'out_of_reach'
                 ELSE 'not_nearest' END AS reason""",
    )


def compute_coverage_by_area(events: DataFrame, matcher: RoadMatcher) -> DataFrame:
    """Count assigned events, and unassigned events by reason, per county, per state and overall."""
    area_cols = ["state", "from_count"]
    non_pending = events.where(f"{is_pending()} IS NOT TRUE").selectExpr(
        *area_cols,
        f"""CASE WHEN tmc IS NOT NULL THEN 'assigned'
                 WHEN close_time >= {literal(MIN_CLOSE_TIME)} THEN 'no_point'
                 ELSE 'still_open' END AS class""",
    )
    pending = matcher.with_reach(events.where(is_pending())).selectExpr(
        *area_cols, "IF(in_reach, 'assignable', 'off_network') AS class"
    )
    statuses = ("assigned", "still_open", "no_point", "off_network", "assignable")
    return (
        non_pending.union(pending)
        .groupBy(*area_cols, "class")
        .agg(F.expr("count(1) AS tally"))
        .rollup(*area_cols)
        .agg(
            F.expr("decode(grouping_id(), 0, 'county', 1, 'state', 'all') AS level"),
            F.expr("sum(tally) AS events"),
            *(
                F.expr(f"sum(IF(class = '{name}', tally, 0)) AS {name}")
                for name in statuses
            ),
        )
        .where("events > 0")
        .selectExpr(
            "level",
            "state",
            "from_count AS county",
            "events",
            *statuses,
            "assigned / events AS assigned_share",
        )
    )
