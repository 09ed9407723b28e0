"""Load the event table from the feed of polled records.

A failed load raises and leaves the table unchanged. Malformed records go to the table's quarantine.
With `strict`, a malformed record or a missing event type fails the load.
"""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.errors import InvalidRecordsError
from lanelog.operators.joins import is_broadcastable, size_estimate_expr
from lanelog.operators.marks import get_resume_time
from lanelog.operators.matching import RoadMatcher
from lanelog.operators.normalize import (
    HOME_STATE,
    to_event_rows,
    filter_by_state,
    validate_records,
    validate_and_deduplicate,
    split_valid_and_rejected,
    filter_by_load_range,
)
from lanelog.operators.requests import Bound, parse_bound
from lanelog.operators.upsert import (
    Merge,
    filter_newer_than_stored,
    rematch_moved_events,
)
from lanelog.schemas import EVENT_COLUMNS
from lanelog.sources.buckets import staged_in_buckets
from lanelog.sources.quarantine import quarantine_path, quarantine_records, set_aside
from lanelog.sources.scratch import checkpointed, observe_metrics, staged
from lanelog.sources.table import Table

_log = logging.getLogger(__name__)


@dataclass(frozen=True)
class LoadReport:
    """Counts of records fetched and rejected, events stored and events newly assigned a segment."""

    fetched: int
    rejected: int
    stored: int
    assigned: int


@dataclass(frozen=True)
class Batch:
    """A batch of deduplicated event rows, each with its number of source records in `copies`."""

    events: DataFrame
    fetched: int
    rejected: int
    key_bytes: int

    @property
    def is_large(self) -> bool:
        """Whether the set of event ids is too large to broadcast."""
        return not is_broadcastable(self.key_bytes)


def resolve_load_bounds(
    table: Table, start: Bound | None, end: Bound | None
) -> tuple[datetime, datetime]:
    """Return the load's start and end, defaulting to the table's high-water mark and now.

    A load saves the new high-water mark in its commit metadata, so the next can skip a table scan.
    """
    if start is None:
        start = table.head.note.get("mark") or get_resume_time(table.read())
    return parse_bound(start), parse_bound(datetime.now() if end is None else end)


def incremental_load(
    records: DataFrame,
    table: Table,
    categories: DataFrame,
    roads: RoadMatcher | None,
    start: Bound | None = None,
    end: Bound | None = None,
    state: str | None = HOME_STATE,
    strict: bool = False,
) -> LoadReport:
    """Load the records whose start time is between `start` and `end`, inclusive.

    The range defaults to the high-water mark through now. Records in the same second as the
    high-water mark are reprocessed, which is safe because loads are idempotent.
    """
    records_in_range = filter_by_load_range(
        filter_by_state(records, state), *resolve_load_bounds(table, start, end)
    )
    return load_records(
        records_in_range, table, categories, roads, strict=strict, bulk=False
    )


def load_records(
    records: DataFrame,
    table: Table,
    categories: DataFrame,
    roads: RoadMatcher | None = None,
    strict: bool = False,
    rebuild: bool = False,
    bulk: bool = True,
) -> LoadReport:
    """Upsert the latest record for each event, or overwrite the table with them if `rebuild` is set.

    With `roads`, the same commit assigns segments to all pending events, including those that an
    earlier load left unassigned. See `staged_batch` for `bulk`.
    """
    stored_events = table.read(version=0 if rebuild else None)
    with staged_batch(records, table, categories, strict, bulk=bulk) as batch:
        merge = Merge.of(stored_events, _as_single_step(batch.events), batch.key_bytes)
        changes, get_metrics = observe_metrics(
            merge.changes(roads),
            "count_if(is_loaded) AS stored",
            "count_if(is_matched) AS assigned",
        )
        if rebuild:
            table.overwrite(changes, note={"mark": merge.mark})
        else:
            table.upsert(changes, note={"mark": merge.mark}, bucketed=batch.is_large)
    report = LoadReport(batch.fetched, batch.rejected, **get_metrics())
    _log.info("version %s of %s: %s", table.head.version, table.folder.path, report)
    return report


def load_and_rematch(
    records: DataFrame,
    table: Table,
    categories: DataFrame,
    roads: RoadMatcher,
    strict: bool = False,
) -> DataFrame:
    """Upsert the latest record for each event, rematching moved events to a road segment.

    A regular load keeps an event's segment even when its position is corrected. Returns the rows
    written.
    """
    with staged_batch(records, table, categories, strict, bulk=True) as batch:
        updates = rematch_moved_events(table.read(), batch.events, roads)
        return table.upsert(updates, bucketed=batch.is_large).rows


def load_late_updates(
    records: DataFrame,
    table: Table,
    categories: DataFrame,
    roads: RoadMatcher | None = None,
) -> DataFrame:
    """Upsert only new events and newer versions of stored events, regardless of start time.

    Incremental loads filter by start time, so they miss late-arriving updates to old events. This
    applies those updates without reloading whole months, and never reverts an event to an older
    version. Returns the rows written.
    """
    stored_events = table.read()
    with staged_batch(records, table, categories, strict=False, bulk=True) as batch:
        updates = _as_single_step(filter_newer_than_stored(batch.events, stored_events))
        with staged_in_buckets(updates, table.key) as staged_updates:
            changes = Merge.of(stored_events, staged_updates, batch.key_bytes).changes(
                roads
            )
            return table.upsert(changes, bucketed=batch.is_large).rows


def _as_single_step(events: DataFrame) -> DataFrame:
    return events.selectExpr(*EVENT_COLUMNS, "0 AS step")


@contextmanager
def staged_batch(
    records: DataFrame,
    table: Table,
    categories: DataFrame,
    strict: bool,
    per: Sequence[str] = (),
    bulk: bool = False,
) -> Iterator[Batch]:
    """Stage the records in one pass, quarantine invalid ones and yield each event's latest version.

    `per` lists additional deduplication key columns. A `bulk` batch, which should not set `per`, is
    bucketed by event id so that its full rows are shuffled only once. Bucketing writes one file per
    shuffle partition, which is not worth the overhead for small batches.
    """
    deduplicated, get_metrics = observe_metrics(
        to_event_rows(validate_and_deduplicate(records, per), categories),
        "nvl(sum(copies), 0) AS fetched",
        "nvl(sum(IF(rejected IS NULL, 0, copies)), 0) AS rejected",
        "nvl(sum(untyped), 0) AS untyped",
        size_estimate_expr(table.key),
    )
    # Invalid records are not partitioned by id. Null out their id so they add one file per task
    # rather than one per task and bucket; the original id is still in `rejected`.
    deduplicated = deduplicated.withColumn(
        "event_id", F.expr("IF(faulty_no IS NULL, event_id, NULL)")
    )
    with (
        staged_in_buckets(deduplicated, table.key) if bulk else staged(deduplicated)
    ) as staged_rows:
        fetched_count, rejected_count, missing_type_count = (
            get_metrics()[name] for name in ("fetched", "rejected", "untyped")
        )
        events, rejected_records = split_valid_and_rejected(staged_rows)
        if rejected_count:
            set_aside(rejected_records, quarantine_path(table), ["record_no"])
        if strict and (rejected_count or missing_type_count):
            raise InvalidRecordsError(
                f"{missing_type_count} records have no event type and {rejected_count} are not well-formed; "
                f"the latter are in {quarantine_path(table)}"
            )
        yield Batch(events, fetched_count, rejected_count, get_metrics()["bytes"])


def stage_records(records: DataFrame, categories: DataFrame, folder: str) -> DataFrame:
    """Write every well-formed record to `staging` in the event table's schema, for bulk loaders.

    Malformed records go to `quarantine` in the same folder. Returns the staged rows, including
    columns that are not in the event table, such as `record_no`.
    """
    validated = checkpointed(to_event_rows(validate_records(records), categories))
    rejected_records = validated.where("rejected IS NOT NULL").select("rejected.*")
    quarantine_records(rejected_records, f"{folder}/quarantine")
    events = validated.where("rejected IS NULL").drop("rejected")
    events.select(*EVENT_COLUMNS).write.parquet(f"{folder}/staging")
    return events
