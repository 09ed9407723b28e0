"""Backfill full calendar months into the event table, with one commit per month.

This is equivalent to loading each month in order, but the feed, the table and the road map are
processed only once for all months. Each ledger entry is committed atomically with its month's data,
so the ledger always matches the table. A restore, import or rebuild also clears the ledger.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime, time, timedelta

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.errors import BackfillError, InvalidRecordsError, InvalidRangeError
from lanelog.operators.matching import RoadMatcher
from lanelog.operators.normalize import (
    HOME_STATE,
    filter_by_state,
    filter_by_load_range,
    with_load_month,
)
from lanelog.operators.upsert import Merge
from lanelog.plans.loads.feed import staged_batch
from lanelog.sources.table import CommitMetadata, Table, WriteResult

LEDGER_SCHEMA = (
    "backfill string, run_no int, month_start date, window_start timestamp_ntz, "
    "window_end timestamp_ntz, outcome string, records bigint, inserted bigint, replaced bigint, "
    "table_rows bigint, error string"
)


def months_between(start: date, end: date) -> list[date]:
    """Return the first day of each month from the month of `start` to that of `end`, inclusive."""
    start_index, end_index = (day.year * 12 + day.month - 1 for day in (start, end))
    if start_index > end_index:
        raise InvalidRangeError(
            f"the first month {start} is after the last month {end}"
        )
    return [
        date(index // 12, index % 12 + 1, 1)
        for index in range(start_index, end_index + 1)
    ]


def get_month_starts(years_and_months: Iterable[tuple[int, int]]) -> list[date]:
    """Return the first day of the month for each (year, month) pair."""
    return [date(year, month, 1) for year, month in years_and_months]


def _get_month_bounds(month: date) -> tuple[datetime, datetime]:
    start = datetime.combine(month, time.min)
    return start, (start + timedelta(days=31)).replace(day=1) - timedelta(seconds=1)


@dataclass(frozen=True)
class Backfill:
    """A resumable backfill of `table`. Runs with the same `name` share a progress ledger."""

    name: str
    records: DataFrame
    table: Table
    categories: DataFrame
    roads: RoadMatcher | None = None
    state: str | None = HOME_STATE
    strict: bool = False

    def run(
        self,
        months: Iterable[date],
        should_stop: Callable[[date], bool] = lambda month: False,
    ) -> DataFrame:
        """Load the `months` not yet marked as loaded in the ledger, and return the ledger.

        A month that fails is recorded as 'failed' and does not block the others. The run then
        raises `BackfillError` at the end, and the next run retries that month. `should_stop` is
        called before each month's commit; if it returns True, the run stops there.
        """
        entries = self.ledger().select("run_no", "month_start", "outcome").collect()
        loaded_months = {
            entry.month_start for entry in entries if entry.outcome == "loaded"
        }
        run_no = 1 + max((entry.run_no for entry in entries), default=0)
        pending_months = sorted(
            {month.replace(day=1) for month in months} - loaded_months
        )
        failures = dict(self._load(pending_months, run_no, should_stop))
        self.table.tidy()
        if failures:
            failed_months = ", ".join(f"{month:%Y-%m}" for month in failures)
            raise BackfillError(f"could not load {failed_months}") from next(
                iter(failures.values())
            )
        return self.ledger()

    def ledger(self) -> DataFrame:
        """Return one row per attempt to load a month, with its bounds, outcome and counts."""
        return (
            self.table.notes(LEDGER_SCHEMA)
            .where(F.col("backfill") == self.name)
            .drop("backfill")
        )

    def _load(
        self, months: Sequence[date], run_no: int, should_stop: Callable[[date], bool]
    ) -> Iterator[tuple[date, Exception]]:
        """Load `months` together, bisecting on failure; yield each failed month with its error."""
        groups = [months] if months else []
        while groups:
            group = groups.pop(0)
            try:
                write_result, counts = self._prepare(group)
            except (InvalidRecordsError, PySparkException, Py4JJavaError) as error:
                if len(group) > 1:
                    groups[:0] = group[: len(group) // 2], group[len(group) // 2 :]
                else:
                    self.table.add_note(
                        self._entry(group[0], run_no, "failed", error=str(error))
                    )
                    yield group[0], error
                continue
            for step, month in enumerate(group):
                if should_stop(month):
                    return
                entry = self._entry(month, run_no, "loaded", **counts[step])
                self.table.publish_step(write_result, step, entry)

    def _prepare(
        self, months: Sequence[date]
    ) -> tuple[WriteResult, list[CommitMetadata]]:
        """Write each month's changes without committing them, and compute per-month counts."""
        start = _get_month_bounds(months[0])[0]
        end = _get_month_bounds(months[-1])[1]
        month_literals = ", ".join(f"DATE '{month}'" for month in months)
        records = (
            with_load_month(
                filter_by_load_range(
                    filter_by_state(self.records, self.state), start, end
                )
            )
            .where(f"load_month IN ({month_literals})")
            .selectExpr(
                "*",
                f"int(array_position(array({month_literals}), load_month)) - 1 AS step",
            )
        )
        stored_events = self.table.read()
        with staged_batch(
            records, self.table, self.categories, self.strict, ["step"]
        ) as batch:
            merge = Merge.of(
                stored_events,
                batch.events.select(*stored_events.columns, "step"),
                batch.key_bytes,
            )
            write_result = self.table.write_steps(merge.changes(self.roads))
            return write_result, _count_steps(merge, batch.events, len(months))

    def _entry(
        self, month: date, run_no: int, outcome: str, **details: object
    ) -> CommitMetadata:
        start, end = _get_month_bounds(month)
        return {
            "backfill": self.name,
            "run_no": run_no,
            "month_start": month.isoformat(),
            "window_start": start.isoformat(),
            "window_end": end.isoformat(),
            "outcome": outcome,
            **details,
        }


def _count_steps(
    merge: Merge, batches: DataFrame, num_steps: int
) -> list[CommitMetadata]:
    """Count the input records, inserted and replaced events, and resulting table rows per step."""
    inserts = merge.states.where("is_new").selectExpr(
        "step", "0 AS copies", "0 AS events", "1 AS inserted"
    )
    totals = (
        batches.selectExpr("step", "copies", "1 AS events", "0 AS inserted")
        .unionByName(inserts)
        .groupBy("step")
        .sum("copies", "events", "inserted")
    )
    totals_by_step = {step: sums for step, *sums in totals.collect()}
    counts, table_rows = [], merge.table_rows
    for step in range(num_steps):
        record_count, event_count, inserted_count = totals_by_step.get(step, (0, 0, 0))
        table_rows += inserted_count
        counts.append(
            {
                "records": record_count,
                "inserted": inserted_count,
                "replaced": event_count - inserted_count,
                "table_rows": table_rows,
            }
        )
    return counts
