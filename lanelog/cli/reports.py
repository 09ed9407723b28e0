"""Read-only commands: reports, checks, dry runs and searches."""

import inspect
from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from lanelog.learning import queries as learning
from lanelog.operators.search import filter_events
from lanelog.plans.backups import queries as backups
from lanelog.plans.extracts import queries as extracts
from lanelog.plans.incidents import queries as incidents
from lanelog.plans.loads import queries as loads
from lanelog.plans.quality import queries as quality
from lanelog.plans.reports import queries as reports
from lanelog.plans.roads import queries as roads
from lanelog.sources.scratch import observe_metrics
from lanelog.sources.table import event_table
from lanelog.streaming import queries as streams

# Registry of all jobs that run on a data folder, keyed by name.
REPORTS = {
    name: function
    for module in (
        loads,
        extracts,
        backups,
        roads,
        quality,
        reports,
        incidents,
        streams,
        learning,
    )
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}


def report(spark: SparkSession, job: str, data: str, output: str) -> dict:
    """Run a job on a data folder without modifying the folder, and save the result as Parquet."""
    return _save_report(REPORTS[job](spark, data), output)


def search(
    spark: SparkSession,
    events: str,
    output: str,
    start: datetime | None = None,
    end: datetime | None = None,
    where: Sequence[Sequence[str]] | None = None,
) -> dict:
    """Save events that start in a time range and match one of the filter values in each column."""
    filters = defaultdict(list)
    for column, value in where or ():
        filters[column].append(value)
    events_df = event_table(spark, events).require().read()
    return _save_report(filter_events(events_df, start, end, **filters), output)


def _save_report(df: DataFrame, path: str) -> dict:
    observed_df, get_metrics = observe_metrics(df, "count(1) AS rows")
    observed_df.write.parquet(path)
    return {"output": path, **get_metrics()}
