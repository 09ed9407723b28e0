"""Detect outages from the poll log; in the feed alone they look like periods with no events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions import times
from lanelog.functions.times import MINUTE
from lanelog.operators.ordered import with_running_total
from lanelog.sources.scratch import checkpointed

# Pollers run every 15 minutes, so a single failed poll does not count as an outage.
MAX_POLL_GAP = 30 * MINUTE

SUCCEEDED = "(http_status BETWEEN 200 AND 299 AND records IS NOT NULL) IS TRUE"


def find_outages(polls: DataFrame, max_gap_micros: int = MAX_POLL_GAP) -> DataFrame:
    """Return each poller's intervals longer than `max_gap_micros` without a successful poll.

    Each poller is monitored from its first poll to the end of the whole log. An outage is `ongoing`
    if no successful poll has ended it. `failed_polls` counts failures within its inclusive bounds.

    No outage fits inside a time bucket of `max_gap_micros`, so each poller's window partition only
    needs one row per bucket.
    """
    cumulative_failures = with_running_total(
        _get_poll_timestamps(polls),
        ["poller"],
        "polled_at",
        "failed",
        "date(polled_at)",
    )
    time_buckets = (
        cumulative_failures.where("is_checkpoint")
        .groupBy(
            "poller",
            F.expr(times.slot_index(times.to_micros("polled_at"), max_gap_micros)),
        )
        .agg(
            F.expr("min(polled_at) AS first"),
            F.expr("min(running) AS failed_through_first"),
            F.expr("max(polled_at) AS outage_start"),
            F.expr("max(running - failed) AS failed_before"),
            F.expr("max(IF(succeeded, polled_at, NULL)) AS success"),
        )
    )
    poller_window = "OVER (PARTITION BY poller ORDER BY first)"
    return (
        time_buckets.selectExpr(
            "poller",
            "outage_start",
            f"lead(first) {poller_window} AS outage_end",
            f"lead(failed_through_first) {poller_window} - failed_before AS failed_polls",
            "max(success) OVER (PARTITION BY poller) AS last_success",
        )
        .where(
            f"{times.micros_between('outage_start', 'outage_end')} > {max_gap_micros}"
        )
        .selectExpr("*", "(last_success >= outage_end) IS NOT TRUE AS ongoing")
        .drop("last_success")
    )


def _get_poll_timestamps(polls: DataFrame) -> DataFrame:
    """Return distinct timestamps per poller.

    `is_checkpoint` marks successful polls and the bounds of the poller's monitoring period.
    """
    attempts = polls.selectExpr(
        "poll_id", "poller", "polled_at", f"{SUCCEEDED} AS succeeded"
    )
    monitoring_bounds = (
        polls.groupBy("poller")
        .agg(F.expr("min(polled_at) AS first"))
        .withColumn("last", polls.agg(F.max("polled_at")).scalar())
        .selectExpr("poller", "explode(array(first, last))", "false", "0", "true")
    )
    return checkpointed(
        attempts.distinct()
        .drop("poll_id")
        .selectExpr("*", "int(NOT succeeded) AS failed", "succeeded AS is_checkpoint")
        .union(monitoring_bounds)
        .groupBy("poller", "polled_at")
        .agg(
            F.expr("bool_or(succeeded) AS succeeded"),
            F.expr("sum(failed) AS failed"),
            F.expr("bool_or(is_checkpoint) AS is_checkpoint"),
        )
    )


def write_repoll_ranges(outages: DataFrame, path: str) -> DataFrame:
    """Write outages to Parquet with whole-second `start` and `end` bounds for `fetch_and_load`."""
    ranges = outages.selectExpr(
        "*",
        f"{times.format_dashed_time('outage_start')} AS start",
        f"""{times.format_dashed_time("outage_end + INTERVAL '0.999999' SECOND")} AS end""",
    )
    ranges.write.parquet(path)
    return outages.sparkSession.read.schema(ranges.schema).parquet(path)
