"""Event duration and overlap reports. An event's interval runs from creation up to close_time."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions import times
from lanelog.functions.events import IS_CLOSED, DURATION_MICROS
from lanelog.functions.times import DAY, HOUR, MINUTE, SECOND
from lanelog.operators.joins import join_lookup
from lanelog.operators.ordered import compute_exact_quantiles, with_running_total
from lanelog.operators.requests import split_into_month_windows
from lanelog.operators.tasks import spread

# Travel-time data divides each day into 288 epochs of this length, numbered from 0.
EPOCH = 5 * MINUTE

_HOURS_PER_ARRAY = 4096
_DAYS_PER_ARRAY = 512


def summarize_clearance_times(events: DataFrame) -> DataFrame:
    """Compute the exact mean, median, p90 and max duration in minutes per road and category."""
    closed_events = events.where(IS_CLOSED).selectExpr(
        "facility", "event_category", f"{DURATION_MICROS} / {MINUTE} AS minutes"
    )
    return compute_exact_quantiles(
        closed_events,
        ["facility", "event_category"],
        "minutes",
        {"median_minutes": 0.5, "p90_minutes": 0.9},
        [
            "sum(copies) AS events",
            "sum(minutes * copies) / sum(copies) AS mean_minutes",
            "max(minutes) AS max_minutes",
            f"sum(IF(minutes > {DAY // MINUTE}, copies, 0)) AS over_a_day",
        ],
    ).select(
        "facility",
        "event_category",
        "events",
        "mean_minutes",
        "median_minutes",
        "p90_minutes",
        "max_minutes",
        "over_a_day",
    )


def find_overdue_events(
    events: DataFrame, as_of: datetime, quantile: float = 0.99
) -> DataFrame:
    """Return open events inactive for longer than the given duration quantile of their category.

    Their closing record was probably never loaded, and they get no road segment until it is.
    Inactivity is measured up to `as_of`. The suggested close time is the creation time plus the
    category's median duration, but no earlier than the event's last update.
    """
    closed_events = events.where(IS_CLOSED).selectExpr(
        "event_category", f"{DURATION_MICROS} DIV {SECOND} AS seconds"
    )
    duration_quantiles = compute_exact_quantiles(
        closed_events,
        ["event_category"],
        "seconds",
        {"median_seconds": 0.5, "limit_seconds": quantile},
    )
    open_events = (
        events.where("close_time IS NULL AND creation IS NOT NULL")
        .selectExpr("*", "greatest(creation, open_time) AS last_heard")
        .selectExpr(
            "*",
            f"{times.micros_between('last_heard', times.literal(as_of))} AS silence",
        )
    )
    return (
        join_lookup(open_events, duration_quantiles, ["event_category"])
        .where(f"silence / {SECOND} > limit_seconds")
        .selectExpr(
            "event_id",
            "event_category",
            "last_heard",
            f"silence / {DAY} AS silent_days",
            "greatest(last_heard, creation + floor(median_seconds) * INTERVAL 1 SECOND) "
            "AS suggested_close",
        )
    )


def compute_affected_epochs(events: DataFrame) -> DataFrame:
    """Return the contiguous epoch ranges that events overlap, per segment, day and category.

    The result can be joined to travel times, which are keyed by segment, day and epoch.
    Events are pre-aggregated by first epoch, so no window partition exceeds 288 rows.
    """
    midnight = "CAST(day AS timestamp_ntz)"
    keys = ["tmc", "day", "event_category"]
    start_offset, end_offset = (
        times.micros_between(midnight, col) for col in ("creation", "close_time")
    )
    window = f"PARTITION BY {', '.join(keys)} ORDER BY first_epoch"
    prev_max = f"max(last_epoch) OVER ({window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"
    return (
        _explode_by_day(events.where("tmc IS NOT NULL AND close_time > creation"))
        .where(f"{end_offset} > 0")
        .groupBy(
            *keys,
            F.expr(f"int(greatest(0, {start_offset}) DIV {EPOCH}) AS first_epoch"),
        )
        .agg(
            F.expr(
                f"int((least({DAY}, max({end_offset})) - 1) DIV {EPOCH}) AS last_epoch"
            ),
            F.expr("count(1) AS events"),
        )
        .selectExpr("*", f"first_epoch > {prev_max} + 1 AS after_gap")
        .selectExpr("*", f"count_if(after_gap) OVER ({window}) AS run")
        .groupBy(*keys, "run")
        .agg(
            F.expr("min(first_epoch) AS first_epoch"),
            F.expr("max(last_epoch) AS last_epoch"),
            F.expr("sum(events) AS events"),
        )
        .drop("run")
    )


def _explode_by_day(events: DataFrame) -> DataFrame:
    """Explode events into one row per `day`. Long events are chunked and repartitioned first."""
    days = "datediff(close_time, creation)"
    extra_chunks = events.where(f"{days} >= {_DAYS_PER_ARRAY}").selectExpr(
        "*", f"explode(sequence({_DAYS_PER_ARRAY}, {days}, {_DAYS_PER_ARRAY})) AS chunk"
    )
    chunks = events.selectExpr("*", "0 AS chunk").union(
        spread(extra_chunks, ["event_id", "chunk"])
    )
    day_offsets = f"sequence(chunk, least({days}, chunk + {_DAYS_PER_ARRAY - 1}))"
    exploded = chunks.selectExpr("*", f"explode({day_offsets}) AS day_no")
    return exploded.selectExpr("*", "date_add(creation, day_no) AS day")


def compute_blocked_time(events: DataFrame) -> DataFrame:
    """Compute the time covered by any event and the peak concurrency, per segment and month.

    Uses a sweep line: a running total of starts (+1) and ends (-1) counts the active events. The
    covered time is the sum of the instants where it drops to zero, minus those where it leaves zero.
    """
    intervals = events.where("tmc IS NOT NULL AND close_time > creation").selectExpr(
        "tmc", "creation AS range_start", "close_time AS range_end"
    )
    month_end = times.first_second_of_month("add_months(month_start, 1)")

    def build_boundary(time_expr: str, delta: int) -> str:
        offset = times.micros_between(
            times.first_second_of_month("month_start"), time_expr
        )
        return f"struct({offset} AS instant, {delta} AS change)"

    keys = ["tmc", "month_start"]
    deltas = (
        split_into_month_windows(intervals)
        .where("window_start < range_end")
        .selectExpr(
            *keys,
            f"inline(array({build_boundary('window_start', 1)}, "
            f"{build_boundary(f'least(range_end, {month_end})', -1)}))",
        )
        .groupBy(*keys, "instant")
        .agg(F.expr("sum(change) AS change"), F.expr("count_if(change > 0) AS opened"))
    )
    return (
        with_running_total(deltas, keys, "instant", "change", f"instant DIV {DAY}")
        .groupBy(*keys)
        .agg(
            F.expr("sum(opened) AS events"),
            F.expr(
                f"sum(instant * (int(running = 0) - int(running = change))) / {SECOND} "
                "AS blocked_seconds"
            ),
            F.expr("max(running) AS peak_events"),
        )
    )


def count_active_events_by_hour(events: DataFrame) -> DataFrame:
    """Compute active events, started events and total event time per category and clock hour.

    Events are not exploded by hour. Each emits a row for its first and last hour only, and the
    hours in between are filled from a running total. That window has at most one row per
    calendar hour, regardless of the number of events.
    """
    intervals = events.where("close_time > creation").selectExpr(
        "event_category",
        f"{times.to_micros('creation')} AS first_micro",
        f"{times.to_micros('close_time')} - 1 AS last_micro",
    )
    boundaries = (
        intervals.selectExpr(
            "event_category",
            f"""stack(2,
                {times.slot_index("first_micro", HOUR)}, 1, 0, pmod(first_micro, {HOUR}),
                {times.slot_index("last_micro", HOUR)}, 0, 1, {HOUR - 1} - pmod(last_micro, {HOUR})
            ) AS (marked_hour, started, ended, unused)""",
        )
        .groupBy("event_category", "marked_hour")
        .agg(
            *(
                F.expr(f"sum({name}) AS {name}")
                for name in ("started", "ended", "unused")
            )
        )
    )
    window = "OVER (PARTITION BY event_category ORDER BY marked_hour)"
    return (
        boundaries.selectExpr(
            "*",
            f"sum(started - ended) {window} AS going_on",
            f"lead(marked_hour) {window} AS next_mark",
        )
        .selectExpr("*", "IF(going_on > 0, next_mark - 1, marked_hour) AS last_hour")
        .selectExpr(
            "*",
            f"explode(sequence(marked_hour, last_hour, {_HOURS_PER_ARRAY})) AS chunk",
        )
        .selectExpr(
            "*", f"least(last_hour, chunk + {_HOURS_PER_ARRAY - 1}) AS chunk_end"
        )
        .selectExpr("*", "explode(sequence(chunk, chunk_end)) AS hour")
        .selectExpr("*", "int(hour = marked_hour) AS at_mark")
        .selectExpr("*", "going_on + at_mark * ended AS active")
        .selectExpr(
            "event_category",
            f"{times.from_micros(f'hour * {HOUR}')} AS hour_start",
            "active",
            "at_mark * started AS started",
            f"(active * {HOUR} - at_mark * unused) / {SECOND} AS event_seconds",
        )
    )
