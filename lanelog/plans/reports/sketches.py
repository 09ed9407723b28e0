"""Approximate statistics over the whole feed, using fixed-size sketches to avoid shuffling rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelog.functions.times import SECOND, micros_between, truncate_to_month
from lanelog.operators.normalize import get_typed_records
from lanelog.sources.table import Table

# HyperLogLog with 2**15 registers: at most 32 KB per month, with a standard error of 0.6%.
_LOG2_REGISTERS = 15

# The relative rank error of a percentile is at most 1 / _PERCENTILE_ACCURACY.
_PERCENTILE_ACCURACY = 2_000

# The count error for frequent values is at most about 3 / _VALUES_TRACKED of the total row count.
_VALUES_TRACKED = 6_000

# Per-partition sketches are first merged into this many groups, so no single task reads them all.
_MERGE_GROUPS = 256

FREQUENT_VALUE_FIELDS = ("id", "facility", "event_type", "county")


def get_sketch_table(spark: SparkSession, path: str) -> Table:
    """Return the table that stores a record count and an HLL sketch of ids per arrival month."""
    return Table(
        spark, path, "month_start date, records bigint, ids binary", ["month_start"]
    )


def add_to_sketches(records: DataFrame, sketch_table: Table) -> None:
    """Merge new records into the stored monthly sketches without rereading earlier records."""
    new_sketches = (
        records.where("id != ''")
        .groupBy(F.expr(f"{truncate_to_month('fetched_at')} AS month_start"))
        .agg(
            F.expr("count(1) AS records"),
            F.expr(f"hll_sketch_agg(id, {_LOG2_REGISTERS}) AS ids"),
        )
    )
    sketch_table.overwrite(
        new_sketches.unionByName(sketch_table.read())
        .groupBy("month_start")
        .agg(F.expr("sum(records) AS records"), F.expr("hll_union_agg(ids) AS ids"))
    )


def estimate_distinct_events(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct events. The window has only one row per month."""
    cumulative_sketch = "hll_union_agg(ids) OVER (ORDER BY month_start)"
    return sketches.selectExpr(
        "month_start",
        "records",
        "hll_sketch_estimate(ids) AS approx_events",
        f"hll_sketch_estimate({cumulative_sketch}) AS approx_events_to_date",
    )


def estimate_arrival_delays(records: DataFrame) -> DataFrame:
    """Estimate monthly arrival delay percentiles in seconds, to size a load's lookback window."""
    delay = f"{micros_between('open_time', 'fetched_at')} / {SECOND}"
    return (
        get_typed_records(records)
        .where("open_time IS NOT NULL")
        .selectExpr(
            f"{truncate_to_month('fetched_at')} AS month_start", f"{delay} AS delay"
        )
        .groupBy("month_start")
        .agg(
            F.expr("count(1) AS records"),
            F.expr("max(delay) AS max_delay"),
            F.expr(
                f"approx_percentile(delay, array(0.5, 0.9, 0.99), {_PERCENTILE_ACCURACY}) AS p"
            ),
        )
        .selectExpr(
            "* EXCEPT (p)",
            "p[0] AS p50_delay",
            "p[1] AS p90_delay",
            "p[2] AS p99_delay",
        )
    )


def estimate_frequent_values(records: DataFrame, min_share: float = 0.004) -> DataFrame:
    """Return each field's values whose estimated share of all records is at least `min_share`."""
    k = int(1 / min_share) + 1
    partial_sketches = records.groupBy(
        F.expr(f"pmod(spark_partition_id(), {_MERGE_GROUPS})")
    ).agg(
        F.expr("count(1) AS records"),
        *(
            F.expr(
                f"approx_top_k_accumulate(nvl({name}, ''), {_VALUES_TRACKED}) AS {name}"
            )
            for name in FREQUENT_VALUE_FIELDS
        ),
    )
    top_k_entries = ", ".join(
        f"'{name}', approx_top_k_estimate(approx_top_k_combine({name}, {_VALUES_TRACKED}), {k})"
        for name in FREQUENT_VALUE_FIELDS
    )
    return (
        partial_sketches.groupBy(F.lit("all"))
        .agg(
            F.expr(f"map({top_k_entries}) AS tops"),
            F.expr("sum(records) AS total_records"),
        )
        .selectExpr("explode(tops) AS (field, top)", "total_records")
        .selectExpr("field", "inline(top) AS (value, approx_records)", "total_records")
        .where(f"value != '' AND approx_records >= {min_share}D * total_records")
    )
