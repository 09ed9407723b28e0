"""Deduplicate to the latest row per key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Order an event's records by issue time; on a tie, a re-sent record supersedes the original.
VERSION_ORDER = ("open_time", "record_no")


def latest_per_key(
    df: DataFrame,
    key: Sequence[str],
    order_by: Sequence[str],
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Return the row with the greatest `order_by` values for each key, with nulls ranking lowest.

    `extra_aggs` are computed over all rows of the key, such as `count(1) AS records`. Partial
    aggregation reduces each key to one row per task before the shuffle, regardless of skew.
    """
    value_cols = ", ".join(name for name in df.columns if name not in key)
    latest_expr = (
        f"max_by(struct({value_cols}), struct({', '.join(order_by)})) AS winner"
    )
    grouped = df.groupBy(*key).agg(*map(F.expr, [latest_expr, *extra_aggs]))
    return grouped.select(*key, "winner.*", *grouped.columns[len(key) + 1 :])
