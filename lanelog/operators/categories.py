"""Classify event types using the category mapping or previously stored events."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.operators.joins import join_lookup, broadcast_if_small, estimate_size_bytes


def _build_category_lookup(categories: DataFrame) -> DataFrame:
    """Deduplicate the mapping to one category per `type_key`, keeping the last entry.

    Records are skewed towards a few types, so the lookup is broadcast whenever it is small enough.
    """
    lookup = categories.groupBy(F.expr("event_type AS type_key")).agg(
        F.expr(
            "max_by(IF(event_category != '', event_category, 'other'), entry_no) AS mapped"
        )
    )
    return broadcast_if_small(lookup, estimate_size_bytes(categories))


def with_category_lookup(df: DataFrame, categories: DataFrame) -> DataFrame:
    """Add `mapped`: the category for the lowercased, untrimmed `event_type`; null if unmatched."""
    keyed = df.selectExpr("*", "lower(event_type) AS type_key")
    return join_lookup(
        keyed, _build_category_lookup(categories), ["type_key"], "left"
    ).drop("type_key")


def with_mapped_category(
    df: DataFrame, categories: DataFrame, output_col: str = "event_category"
) -> DataFrame:
    """Set `output_col` to the mapped category, defaulting to `other` for unknown or null types."""
    joined = with_category_lookup(df, categories)
    return joined.withColumn(output_col, F.expr("coalesce(mapped, 'other')")).drop(
        "mapped"
    )


def majority_category_by_type(events: DataFrame) -> DataFrame:
    """Return the most frequent category per exact `event_type`; ties go to the smallest value.

    Null categories are ignored, as is the string 'null' that legacy loads wrote in their place.
    """
    category_counts = (
        events.where("event_type IS NOT NULL AND event_category != 'null'")
        .groupBy("event_type", "event_category")
        .agg(F.expr("count(1) AS tally"))
    )
    return category_counts.groupBy("event_type").agg(
        F.expr(
            "min_by(event_category, struct(-tally, event_category)) AS history_category"
        ),
        F.expr("max(tally) AS votes"),
        F.expr("sum(tally) AS events"),
        F.expr("count(1) AS categories"),
    )
