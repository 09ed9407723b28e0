"""Find the time spans that cover each instant without a quadratic range join."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.times import HOUR, slot_index
from lanelog.operators.ordered import with_running_total
from lanelog.sources.scratch import checkpointed


def find_covering_spans(
    instants: DataFrame, spans: DataFrame, keys: Sequence[str], priority_expr: str
) -> DataFrame:
    """Count the spans with matching `keys` that cover each instant, and select one by priority.

    Instants have `instant`; spans run from `span_start` (inclusive) to `span_end` (exclusive), all
    in microseconds. Returns one row per distinct covered instant with `keys`, `instant`, `spans`
    and `preferred`, the minimum of `priority_expr` over the covering spans.

    Instants are ranked by time within each key, so each span covers a range of ranks. That range
    is decomposed into a few segment tree nodes (aligned runs of 1, 2, 4, ... ranks). Spans are
    aggregated per node, and each instant joins to the one node per level that contains it. The
    cost is O(n log n) even if every span covers every instant.
    """
    ranked = checkpointed(_rank_instants(instants, spans, keys))

    def select_ranks(time_alias: str, rank_alias: str) -> DataFrame:
        return ranked.selectExpr(
            *keys, f"instant AS {time_alias}", f"earlier AS {rank_alias}"
        )

    rank_ranges = (
        spans.join(select_ranks("span_start", "low"), [*keys, "span_start"])
        .join(select_ranks("span_end", "high"), [*keys, "span_end"])
        .where("low < high")
    )
    tree_nodes = (
        rank_ranges.selectExpr(
            "*", "explode(sequence(0, length(bin(high - low)) - 1)) AS level"
        )
        .selectExpr(
            "*",
            "-shiftright(-low, level) AS first_run",
            "shiftright(high, level) AS end_run",
        )
        .where("first_run < end_run")
        .selectExpr(
            *keys,
            "level",
            f"{priority_expr} AS preferred",
            "explode(array(IF(first_run % 2 = 1, first_run, NULL), "
            "IF(end_run % 2 = 1, end_run - 1, NULL))) AS run",
        )
        .where("run IS NOT NULL")
        .groupBy(*keys, "level", "run")
        .agg(F.expr("count(1) AS spans"), F.expr("min(preferred) AS preferred"))
    )
    probes = (
        ranked.where("is_asked = 1")
        .selectExpr("*", "explode(sequence(0, length(bin(total)) - 1)) AS level")
        .selectExpr(*keys, "instant", "level", "shiftright(earlier, level) AS run")
    )
    return (
        probes.join(tree_nodes, [*keys, "level", "run"])
        .groupBy(*keys, "instant")
        .agg(F.expr("sum(spans) AS spans"), F.expr("min(preferred) AS preferred"))
    )


def _rank_instants(
    instants: DataFrame, spans: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Rank instants and span boundaries per key; `earlier` counts preceding distinct instants."""
    boundaries = spans.selectExpr(
        *keys, "explode(array(span_start, span_end)) AS instant", "0 AS asked"
    )
    timeline = (
        instants.selectExpr(*keys, "instant", "1 AS asked")
        .unionByName(boundaries)
        .groupBy(*keys, "instant")
        .agg(F.expr("max(asked) AS is_asked"))
    )
    running_counts = with_running_total(
        timeline, keys, "instant", "is_asked", slot_index("instant", HOUR)
    )
    return running_counts.selectExpr(
        *keys, "instant", "is_asked", "running - is_asked AS earlier", "total"
    )
