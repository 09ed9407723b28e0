"""Running totals and exact quantiles for groups of any size.

A plain window processes each group in one task. Here each group is split into ordered blocks that
are summed in parallel, so the task that computes cumulative offsets reads only one row per block.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_running_total(
    df: DataFrame,
    keys: Sequence[str],
    order_by: str,
    value_column: str,
    block_expr: str,
) -> DataFrame:
    """Add the inclusive cumulative sum (`running`) and group sum (`total`) of `value_column`.

    Rows must be unique on `keys` and `order_by`, so aggregate first. `block_expr` must be
    non-decreasing in `order_by`, such as the date of a timestamp.
    """
    partition_keys = ", ".join(f"block.{name}" for name in keys)
    partition_by = f"PARTITION BY {partition_keys}" if keys else ""
    block_rows = df.selectExpr(
        "*", f"struct({', '.join([*keys, f'{block_expr} AS number'])}) AS block"
    )
    partial_sums = block_rows.selectExpr(
        "*",
        f"sum({value_column}) OVER (PARTITION BY block ORDER BY {order_by} ROWS UNBOUNDED PRECEDING) "
        "AS running",
    )
    block_offsets = (
        block_rows.groupBy("block")
        .agg(F.expr(f"sum({value_column}) AS block_sum"))
        .selectExpr(
            "block",
            f"sum(block_sum) OVER ({partition_by} ORDER BY block.number ROWS UNBOUNDED PRECEDING) "
            "- block_sum AS carried",
            f"sum(block_sum) OVER ({partition_by}) AS total",
        )
    )
    joined = partial_sums.join(block_offsets, "block")
    return joined.withColumn("running", F.expr("carried + running")).drop(
        "block", "carried"
    )


def compute_exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    quantiles: Mapping[str, float],
    extra_aggs: Sequence[str] = (),
) -> DataFrame:
    """Compute exact, linearly interpolated `quantiles` of a non-negative column per group.

    `extra_aggs` are evaluated over one row per distinct value, with its count in `copies`.
    """
    value_counts = df.groupBy(*keys, value_column).agg(F.expr("count(1) AS copies"))
    ranked = with_running_total(
        value_counts,
        keys,
        value_column,
        "copies",
        f"floor(ln(1D + {value_column}) * 256)",
    )

    def value_at_rank(rank: str) -> str:
        return f"max(IF({rank} >= running - copies AND {rank} < running, {value_column}, NULL))"

    quantile_exprs = []
    for name, quantile in quantiles.items():
        position = f"({quantile}D * (total - 1))"
        lower = value_at_rank(f"floor{position}")
        upper = value_at_rank(f"ceil{position}")
        quantile_exprs.append(
            f"{lower} + ({upper} - {lower}) * max({position} % 1) AS {name}"
        )
    return ranked.groupBy(*keys).agg(*map(F.expr, [*quantile_exprs, *extra_aggs]))
