"""Join helpers that handle skewed keys."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from lanelog.sources.scratch import checkpointed_with

# Maximum size for an explicit broadcast hint. Tables are always measured before being hinted.
BROADCAST_LIMIT_BYTES = 128 * 2**20


def size_estimate_expr(columns: Sequence[str]) -> str:
    """Build the SQL aggregate `bytes`: the columns' JSON size plus per-row hash table overhead."""
    return f"nvl(sum(64 + octet_length(to_json(struct({', '.join(columns)})))), 0) AS bytes"


def is_broadcastable(size_bytes: int) -> bool:
    """Return whether a size from `size_estimate_expr` is within the broadcast limit."""
    return size_bytes <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(rows: DataFrame, size_bytes: int) -> DataFrame:
    """Add a broadcast hint if the size from `size_estimate_expr` is within the limit."""
    return rows.hint("broadcast") if is_broadcastable(size_bytes) else rows


def estimate_size_bytes(rows: DataFrame) -> int:
    """Evaluate `size_estimate_expr` on a DataFrame, which should be cheap to compute."""
    return rows.selectExpr(size_estimate_expr(rows.columns)).first()["bytes"]


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame for repeated joins, adding a broadcast hint if it is small enough."""
    materialized, stats = checkpointed_with(rows, size_estimate_expr(rows.columns))
    return broadcast_if_small(materialized, stats["bytes"])


def join_lookup(
    rows: DataFrame, lookup: DataFrame, key: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Add the non-key columns of `lookup` to `rows` with a null-safe join on `key`.

    Spark broadcasts `lookup` if it is small enough. Otherwise adaptive query execution splits a
    skewed key across tasks, but only if both sides come directly from a shuffle whose
    partitioning nothing else relies on. Joining on a struct of the key ensures this, even next to
    an aggregation on the same key.
    """
    key_expr = f"struct({', '.join(key)}) AS join_key"
    keyed_lookup = lookup.selectExpr("*", key_expr).drop(*key)
    return (
        rows.selectExpr("*", key_expr)
        .join(keyed_lookup, "join_key", how)
        .drop("join_key")
    )


def semi_join_batch(
    stored: DataFrame, batch: DataFrame, key: Sequence[str] = ("event_id",)
) -> DataFrame:
    """Return the stored rows whose key is in `batch`. A small batch avoids shuffling `stored`."""
    return stored.join(batch.select(*key), list(key), "left_semi")


def anti_join_stored(
    batch: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the batch rows whose key is not in `stored`."""
    return batch.join(
        semi_join_batch(stored.select(*key), batch, key), list(key), "left_anti"
    )
