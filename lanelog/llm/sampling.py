"""Deterministic hash-based sampling: holdout folds and size-limited training samples."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def in_fold(key: str, num_folds: int, fold: int) -> Column:
    """Check if the CRC-32 of `key` as a string, modulo `num_folds`, is `fold`; false for nulls."""
    return (F.crc32(F.col(key).cast("string").cast("binary")) % num_folds).eqNullSafe(
        fold
    )


def passes_sample_prefilter(row_hash: Column, limit: int, total: Column) -> Column:
    """Return a filter keeping somewhat more than `limit` of `total` distinct hashes (all if fewer).

    Applying it before ranking keeps the sort input close to the sample size.
    """
    return F.pmod(row_hash, total) < limit + limit // 4 + 64


def bounded_sample(df: DataFrame, limit: int) -> DataFrame:
    """Sample at most `limit` rows of a deduplicated `df`, independently of its partitioning."""
    row_hash = F.xxhash64(*df.columns)
    prefiltered = df.where(
        passes_sample_prefilter(row_hash, limit, F.lit(max(df.count(), 1)))
    )
    return prefiltered.orderBy(row_hash).limit(limit)
