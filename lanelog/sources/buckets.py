"""Parquet directories bucketed by a key, which Spark can join on that key without a shuffle.

Spark reads bucketing metadata only from the catalog, so each function temporarily registers the
directory as an external table. Dropping an external table does not delete its files.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from lanelog.sources.folders import Folder
from lanelog.sources.scratch import get_checkpoint_dir


def shuffle_buckets(spark: SparkSession) -> int:
    """Return the bucket count that matches the number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def write_bucketed(
    rows: DataFrame, path: str, key: Sequence[str], num_buckets: int
) -> None:
    """Write `rows` as bucketed Parquet to the new directory `path`, without a shuffle.

    Each task writes one sorted file per bucket it has rows for, so `rows` should already be
    partitioned by `key` into `num_buckets` partitions.
    """
    with _temp_table_name(rows.sparkSession) as table_name:
        writer = rows.write.bucketBy(num_buckets, *key).sortBy(*key)
        writer.saveAsTable(table_name, format="parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, schema: str, key: Sequence[str], num_buckets: int
) -> DataFrame:
    """Read the output of `write_bucketed`. `key` and `num_buckets` must match the write."""
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temp_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet "
            f"CLUSTERED BY ({', '.join(key)}) INTO {num_buckets} BUCKETS LOCATION '{location}'"
        )
        return spark.table(table_name)


@contextmanager
def staged_in_buckets(rows: DataFrame, key: Sequence[str]) -> Iterator[DataFrame]:
    """Like `staged`, but bucket rows already shuffled by `key` so joins on it avoid a shuffle."""
    spark = rows.sparkSession
    num_buckets = shuffle_buckets(spark)
    schema = ", ".join(f"{name} {dtype}" for name, dtype in rows.dtypes)
    with Folder(spark, get_checkpoint_dir(spark)).temporary("staged") as path:
        write_bucketed(rows, path, key, num_buckets)
        yield read_bucketed(spark, path, schema, key, num_buckets)


@contextmanager
def _temp_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"lanelog_{uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
