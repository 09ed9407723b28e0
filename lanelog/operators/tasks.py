"""Set the parallelism of stages whose cost Spark cannot estimate from their input size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Repartition rows with distinct keys evenly before a compute-intensive stage.

    Adaptive query execution sizes partitions by bytes and would coalesce a narrow table too far.
    """
    # Repeating a column keeps Spark from merging this shuffle with an earlier one on `keys`.
    return df.repartition(get_task_count(df.sparkSession), *keys, keys[0])


def get_task_count(spark: SparkSession) -> int:
    """Return the larger of the shuffle partition count and the default parallelism."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions", "1"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)
