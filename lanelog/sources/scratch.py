"""Materialize intermediate results in shared storage so that they survive executor loss."""

import json
import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from lanelog.errors import LanelogError
from lanelog.sources.folders import Folder, unique_name

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

Metrics = dict[str, Any]

# Materializes a DataFrame, computes aggregate metrics in the same pass, and returns both.
Materializer = Callable[..., tuple[DataFrame, Metrics]]


def get_checkpoint_dir(spark: SparkSession) -> str:
    """The folder named by `spark.checkpoint.dir`. Only a local session may do without one."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise LanelogError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="lanelog-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the checkpoint directory, for output with no explicit location."""
    return f"{get_checkpoint_dir(spark)}/{unique_name(prefix)}"


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return a DataFrame with the given schema that the optimizer knows is empty."""
    return spark.sql(f"SELECT inline(CAST(array() AS array<struct<{schema}>>)) LIMIT 0")


def observe_metrics(
    rows: DataFrame, *totals: str
) -> tuple[DataFrame, Callable[[], Metrics]]:
    """Return the observed `rows` and a getter for the `totals` metrics, to call after a write."""
    observation = Observation()
    return rows.observe(observation, *map(F.expr, totals)), lambda: observation.get


def checkpointed(rows: DataFrame) -> DataFrame:
    """Checkpoint `rows` to compute them once and truncate their lineage."""
    get_checkpoint_dir(rows.sparkSession)
    return rows.checkpoint()


def checkpointed_with(rows: DataFrame, *totals: str) -> tuple[DataFrame, Metrics]:
    """Checkpoint `rows` and compute the aggregate expressions `totals` in the same pass."""
    observed_df, get_metrics = observe_metrics(rows, *totals)
    return checkpointed(observed_df), get_metrics()


def make_cached_materializer(cache_dir: Folder, name: str) -> Materializer:
    """Return a function like `checkpointed_with` that caches results as `name` for later runs."""

    def materialize(rows: DataFrame, *totals: str) -> tuple[DataFrame, Metrics]:
        spark = rows.sparkSession
        if not cache_dir.has(name):
            with cache_dir.publishing(name) as temp_path:
                observed_df, get_metrics = observe_metrics(rows, *totals)
                observed_df.write.parquet(f"{temp_path}/rows")
                Folder(spark, temp_path).publish_text(
                    "totals.json", json.dumps(get_metrics())
                )
        cached_df = spark.read.schema(rows.schema).parquet(cache_dir / f"{name}/rows")
        return cached_df, json.loads(cache_dir.read_text(f"{name}/totals.json"))

    return materialize


def checkpoint_with_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Checkpoint `rows` and count those matching `condition` in the same pass."""
    checkpointed_df, metrics = checkpointed_with(
        rows, f"count_if({condition}) AS matching"
    )
    return checkpointed_df, metrics["matching"]


@contextmanager
def staged(rows: DataFrame, spark: SparkSession | None = None) -> Iterator[DataFrame]:
    """Yield `rows` staged as a temporary Parquet table that is deleted on exit.

    Downstream steps benefit from column pruning, and Spark knows the table's actual size when it
    decides whether to broadcast it. Pass `spark` to read the table with a different session.
    """
    spark = spark or rows.sparkSession
    with Folder(spark, get_checkpoint_dir(spark)).temporary("staged") as path:
        rows.write.parquet(path)
        yield spark.read.schema(rows.schema).parquet(path)
