"""Quarantine invalid input in full, with the rejection reason, so it can be fixed and replayed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelog.errors import InvalidRecordsError
from lanelog.operators.joins import anti_join_stored
from lanelog.operators.normalize import get_invalid_records, with_validation_errors
from lanelog.schemas import LANDED_COLUMNS, QUARANTINED_RECORD
from lanelog.sources.folders import Folder
from lanelog.sources.scratch import checkpointed, observe_metrics
from lanelog.sources.table import Table


def quarantine_path(table: Table, kind: str = "records") -> str:
    """Return the path for the `records`, `lines` or `files` rejected by loads into `table`."""
    return table.folder / f"quarantine/{kind}"


def set_aside(df: DataFrame, path: str, key: Sequence[str]) -> int:
    """Append `df` with a timestamp to the quarantine table at `path` and return its row count.

    Rows whose `key` was quarantined by an earlier run are counted but not appended again.
    """
    spark = df.sparkSession
    timestamped_df = df.selectExpr("*", "localtimestamp() AS quarantined_at")
    output_df, get_metrics = observe_metrics(timestamped_df, "count(1) AS rows")
    if Folder(spark, path).holds_parquet():
        existing_df = spark.read.schema(df.schema).parquet(path)
        output_df = anti_join_stored(checkpointed(output_df), existing_df, key).select(
            *timestamped_df.columns
        )
    output_df.write.mode("append").parquet(path)
    return get_metrics()["rows"]


def quarantine_records(records: DataFrame, path: str, strict: bool = False) -> int:
    """Deduplicate and quarantine malformed feed records, and return the distinct count.

    If `strict` is set and there are any, raise `InvalidRecordsError` after writing them.
    """
    invalid_df = (
        get_invalid_records(records)
        .groupBy(*LANDED_COLUMNS)
        .agg(F.expr("count(1) AS copies"))
    )
    rejected_count = set_aside(with_validation_errors(invalid_df), path, ["record_no"])
    if strict and rejected_count:
        raise InvalidRecordsError(
            f"{rejected_count} records are not well-formed; see {path}"
        )
    return rejected_count


def read_quarantine(spark: SparkSession, path: str) -> DataFrame:
    """Read the quarantined feed records, with their `copies` and `faults` columns."""
    return spark.read.schema(QUARANTINED_RECORD).parquet(path)
