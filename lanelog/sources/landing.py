"""The landing directory: every raw record returned by the live service, untyped and unvalidated.

This module partitions records by their start month, so that a load reads only the months it needs.
An unpartitioned Parquet directory also works, but every load then requires a full scan.
"""

from pyspark.sql import DataFrame, SparkSession

from lanelog.operators.normalize import with_load_month
from lanelog.schemas import FEED_RECORD, LANDED_COLUMNS
from lanelog.sources.folders import Folder
from lanelog.sources.scratch import observe_metrics

# By default, Spark's file source skips files copied in with a modification time over a week old.
ANY_FILE_AGE = {"maxFileAge": "36500d"}


def read_feed(spark: SparkSession, path: str) -> DataFrame:
    """Read the feed records in a landing directory, with `load_month` if partitioned by it."""
    return spark.read.schema(FEED_RECORD).parquet(path)


def stream_feed(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read the feed records in a landing directory as a stream."""
    return stream_parquet(spark, path, FEED_RECORD, **options)


def stream_parquet(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Stream rows from a single Parquet file or from the files arriving under a directory.

    `options` are passed to Spark's file source. Use `maxBytesPerTrigger` to limit the micro-batch
    size when there is a large backlog.
    """
    source = Folder(spark, path)
    parent, name = source.path.rsplit("/", 1)
    pattern = f"{parent}/{{{name}}}" if source.is_file() else source.path
    reader = spark.readStream.schema(schema).options(
        recursiveFileLookup=True, **ANY_FILE_AGE
    )
    return reader.options(**options).parquet(pattern)


def last_record_no(spark: SparkSession, path: str) -> int:
    """Return the highest `record_no` in the landing directory, or 0 if it has no records."""
    Folder(spark, path).create()
    return read_feed(spark, path).selectExpr("nvl(max(record_no), 0)").first()[0]


def land_records(records: DataFrame, path: str) -> int:
    """Append feed records to the landing directory and return the record count."""
    landing_df = with_load_month(records.select(*LANDED_COLUMNS)).hint(
        "rebalance", "load_month"
    )
    observed_df, get_metrics = observe_metrics(landing_df, "count(1) AS records")
    observed_df.write.mode("append").partitionBy("load_month").parquet(path)
    return get_metrics()["records"]
