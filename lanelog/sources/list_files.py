"""Saved responses from the live service: one JSON document `{"list": [record, ...]}` per file.

A file's name starts with its position in the load order, as in `17.json`. Spark skips zero-byte
files, so those are found by listing the directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelog.functions.json_text import array_records, is_json, pushdown_barrier
from lanelog.functions.records import is_well_formed
from lanelog.operators.normalize import cast_feed_columns
from lanelog.sources.folders import Folder
from lanelog.sources.landing import ANY_FILE_AGE

IS_WELL_FORMED_RECORD = is_well_formed("record")

# Deduplication precedence per event: last file, then latest `open_time`, then last list position.
LOAD_ORDER = ("file_id", "file_name", "open_time", "position")


def read_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Read `file_id`, `file_name` and `body` from a file, directory or glob."""
    return _select_file_columns(spark.read.text(path, wholetext=True)).union(
        empty_list_files(spark, path)
    )


def stream_list_files(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Stream `file_id`, `file_name` and `body` for each non-empty file as it arrives."""
    reader = spark.readStream.options(**ANY_FILE_AGE).options(**options)
    return _select_file_columns(reader.text(path, wholetext=True))


def empty_list_files(spark: SparkSession, path: str) -> DataFrame:
    """Return `file_id`, `file_name` and an empty `body` for each zero-byte file."""
    names = F.lit(Folder(spark, path).empty_files()).cast("array<string>")
    names_df = spark.range(1, numPartitions=1).select(F.explode(names).alias("name"))
    return _select_file_columns(names_df, name="name", body="''")


def with_file_names(responses: DataFrame) -> DataFrame:
    """Add `file_name` to a batch or streaming DataFrame of saved responses (`file_id`, `body`)."""
    return responses.selectExpr("file_id", "file_id || '.json' AS file_name", "body")


def _select_file_columns(
    df: DataFrame, name: str = "_metadata.file_name", body: str = "value"
) -> DataFrame:
    return df.selectExpr(
        f"try_cast(regexp_extract({name}, '^-?[0-9]+', 0) AS bigint) AS file_id",
        f"{name} AS file_name",
        f"{body} AS body",
    )


def validate_list_files(files: DataFrame) -> DataFrame:
    """Parse each `body` into an array of `records` and add a validation `status`.

    A file is 'ok' only if its list is an array of well-formed records. Each file is validated
    within a single row, so rejecting an entire file needs no shuffle.
    """
    parsed_df = files.selectExpr(
        "*", f"{pushdown_barrier(array_records('body', 'list'))} AS records"
    )
    return parsed_df.selectExpr(
        "*",
        f"""CASE WHEN records IS NULL THEN IF({is_json("body")}, 'no_list', 'invalid_json')
                 WHEN forall(records, record -> {IS_WELL_FORMED_RECORD}) THEN 'ok'
                 ELSE 'bad_records' END AS status""",
    )


def accepted_records(validated_df: DataFrame) -> DataFrame:
    """Return the typed records of valid files, with `file_id`, `file_name` and `position`."""
    exploded_df = validated_df.where("status = 'ok'").selectExpr(
        "file_id", "file_name", "posexplode(records) AS (position, record)"
    )
    return cast_feed_columns(
        exploded_df.select("file_id", "file_name", "position", "record.*")
    )


def rejected_files(validated_df: DataFrame) -> DataFrame:
    """Return `file_id`, `file_name` and `reason` for each file that failed validation."""
    return validated_df.where("status != 'ok'").selectExpr(
        "file_id", "file_name", "status AS reason"
    )
