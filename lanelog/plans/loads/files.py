"""Load the event table from files: saved live service responses or earlier extracts.

Neither load assigns road segments; the next incremental load or assignment run does.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.errors import InvalidRecordsError
from lanelog.functions.records import faults, is_well_formed
from lanelog.operators.categories import majority_category_by_type
from lanelog.operators.joins import join_lookup
from lanelog.operators.latest import latest_per_key
from lanelog.operators.normalize import to_event_rows, with_point, cast_feed_columns
from lanelog.operators.upsert import with_stored_segments
from lanelog.sources.extracts import parse_extract_lines, read_extracts
from lanelog.sources.list_files import (
    LOAD_ORDER,
    accepted_records,
    validate_list_files,
    read_list_files,
    rejected_files,
)
from lanelog.sources.quarantine import quarantine_path, set_aside
from lanelog.sources.scratch import staged
from lanelog.sources.table import Table


@dataclass(frozen=True)
class FileLoadReport:
    """Counts of stored events and rejected files or lines; `quarantine` has the rejection reasons."""

    stored: int
    refused: int
    quarantine: str


def load_list_files(path: str, table: Table, strict: bool = False) -> FileLoadReport:
    """Load saved responses from a file, folder or glob; see `load_saved_responses`."""
    return load_saved_responses(read_list_files(table.spark, path), table, strict)


def load_saved_responses(
    responses: DataFrame, table: Table, strict: bool = False
) -> FileLoadReport:
    """Upsert responses (`file_id`, `file_name`, `body`) in one load, rejecting invalid ones in full.

    No category mapping is needed: each event type gets the majority category of its stored events.
    Events whose type has no history get a null category and point, which flags them for review and
    excludes them from road matching.
    """
    stored_events = table.read()
    quarantine = quarantine_path(table, "files")
    with staged(validate_list_files(responses).drop("body")) as files:
        rejected_count = set_aside(
            rejected_files(files), quarantine, ["file_name", "reason"]
        )
        if strict and rejected_count:
            raise InvalidRecordsError(
                f"{rejected_count} files are faulty; see {quarantine}"
            )
        category_lookup = majority_category_by_type(stored_events).selectExpr(
            "event_type", "history_category AS event_category"
        )
        latest_records = latest_per_key(
            accepted_records(files), ["event_id"], LOAD_ORDER
        )
        events = with_point(
            join_lookup(latest_records, category_lookup, ["event_type"], "left")
        ).withColumn(
            "point_geom", F.expr("IF(event_category IS NULL, NULL, point_geom)")
        )
        write_result = table.upsert(with_stored_segments(stored_events, events))
    return FileLoadReport(write_result.count, rejected_count, quarantine)


def load_extracts(path: str, table: Table, categories: DataFrame) -> FileLoadReport:
    """Upsert the extracts in the folder `path`, taking each event from its latest download."""
    quarantine = quarantine_path(table, "lines")
    validated = (
        parse_extract_lines(read_extracts(table.spark, path))
        .selectExpr("*", f"{is_well_formed()} AS is_good")
        .withColumn("line", F.expr("IF(is_good, NULL, line)"))
    )
    with staged(validated) as lines:
        rejected_lines = lines.where("NOT is_good").selectExpr(
            "file_name",
            "line",
            "IF(is_object, 'faulty_record', 'unreadable') AS reason",
            f"IF(is_object, {faults()}, NULL) AS faults",
        )
        rejected_count = set_aside(rejected_lines, quarantine, ["file_name", "line"])
        latest_records = latest_per_key(
            cast_feed_columns(lines.where("is_good").drop("line", "file_name")),
            ["event_id"],
            ["download_stamp", "open_time", "line_id"],
        )
        write_result = table.upsert(
            with_stored_segments(
                table.read(), to_event_rows(latest_records, categories)
            )
        )
    return FileLoadReport(write_result.count, rejected_count, quarantine)
