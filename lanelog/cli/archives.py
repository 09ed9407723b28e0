"""Commands to publish extracts and to back up, restore, export and compact the event table."""

from datetime import datetime

from pyspark.sql import SparkSession

from lanelog import schemas
from lanelog.functions.times import stamp
from lanelog.operators.marks import get_resume_time
from lanelog.plans.backups.restore import (
    back_up,
    restore_missing_events,
    restore_latest,
)
from lanelog.plans.extracts import publish
from lanelog.plans.extracts.archive import compact_into_archive
from lanelog.plans.extracts.fetch import get_response_table, download_extract
from lanelog.sources.backups import DUMP_SUFFIX, PREFIX, BackupFolder
from lanelog.sources.category_map import read_category_map
from lanelog.sources.dumps import DUMP_SUFFIXES, read_event_dump, write_event_dump
from lanelog.sources.extracts import read_extracts
from lanelog.sources.landing import read_feed
from lanelog.sources.scratch import new_scratch_path
from lanelog.sources.service import ServiceClient, http_transport
from lanelog.sources.table import event_table
from lanelog.sources.tsv import write_payload


def extract(
    spark: SparkSession,
    url: str,
    events: str,
    output: str,
    start: datetime | None = None,
    end: datetime | None = None,
    answers: str | None = None,
    connections: int = ServiceClient.connections,
    window_hours: int | None = None,
) -> publish.Extract:
    """Publish history service records, by default from the high-water mark to now."""
    start_time = start or get_resume_time(event_table(spark, events).read())
    response_table = get_response_table(
        spark, answers or new_scratch_path(spark, "answers")
    )
    client = ServiceClient(http_transport(url), connections, window_hours=window_hours)
    return download_extract(
        client, response_table, output, start_time, end or datetime.now()
    )


def extract_feed(
    spark: SparkSession,
    feed: str,
    events: str,
    output: str,
    start: datetime | None = None,
    end: datetime | None = None,
) -> publish.Extract:
    """Publish landed records as an extract, by default from the high-water mark to now."""
    events_df = event_table(spark, events).read()
    return publish.extract_feed(read_feed(spark, feed), events_df, output, start, end)


def merge_extracts(spark: SparkSession, source: str, output: str, name: str) -> dict:
    """Merge a folder of overlapping extracts into an archive with one line per event."""
    return {"archive": compact_into_archive(read_extracts(spark, source), output, name)}


def backup(spark: SparkSession, events: str, backups: str) -> dict:
    """Write a timestamped, compressed backup of the event table."""
    return {
        "backup": back_up(
            event_table(spark, events).require(), BackupFolder(spark, backups)
        )
    }


def restore(spark: SparkSession, backups: str, events: str) -> dict:
    """Overwrite the event table with the latest completed backup."""
    return {
        "restored": restore_latest(
            BackupFolder(spark, backups), event_table(spark, events)
        )
    }


def recover(spark: SparkSession, backups: str, events: str) -> dict:
    """Restore events missing from the table, using all completed backups."""
    recovered_df = restore_missing_events(
        BackupFolder(spark, backups), event_table(spark, events).require()
    )
    return {"recovered": recovered_df.count()}


def import_events(spark: SparkSession, source: str, events: str) -> dict:
    """Overwrite the event table with a Parquet table or a SQL dump of a PostGIS table."""
    if source.endswith(DUMP_SUFFIXES):
        df = read_event_dump(spark, source)
    else:
        df = spark.read.schema(schemas.EVENT).parquet(source)
    return {
        "stored": event_table(spark, events)
        .overwrite(df, {"imported_from": source})
        .count
    }


def export_dump(spark: SparkSession, events: str, output: str) -> dict:
    """Export the event table as a timestamped, compressed SQL dump for PostGIS."""
    df = event_table(spark, events).require().read()
    return {
        "dump": write_event_dump(
            df, output, PREFIX + stamp(datetime.now()) + DUMP_SUFFIX
        )
    }


def export_payload(
    spark: SparkSession, feed: str, categories: str, output: str
) -> dict:
    """Export landed records as TSV for a database bulk load."""
    write_payload(read_feed(spark, feed), read_category_map(spark, categories), output)
    return {"output": output}


def compact(spark: SparkSession, events: str, buckets: int | None = None) -> dict:
    """Compact the event table so that reads need only a plain scan."""
    table = event_table(spark, events)
    table.compact(buckets)
    return {"version": table.head.version, "buckets": table.head.buckets}
