"""Run the backup jobs on a data directory whose backups come from database dumps."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelog.functions.times import stamp
from lanelog.operators.compare import diff_tables
from lanelog.operators.normalize import flatten_point
from lanelog.plans.backups.audit import audit_backups
from lanelog.plans.backups.restore import (
    back_up,
    restore_missing_events,
    restore_latest,
)
from lanelog.sources.backups import DUMP_SUFFIX, PREFIX, BackupFolder
from lanelog.sources.dataset import Dataset
from lanelog.sources.dumps import read_event_dump, write_event_dump
from lanelog.sources.scratch import new_scratch_path
from lanelog.sources.table import event_table

BACKUP_TIME = datetime(2019, 4, 1, 2)


def backup_event_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a timestamped backup of the event table and read it back."""
    backups = BackupFolder(spark, new_scratch_path(spark, "backups"))
    backup_name = back_up(
        Dataset(spark, data_dir).working_table(), backups, BACKUP_TIME
    )
    backup_rows = backups.read(backup_name).withColumn(
        "backup_stamp", F.lit(stamp(BACKUP_TIME))
    )
    return flatten_point(backup_rows, "backup_stamp")


def restore_latest_backup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the latest completed backup to a new table; return its rows with the backup name."""
    table = event_table(spark, new_scratch_path(spark, "events"))
    backup_name = restore_latest(
        BackupFolder(spark, data_dir, DUMP_SUFFIX), table, required=False
    )
    restored = table.read().withColumn("file_name", F.lit(backup_name).cast("string"))
    return flatten_point(restored, "file_name")


def recover_lost_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the event table with missing events restored and tagged with their source backup."""
    table = Dataset(spark, data_dir).working_table()
    recovered = restore_missing_events(
        BackupFolder(spark, data_dir, DUMP_SUFFIX), table
    )
    source_backups = recovered.withColumnRenamed("file_name", "recovered_from")
    return flatten_point(table.read()).join(source_backups, "event_id", "left")


def backup_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the events added, removed or changed since the latest completed backup."""
    backups = BackupFolder(spark, data_dir, DUMP_SUFFIX)
    stored = Dataset(spark, data_dir)["stored_events"]
    return diff_tables(backups.read(backups.latest()), stored)


def backup_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each backup file's status and how many events restoring it would lose."""
    backups = BackupFolder(spark, data_dir, DUMP_SUFFIX)
    return audit_backups(backups, Dataset(spark, data_dir)["stored_events"])


def database_dump_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the event table as a compressed PostGIS SQL dump and read it back."""
    events = Dataset(spark, data_dir)["stored_events"]
    dump_name = PREFIX + stamp(BACKUP_TIME)
    path = write_event_dump(
        events, new_scratch_path(spark, "dumps"), dump_name + DUMP_SUFFIX
    )
    return flatten_point(read_event_dump(spark, path))
