"""Copy the event table to and from a backup folder."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.errors import BackupNotFoundError
from lanelog.operators.joins import materialize_lookup
from lanelog.sources.backups import BackupFolder
from lanelog.sources.dumps import read_event_dump
from lanelog.sources.table import Table


def back_up(
    table: Table, backups: BackupFolder, backup_time: datetime | None = None
) -> str:
    """Write the table's current version as a self-contained backup and return its name."""
    return backups.write(table.read(), backup_time or datetime.now())


def restore_latest(
    backups: BackupFolder, table: Table, required: bool = True
) -> str | None:
    """Overwrite the table with the latest completed backup and return the backup's name.

    Standalone database dumps in the folder also qualify; restoring a truncated dump fails.
    If there is no backup, leave the table unchanged, and raise `BackupNotFoundError` if `required`.
    """
    latest_in_catalog = backups.latest()
    backup_name = max([latest_in_catalog or "", *backups.loose_dumps()]) or None
    commit_metadata = {"restored_from": backup_name}
    if backup_name != latest_in_catalog:
        table.overwrite(
            read_event_dump(table.spark, backups.folder / backup_name), commit_metadata
        )
    elif backup_name:
        table.overwrite(backups.read(backup_name), commit_metadata)
    elif required:
        raise BackupNotFoundError(f"no finished backup in {backups.folder.path}")
    return backup_name


def restore_missing_events(backups: BackupFolder, table: Table) -> DataFrame:
    """Insert events missing from the table, each from the latest completed backup containing it.
    Existing rows are never modified, so later loads are not reverted.

    Missing events are detected by ID only. Returns their `event_id` and `file_name`.
    """
    backup_rows = backups.rows().join(
        materialize_lookup(backups.finished()), "file_name", "left_semi"
    )
    latest_files = backup_rows.groupBy("event_id").agg(
        F.max("file_name").alias("file_name")
    )
    missing = materialize_lookup(
        latest_files.join(table.read(), "event_id", "left_anti")
    )
    table.upsert(backup_rows.join(missing, ["event_id", "file_name"], "left_semi"))
    return missing
