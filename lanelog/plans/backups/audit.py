"""Check backup integrity before a restore is needed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.sources.backups import BackupFolder


def audit_backups(backups: BackupFolder, events: DataFrame) -> DataFrame:
    """Return the `status`, event count and high-water `mark` of each file in the backup folder.

    Loads never delete events, so a backup smaller than an earlier one is suspect and is flagged as
    'shrunk'. `lacking_events` counts stored events missing from the backup, and `removed_events`
    counts the reverse. The unpartitioned windows process only one row per file.
    """
    file_stats = (
        backups.rows()
        .join(events.selectExpr("event_id", "true AS is_stored"), "event_id", "left")
        .groupBy("file_name")
        .agg(
            F.expr("count(1) AS events"),
            F.expr("max(creation) AS mark"),
            F.expr("count(is_stored) AS still_stored"),
        )
    )
    return (
        backups.catalogue()
        .join(file_stats, "file_name", "full")
        .fillna(0)
        .withColumn("stored_events", events.selectExpr("count(1)").scalar())
        .selectExpr(
            "*",
            "max(IF(finished AND is_backup, events, 0)) OVER (ORDER BY file_name) AS most_so_far",
            "max(IF(finished AND is_backup, file_name, NULL)) OVER () AS newest",
        )
        .selectExpr(
            "file_name",
            """CASE WHEN finished IS NULL THEN 'not_listed'
                    WHEN NOT is_backup THEN 'stray'
                    WHEN NOT finished THEN 'unfinished'
                    WHEN events = 0 THEN 'empty'
                    WHEN events < most_so_far THEN 'shrunk'
                    ELSE 'ok' END AS status""",
            "file_name <=> newest AS would_be_restored",
            "events",
            "mark",
            "stored_events - still_stored AS lacking_events",
            "events - still_stored AS removed_events",
        )
    )
