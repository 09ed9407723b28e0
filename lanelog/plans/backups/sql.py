"""DuckDB reference queries for the backup jobs."""

from lanelog.plans.sql_parts import BACKUP, EVENT_COLUMNS_SQL, FLAT_EVENT_COLUMNS_SQL

BACKUP_EVENT_TABLE = f"SELECT '20190401T020000' AS backup_stamp, {FLAT_EVENT_COLUMNS_SQL} FROM stored_events"

RESTORE_LATEST_BACKUP = (
    f"WITH {BACKUP} SELECT file_name, {FLAT_EVENT_COLUMNS_SQL} FROM backup"
)

RECOVER_LOST_EVENTS = f"""
SELECT {FLAT_EVENT_COLUMNS_SQL}, CAST(NULL AS VARCHAR) AS recovered_from FROM stored_events
UNION ALL
SELECT {FLAT_EVENT_COLUMNS_SQL}, file_name
FROM event_backups JOIN backup_files USING (file_name) ANTI JOIN stored_events USING (event_id)
WHERE finished AND file_name LIKE 'events.%.sql.gz'
QUALIFY file_name = max(file_name) OVER (PARTITION BY event_id)"""

_COMPARED_COLUMNS = [name.strip() for name in EVENT_COLUMNS_SQL.split(",")[1:]]
_CHANGED_COLUMN_EXPRS = ", ".join(
    f"if(s.{c} IS DISTINCT FROM b.{c}, '{c}', NULL)" for c in _COMPARED_COLUMNS
)

BACKUP_DIFF = f"""
WITH {BACKUP}
SELECT event_id, 'added' AS change, CAST(NULL AS VARCHAR) AS changed_columns
FROM stored_events ANTI JOIN backup USING (event_id)
UNION ALL
SELECT event_id, 'removed', NULL FROM backup ANTI JOIN stored_events USING (event_id)
UNION ALL
SELECT event_id, 'changed', concat_ws(',', {_CHANGED_COLUMN_EXPRS}) AS differing
FROM stored_events s JOIN backup b USING (event_id) WHERE differing <> ''"""

BACKUP_AUDIT = """
WITH sizes AS (
    SELECT file_name, count(*) AS size, max(b.creation) AS mark, count(s.event_id) AS still_stored
    FROM event_backups b LEFT JOIN stored_events s ON b.event_id = s.event_id GROUP BY file_name),
files AS (
    SELECT *, coalesce(size, 0) AS events, file_name LIKE 'events.%.sql.gz' AS is_backup
    FROM backup_files FULL JOIN sizes USING (file_name)),
usable AS (FROM files WHERE finished AND is_backup)
SELECT file_name,
    CASE WHEN finished IS NULL THEN 'not_listed' WHEN NOT is_backup THEN 'stray'
         WHEN NOT finished THEN 'unfinished' WHEN events = 0 THEN 'empty'
         WHEN events < (SELECT max(events) FROM usable u WHERE u.file_name < f.file_name)
         THEN 'shrunk' ELSE 'ok' END AS status,
    coalesce(file_name = (SELECT max(file_name) FROM usable), false) AS would_be_restored,
    events, mark,
    (SELECT count(*) FROM stored_events) - coalesce(still_stored, 0) AS lacking_events,
    events - coalesce(still_stored, 0) AS removed_events
FROM files f"""

DATABASE_DUMP_ROUNDTRIP = f"""
SELECT {FLAT_EVENT_COLUMNS_SQL} FROM (
    SELECT * REPLACE (
        if(point_geom.lon IS NULL OR point_geom.lat IS NULL, NULL, point_geom) AS point_geom)
    FROM stored_events)"""
