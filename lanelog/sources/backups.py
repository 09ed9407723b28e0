"""A directory of timestamped backups of the event table.

It contains two tables: `event_backups`, with the rows of each backup partitioned by `file_name`,
and the catalog `backup_files`, which records whether a backup is `finished`. A backup is marked
finished only after all its rows are written, so an interrupted one is never restored.
"""

import fnmatch
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelog import schemas
from lanelog.functions.times import stamp
from lanelog.sources.folders import Folder
from lanelog.sources.scratch import empty_dataframe

PREFIX = "events."
PARQUET_SUFFIX = ".parquet"
DUMP_SUFFIX = ".sql.gz"

_CATALOGUE = "backup_files.parquet"
_ROWS = "event_backups.parquet"


class BackupFolder:
    """Reads and writes backups named `events.<timestamp><suffix>`; other names are not backups.

    Backups imported from database dumps keep their names, which end in `DUMP_SUFFIX`. Both formats
    are recognized unless `suffix` is given.
    """

    def __init__(
        self, spark: SparkSession, path: str, suffix: str | None = None
    ) -> None:
        self.spark = spark
        self.suffixes = [suffix] if suffix else [PARQUET_SUFFIX, DUMP_SUFFIX]
        self.folder = Folder(spark, path)

    def write(self, events: DataFrame, backup_time: datetime) -> str:
        """Write a backup and return its name. An existing backup is never overwritten."""
        name = f"{PREFIX}{stamp(backup_time)}{self.suffixes[0]}"
        with Folder(self.spark, self.folder / _ROWS).publishing(
            f"file_name={name}"
        ) as temp_path:
            events.select(*schemas.EVENT_COLUMNS).write.parquet(
                temp_path, compression="zstd"
            )
        catalog_entry = self.spark.range(1, numPartitions=1).select(
            F.lit(name).alias("file_name"), F.lit(True).alias("finished")
        )
        catalog_entry.write.mode("append").parquet(self.folder / _CATALOGUE)
        return name

    def catalogue(self) -> DataFrame:
        """Return each entry's `file_name`, `finished` flag and name-based `is_backup` flag."""
        patterns = ", ".join(f"'{PREFIX}%{suffix}'" for suffix in self.suffixes)
        is_backup = F.expr(f"file_name LIKE ANY ({patterns})")
        return self._table(_CATALOGUE, schemas.BACKUP_FILE).withColumn(
            "is_backup", is_backup
        )

    def rows(self) -> DataFrame:
        """Return the event rows of all backups, each with its `file_name`."""
        return self._table(_ROWS, schemas.BACKUP_ROW)

    def finished(self) -> DataFrame:
        """Return the `file_name` of each finished backup."""
        return self.catalogue().where("finished AND is_backup").select("file_name")

    def loose_dumps(self) -> list[str]:
        """List the names of the standalone database dump files in the directory."""
        return fnmatch.filter(self.folder.names(), f"{PREFIX}*{DUMP_SUFFIX}")

    def latest(self) -> str | None:
        """Return the name of the finished backup that sorts last, or None if there is none."""
        return self.finished().agg(F.max("file_name")).first()[0]

    def read(self, name: str | None) -> DataFrame:
        """Read the event rows of one backup. The result is empty if `name` is None."""
        return (
            self.rows().where(F.col("file_name") == name).select(*schemas.EVENT_COLUMNS)
        )

    def _table(self, name: str, schema: str) -> DataFrame:
        if not self.folder.has(name):
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(self.folder / name)
