"""A data directory that stores each input table as `<name>.parquet`.

`stored_events.parquet` may be plain Parquet or the live event table that the load jobs maintain.
"""

from pyspark.sql import DataFrame, SparkSession

from lanelog import schemas
from lanelog.operators.matching import RoadMatcher
from lanelog.operators.segments import prepare_segments
from lanelog.sources.landing import stream_parquet
from lanelog.sources.scratch import new_scratch_path
from lanelog.sources.table import Table, event_table, is_table

TABLES = {
    "feed_records": schemas.FEED_RECORD,
    "stored_events": schemas.EVENT,
    "type_categories": schemas.CATEGORY_ENTRY,
    "road_segments": schemas.ROAD_SEGMENT,
    "road_revisions": schemas.ROAD_REVISION,
    "segment_markers": schemas.SEGMENT_MARKER,
    "poll_log": schemas.POLL,
    "list_files": schemas.LIST_FILE,
    "archive_responses": schemas.ARCHIVE_RESPONSE,
    "extract_lines": schemas.EXTRACT_LINE,
    "extract_requests": schemas.EXTRACT_REQUEST,
    "backup_files": schemas.BACKUP_FILE,
    "event_backups": schemas.BACKUP_ROW,
}


class Dataset:
    """Read-only access to a data directory: `Dataset(spark, data_dir)["feed_records"]`."""

    def __init__(self, spark: SparkSession, data_dir: str) -> None:
        self.spark, self.folder = spark, data_dir

    def __getitem__(self, name: str) -> DataFrame:
        if name == "stored_events" and is_table(self.spark, self.path(name)):
            return event_table(self.spark, self.path(name)).read()
        return self.spark.read.schema(TABLES[name]).parquet(self.path(name))

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream."""
        return stream_parquet(self.spark, self.path(name), TABLES[name])

    def path(self, name: str) -> str:
        """Return a table's path, which may be a single file or a directory."""
        return f"{self.folder}/{name}.parquet"

    def roads(self) -> RoadMatcher:
        """Build a `RoadMatcher` for matching events to the road segments."""
        return RoadMatcher(prepare_segments(self["road_segments"]))

    def working_table(self) -> Table:
        """Create a scratch event table from `stored_events`. Writes do not affect the source."""
        table = event_table(self.spark, new_scratch_path(self.spark, "events"))
        if not is_table(self.spark, self.path("stored_events")):
            return table.adopt(self.path("stored_events"))
        table.overwrite(self["stored_events"])
        return table
