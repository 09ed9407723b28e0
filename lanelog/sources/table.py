"""A keyed Parquet table with atomic commits.

Plain Parquet has no MERGE, and rewriting a large table for every small load is wasteful. So a write
adds a new Parquet folder and then publishes a small numbered commit file that lists the folders
making up the table: a base, and the change sets written since. Readers never see a partial commit,
a failed write leaves the last commit intact, and earlier versions stay readable.

Reading never shuffles the base. The size of the change set keys is estimated on write, and they are
broadcast while small. Before they exceed the broadcast threshold, the base is bucketed by its key.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lanelog import schemas
from lanelog.errors import TableNotFoundError
from lanelog.operators.joins import is_broadcastable, size_estimate_expr
from lanelog.operators.latest import latest_per_key
from lanelog.operators.tasks import get_task_count
from lanelog.sources.buckets import read_bucketed, shuffle_buckets, write_bucketed
from lanelog.sources.folders import Folder, unique_name
from lanelog.sources.scratch import empty_dataframe, observe_metrics

MAX_CHANGE_SETS = 30
MAX_CHANGE_SHARE = 0.2
UNMEASURED = 2**62

CommitMetadata = Mapping[str, Any]


@dataclass(frozen=True)
class Commit:
    """One version of a table: its folders, last committed batch ID and writer metadata.

    `key_bytes` is the estimated size of the change set keys, and `replaced_in` is the last version
    that overwrote the whole table. `change_buckets` maps each bucketed change set to its bucket
    count.
    """

    version: int = 0
    base: str | None = None
    buckets: int = 0
    changes: Sequence[str] = ()
    change_buckets: Mapping[str, int] = field(default_factory=dict)
    key_bytes: int = UNMEASURED
    replaced_in: int = 0
    last_batch: int = -1
    note: CommitMetadata = field(default_factory=dict)


@dataclass(frozen=True)
class WriteResult:
    """The result of a write: the rows as read back, row count, folder name and key size."""

    rows: DataFrame
    count: int
    name: str = ""
    key_bytes: int = 0


class Table:
    """A handle on one version of a table, advanced by its own writes and by `refresh`.

    A table has one writer at a time. A write through a stale handle fails with
    `AlreadyPublishedError` instead of overwriting the other writer's commit. A `bucketed` table is
    bucketed on every overwrite; other tables are bucketed from their first compaction on.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        key: Sequence[str],
        bucketed: bool = False,
    ) -> None:
        self.spark = spark
        self.schema = schema
        self.key = list(key)
        self.bucketed = bucketed
        self._stored_schema = f"{schema}, version int"
        self.columns = StructType.fromDDL(schema).names
        self.folder = Folder(spark, path)
        self._commits = Folder(spark, self.folder / "commits")
        self.head = Commit()
        self.refresh()
        if not self.head.version and self.folder.holds_parquet():
            raise TableNotFoundError(
                f"{self.folder.path} is plain Parquet; import it into a new folder"
            )

    def refresh(self) -> None:
        """Load the latest version by exponential search, which relies on consecutive versions."""
        version, step = self.head.version, 1
        while step:
            if self._commits.has(f"{version + step}.json"):
                version, step = version + step, step * 2
            else:
                step //= 2
        self.head = self._commit_at(version)

    def require(self) -> "Table":
        """Raise if the table has no commits, so that a mistyped path is not treated as empty."""
        if not self.head.version:
            raise TableNotFoundError(f"there is no table at {self.folder.path}")
        return self

    def read(self, version: int | None = None) -> DataFrame:
        """Return a snapshot of the current or an earlier version, unaffected by later writes."""
        commit = self.head if version is None else self._commit_at(version)
        return self._rows(commit).drop("version")

    def changed_keys(self) -> DataFrame:
        """Return the keys upserted since the last overwrite, each with its latest `version`."""
        key_versions = self._rows(self.head).select(*self.key, "version")
        return key_versions.where(F.col("version") > self.head.replaced_in)

    def notes(self, metadata_schema: str) -> DataFrame:
        """Return each commit's metadata since the last overwrite, read with `metadata_schema`."""
        if not self.head.version:
            return empty_dataframe(self.spark, metadata_schema)
        reader = self.spark.read.schema(f"version int, note struct<{metadata_schema}>")
        commits = reader.json(self._commits.path)
        return commits.where(F.col("version") >= self.head.replaced_in).select("note.*")

    def adopt(self, parquet_path: str) -> "Table":
        """Register existing Parquet data as the table's content, never copying or modifying it."""
        self._replace(Folder(self.spark, parquet_path).path, buckets=0)
        return self

    def overwrite(
        self, rows: DataFrame, note: CommitMetadata | None = None
    ) -> WriteResult:
        """Replace the table's content with `rows`."""
        buckets = self._usual_buckets() if self.bucketed else self.head.buckets
        written = self._write(self._dealt(self._stamped(rows), buckets), buckets)
        self._replace(written.name, buckets, note)
        return written

    def holds_batch(self, batch_id: int) -> bool:
        """Return whether the stream writing to this table has already committed the batch."""
        return batch_id <= self.head.last_batch

    def upsert(
        self,
        rows: DataFrame,
        batch_id: int | None = None,
        note: CommitMetadata | None = None,
        bucketed: bool = False,
    ) -> WriteResult:
        """Upsert `rows`, which must be unique by key, replacing all columns of matching rows.

        A stream passes its `batch_id`; an already committed batch is skipped. Set `bucketed` for
        large inputs that were just shuffled by key, so that neither reads nor the next compaction
        shuffle them again.
        """
        if batch_id is not None and self.holds_batch(batch_id):
            return WriteResult(self._scan([], self.schema), 0)
        buckets = shuffle_buckets(self.spark) if bucketed else 0
        written = self._write(self._stamped(rows), buckets)
        new_change_buckets = (
            {written.name: buckets} if buckets and written.count else {}
        )
        self._publish(
            note,
            changes=(
                [*self.head.changes, written.name]
                if written.count
                else self.head.changes
            ),
            change_buckets={**self.head.change_buckets, **new_change_buckets},
            key_bytes=self.head.key_bytes + written.key_bytes,
            last_batch=self.head.last_batch if batch_id is None else batch_id,
        )
        self.tidy()
        return replace(
            written, rows=self._own_rows(written.name, buckets).drop("version")
        )

    def write_steps(self, rows: DataFrame) -> WriteResult:
        """Write several upserts in one job, numbered from 0 in `step`, without committing any."""
        version_expr = f"{self.head.version + 1} + step AS version"
        return self._write(
            rows.selectExpr(*self.columns, version_expr, "step"), folders=["step"]
        )

    def publish_step(
        self, written: WriteResult, step: int, note: CommitMetadata
    ) -> None:
        """Commit one upsert written by `write_steps`. Call it for each step in order."""
        name = f"{written.name}/step={step}"
        new_changes = [name] if self.folder.has(name) else []
        key_bytes = self.head.key_bytes + (0 if step else written.key_bytes)
        self._publish(
            note, changes=[*self.head.changes, *new_changes], key_bytes=key_bytes
        )

    def add_note(self, note: CommitMetadata) -> None:
        """Commit metadata without changing the table's rows."""
        self._publish(note)

    def compact(self, buckets: int | None = None) -> None:
        """Rewrite the table as one folder, so that reading it needs no join.

        `buckets` sets the bucket count from now on; about one per gigabyte works well. An
        unbucketed table defaults to the session's number of shuffle partitions.
        """
        buckets = self._usual_buckets() if buckets is None else buckets
        if self.head.changes or buckets != self.head.buckets:
            written = self._write(self._rows(self.head, buckets), buckets)
            self._publish(base=written.name, buckets=buckets, changes=(), key_bytes=0)

    def tidy(self) -> None:
        """Merge change sets when there are too many. Compact them into the base only if they are
        also large, or would make every read shuffle an unbucketed base. Rows keep their versions.
        """
        head = self.head
        if (
            head.base
            and head.changes
            and not (head.buckets or is_broadcastable(head.key_bytes))
        ):
            self.compact()
        elif len(head.changes) > MAX_CHANGE_SETS:
            changed_bytes = sum(self._size(name) for name in head.changes)
            if not head.base or changed_bytes > MAX_CHANGE_SHARE * self._size(
                head.base
            ):
                self.compact()
            else:
                merged = self._write(self._changed_rows(head))
                self._publish(changes=[merged.name], key_bytes=merged.key_bytes)

    def _rows(self, commit: Commit, buckets: int = 0) -> DataFrame:
        """Return a commit's rows, each with the `version` that wrote it (null if from `adopt`).

        If `buckets` is set, partition them for writing that many buckets, with at most one shuffle.
        """
        if not commit.base:
            base = self._scan([], self._stored_schema)
        elif self._is_own(commit.base):
            base = self._own_rows(commit.base, commit.buckets)
        else:
            base = self._scan([commit.base], self.schema).selectExpr(
                "*", "int(NULL) AS version"
            )
        if not commit.changes:
            return self._dealt(base, buckets)
        changed_keys = self._change_sets(commit).select(*self.key)
        if is_broadcastable(commit.key_bytes):
            unchanged = self._dealt(
                base.join(F.broadcast(changed_keys), self.key, "left_anti"), buckets
            )
        else:
            unchanged = self._dealt(base, buckets).join(
                self._dealt(changed_keys, buckets), self.key, "left_anti"
            )
        changed = self._dealt(self._changed_rows(commit), buckets)
        return unchanged.select(*base.columns).unionByName(changed)

    def _changed_rows(self, commit: Commit) -> DataFrame:
        rows = self._change_sets(commit)
        return (
            latest_per_key(rows, self.key, ["version"])
            if len(commit.changes) > 1
            else rows
        )

    def _change_sets(self, commit: Commit) -> DataFrame:
        first, *rest = commit.changes
        if rest:
            return self._scan(commit.changes, self._stored_schema)
        return self._own_rows(first, commit.change_buckets.get(first, 0))

    def _own_rows(self, name: str, buckets: int) -> DataFrame:
        if not buckets:
            return self._scan([name], self._stored_schema)
        return read_bucketed(
            self.spark, self.folder / name, self._stored_schema, self.key, buckets
        )

    def _dealt(self, rows: DataFrame, buckets: int) -> DataFrame:
        """Repartition `rows` by key if `buckets` is set. Spark skips the shuffle if redundant."""
        return rows.repartition(buckets, *self.key) if buckets else rows

    def _usual_buckets(self) -> int:
        return self.head.buckets or get_task_count(self.spark)

    def _stamped(self, rows: DataFrame) -> DataFrame:
        return rows.selectExpr(*self.columns, f"{self.head.version + 1} AS version")

    def _write(
        self, rows: DataFrame, buckets: int = 0, folders: Sequence[str] = ()
    ) -> WriteResult:
        name = f"data/{unique_name('rows')}"
        observed, get_metrics = observe_metrics(
            rows, "count(1) AS rows", size_estimate_expr(self.key)
        )
        if buckets:
            write_bucketed(observed, self.folder / name, self.key, buckets)
        else:
            observed.write.partitionBy(*folders).parquet(self.folder / name)
        return WriteResult(
            self._scan([name], self.schema),
            get_metrics()["rows"],
            name,
            get_metrics()["bytes"],
        )

    def _replace(
        self, base: str, buckets: int, note: CommitMetadata | None = None
    ) -> None:
        base_fields = {
            "base": base,
            "buckets": buckets,
            "replaced_in": self.head.version + 1,
        }
        self._publish(note, changes=(), key_bytes=0, **base_fields)

    def _publish(self, note: CommitMetadata | None = None, **changed: Any) -> None:
        commit = replace(
            self.head, version=self.head.version + 1, note=note or {}, **changed
        )
        active_buckets = {
            name: n
            for name, n in commit.change_buckets.items()
            if name in commit.changes
        }
        commit = replace(commit, change_buckets=active_buckets)
        self._commits.publish_text(f"{commit.version}.json", json.dumps(asdict(commit)))
        self.head = commit

    def _commit_at(self, version: int) -> Commit:
        if version == 0:
            return Commit(key_bytes=0)
        return Commit(**json.loads(self._commits.read_text(f"{version}.json")))

    def _scan(self, names: Sequence[str], schema: str) -> DataFrame:
        if not names:
            return empty_dataframe(self.spark, schema)
        return self.spark.read.schema(schema).parquet(*map(self._resolve, names))

    def _size(self, name: str) -> int:
        return Folder(self.spark, self._resolve(name)).size()

    def _resolve(self, name: str) -> str:
        """Return a folder's full path. Managed folders are relative so the table can be moved."""
        return self.folder / name if self._is_own(name) else name

    @staticmethod
    def _is_own(name: str) -> bool:
        return name.startswith("data/")


def is_table(spark: SparkSession, path: str) -> bool:
    """Return whether `path` contains a `Table`, rather than plain Parquet or nothing."""
    folder = Folder(spark, path)
    return not folder.is_file() and folder.has("commits/1.json")


def event_table(spark: SparkSession, path: str) -> Table:
    """Open the event table at `path`, with one row per event. It is empty until first written."""
    return Table(spark, path, schemas.EVENT, ["event_id"], bucketed=True)


def road_table(spark: SparkSession, path: str) -> Table:
    """Open the table of road segments prepared for matching. Each version is one map edition."""
    return Table(spark, path, schemas.PREPARED_SEGMENT, ["segment_id"])
