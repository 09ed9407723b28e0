"""Streaming jobs that keep event tables up to date. Each job returns the query that it started."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lanelog import schemas
from lanelog.functions.events import is_pending
from lanelog.operators.joins import anti_join_stored, semi_join_batch
from lanelog.operators.latest import VERSION_ORDER, latest_per_key
from lanelog.operators.matching import RoadMatcher
from lanelog.operators.normalize import (
    HOME_STATE,
    to_event_rows,
    filter_by_state,
    validate_and_deduplicate,
    split_valid_and_rejected,
    get_typed_records,
    with_point,
)
from lanelog.operators.upsert import (
    with_stored_segments,
    lookup_stored_rows,
    with_assignments,
)
from lanelog.sources.list_files import (
    LOAD_ORDER,
    accepted_records,
    empty_list_files,
    validate_list_files,
    rejected_files,
    stream_list_files,
)
from lanelog.sources.quarantine import quarantine_path
from lanelog.sources.scratch import staged
from lanelog.sources.table import Table
from lanelog.streaming.runner import start_upsert_stream

_RANK = "struct<fetched_at: timestamp_ntz, open_time: timestamp_ntz, record_no: bigint>"


def upsert_polls(
    records: DataFrame,
    table: Table,
    categories: DataFrame,
    state: str | None = HOME_STATE,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each event's record from the latest poll into the event table, keeping its segment.

    A narrow state table stores the rank of each event's latest record, so that a late-arriving
    poll cannot overwrite a newer one. Invalid records go to `rejected_record_table`.
    """
    rejected_table = rejected_record_table(table)
    rank_table = Table(
        table.spark, table.folder / "polls", f"event_id string, rank {_RANK}", table.key
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        validated = validate_and_deduplicate(batch, first_by=["fetched_at"])
        with staged(to_event_rows(validated, categories), table.spark) as event_rows:
            valid, rejected = split_valid_and_rejected(event_rows)
            stored_ranks = lookup_stored_rows(
                valid, rank_table.read()
            ).withColumnRenamed("rank", "known_rank")
            updates = (
                valid.selectExpr(
                    "*", "struct(fetched_at, open_time, record_no) AS rank"
                )
                .join(stored_ranks, "event_id", "left")
                .where("known_rank IS NULL OR rank > known_rank")
            )
            rejected_table.upsert(rejected, batch_id)
            table.refresh()
            table.upsert(with_stored_segments(table.read(), updates), batch_id)
            rank_table.upsert(updates, batch_id)

    return start_upsert_stream(
        filter_by_state(records, state), rank_table, write_batch, every
    )


def rejected_record_table(events: Table) -> Table:
    """Open the table of distinct records quarantined by `upsert_polls`, with their `faults`."""
    path = quarantine_path(events, "streamed")
    return Table(events.spark, path, schemas.REJECTED_RECORD, ["record_no"])


def assignment_table(spark: SparkSession, path: str) -> Table:
    """Open the table of each streamed event's segment and the time of the poll that assigned it.

    Both are null while the event is unassigned.
    """
    schema = "event_id string, tmc string, assigned_at timestamp_ntz"
    return Table(spark, path, schema, ["event_id"])


def assign_on_close(
    records: DataFrame,
    assignments: Table,
    stored: DataFrame,
    roads: RoadMatcher,
    state: str | None = HOME_STATE,
    every: str | None = None,
) -> StreamingQuery:
    """Assign each unassigned event a segment from the first poll that shows it closed near a road.

    A late record can correct an earlier poll and so invalidate an assignment. Every poll's match
    is therefore kept in a state table, from which the earliest match is recomputed for the events
    in each batch.
    """
    key = ["event_id", "fetched_at"]
    poll_matches = Table(
        assignments.spark,
        assignments.folder / "polls",
        "event_id string, fetched_at timestamp_ntz, tmc string",
        key,
    )
    first_match = "min(IF(tmc IS NULL, NULL, struct(fetched_at AS assigned_at, tmc)))"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(batch, assignments.spark) as staged_batch:
            polls = anti_join_stored(
                staged_batch, stored.where("tmc IS NOT NULL"), ["event_id"]
            )
            unassigned = polls.selectExpr("*", "string(NULL) AS tmc")
            poll_matches.upsert(
                with_assignments(unassigned, roads, is_pending()), batch_id
            )
            affected = semi_join_batch(
                poll_matches.read(), staged_batch.select("event_id").distinct()
            )
            affected = affected.groupBy("event_id").agg(
                F.expr(f"{first_match} AS first_match")
            )
            assignments.upsert(affected.select("event_id", "first_match.*"), batch_id)

    versions = with_point(get_typed_records(filter_by_state(records, state))).select(
        *key, *VERSION_ORDER, "close_time", "point_geom"
    )
    return start_upsert_stream(
        latest_per_key(versions, key, VERSION_ORDER), assignments, write_batch, every
    )


def listed_event_table(spark: SparkSession, path: str) -> Table:
    """Open the table of list file events, each with its source file, position and file count."""
    schema = (
        f"{schemas.EVENT}, file_id bigint, file_name string, position int, files bigint"
    )
    return Table(spark, path, schema, ["event_id"])


def rejected_file_table(events: Table) -> Table:
    """Open the table of files rejected by `watch_list_files`, each with the reason."""
    schema = "file_id bigint, file_name string, reason string"
    return Table(events.spark, events.folder / "refused", schema, ["file_name"])


def watch_list_files(
    files: DataFrame | str,
    table: Table,
    categories: DataFrame,
    every: str | None = None,
) -> StreamingQuery:
    """Upsert each event's record from the last file in load order. Reject invalid files entirely.

    `files` is the folder to watch, or a stream of `file_id`, `file_name` and `body`.
    """
    rejected_table = rejected_file_table(table)
    is_folder = isinstance(files, str)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if is_folder:
            batch = batch.union(empty_list_files(batch.sparkSession, files))
        with staged(validate_list_files(batch).drop("body"), table.spark) as validated:
            rejected_table.upsert(rejected_files(validated), batch_id)
            records = accepted_records(validated)
            latest = latest_per_key(
                records, table.key, LOAD_ORDER, ["count(DISTINCT file_name) AS files"]
            )
            candidates = to_event_rows(latest, categories).unionByName(
                semi_join_batch(table.read(), latest)
            )
            merged = latest_per_key(
                candidates, table.key, LOAD_ORDER, ["sum(files) AS all_files"]
            )
            table.upsert(merged.withColumn("files", F.col("all_files")), batch_id)

    stream = stream_list_files(table.spark, files) if is_folder else files
    return start_upsert_stream(stream, table, write_batch, every)


def version_table(spark: SparkSession, path: str) -> Table:
    """Open the table of distinct event versions, keyed by the SHA-256 of their typed values."""
    return Table(spark, path, f"digest binary, {schemas.TYPED_RECORD}", ["digest"])


def keep_distinct_versions(
    records: DataFrame, table: Table, every: str | None = None
) -> StreamingQuery:
    """Append each version once, however late a duplicate arrives. Only digests are looked up."""
    digest_expr = f"unhex(sha2(to_json(struct({', '.join(schemas.TYPED_COLUMNS)})), 256)) AS digest"

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        with staged(
            batch.distinct().selectExpr("*", digest_expr), table.spark
        ) as versions:
            table.upsert(anti_join_stored(versions, table.read(), table.key), batch_id)

    return start_upsert_stream(
        get_typed_records(records).select(*schemas.TYPED_COLUMNS),
        table,
        write_batch,
        every,
    )
