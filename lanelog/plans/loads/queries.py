"""Run each load on a data folder. The folder is only read; tables are written to new scratch paths."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lanelog.errors import MissingHighWaterMarkError
from lanelog.functions.events import is_pending
from lanelog.functions.times import truncate_to_month
from lanelog.operators.compare import preview_upsert
from lanelog.operators.marks import high_water_mark
from lanelog.operators.matching import RoadMatcher
from lanelog.operators.normalize import (
    HOME_STATE,
    to_event_rows,
    flatten_point,
    filter_by_state,
    get_latest_versions,
    cast_feed_columns,
)
from lanelog.operators.repair import repair_records
from lanelog.operators.upsert import find_moved_events
from lanelog.plans.backups.restore import restore_latest
from lanelog.plans.loads import feed, files
from lanelog.plans.loads.backfill import Backfill, get_month_starts, months_between
from lanelog.plans.loads.consolidate import (
    RAW_TABLES,
    union_raw_sources,
    get_event_sources_table,
    merge_sources,
)
from lanelog.plans.loads.poll import land_saved_responses
from lanelog.plans.roads.assignment import assign_pending
from lanelog.schemas import LANDED_COLUMNS, TYPED_COLUMNS
from lanelog.sources.backups import DUMP_SUFFIX, BackupFolder
from lanelog.sources.dataset import Dataset
from lanelog.sources.extracts import write_extracts
from lanelog.sources.landing import read_feed
from lanelog.sources.list_files import with_file_names
from lanelog.sources.quarantine import quarantine_records, read_quarantine
from lanelog.sources.scratch import new_scratch_path
from lanelog.sources.table import Table, event_table

LOAD_END = datetime(2019, 4, 1)
BACKFILL_MONTHS = months_between(date(2017, 10, 1), date(2018, 11, 1))
GAP_MONTHS = get_month_starts([(2018, 1), (2018, 2), (2018, 4)])


def _catch_up(
    data: Dataset, table: Table, end: datetime, roads: RoadMatcher | None
) -> None:
    """Load from the table's high-water mark. If it has none, only assign pending road segments."""
    try:
        feed.incremental_load(
            data["feed_records"], table, data["type_categories"], roads, end=end
        )
    except MissingHighWaterMarkError:
        if roads:
            assign_pending(table, roads)


def _create_backfill(
    data: Dataset, table: Table, roads: RoadMatcher | None
) -> Backfill:
    return Backfill(
        "months", data["feed_records"], table, data["type_categories"], roads
    )


def incremental_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load from the high-water mark, assign road segments and return the event table."""
    data = Dataset(spark, data_dir)
    table = data.working_table()
    _catch_up(data, table, LOAD_END, data.roads())
    return flatten_point(table.read())


def full_rebuild(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the event table from the full feed and return it."""
    data = Dataset(spark, data_dir)
    table = event_table(spark, new_scratch_path(spark, "events"))
    records = data["feed_records"]
    categories = data["type_categories"]
    feed.load_records(records, table, categories, data.roads(), rebuild=True)
    return flatten_point(table.read())


def load_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simulate a load interrupted before segment assignment, load again and return the table.

    `written_by` is the last load (1 or 2) that upserted the event, or 0 if neither did.
    """
    data = Dataset(spark, data_dir)
    table = data.working_table()
    _catch_up(data, table, datetime(2019, 1, 31, 23, 59, 59), roads=None)
    first_load_version = table.head.version

    table = event_table(spark, table.folder.path)
    _catch_up(data, table, LOAD_END, roads=None)
    last_writes = table.changed_keys().selectExpr(
        "event_id", f"IF(version <= {first_load_version}, 1, 2) AS written_by"
    )
    assign_pending(table, data.roads())
    events = table.read().select(
        "event_id", "creation", "open_time", "event_category", "tmc"
    )
    return events.join(last_writes, "event_id", "left").fillna({"written_by": 0})


def restore_and_catch_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore the latest complete backup, run an incremental load and return the event table."""
    data = Dataset(spark, data_dir)
    table = event_table(spark, new_scratch_path(spark, "events"))
    restore_latest(BackupFolder(spark, data_dir, DUMP_SUFFIX), table, required=False)
    _catch_up(data, table, LOAD_END, data.roads())
    return flatten_point(table.read())


def monthly_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill October 2017 through November 2018 and return the event table."""
    data = Dataset(spark, data_dir)
    table = data.working_table()
    _create_backfill(data, table, data.roads()).run(BACKFILL_MONTHS)
    return flatten_point(table.read())


def gap_month_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload three nearly empty months and return their event counts before and after."""
    data = Dataset(spark, data_dir)
    table = data.working_table()
    events_before = table.read().selectExpr("creation", "tmc", "false AS is_after")
    ledger = _create_backfill(data, table, data.roads()).run(GAP_MONTHS)
    monthly_counts = (
        events_before.union(
            table.read().selectExpr("creation", "tmc", "true AS is_after")
        )
        .groupBy(F.expr(f"{truncate_to_month('creation')} AS month_start"))
        .agg(
            F.expr("count_if(NOT is_after) AS events_before"),
            F.expr("count_if(is_after) AS events_after"),
            F.expr("count_if(is_after AND tmc IS NOT NULL) AS assigned_after"),
        )
    )
    load_counts = ledger.select("month_start", "records", "inserted", "replaced")
    return load_counts.join(monthly_counts, "month_start", "left").fillna(0)


def backfill_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interrupt a backfill at April 2018, resume it and return the ledger."""
    data = Dataset(spark, data_dir)
    table = data.working_table()
    _create_backfill(data, table, roads=None).run(
        BACKFILL_MONTHS, lambda month: month == date(2018, 4, 1)
    )

    reopened_table = event_table(spark, table.folder.path)
    ledger = _create_backfill(data, reopened_table, roads=None).run(BACKFILL_MONTHS)
    return ledger.select(
        "month_start", "run_no", "records", "inserted", "replaced", "table_rows"
    )


def file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the saved list files, inferring categories from stored events, and return the table."""
    data = Dataset(spark, data_dir)
    table = data.working_table()
    files.load_saved_responses(with_file_names(data["list_files"]), table)
    return flatten_point(table.read())


def load_extract_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load earlier, overlapping extracts and return the event table."""
    data = Dataset(spark, data_dir)
    table = data.working_table()
    folder = new_scratch_path(spark, "extracts")
    write_extracts(data["extract_lines"], folder)
    files.load_extracts(folder, table, data["type_categories"])
    return flatten_point(table.read())


def consolidate_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all sources and return each event's latest version with its source lineage."""
    data = Dataset(spark, data_dir)
    table = data.working_table()
    records = union_raw_sources(*(data[name] for name in RAW_TABLES))
    merge_sources(records, table, data["type_categories"])
    return flatten_point(table.read()).join(
        get_event_sources_table(table).read(), "event_id"
    )


def assign_since_last_update(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed, then assign and return segments for recently closed pending events.

    Only events closed since the table's latest update time before the load are considered.
    """
    data = Dataset(spark, data_dir)
    table = data.working_table()
    last_update = high_water_mark(table.read(), "open_time")
    feed.load_records(
        filter_by_state(data["feed_records"], HOME_STATE),
        table,
        data["type_categories"],
    )
    pending_events = (
        table.read().where(is_pending(last_update)).select("event_id", "close_time")
    )
    assigned_events = assign_pending(table, data.roads(), closed_since=last_update).rows
    return pending_events.join(
        assigned_events.select("event_id", "tmc"), "event_id", "left"
    )


def upsert_reset_on_move(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the feed and return events whose position changed, with their old and new segments."""
    data = Dataset(spark, data_dir)
    table = data.working_table()
    events_before = table.read()
    records = data["feed_records"]
    categories = data["type_categories"]
    upserted_events = feed.load_and_rematch(records, table, categories, data.roads())
    return find_moved_events(events_before, upserted_events).selectExpr(
        "event_id",
        "old_tmc",
        "tmc AS new_tmc",
        "point_geom.lon AS point_lon",
        "point_geom.lat AS point_lat",
    )


def late_update_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load only new or updated events, regardless of start time, and return the rows written."""
    data = Dataset(spark, data_dir)
    records = filter_by_state(data["feed_records"], HOME_STATE)
    categories = data["type_categories"]
    upserted_events = feed.load_late_updates(
        records, data.working_table(), categories, data.roads()
    )
    return flatten_point(upserted_events)


def upsert_change_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview how upserting the full feed would change each event (dry run)."""
    data = Dataset(spark, data_dir)
    batch = to_event_rows(
        get_latest_versions(data["feed_records"]), data["type_categories"]
    )
    return preview_upsert(data["stored_events"], batch)


def normalize_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage all well-formed feed records in the event table's schema and return them."""
    data = Dataset(spark, data_dir)
    folder = new_scratch_path(spark, "staging")
    events = feed.stage_records(data["feed_records"], data["type_categories"], folder)
    return flatten_point(events, "record_no")


def reject_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid feed records and read them back as one row per invalid field."""
    path = new_scratch_path(spark, "quarantine")
    quarantine_records(Dataset(spark, data_dir)["feed_records"], path)
    return read_quarantine(spark, path).selectExpr(
        "record_no", "inline(faults)", "id", "copies"
    )


def repair_rejected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return quarantined records recovered by safe repairs, typed and with repaired field names."""
    path = new_scratch_path(spark, "quarantine")
    quarantine_records(Dataset(spark, data_dir)["feed_records"], path)
    return cast_feed_columns(repair_records(read_quarantine(spark, path))).selectExpr(
        "record_no", "array_join(faults.field, ',') AS repaired_fields", *TYPED_COLUMNS
    )


def land_list_answers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the saved list files in a new landing folder and read back the feed records."""
    landing_path = new_scratch_path(spark, "landing")
    land_saved_responses(Dataset(spark, data_dir)["list_files"], landing_path)
    return read_feed(spark, landing_path).select(*LANDED_COLUMNS)
