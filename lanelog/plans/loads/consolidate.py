"""Merge all raw sources into the event table and record each event's source lineage.

The live feed, saved responses, extracts and the history service overlap, and each has records that
the others lack. Each source is read once. Records are validated individually, regardless of other
records in the same file.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame

from lanelog.functions.json_text import array_records, is_json, pushdown_barrier
from lanelog.functions.records import faults, is_well_formed
from lanelog.functions.times import to_sortable_time_text
from lanelog.operators.latest import latest_per_key
from lanelog.operators.normalize import to_event_rows, cast_feed_columns
from lanelog.operators.upsert import lookup_stored_rows
from lanelog.schemas import FEED_COLUMNS
from lanelog.sources.extracts import parse_extract_lines
from lanelog.sources.quarantine import quarantine_path, set_aside
from lanelog.sources.scratch import staged
from lanelog.sources.table import Table

# Source priority, highest first. Breaks ties between versions with the same update time.
SOURCES = ("stored", "feed", "list", "extract", "archive")

# The tables of a data folder that hold the four raw sources.
RAW_TABLES = ("feed_records", "list_files", "extract_lines", "archive_responses")

_LINEAGE_COLUMNS = ["source_no", "origin", "position"]


@dataclass(frozen=True)
class ConsolidationReport:
    """Counts of upserted events and of bodies, lines and records written to `quarantine`."""

    stored: int
    refused: int
    quarantine: str


def get_event_sources_table(events: Table) -> Table:
    """Return the lineage table for `events`.

    For each event, it holds the `source` selected in its last consolidation and the number of
    `sources` that contained it.
    """
    schema = "event_id string, source string, sources int"
    return Table(
        events.spark, events.folder / "sources", schema, events.key, bucketed=True
    )


def union_raw_sources(
    feed: DataFrame,
    list_files: DataFrame,
    extract_lines: DataFrame,
    responses: DataFrame,
) -> DataFrame:
    """Union the four raw sources, tagging each record with its source, `origin` and `position`.

    Input that cannot be parsed into records produces a row with `problem` set. `origin` is the id
    of the record, file, line or response within its source.
    """
    lines = parse_extract_lines(extract_lines).selectExpr(
        "*", "line_id AS origin", "0 AS position"
    )
    columns = ["origin", "position", "problem", *FEED_COLUMNS]
    records_by_source = {
        "feed": feed.selectExpr(
            "*", "record_no AS origin", "0 AS position", "NULL AS problem"
        ),
        "list": _explode_documents(list_files, "file_id", "list"),
        "extract": lines.selectExpr(
            "*", "IF(is_object, NULL, 'unreadable') AS problem"
        ),
        "archive": _explode_documents(responses, "response_id", "data"),
    }
    tagged_dfs = (
        df.selectExpr(f"{SOURCES.index(source)} AS source_no", *columns)
        for source, df in records_by_source.items()
    )
    return reduce(DataFrame.union, tagged_dfs)


def _explode_documents(
    documents: DataFrame, origin_col: str, array_key: str
) -> DataFrame:
    parsed = documents.selectExpr(
        "*", f"{pushdown_barrier(array_records('body', array_key))} AS records"
    )
    problem_expr = (
        f"IF(records IS NULL, IF({is_json('body')}, 'no_array', 'invalid_json'), NULL)"
    )
    return (
        parsed.where("records IS NULL OR size(records) > 0")
        .selectExpr(f"{origin_col} AS origin", f"{problem_expr} AS problem", "records")
        .selectExpr(
            "origin", "problem", "posexplode_outer(records) AS (position, record)"
        )
        .selectExpr("origin", "nvl(position, 0) AS position", "problem", "record.*")
    )


def merge_sources(
    records: DataFrame, table: Table, categories: DataFrame
) -> ConsolidationReport:
    """Upsert each event's latest version from `union_raw_sources` if newer than any stored one.

    No road segments are assigned. Lineage is written first, so a run that stops before the upsert
    can be completed by rerunning it.
    """
    quarantine = quarantine_path(table, "sources")
    stored_events = table.read()
    with staged(
        to_event_rows(_deduplicate_records(records), categories)
    ) as staged_rows:
        rejected_records = staged_rows.where("rejected IS NOT NULL").select(
            "source", *_LINEAGE_COLUMNS[1:], "rejected.*"
        )
        rejected_count = set_aside(
            rejected_records, quarantine, ["source", *_LINEAGE_COLUMNS[1:]]
        )
        incoming = staged_rows.where("rejected IS NULL").drop("tmc")
        existing = stored_events.selectExpr(
            "event_id", "tmc", "struct(open_time) AS stored"
        )
        candidates = incoming.join(
            lookup_stored_rows(incoming, existing), "event_id", "left"
        ).selectExpr("*", "stored IS NULL OR struct(open_time) > stored AS wins")
        get_event_sources_table(table).overwrite(
            _build_source_lineage(candidates, stored_events)
        )
        write_result = table.upsert(candidates.where("wins"))
    return ConsolidationReport(write_result.count, rejected_count, quarantine)


def _deduplicate_records(records: DataFrame) -> DataFrame:
    """Return each event's latest typed record with a bitmask of the sources containing the event.

    Each invalid record keeps its own row, with its full contents in `rejected`.
    """
    rejected_expr = f"""struct(nvl(problem, 'faulty_record') AS reason,
        IF(problem IS NULL, {faults()}, NULL) AS faults, {", ".join(FEED_COLUMNS)})"""
    validated = records.selectExpr(
        "*",
        f"IF({is_well_formed()}, NULL, struct({', '.join(_LINEAGE_COLUMNS)})) AS faulty_place",
    )
    latest_records = latest_per_key(
        validated,
        ["id", "faulty_place"],
        [to_sortable_time_text("last_update"), "-source_no", "origin", "position"],
        ["bit_or(shiftleft(1, source_no)) AS source_bits"],
    )
    return cast_feed_columns(
        latest_records.selectExpr(
            "*",
            f"array{SOURCES}[source_no] AS source",
            f"IF(faulty_place IS NULL, NULL, {rejected_expr}) AS rejected",
        )
    )


def _build_source_lineage(candidates: DataFrame, stored_events: DataFrame) -> DataFrame:
    candidate_lineage = candidates.selectExpr(
        "event_id",
        "IF(wins, source, 'stored') AS source",
        "bit_count(source_bits) + int(stored IS NOT NULL) AS sources",
    )
    stored_only = stored_events.join(
        candidates.select("event_id"), "event_id", "left_anti"
    )
    return candidate_lineage.union(stored_only.selectExpr("event_id", "'stored'", "1"))
