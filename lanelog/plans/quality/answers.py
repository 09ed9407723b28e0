"""Data quality checks for JSON API responses."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lanelog.functions.json_text import array_elements, array_records, member_types
from lanelog.functions.times import truncate_to_month
from lanelog.operators.joins import join_lookup
from lanelog.operators.normalize import get_typed_records
from lanelog.schemas import FIELDS
from lanelog.sources.list_files import IS_WELL_FORMED_RECORD, validate_list_files
from lanelog.sources.scratch import checkpointed


def audit_list_files(files: DataFrame) -> DataFrame:
    """Report each list file's validation status, record counts and the file it duplicates, if any.

    Bodies are compared by SHA-256 digest to avoid shuffling them.
    """
    hashed_files = files.selectExpr("file_id", "body", "sha2(body, 256) AS digest")
    first_file_per_digest = hashed_files.groupBy("digest").agg(
        F.expr("min(file_id) AS original")
    )
    file_stats = (
        validate_list_files(hashed_files)
        .selectExpr(
            "*", f"filter(records, record -> {IS_WELL_FORMED_RECORD}).id AS good_ids"
        )
        .selectExpr(
            "file_id",
            "digest",
            "status",
            "bigint(array_size(records)) AS records",
            "bigint(array_size(records) - array_size(good_ids)) AS bad_records",
            "bigint(array_size(array_distinct(good_ids))) AS distinct_ids",
        )
    )
    return join_lookup(
        file_stats, first_file_per_digest, ["digest"], "left"
    ).selectExpr("* EXCEPT (digest, original)", "nullif(original, file_id) AS same_as")


def detect_schema_drift(responses: DataFrame) -> DataFrame:
    """Count the history service's JSON keys and value types per month, flagging known keys.

    A null-key entry is appended to each record so the same aggregation yields monthly totals.
    """
    members_expr = f"array_append({member_types('element')}, NULL)"
    key_counts = checkpointed(
        responses.selectExpr(
            f"{truncate_to_month('window_start')} AS month_start",
            f"explode({array_elements('body', 'data')}) AS element",
        )
        .where("startswith(element, '{')")
        .selectExpr("month_start", f"inline({members_expr})")
        .groupBy("month_start", "json_key", "json_type")
        .agg(F.expr("count(1) AS records"))
    )
    monthly_totals = key_counts.where("json_key IS NULL").selectExpr(
        "month_start", "records AS month_records"
    )
    return (
        key_counts.where("json_key IS NOT NULL")
        .join(monthly_totals, "month_start")
        .selectExpr(
            *key_counts.columns,
            "records / month_records AS share",
            f"json_key IN {tuple(field.json_key for field in FIELDS)} AS known",
        )
    )


def reconcile_archive(responses: DataFrame, events: DataFrame) -> DataFrame:
    """Reconcile the history service's events with stored events by start month and state.

    The two come from different services, so the archive reveals events missing from the live feed.
    Events are grouped by their latest archived version, falling back to the stored version.
    """
    records = responses.selectExpr(f"inline({array_records('body', 'data')})")
    version_expr = "struct(open_time, creation, state)"
    archived = (
        get_typed_records(records)
        .groupBy("event_id")
        .agg(F.expr(f"max({version_expr}) AS archived"))
    )
    stored = events.selectExpr("event_id", f"{version_expr} AS stored")
    is_stale = "coalesce(stored.open_time < archived.open_time, archived.open_time IS NOT NULL)"
    return (
        archived.join(stored, "event_id", "full")
        .selectExpr("*", "coalesce(archived, stored) AS shown")
        .groupBy(
            F.expr(f"{truncate_to_month('shown.creation')} AS month_start"),
            "shown.state",
        )
        .agg(
            F.expr("count(archived) AS archived_events"),
            F.expr("count_if(stored IS NULL) AS not_stored"),
            F.expr(f"count_if(stored IS NOT NULL AND {is_stale}) AS stored_older"),
            F.expr("count_if(archived IS NULL) AS not_archived"),
        )
    )
