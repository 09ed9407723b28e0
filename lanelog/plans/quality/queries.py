"""Entry points for running data quality checks on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lanelog.functions.times import format_slashed_time
from lanelog.operators.marks import high_water_mark
from lanelog.operators.normalize import HOME_STATE, filter_by_state
from lanelog.plans.quality import answers, feed, polls, table
from lanelog.sources.dataset import Dataset
from lanelog.sources.scratch import new_scratch_path


def poll_load_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each poll's record counts and whether a strict load would have failed."""
    return feed.compute_poll_metrics(Dataset(spark, data_dir)["feed_records"])


def poll_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return polling outages with re-poll bounds in the live service's timestamp format."""
    outages = polls.find_outages(Dataset(spark, data_dir)["poll_log"])
    ranges = polls.write_repoll_ranges(
        outages, new_scratch_path(spark, "repoll-ranges")
    )
    bound_exprs = (
        f"{format_slashed_time(name)} AS repoll_{name}" for name in ("start", "end")
    )
    return ranges.selectExpr(*outages.columns, *bound_exprs)


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a monthly profile of each raw field."""
    return feed.profile_fields(Dataset(spark, data_dir)["feed_records"])


def coordinate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return records whose coordinates are incomplete, zero or out of range."""
    return feed.find_coordinate_issues(Dataset(spark, data_dir)["feed_records"])


def unmapped_event_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return event types missing from the category mapping."""
    dataset = Dataset(spark, data_dir)
    return feed.find_unmapped_types(dataset["feed_records"], dataset["type_categories"])


def missed_updates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return late-arriving records that incremental loads will miss."""
    dataset = Dataset(spark, data_dir)
    records = filter_by_state(dataset["feed_records"], HOME_STATE)
    events = dataset["stored_events"]
    return feed.find_late_updates(records, events, high_water_mark(events))


def list_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the validation status and record counts of each saved list file."""
    return answers.audit_list_files(Dataset(spark, data_dir)["list_files"])


def archive_key_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the JSON keys and value types returned by the history service per month."""
    return answers.detect_schema_drift(Dataset(spark, data_dir)["archive_responses"])


def archive_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count archived events that are missing or stale in the event table, by month and state."""
    dataset = Dataset(spark, data_dir)
    return answers.reconcile_archive(
        dataset["archive_responses"], dataset["stored_events"]
    )


def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the high-water marks from which the next load and extract resume."""
    return table.describe_high_water_marks(Dataset(spark, data_dir)["stored_events"])


def thin_month_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly event counts, with reload bounds for low-volume months."""
    return table.flag_low_volume_months(Dataset(spark, data_dir)["stored_events"])


def category_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each event type's most frequent stored category with its mapped category."""
    dataset = Dataset(spark, data_dir)
    return table.compare_category_mappings(
        dataset["stored_events"], dataset["type_categories"]
    )
