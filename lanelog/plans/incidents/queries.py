"""Run the incident analyses on a data directory."""

from pyspark.sql import DataFrame, SparkSession

from lanelog.plans.incidents import relations
from lanelog.sources.dataset import Dataset


def duplicate_report_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group events that are likely duplicate reports of the same incident."""
    return relations.find_duplicate_reports(Dataset(spark, data_dir)["stored_events"])


def secondary_accident_chains(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents near an earlier, uncleared accident and trace each chain to its root."""
    return relations.find_accident_chains(Dataset(spark, data_dir)["stored_events"])


def accidents_in_work_zones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accidents that occurred on a segment with active construction."""
    return relations.find_work_zone_accidents(Dataset(spark, data_dir)["stored_events"])


def accident_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find contiguous areas with a high density of accidents."""
    return relations.find_hotspots(Dataset(spark, data_dir)["stored_events"])
