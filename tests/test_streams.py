"""Test that streaming output is independent of batching, input order, duplicates and restarts."""

import os
from pathlib import Path
from random import Random

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from lanelog.operators.normalize import (
    get_invalid_records,
    flatten_point,
    filter_by_state,
)
from lanelog.sources.dataset import Dataset
from lanelog.sources.landing import stream_feed
from lanelog.sources.table import Table
from lanelog.streaming import loads, monitors, sql
from tests.support import assert_matches_sql, collect_by_key, run_sql

# The last input file gets an old modification time to simulate a restored file.
OLD_TIMESTAMP = 1_500_000_000


class Replay:
    """Replay edge-case data in three shuffled, overlapping batches, restarting the job for each.

    The second batch fails once, just before or just after it commits to the target table.
    """

    def __init__(
        self, data: Dataset, base_dir: Path, monkeypatch: pytest.MonkeyPatch
    ) -> None:
        self.data, self.monkeypatch = data, monkeypatch
        self.landing = base_dir / "landing"
        self.output = str(base_dir / "output")
        self.landing.mkdir()

    def run(self, job, table: Table, *inputs, crash_after_commit: bool = True) -> None:
        for batch_index in range(3):
            stream = self.land(batch_index)
            if batch_index == 1:
                with self.monkeypatch.context() as patch, pytest.raises(
                    StreamingQueryException
                ):
                    patch.setattr(
                        table, "upsert", self.crashing(table.upsert, crash_after_commit)
                    )
                    job(stream, table, *inputs).awaitTermination()
            job(stream, table, *inputs).awaitTermination()

    def land(self, batch_index: int):
        records = pq.read_table(self.data.path("feed_records"))
        indices = Random(1).sample(range(len(records)), len(records))
        path = self.landing / f"{batch_index}.parquet"
        pq.write_table(records.take(indices[batch_index::3] + indices[:50]), path)
        if batch_index == 2:
            os.utime(path, (OLD_TIMESTAMP, OLD_TIMESTAMP))
        return stream_feed(self.data.spark, str(self.landing))

    @staticmethod
    def crashing(upsert, after_commit: bool):
        def failing_upsert(*args):
            if after_commit:
                upsert(*args)
            raise OSError("made-up crash")

        return failing_upsert


class FileReplay(Replay):
    def land(self, batch_index: int):
        for file in pq.read_table(self.data.path("list_files")).to_pylist()[
            batch_index::3
        ]:
            (self.landing / f"{file['file_id']}.json").write_text(file["body"])
        (self.landing / f"empty {batch_index}.json").touch()
        return str(self.landing)


@pytest.fixture
def data(spark, awkward_data) -> Dataset:
    return Dataset(spark, awkward_data)


@pytest.fixture
def replay(data, tmp_path, monkeypatch) -> Replay:
    return Replay(data, tmp_path, monkeypatch)


def test_upserted_polls(spark, data, replay):
    table = data.working_table()
    replay.run(loads.upsert_polls, table, data["type_categories"])
    assert_matches_sql(flatten_point(table.read()), sql.STREAM_UPSERT, data.folder)

    invalid = get_invalid_records(
        filter_by_state(spark.read.parquet(str(replay.landing)), "NY")
    )
    error_counts = collect_by_key(
        loads.rejected_record_table(table).read(), "size(faults)", key="record_no"
    )
    assert (
        set(error_counts) == {row.record_no for row in invalid.collect()}
        and min(error_counts.values()) > 0
    )


def test_assignments(spark, data, replay):
    table = loads.assignment_table(spark, replay.output)
    inputs = data["stored_events"], data.roads()
    replay.run(loads.assign_on_close, table, *inputs, crash_after_commit=False)
    assigned = table.read().where("tmc IS NOT NULL")
    assert_matches_sql(assigned, sql.STREAM_ASSIGN_SEGMENTS, data.folder)


def test_watched_list_files(spark, data, tmp_path, monkeypatch):
    replay = FileReplay(data, tmp_path, monkeypatch)
    table = loads.listed_event_table(spark, replay.output)
    replay.run(loads.watch_list_files, table, data["type_categories"])
    columns = [
        name for name, *_ in run_sql(f"DESCRIBE {sql.STREAM_LIST_FILES}", data.folder)
    ]
    assert_matches_sql(table.read().select(columns), sql.STREAM_LIST_FILES, data.folder)
    reasons = collect_by_key(
        loads.rejected_file_table(table).read(), "reason", key="file_name"
    )
    assert set(reasons.values()) == {"invalid_json", "no_list", "bad_records"}
    assert [reasons[f"empty {batch_index}.json"] for batch_index in range(3)] == [
        "invalid_json"
    ] * 3


def test_distinct_versions(spark, data, replay):
    table = loads.version_table(spark, replay.output)
    query = sql.STREAM_DISTINCT_VERSIONS
    replay.run(loads.keep_distinct_versions, table)
    columns = [name for name, *_ in run_sql(f"DESCRIBE {query}", data.folder)]
    assert_matches_sql(table.read().select(columns), query, data.folder)
    physical_rows = spark.read.parquet(*table.read().inputFiles())
    assert physical_rows.count() == table.read().count()


@pytest.mark.parametrize("after_commit", [False, True])
def test_hourly_counts(spark, data, replay, after_commit):
    table = monitors.hourly_count_table(spark, replay.output)
    categories = data["type_categories"]
    replay.run(
        monitors.count_hourly, table, categories, crash_after_commit=after_commit
    )
    assert_matches_sql(table.read(), sql.STREAM_HOURLY_COUNTS, data.folder)


def test_lifecycle(spark, data, replay):
    table = monitors.lifecycle_table(spark, replay.output)
    replay.run(monitors.track_lifecycle, table)
    assert_matches_sql(table.read(), sql.STREAM_EVENT_LIFECYCLE, data.folder)


def test_episodes(spark, data, replay):
    slots = monitors.accident_slot_table(spark, replay.output)
    replay.run(monitors.collect_accident_reports, slots, data["type_categories"])
    assert_matches_sql(
        monitors.sessionize_reports(slots.read()),
        sql.STREAM_FACILITY_EPISODES,
        data.folder,
    )


def test_work_zone_alerts(spark, data, replay):
    alerts = monitors.alert_table(spark, replay.output)
    replay.run(monitors.alert_on_work_zones, alerts, data["type_categories"])
    assert_matches_sql(alerts.read(), sql.STREAM_WORK_ZONE_ALERTS, data.folder)
    physical_rows = spark.read.parquet(*alerts.read().inputFiles())
    assert physical_rows.count() == alerts.read().count() > 0
