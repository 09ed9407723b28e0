"""Keyed table tests: atomic commits, time travel, compaction and bucketing."""

import shutil

import pytest
from pyspark.errors import PySparkException

from lanelog.errors import AlreadyPublishedError, TableNotFoundError
from lanelog.operators import joins
from lanelog.operators.joins import semi_join_batch
from lanelog.sources import table as tables
from lanelog.sources.table import Table
from tests.builders import event, events, make_df, stored
from tests.support import final_plan, settings

SCHEMA = "name string, size int"


@pytest.fixture
def opened(spark, tmp_path):
    """Return a factory that opens a new handle on the same table with each call."""
    return lambda dir_name="it's a table": Table(
        spark, str(tmp_path / dir_name), SCHEMA, ["name"]
    )


def rows(**sizes):
    return make_df(SCHEMA, sizes.items())


def read_sorted_rows(table: Table, version: int | None = None) -> list[tuple]:
    return sorted(table.read(version).collect())


def test_new_table_reads_as_empty_and_require_raises(opened):
    assert read_sorted_rows(opened()) == []
    with pytest.raises(TableNotFoundError):
        opened().require()


def test_plain_parquet_fails_to_open_but_can_be_adopted(opened, tmp_path):
    rows(a=1).write.parquet(str(tmp_path / "plain"))
    with pytest.raises(TableNotFoundError):
        opened("plain")
    original_files = sorted((tmp_path / "plain").iterdir())
    opened().adopt(str(tmp_path / "plain")).upsert(rows(b=2))
    assert read_sorted_rows(opened()) == [("a", 1), ("b", 2)]
    assert sorted((tmp_path / "plain").iterdir()) == original_files


def test_upserts_replace_full_rows_and_preserve_earlier_versions(opened):
    table = opened()
    table.overwrite(rows(a=1, b=2))
    snapshot = table.read()
    table.upsert(rows(b=None, c=3))
    table.upsert(rows(c=4))
    assert read_sorted_rows(opened()) == [("a", 1), ("b", None), ("c", 4)]
    assert read_sorted_rows(table, version=2) == [("a", 1), ("b", None), ("c", 3)]
    assert sorted(snapshot.collect()) == [("a", 1), ("b", 2)]


def test_failed_write_preserves_current_version(spark, opened):
    table = opened()
    table.overwrite(rows(a=1))
    failing_batch = spark.range(4).selectExpr(
        "string(id) AS name", "int(1 DIV (id - 3)) AS size"
    )
    with pytest.raises(PySparkException):
        table.upsert(failing_batch)
    assert read_sorted_rows(opened()) == [("a", 1)]
    table.upsert(rows(b=2))
    assert read_sorted_rows(opened()) == [("a", 1), ("b", 2)]


def test_stale_writer_cannot_overwrite_concurrent_commit(opened):
    writer, stale_writer = opened(), opened()
    writer.upsert(rows(a=1))
    with pytest.raises(AlreadyPublishedError):
        stale_writer.upsert(rows(b=2))
    stale_writer.refresh()
    stale_writer.upsert(rows(b=2))
    assert read_sorted_rows(opened()) == [("a", 1), ("b", 2)]


def test_upsert_is_idempotent_per_batch_id(opened):
    opened().upsert(rows(a=1), batch_id=0)
    assert opened().upsert(rows(a=9), batch_id=0).count == 0
    assert read_sorted_rows(opened()) == [("a", 1)]


@pytest.mark.parametrize(("share", "change_sets"), [(0, 0), (1000, 1)])
def test_compaction_preserves_row_versions(opened, monkeypatch, share, change_sets):
    monkeypatch.setattr(tables, "MAX_CHANGE_SETS", 2)
    monkeypatch.setattr(tables, "MAX_CHANGE_SHARE", share)
    table = opened()
    table.overwrite(rows(a=0, b=0))
    for batch_id, batch in enumerate([rows(a=0, c=0), rows(a=1), rows(a=2)]):
        table.upsert(batch, batch_id)
    assert (len(table.head.changes), table.head.last_batch) == (change_sets, 2)
    assert sorted(table.changed_keys().collect()) == [("a", 4), ("c", 2)]
    table.upsert(rows(b=5))
    assert read_sorted_rows(opened()) == [("a", 2), ("b", 5), ("c", 0)]


def test_copied_table_reads_from_new_location(opened, tmp_path):
    opened("here").overwrite(rows(a=1))
    shutil.copytree(tmp_path / "here", tmp_path / "there")
    assert all("/there/" in path for path in opened("there").read().inputFiles())


def test_bucketed_table_base_is_not_shuffled(spark, opened):
    table = opened()
    table.compact(buckets=8)
    assert table.overwrite(rows(a=1, b=2, c=3)).count == 3
    table.upsert(rows(b=5))
    assert read_sorted_rows(opened()) == [("a", 1), ("b", 5), ("c", 3)]
    assert spark.catalog.listTables() == []

    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = final_plan(semi_join_batch(opened().read(), rows(a=0, b=0), table.key))
    plan_above_base_scan = plan[: plan.index("SelectedBucketsCount")]
    assert "Exchange" not in plan_above_base_scan


@pytest.mark.parametrize("batch_is_large", [False, True])
@pytest.mark.parametrize("is_adopted", [False, True])
def test_event_table_read_does_not_shuffle_base(
    tmp_path, monkeypatch, is_adopted, batch_is_large
):
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 10 if batch_is_large else 1000)
    table = stored(tmp_path)
    base = events(event("kept"), event("replaced"))
    if is_adopted:
        base.write.parquet(f"{tmp_path}/plain")
        table.adopt(f"{tmp_path}/plain")
    else:
        table.overwrite(base)
    table.upsert(events(event("replaced", tmc="T1")))
    assert len(table.head.changes) == (0 if is_adopted and batch_is_large else 1)

    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        result = stored(tmp_path).read().select("event_id", "tmc")
        plan = final_plan(result)
    assert "Exchange" not in plan[: plan.index("FileScan")]
    assert ("Broadcast" in plan) != batch_is_large
    assert sorted(result.collect()) == [("kept", None), ("replaced", "T1")]
