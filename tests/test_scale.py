"""Scalability tests: skew handling, scan pruning and staging in a shared checkpoint directory."""

import re
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from lanelog.errors import LanelogError
from lanelog.functions.events import is_pending
from lanelog.operators import joins
from lanelog.operators.categories import with_mapped_category
from lanelog.operators.matching import RoadMatcher
from lanelog.operators.normalize import validate_and_deduplicate, filter_by_load_range
from lanelog.operators.tasks import spread
from lanelog.operators.upsert import Merge
from lanelog.plans.loads.feed import load_and_rematch, load_late_updates, load_records
from lanelog.sources.dataset import Dataset
from lanelog.sources.scratch import get_checkpoint_dir, staged
from tests.builders import (
    at,
    category_map,
    closed_at,
    event,
    events,
    feed,
    pending,
    record,
    stored,
    two_road_matcher,
)
from tests.support import collect_by_key, final_plan, settings

# Make Spark plan a few thousand rows the way it would plan billions.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
    "spark.sql.shuffle.partitions": "64",
}

NAMES = [f"E{i}" for i in range(20)]


@pytest.fixture
def large_load(spark, tmp_path, monkeypatch, capsys):
    """Yield a table of `NAMES` whose keys exceed the broadcast limit, and a function that counts
    the shuffles of full event rows in the writes so far."""
    events(*(pending(name, -74, 42, tmc="OLD") for name in NAMES)).write.parquet(
        f"{tmp_path}/old"
    )
    monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 500)
    df_class = type(spark.range(0))
    original_write = df_class.write.fget

    def write_with_explain(df):
        df.explain("formatted")
        return original_write(df)

    def count_shuffles() -> int:
        return len(
            re.findall(r"\) Exchange\nInput .*\bdescription#", capsys.readouterr().out)
        )

    monkeypatch.setattr(df_class, "write", property(write_with_explain))
    with settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        yield stored(tmp_path).adopt(f"{tmp_path}/old"), count_shuffles


@pytest.mark.parametrize("how", ["inner", "left"])
def test_skewed_join_key_is_split_between_aggregations(spark, how):
    df = spark.range(90_000, numPartitions=8).selectExpr(
        "id", "IF(id % 3 = 0, NULL, id) AS key"
    )
    with settings(LARGE_SCALE_SETTINGS):
        joined = joins.join_lookup(df, df.groupBy("key").count(), ["key"], how)
        totals = joined.groupBy("key").agg(
            F.max("count").alias("size"), F.max("id").alias("last")
        )
        skewed_keys = totals.where("size > 1")
        assert "SortMergeJoin(skew=true)" in final_plan(skewed_keys)
        assert skewed_keys.collect() == [(None, 30_000, 89_997)]


def test_spread_prevents_coalescing_of_small_partitions(spark):
    distinct_keys = spark.range(100).selectExpr("id % 50 AS key").distinct()
    assert spread(distinct_keys, ["key"]).rdd.getNumPartitions() >= 8


def test_load_scans_feed_once_and_partially_aggregates_before_shuffle(
    spark, sample_data
):
    plan = final_plan(
        validate_and_deduplicate(Dataset(spark, sample_data)["feed_records"])
    )
    assert (plan.count("FileScan"), plan.count("Exchange")) == (1, 1)
    assert "partial_max_by" in plan[plan.index("Exchange") :]


def test_load_skips_wide_table_columns_unless_rewriting_rows(tmp_path):
    table = stored(
        tmp_path, pending("off the map", -75, 42), event("updated", tmc="T1")
    )
    batch = events(event("updated")).selectExpr("*", "0 AS step")
    changes = Merge.of(table.read(), batch, key_bytes=100).changes(two_road_matcher())
    assert "FileScan" not in final_plan(changes)
    assert collect_by_key(changes, "tmc") == {"updated": "T1"}


def test_load_scans_table_once_and_skips_road_segments_if_nothing_is_pending(
    spark, tmp_path
):
    table = stored(tmp_path, event("updated", tmc="T1"), event("latest", "2018-07-01"))
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    failing_matcher = RoadMatcher(
        two_road_matcher().segments.where("assert_true(tmc = '') IS NULL")
    )
    batch = events(event("updated"), event("new")).selectExpr("*", "0 AS step")
    merge = Merge.of(
        table.read().mapInArrow(count_rows, table.schema), batch, key_bytes=100
    )
    assert collect_by_key(merge.changes(failing_matcher), "tmc") == {
        "updated": "T1",
        "new": None,
    }
    assert (rows_read.value, merge.table_rows, merge.mark) == (
        2,
        2,
        "2018-07-01 00:00:00",
    )


@pytest.mark.parametrize("load", [load_late_updates, load_records])
def test_large_loads_shuffle_full_rows_only_for_initial_bucketing(
    large_load, tmp_path, load
):
    table, count_shuffles = large_load
    for hour in (10, 11, 12):
        update = {"last_update": f"2018/06/01 {hour}:05:00", **closed_at(-73, 42)}
        records = feed(
            *(record(name, **update) for name in [*NAMES[1:], f"new at {hour}"])
        )
        load(records, table, category_map(), two_road_matcher())
    assert count_shuffles() == 1
    last_update = at("2018-06-01 12:05")
    assert collect_by_key(stored(tmp_path).read(), "open_time", "tmc") == {
        "E0": (None, "OLD"),
        **dict.fromkeys(NAMES[1:], (last_update, "OLD")),
        **{
            f"new at {hour}": (last_update.replace(hour=hour), "EAST")
            for hour in (10, 11, 12)
        },
    }


def test_rematching_many_moved_events_does_not_shuffle_full_rows(large_load):
    table, count_shuffles = large_load
    moved = (
        record(name, **closed_at(-73, 42 + i / 1e4)) for i, name in enumerate(NAMES[1:])
    )
    records = feed(
        *moved, record("E0", **closed_at(-74, 42)), record("new", **closed_at(-73, 42))
    )
    written = load_and_rematch(records, table, category_map(), two_road_matcher())
    assert count_shuffles() == 1
    expected = {"E0": "OLD", **dict.fromkeys(NAMES[1:], "EAST"), "new": None}
    assert (
        collect_by_key(written, "tmc")
        == collect_by_key(table.read(), "tmc")
        == expected
    )


def test_load_range_is_pushed_down_to_unpartitioned_feed_scan(spark, sample_data):
    records = Dataset(spark, sample_data)["feed_records"]
    with settings({"spark.sql.maxMetadataStringLength": "2000"}):
        plan = final_plan(
            filter_by_load_range(records, at("2018-06-01"), at("2018-06-02"))
        )
    assert "GreaterThanOrEqual(start_date_time,2018/06/01 00:00:00)" in plan


def test_category_map_is_broadcast_only_within_size_limit(monkeypatch):
    with settings(LARGE_SCALE_SETTINGS):
        assert "Broadcast" in final_plan(
            with_mapped_category(feed(record("E1")), category_map())
        )
        monkeypatch.setattr(joins, "BROADCAST_LIMIT_BYTES", 100)
        shuffled = with_mapped_category(feed(record("E1")), category_map())
        assert "Broadcast" not in final_plan(shuffled)
        assert shuffled.first().event_category == "accident"


def test_matching_reads_only_pending_points_and_never_leaves_the_jvm(
    spark, sample_data
):
    data = Dataset(spark, sample_data)
    with settings({"spark.sql.maxMetadataStringLength": "1000"}):
        plan = final_plan(data.roads().candidates(data["stored_events"], is_pending()))
    assert not re.search("NestedLoop|Cartesian|Python|Arrow|description", plan)
    assert "IsNull(tmc)" in plan
    geometry_plan = plan[plan.index("Window") : plan.index("BroadcastHashJoin [level")]
    assert "Exchange" not in geometry_plan


def test_staged_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with staged(spark.range(1)) as df:
        path = Path(df.inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.parent.exists()


def test_checkpoint_dir_is_required_on_a_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(LanelogError, match="spark.checkpoint.dir"):
        get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
