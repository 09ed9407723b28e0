"""Tests that sketches stay within error bounds and models beat baselines on held-out events."""

import math
from collections import Counter, defaultdict
from statistics import mean, median

import pytest

from lanelog.learning import category
from lanelog.learning import queries as learning
from lanelog.learning.store import load_model, save_model
from lanelog.plans.reports import queries as reports
from lanelog.plans.reports import sketches
from lanelog.plans.sql_parts import FEED
from tests.builders import at, feed, make_df, record
from tests.support import collect_by_key, run_sql

parametrize_data_dirs = pytest.mark.parametrize(
    "data_dir", ["sample_data", "awkward_data"], indirect=True
)
MONTH = "CAST(date_trunc('month', fetched_at) AS DATE)"


@pytest.fixture
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_by_month(sql: str, data_dir: str) -> dict:
    values_by_month = defaultdict(list)
    for month, value in run_sql(sql, data_dir):
        values_by_month[month].append(value)
    return dict(sorted(values_by_month.items()))


@parametrize_data_dirs
def test_approx_distinct_counts_are_within_five_percent(spark, data_dir):
    ids = query_by_month(
        f"SELECT {MONTH}, id FROM feed_records WHERE id <> ''", data_dir
    )
    rows = sorted(reports.approx_distinct_events(spark, data_dir).collect())
    assert [(row.month_start, row.records) for row in rows] == [
        (m, len(ids[m])) for m in ids
    ]
    cumulative_ids = set()
    for row in rows:
        cumulative_ids |= (month_ids := set(ids[row.month_start]))
        assert row.approx_events == pytest.approx(len(month_ids), rel=0.05)
        assert row.approx_events_to_date == pytest.approx(len(cumulative_ids), rel=0.05)


def test_stored_sketches_update_incrementally(spark, tmp_path):
    table = sketches.get_sketch_table(spark, str(tmp_path))
    sketches.add_to_sketches(feed(record("a"), record("b")), table)
    sketches.add_to_sketches(
        feed(record("c"), record("a", fetched_at=at("2018-07-01"))), table
    )
    estimates = sorted(sketches.estimate_distinct_events(table.read()).collect())
    assert [row[1:] for row in estimates] == [(3, 3, 3), (1, 1, 3)]


@parametrize_data_dirs
def test_delay_percentile_rank_error_is_within_half_a_percent(spark, data_dir):
    delay_expr = "(epoch_us(fetched_at) - epoch_us(open_time)) / 1e6"
    sql = f"WITH {FEED} SELECT {MONTH}, {delay_expr} FROM feed WHERE open_time IS NOT NULL"
    delays_by_month = query_by_month(sql, data_dir)
    rows = reports.approx_feed_delay(spark, data_dir).collect()
    assert sorted(row.month_start for row in rows) == list(delays_by_month)
    for month, count, max_delay, *estimates in rows:
        delays = delays_by_month[month]
        assert (count, max_delay) == (len(delays), max(delays))
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates):
            assert estimate in delays
            assert (
                sum(value < estimate for value in delays)
                <= (quantile + 0.005) * count + 1
            )
            assert (
                sum(value <= estimate for value in delays)
                >= (quantile - 0.005) * count - 1
            )


@parametrize_data_dirs
def test_reports_all_frequent_values_and_excludes_rare_values(spark, data_dir):
    rows = run_sql(
        f"SELECT {', '.join(sketches.FREQUENT_VALUE_FIELDS)} FROM feed_records",
        data_dir,
    )
    exact = Counter(
        pair
        for row in rows
        for pair in zip(sketches.FREQUENT_VALUE_FIELDS, row)
        if pair[1]
    )
    estimates = reports.approx_frequent_values(spark, data_dir).collect()
    assert {row[:2] for row in estimates} >= {
        k for k in exact if exact[k] >= 0.005 * len(rows)
    }
    for field, value, estimate, total in estimates:
        assert total == len(rows) and exact[field, value] >= 0.003 * total
        assert abs(estimate - exact[field, value]) <= 0.002 * total + 1


def test_detects_heavy_hitter_when_cardinality_exceeds_sketch_capacity(spark):
    id_expr = "CASE WHEN id % 200 = 0 THEN 'flood' WHEN id % 400 = 1 THEN 'rare' ELSE string(id) END"
    records_df = spark.range(400_000, numPartitions=20).selectExpr(
        f"{id_expr} AS id",
        "'' AS facility",
        "string(NULL) AS event_type",
        "'' AS county",
    )
    assert sketches.estimate_frequent_values(records_df).collect() == [
        ("id", "flood", pytest.approx(2000, abs=0.002 * 400_000), 400_000)
    ]


def test_category_model_beats_majority_class_baseline(spark, sample_data):
    rows = learning.learn_event_category(spark, sample_data).collect()
    labelled = [row for row in rows if row.label]
    accuracy = mean(row.predicted_category == row.label for row in labelled)
    baseline = max(Counter(row.label for row in labelled).values()) / len(labelled)
    assert len(labelled) >= 200 and accuracy >= baseline + 0.3


def test_saved_model_is_case_insensitive_and_handles_missing_descriptions(
    spark, tmp_path
):
    examples = [("cars collided", "accident"), ("Straße paved", "construction")] * 3
    model = category.train_category_model(
        make_df("description string, label string", examples)
    )
    save_model(spark, model, {"accuracy": 1.0}, str(tmp_path))
    loaded_model, metrics = load_model(spark, str(tmp_path))

    descriptions_df = make_df(
        "description string", zip(["COLLIDED!", "STRASSE", "", None])
    )
    predictions_df = category.with_predicted_category(descriptions_df, loaded_model)
    predictions = collect_by_key(
        predictions_df, "predicted_category", key="description"
    )
    assert (predictions["COLLIDED!"], predictions["STRASSE"]) == (
        "accident",
        "construction",
    )
    assert predictions[None] == predictions[""] is not None and metrics == {
        "accuracy": 1.0
    }


def test_clearance_time_model_beats_median_baseline(spark, sample_data):
    sql = """SELECT epoch(close_time - creation) / 60 FROM stored_events
        WHERE close_time >= creation AND creation < '2018-09-01'"""
    baseline = math.log1p(median(minutes for (minutes,) in run_sql(sql, sample_data)))
    rows = learning.learn_clearance_time(spark, sample_data).dropna().collect()
    log_pairs = [
        (math.log1p(row.actual_minutes), math.log1p(row.predicted_minutes))
        for row in rows
    ]
    mae = mean(abs(actual - predicted) for actual, predicted in log_pairs)
    assert len(log_pairs) >= 200 and mae <= 0.7 * mean(
        abs(actual - baseline) for actual, _ in log_pairs
    )


def test_top_risk_quintile_captures_at_least_40_percent_of_accidents(
    spark, sample_data
):
    rows = learning.learn_segment_risk(spark, sample_data).collect()
    rows.sort(key=lambda row: (-row.expected_accidents, row.tmc))
    total = sum(row.actual_accidents for row in rows)
    assert (
        sum(row.actual_accidents for row in rows[: math.ceil(len(rows) / 5)])
        >= 0.4 * total
    )
    assert total / 2 <= sum(row.expected_accidents for row in rows) <= 2 * total


def test_models_return_valid_predictions_on_edge_case_data(spark, awkward_data):
    for query_fn in (learning.learn_clearance_time, learning.learn_segment_risk):
        predictions = [row[-1] for row in query_fn(spark, awkward_data).collect()]
        assert predictions and all(0 <= value < math.inf for value in predictions)
    classes = {
        row[-1] for row in learning.learn_event_category(spark, awkward_data).collect()
    }
    assert classes and classes <= {"accident", "construction", "other"}
