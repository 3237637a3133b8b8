"""Compare approximate aggregates with exact results and evaluate models on held-out data."""

import math
import os
import statistics
from bisect import bisect_left, bisect_right
from datetime import datetime

import pytest

from quayside.extracts import profile
from quayside.extracts.queries import approx_extract_profile, approx_split_bounds
from quayside.runs.expected_sql import RUNS
from quayside.runs.queries import approx_run_duration_quantiles, predict_run_durations
from quayside.sources.datasets import load_table
from quayside.transfers.failure_model import area_under_roc
from quayside.transfers.queries import transfer_failure_model
from tests.support.checks import assert_rows_equal

DURATION_SECONDS_SQL = (
    "(epoch_us(job_end_datetime) - epoch_us(job_start_datetime)) / 1e6"
)
SUCCESSFUL_RUNS_SQL = f"{RUNS} WHERE job_status = 'SUCCESS'"


def assert_rank(estimate, quantile, sorted_values):
    assert (
        bisect_left(sorted_values, estimate)
        <= (quantile + 0.005) * len(sorted_values) + 1
    )
    assert (
        bisect_right(sorted_values, estimate)
        >= (quantile - 0.005) * len(sorted_values) - 1
    )


def test_approx_distinct_counts_are_within_tolerance(spark, data_dir, duck):
    counts_sql = "count(*), count(DISTINCT pur_ref_no), count(DISTINCT client_code), count(DISTINCT debtor_code)"
    exact_rows = duck.sql(
        f"SELECT trns_date::varchar, {counts_sql} FROM purchase_refs WHERE trns_date IS NOT NULL GROUP BY 1 "
        f"UNION ALL SELECT 'ALL', {counts_sql} FROM purchase_refs"
    ).fetchall()
    for estimated, exact in zip(
        sorted(approx_extract_profile(spark, data_dir).collect()),
        sorted(exact_rows),
        strict=True,
    ):
        assert estimated[:2] == exact[:2]
        assert estimated[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_split_bounds_are_existing_keys_and_partition_evenly(spark, data_dir, tables):
    keys = sorted(row["pur_ref_no"] for row in tables["purchase_refs"])
    bounds = sorted(approx_split_bounds(spark, data_dir).collect())
    assert [(row.bound_no, row.total_rows) for row in bounds] == [
        (bound_no, len(keys)) for bound_no in range(1, 16)
    ]
    for bound_no, bound, _ in bounds:
        assert bound in keys
        assert_rank(bound, bound_no / 16, keys)


def test_split_bounds_preserve_64_bit_precision(spark):
    assert_rows_equal(
        profile.estimate_split_bounds(spark.range(2**62 + 1, 2**62 + 4), "id", 2),
        [(1, 2**62 + 2, 3)],
    )


def test_estimates_handle_empty_table(spark, data_dir):
    empty_df = load_table(spark, data_dir, "purchase_refs").filter("version_no IS NULL")
    assert_rows_equal(profile.estimate_split_bounds(empty_df, "pur_ref_no", 16), [])
    assert_rows_equal(
        profile.profile_distinct_counts(empty_df, "trns_date", {"refs": "pur_ref_no"}),
        [("ALL", 0, 0)],
    )


def test_duration_quantiles(spark, data_dir, duck):
    sql = f"SELECT area, list_sort(list({DURATION_SECONDS_SQL})) FROM {SUCCESSFUL_RUNS_SQL} AND {DURATION_SECONDS_SQL} >= 0 GROUP BY 1"
    durations = dict(duck.sql(sql).fetchall())
    rows = approx_run_duration_quantiles(spark, data_dir).collect()
    assert sorted(row.area for row in rows) == sorted(durations)
    for area, count, max_duration, *estimates in rows:
        assert (count, max_duration) == (len(durations[area]), durations[area][-1])
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99)):
            assert_rank(estimate, quantile, durations[area])


def test_duration_model_outperforms_median_baseline_on_held_out_runs(
    spark, data_dir, duck
):
    runs = duck.sql(
        f"SELECT {DURATION_SECONDS_SQL}, job_start_datetime < '2025-04-08' FROM {SUCCESSFUL_RUNS_SQL} AND {DURATION_SECONDS_SQL} > 0"
    ).fetchall()
    median = statistics.median(seconds for seconds, is_train in runs if is_train)
    rows = predict_run_durations(spark, data_dir).collect()
    assert sorted(row.actual_seconds for row in rows) == sorted(
        seconds for seconds, is_train in runs if not is_train
    )
    error = sum(
        abs(math.log(row.predicted_seconds / row.actual_seconds)) for row in rows
    )
    assert error <= 0.6 * sum(
        abs(math.log(median / row.actual_seconds)) for row in rows
    )


def test_failure_model_meets_auc_threshold_on_held_out_calls(spark):
    scored_df = transfer_failure_model(spark, f"{os.environ['TEST_DATA_DIR']}/sf0.01")
    rows = scored_df.collect()
    failure_scores, success_scores = (
        [row.failure_probability for row in rows if row.failed is label]
        for label in (True, False)
    )
    auc = statistics.mean(
        (pos > neg) + (pos == neg) / 2
        for pos in failure_scores
        for neg in success_scores
    )
    assert all(0 <= score <= 1 for score in failure_scores + success_scores)
    assert auc >= 0.75
    assert area_under_roc(scored_df).first()[0] == pytest.approx(auc, abs=0.001)


def test_models_return_defaults_without_training_data(spark, data_dir):
    train_cutoff = datetime(2000, 1, 1)
    assert {
        row.failure_probability
        for row in transfer_failure_model(spark, data_dir, train_cutoff).collect()
    } == {0.5}
    assert {
        row.predicted_seconds
        for row in predict_run_durations(spark, data_dir, train_cutoff).collect()
    } == {1.0}
