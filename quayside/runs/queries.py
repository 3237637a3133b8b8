"""Run log maintenance and reporting queries over the run summaries in a data directory."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.cluster import pin
from quayside.functions.dates import timestamp_ntz_literal
from quayside.publishing.remote import parse_listing
from quayside.runs import duration_model, reports
from quayside.runs.log import RunLog, filter_runs
from quayside.runs.reports import END, START
from quayside.schedule.period import BUSINESS_DATE, CUTOFF, PERIOD
from quayside.schedule.queries import load_calendar
from quayside.sources.datasets import load_table
from quayside.workspace import Workspace


def _load_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "job_runs")


def run_log_append(
    spark: SparkSession, data_dir: str, split_date: date = BUSINESS_DATE
) -> DataFrame:
    """Create the run log, append the summaries in two batches split at ``split_date``, and read it back."""
    workspace = Workspace(spark)
    runs = _load_runs(spark, data_dir)
    log = RunLog(workspace, workspace.path("run_log"))
    is_before_split = F.col("pos_dt") < split_date.isoformat()
    log.append(runs.filter(is_before_split))
    log.append(runs.filter(~is_before_split | is_before_split.isNull()))
    return log.load()


def run_log_latest(
    spark: SparkSession,
    data_dir: str,
    dates: Collection[str] | None = None,
    jobs: Collection[str] | None = None,
) -> DataFrame:
    """Return the current status per job and business date, optionally filtered by ``dates`` and ``jobs``."""
    return reports.get_current_status(
        filter_runs(_load_runs(spark, data_dir), dates, jobs)
    )


def run_daily_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize runs, failures, volume and the most frequent error per area and business date."""
    return reports.summarize_daily_health(_load_runs(spark, data_dir))


def run_failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each streak of failed runs and its time to recovery."""
    return reports.find_failure_streaks(_load_runs(spark, data_dir))


def run_overlaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find jobs with concurrent runs for a business date, which may have interfered with each other's files."""
    return reports.find_overlapping_runs(_load_runs(spark, data_dir))


def find_unpublished_run_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find extract files reported by successful runs but missing from the remote listing."""
    return reports.find_unpublished_files(
        _load_runs(spark, data_dir),
        parse_listing(load_table(spark, data_dir, "cloud_listing")),
    )


def find_missed_runs(
    spark: SparkSession, data_dir: str, days: list[date] = PERIOD
) -> DataFrame:
    """Find the business days on which a cataloged job has no successful run and needs a backfill."""
    due_days = load_calendar(spark, data_dir).business_days(days)
    return reports.missed_runs(
        load_table(spark, data_dir, "job_configs"),
        _load_runs(spark, data_dir),
        due_days,
    )


def find_extract_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag extracts that are far smaller or larger than the job's recent baseline."""
    return reports.find_volume_anomalies(_load_runs(spark, data_dir))


def approx_run_duration_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 run durations per area."""
    return reports.estimate_duration_quantiles(_load_runs(spark, data_dir))


def predict_run_durations(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train on successful runs that started before ``cutoff`` and predict the durations of later ones."""
    workspace = Workspace(spark)
    successful_runs = (
        _load_runs(spark, data_dir)
        .filter(reports.succeeded() & (F.col(END) > F.col(START)))
        .distinct()
    )
    features = pin(duration_model.extract_run_features(successful_runs))
    is_training = F.col(START) < timestamp_ntz_literal(cutoff)
    predictions = duration_model.forecast(
        workspace,
        features.filter(is_training),
        features.filter(~is_training),
        workspace.path("model"),
    )
    return predictions.select(
        "job_nm", "pos_dt", START, "actual_seconds", "predicted_seconds"
    )
