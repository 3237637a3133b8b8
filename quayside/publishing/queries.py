"""Publishing jobs and remote reconciliation queries over the catalog and landed files in a data folder."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.inbound.landing import restore_landing
from quayside.publishing import intake, remote, selection
from quayside.publishing.deliveries import CatalogRun
from quayside.publishing.publish import Publisher, PublishRules
from quayside.runs.log import RunLog
from quayside.schedule.period import BUSINESS_DATE, PERIOD
from quayside.sources.datasets import load_table
from quayside.workspace import Workspace


def _load_remote_names(spark: SparkSession, data_dir: str) -> DataFrame:
    return remote.parse_listing(load_table(spark, data_dir, "cloud_listing"))


def _run_staged_intake(
    spark: SparkSession, data_dir: str, job_filter: Column, pos_dt: date | str
) -> DataFrame:
    workspace = Workspace(spark)
    jobs = load_table(spark, data_dir, "job_configs").filter(job_filter)
    files = restore_landing(workspace, data_dir).files()
    return intake.StagedIntake(
        workspace, workspace.path("staging"), workspace.path("target")
    ).run(jobs, files, pos_dt)


def _load_file_sizes(spark: SparkSession, data_dir: str) -> DataFrame:
    inbound_files = load_table(spark, data_dir, "inbound_files")
    return inbound_files.selectExpr(
        "file_path", "CAST(length(file_bytes) AS bigint) AS size_bytes"
    )


def _rules(spark: SparkSession, data_dir: str, dates: list[date]) -> DataFrame:
    return selection.build_dated_rules(
        load_table(spark, data_dir, "job_configs"), dates
    ).drop("area_nm", "job_seq")


def dated_file_select(
    spark: SparkSession, data_dir: str, dates: list[date] = PERIOD
) -> DataFrame:
    """Find the landed files that match each job's dated pattern on each business date."""
    selected = selection.select_files(
        _load_file_sizes(spark, data_dir), _rules(spark, data_dir, dates)
    )
    return selected.select("job_nm", "pos_dt", "file_name", "size_bytes")


def unclaimed_files(
    spark: SparkSession, data_dir: str, dates: list[date] = PERIOD
) -> DataFrame:
    """Find landed files that match no job's pattern on any business date and are skipped by all dated runs."""
    patterns = _rules(spark, data_dir, dates).select("source_dir", "pattern").distinct()
    return selection.find_unmatched_files(
        load_table(spark, data_dir, "inbound_files").drop("file_bytes"), patterns
    )


def file_publish(
    spark: SparkSession,
    data_dir: str,
    pos_dt: date = BUSINESS_DATE,
    rules: PublishRules = PublishRules(),
) -> DataFrame:
    """Publish each job's files for a business date to its own target folder, rejecting empty transfers by default."""
    workspace = Workspace(spark)
    jobs = selection.build_dated_rules(
        load_table(spark, data_dir, "job_configs"), [pos_dt]
    )
    files = restore_landing(workspace, data_dir).files()
    run_log = RunLog(workspace, workspace.path("run_log"))
    return (
        Publisher(workspace, workspace.path("target"), run_log, rules)
        .run(jobs, files)
        .drop("pos_dt")
    )


def catalog_landing_run(
    spark: SparkSession, data_dir: str, pos_dt: date = BUSINESS_DATE
) -> DataFrame:
    """Select, unpack, decrypt and publish each file job's delivery for a business date, all-or-nothing per job."""
    workspace = Workspace(spark)
    jobs = selection.build_dated_rules(
        load_table(spark, data_dir, "job_configs"), [pos_dt]
    )
    files = restore_landing(workspace, data_dir).files()
    sender_keys = load_table(spark, data_dir, "sender_keys")
    staging, target, log_dir = map(workspace.path, ("staging", "target", "run_log"))
    return (
        CatalogRun(workspace, staging, target, RunLog(workspace, log_dir))
        .run(jobs, files, sender_keys)
        .drop("pos_dt")
    )


def staged_intake_append(
    spark: SparkSession, data_dir: str, pos_dt: date | str = BUSINESS_DATE
) -> DataFrame:
    """Ingest each append job's dated files: stage, clear the target, publish, validate and write a control file."""
    return _run_staged_intake(
        spark, data_dir, F.col("load_mode") == intake.APPEND, pos_dt
    ).select(
        "job_nm",
        "status",
        "target_dir",
        "file_count",
        "control_file",
        "number_of_records",
        "source_file_name",
    )


def staged_intake_replace(
    spark: SparkSession, data_dir: str, pos_dt: date | str = BUSINESS_DATE
) -> DataFrame:
    """Replace each full-load job's undated file in the target and publish its control file; reject unknown modes."""
    return _run_staged_intake(
        spark, data_dir, F.col("load_mode") != intake.APPEND, pos_dt
    ).select(
        "job_nm",
        "status",
        "target_dir",
        "source_file_name",
        "control_file",
        "number_of_records",
        "sha256",
    )


def fileset_difference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric difference of landed and remote file names for each area."""
    return remote.diff_file_names(
        load_table(spark, data_dir, "inbound_files"),
        _load_remote_names(spark, data_dir),
    )


def fileset_subset_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that all files in each landing folder appear in the remote listing, and report any that are missing."""
    return remote.find_missing_by_folder(
        load_table(spark, data_dir, "inbound_files"),
        _load_remote_names(spark, data_dir),
    )


def remote_size_mismatch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find landed files that appear in the remote listing but have no entry with a matching size."""
    return remote.find_size_mismatches(
        _load_file_sizes(spark, data_dir), load_table(spark, data_dir, "cloud_listing")
    )


def remote_cleanup_plan(
    spark: SparkSession, data_dir: str, pos_dt: date = BUSINESS_DATE
) -> DataFrame:
    """List the remote files that must be removed before each job republishes a business date."""
    return remote.build_cleanup_plan(
        load_table(spark, data_dir, "job_configs"),
        _load_remote_names(spark, data_dir),
        pos_dt,
    )
