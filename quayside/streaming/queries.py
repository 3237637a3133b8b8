"""Queries that replay source tables through the streaming jobs in three micro-batches with a restart."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources.datasets import load_table
from quayside.streaming import jobs
from quayside.streaming.runner import StreamJob, replay
from quayside.workspace import Workspace


def _replay_table(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    job_factory: Callable[..., StreamJob],
    **job_kwargs
) -> DataFrame:
    workspace = Workspace(spark)
    source_df = load_table(spark, data_dir, table_name)
    return replay(
        workspace,
        source_df,
        lambda df: job_factory(
            workspace, df, folder=workspace.path("result"), **job_kwargs
        ),
    )


def stream_table_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write each purchase reference version exactly once to its date partition, and return totals per date."""
    keys = ["pur_ref_no", "version_no"]
    landed_df = _replay_table(
        spark,
        data_dir,
        "purchase_refs",
        jobs.table_landing,
        keys=keys,
        date_column="trns_date",
    )
    return landed_df.groupBy(F.col("trns_date").alias("pos_dt")).agg(
        F.count("*").alias("record_count"),
        F.count_distinct("pur_ref_no").alias("reference_count"),
        F.sum("fac_fee_amt").alias("fee_total"),
        F.max("updated_at").alias("last_updated_at"),
    )


def stream_file_control_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain control totals per source directory and file date as delimited files arrive."""
    return _replay_table(spark, data_dir, "inbound_files", jobs.file_control_totals)


def stream_delivery_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile data and control files arriving in any order, and release deliveries whose counts match."""
    return _replay_table(spark, data_dir, "inbound_files", jobs.delivery_release)


def stream_key_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract wrapped keys from incoming card lines, and emit each key-file row once per delivery."""
    return _replay_table(
        spark,
        data_dir,
        "card_lines",
        jobs.key_discovery,
        device=load_table(spark, data_dir, "hsm_keys"),
    )


def stream_transfer_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each running transfer's counters from progress lines that arrive out of order."""
    return _replay_table(spark, data_dir, "transfer_lines", jobs.transfer_monitor)


def stream_run_status_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the current status of each job and business date from the stream of run summaries."""
    return _replay_table(spark, data_dir, "job_runs", jobs.run_status)


def stream_failure_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count failed runs per area in sliding one-hour windows, and flag failure spikes."""
    return _replay_table(spark, data_dir, "job_runs", jobs.failure_windows)
