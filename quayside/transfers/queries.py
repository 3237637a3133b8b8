"""Audit queries over the copy tool calls in a data directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.cluster import repartition_scan_if_needed
from quayside.functions.dates import timestamp_ntz_literal
from quayside.schedule.period import CUTOFF
from quayside.sources.datasets import load_table
from quayside.transfers import audit
from quayside.transfers.failure_model import score_calls
from quayside.workspace import Workspace


def transfer_log_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each call by the last non-null counters in its JSON progress lines."""
    return audit.get_log_verdicts(
        repartition_scan_if_needed(
            load_table(spark, data_dir, "transfer_lines"), "call_id", "line_no"
        )
    )


def transfer_exit_verdict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each call by its exit code, log summary and job flags."""
    return audit.get_exit_verdicts(
        load_table(spark, data_dir, "transfer_calls"),
        load_table(spark, data_dir, "transfer_lines"),
    )


def transfer_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that the completed transfers in each log summary add up to its total."""
    return audit.reconcile_summary_totals(load_table(spark, data_dir, "transfer_lines"))


def transfer_retry_outcome(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the final outcome of each transfer across its retries."""
    return audit.classify_retry_outcomes(load_table(spark, data_dir, "transfer_calls"))


def transfer_failure_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = CUTOFF
) -> DataFrame:
    """Train a failure model on calls started before ``cutoff``, and score those started at or after it."""
    workspace = Workspace(spark)
    calls_df = load_table(spark, data_dir, "transfer_calls")
    is_before_cutoff = F.col("started_at") < timestamp_ntz_literal(cutoff)
    return score_calls(
        workspace,
        calls_df.filter(is_before_cutoff),
        calls_df.filter(~is_before_cutoff),
        workspace.path("model"),
    )
