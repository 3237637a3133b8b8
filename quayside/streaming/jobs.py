"""Streaming jobs that read a stream of source rows and maintain output tables in ``folder``.

Their state consists of sums, minima and maxima, which Spark partially aggregates before the shuffle. A hot
key therefore costs one row per task, and results do not depend on arrival order or batch boundaries.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside import cluster
from quayside.cards.keys import transaction_key, with_encrypted_key
from quayside.control.files import EXTENSION, declared_count
from quayside.control.reconcile import delivery_from_path
from quayside.functions import paths
from quayside.functions.text import decode, replace
from quayside.operators.filters import deduplicate_within_batches
from quayside.operators.per_row import apply_values
from quayside.runs.reports import (
    END,
    JOB_DATE,
    START,
    area,
    failed,
    latest_run,
    succeeded,
)
from quayside.sinks.tables import Table
from quayside.sources.records import count_and_first
from quayside.streaming.runner import (
    BATCH_ID_COLUMN,
    StreamJob,
    open_batch_table,
    with_batch_id,
)
from quayside.transfers import audit
from quayside.workspace import Workspace

ALERT_MIN_FAILURES = 3
ALERT_RATE_DENOMINATOR = 10


def _deduplicate_stream(rows: DataFrame, keys: list[str]) -> DataFrame:
    return deduplicate_within_batches(rows, keys).dropDuplicates(keys)


def table_landing(
    workspace: Workspace,
    rows: DataFrame,
    keys: list[str],
    date_column: str,
    folder: str,
) -> StreamJob:
    """Deduplicate rows by key, append them partitioned by date, and maintain a control total per date.

    The output tables are ``rows``, ``quarantine`` for rows with a null date, and ``control_totals``.
    """
    landing_table = Table.create(
        workspace, f"{folder}/rows", rows.schema, [date_column]
    )
    quarantine_table = Table.create(workspace, f"{folder}/quarantine", rows.schema)
    has_date = F.col(date_column).isNotNull()

    def count_by_date(df: DataFrame) -> DataFrame:
        return (
            df.filter(has_date)
            .groupBy(F.col(date_column).alias("pos_dt"))
            .agg(F.count("*").alias("record_count"))
        )

    totals_table = open_batch_table(
        workspace, f"{folder}/control_totals", count_by_date(rows), ["pos_dt"]
    )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        # Rebalancing the output needs adaptive query execution, which is disabled in a stateful batch's session.
        new_df = cluster.store(batch_df, workspace.spark)
        landing_table.append(
            landing_table.balanced(new_df.filter(has_date)), f"batch{batch_id}"
        )
        quarantine_table.append(new_df.filter(~has_date), f"batch{batch_id}")
        previous_df = totals_table.read().withColumnRenamed(
            "record_count", "earlier_count"
        )
        pending_df = (
            count_by_date(new_df)
            .join(previous_df, "pos_dt", "left")
            .filter(~F.col(BATCH_ID_COLUMN).eqNullSafe(batch_id))
        )
        totals_df = pending_df.selectExpr(
            "pos_dt", "record_count + coalesce(earlier_count, 0) AS record_count"
        )
        totals_table.upsert(with_batch_id(totals_df, batch_id))

    return StreamJob(
        _deduplicate_stream(rows, keys), "append", write_batch, landing_table.read
    )


def file_control_totals(
    workspace: Workspace, files: DataFrame, folder: str
) -> StreamJob:
    """Aggregate control totals for incoming delimited files by source directory and file name date."""
    text = F.decode("file_bytes", "ISO-8859-1")
    newline_count = F.length(text) - F.length(replace(text, "\n", ""))
    # Every newline except a trailing one starts a record, so the header is not counted.
    record_count = newline_count - F.endswith("file_bytes", F.lit(b"\n")).cast("int")
    group_keys = {
        "source_dir": paths.source_dir_from_path("file_path"),
        "date_of_data": paths.last_eight_digits(paths.file_name("file_path")),
    }
    dated_df = (
        files.filter(F.col("file_path").endswith(".csv"))
        .withColumns(group_keys)
        .dropna(subset=[*group_keys])
    )
    totals_df = dated_df.groupBy(*group_keys).agg(
        F.count("*").alias("file_count"),
        F.sum(record_count).alias("number_of_records"),
        F.sum(F.length("file_bytes")).alias("total_bytes"),
        F.max("modified_at").alias("last_modified_at"),
    )
    return StreamJob.upserting(
        workspace,
        totals_df,
        folder,
        [*group_keys],
        period=F.substring("date_of_data", 1, 6),
    )


def delivery_release(workspace: Workspace, files: DataFrame, folder: str) -> StreamJob:
    """Mark a delivery ``ready`` while its record count matches its control total; a late file can revoke this."""
    is_control = F.col("file_path").endswith(EXTENSION)
    content = apply_values(
        count_and_first,
        "struct<count: bigint, first: binary>",
        "file_bytes",
        F.lit('"'),
    )
    parsed_df = files.filter(
        is_control | F.col("file_path").rlike(r"_batch-\d+\.dat\z")
    ).withColumn("content", content)
    deliveries_df = parsed_df.groupBy(delivery_from_path("file_path")).agg(
        F.count_if(~is_control).alias("file_count"),
        F.max(F.when(is_control, declared_count(decode(F.col("content.first"))))).alias(
            "declared_count"
        ),
        F.sum(F.when(is_control, 0).otherwise(F.col("content.count"))).alias(
            "actual_count"
        ),
    )
    state = F.expr("""CASE WHEN declared_count IS NULL THEN 'awaiting_control'
                           WHEN file_count = 0 OR actual_count < declared_count THEN 'awaiting_data'
                           WHEN actual_count > declared_count THEN 'excess'
                           ELSE 'ready' END""")
    return StreamJob.upserting(
        workspace, deliveries_df.withColumn("state", state), folder, ["delivery"]
    )


def key_discovery(
    workspace: Workspace, lines: DataFrame, device: DataFrame, folder: str
) -> StreamJob:
    """Append each wrapped key once per delivery. Keys are resolved on write, so state holds no plaintext keys."""
    keys_df = lines.select("feed", "pos_dt", transaction_key().alias("hsm_key")).filter(
        "hsm_key <> ''"
    )
    schema = StructType.fromDDL(
        "feed string, date_of_key string, hsm_key string, encrypted_key string"
    )
    table = Table.create(workspace, folder, schema)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        table.append(
            with_encrypted_key(cluster.pin(batch_df), device), f"batch{batch_id}"
        )

    return StreamJob(
        _deduplicate_stream(keys_df, keys_df.columns), "append", write_batch, table.read
    )


def transfer_monitor(workspace: Workspace, lines: DataFrame, folder: str) -> StreamJob:
    """Track each call's latest counters by line number, so late lines cannot overwrite newer values."""
    calls_df = (
        audit.parse_progress_lines(lines)
        .groupBy("call_id")
        .agg(
            F.max(F.when(F.col("message_type").isNotNull(), F.col("line_no"))).alias(
                "last_line_no"
            ),
            *map(audit.last_known, audit.COUNTERS),
            F.bool_or(F.col("message_type") == audit.END_OF_JOB).alias("has_ended"),
        )
        .filter("last_line_no IS NOT NULL")
    )
    state = F.when(F.col("has_ended"), audit.counter_verdict()).otherwise("running")
    return StreamJob.upserting(
        workspace,
        calls_df.withColumn("state", state).drop("has_ended"),
        folder,
        ["call_id"],
    )


def run_status(workspace: Workspace, runs: DataFrame, folder: str) -> StreamJob:
    """Upsert the latest run and last success time for each job and business date."""
    statuses_df = runs.groupBy(*JOB_DATE).agg(
        latest_run("job_status").alias("latest"),
        F.max(F.when(succeeded(), F.col(END))).alias("last_success_at"),
    )
    current_df = statuses_df.select(
        *JOB_DATE,
        *(f"latest.{name}" for name in ("job_status", START, END)),
        "last_success_at",
    )
    return StreamJob.upserting(
        workspace, current_df, folder, JOB_DATE, period=F.substring("pos_dt", 1, 7)
    )


def failure_windows(workspace: Workspace, runs: DataFrame, folder: str) -> StreamJob:
    """Count finished and failed runs per area in one-hour windows sliding every 30 minutes, and flag spikes."""
    # Deduplicate run summaries by row hash to keep messages and file lists out of the state store.
    row_json = F.to_json(
        F.struct("*"), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS"}
    )
    finished_df = runs.filter(F.col(END).isNotNull()).select(
        F.unhex(F.sha2(row_json, 256)).alias("digest"),
        area(),
        END,
        failed().alias("failed"),
    )
    counts_df = (
        _deduplicate_stream(finished_df, ["digest"])
        .groupBy("area", F.window(END, "1 hour", "30 minutes"))
        .agg(
            F.count("*").alias("run_count"), F.count_if("failed").alias("failed_count")
        )
    )
    windows_df = counts_df.selectExpr(
        "area",
        "window.start AS window_start",
        "run_count",
        "failed_count",
        f"failed_count >= {ALERT_MIN_FAILURES} AND failed_count * {ALERT_RATE_DENOMINATOR} >= run_count AS alert",
    )
    month = F.substring(F.col("window_start").cast("string"), 1, 7)
    return StreamJob.upserting(
        workspace, windows_df, folder, ["area", "window_start"], period=month
    )
