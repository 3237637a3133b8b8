"""Audit checks that classify the outcomes of copy tool calls.

Every aggregate is a minimum, maximum or count per call, so Spark partially aggregates before the shuffle,
and duplicate or out-of-order log lines do not affect the results.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dates import seconds_between
from quayside.functions.json_values import (
    allow_duplicate_keys,
    as_integer,
    as_string,
    get_nested_field,
    parse_object,
)
from quayside.functions.text import parse_integer

MAX_ATTEMPTS = 5

# The copy tool's log format: counter fields in its JSON lines, and labels and phrases in its text summary.
COUNTERS = {
    "total": "TotalTransfers",
    "completed": "TransfersCompleted",
    "failed": "TransfersFailed",
}
PROGRESS, END_OF_JOB = "Progress", "EndOfJob"
SUMMARY_LABELS = {
    "total": "Total Number of Transfers",
    "files_completed": "Number of File Transfers Completed",
    "folders_completed": "Number of Folder Transfers Completed",
}
PHRASES = {
    "source_missing": "no such file or directory",
    "no_transfers": "Total Number of Transfers: 0",
    "no_bytes": "TotalBytesTransferred: 0",
}


def parse_progress_lines(lines_df: DataFrame) -> DataFrame:
    """Parse log lines into ``message_type``, ``job_status`` and the counters.

    These columns are null unless the line is a progress or end-of-job message whose content is a JSON object.
    """
    allow_duplicate_keys(lines_df.sparkSession)
    line, content = F.col("line"), F.col("content")
    message_type = get_nested_field(line, "MessageType").try_cast("string")
    content_json = F.when(
        message_type.isin(PROGRESS, END_OF_JOB),
        as_string(get_nested_field(line, "MessageContent")),
    )

    def parse_counter(name: str) -> Column:
        return F.coalesce(
            as_integer(F.col(name)), parse_integer(as_string(F.col(name)))
        ).alias(name)

    parsed_df = (
        lines_df.select(
            "call_id", "line_no", parse_object(F.col("line_text")).alias("line")
        )
        .withColumn("inner", content_json)
        .withColumn("content", parse_object(F.col("inner")))
        .withColumns(
            {
                name: get_nested_field(content, key)
                for name, key in {**COUNTERS, "job_status": "JobStatus"}.items()
            }
        )
    )
    return parsed_df.select(
        "call_id",
        "line_no",
        F.when(content.isNotNull(), message_type).alias("message_type"),
        as_string(F.col("job_status")).alias("job_status"),
        *map(parse_counter, COUNTERS),
    )


def last_known(name: str) -> Column:
    """Aggregate a column to its last non-null value by line number."""
    return F.max_by(name, F.when(F.col(name).isNotNull(), F.col("line_no"))).alias(name)


def counter_verdict() -> Column:
    return F.expr("""CASE WHEN total = 0 THEN 'no_op'
                          WHEN failed > 0 THEN 'error'
                          WHEN completed <> total THEN 'warn'
                          ELSE 'ok' END""")


def get_log_verdicts(lines_df: DataFrame) -> DataFrame:
    """Classify each call by the last non-null counters in its JSON log lines."""
    calls_df = (
        parse_progress_lines(lines_df)
        .groupBy("call_id")
        .agg(*map(last_known, [*COUNTERS, "job_status"]))
    )
    return calls_df.withColumn("verdict", counter_verdict())


def get_exit_verdicts(calls_df: DataFrame, lines_df: DataFrame) -> DataFrame:
    """Classify each call by its exit code and log summary.

    A call is marked ``excused`` if its job allows a missing source and the source did not exist.
    """
    has_phrase = {
        name: F.col("line_text").contains(phrase) for name, phrase in PHRASES.items()
    }
    log_flags_df = (
        lines_df.filter(F.greatest(*has_phrase.values()))
        .groupBy("call_id")
        .agg(
            *(
                F.bool_or(condition).alias(name)
                for name, condition in has_phrase.items()
            )
        )
    )
    joined_df = calls_df.join(log_flags_df, "call_id", "left").fillna(
        False, [*PHRASES, "file_exists"]
    )
    return joined_df.withColumn(
        "excused", F.expr("allow_zero_file <=> 'True' AND NOT file_exists")
    ).selectExpr(
        "call_id",
        "excused",
        """CASE WHEN exit_code <> 0 AND NOT (excused AND source_missing) THEN 'exit_error'
                WHEN excused THEN 'ok'
                WHEN no_transfers THEN 'no_transfers'
                WHEN allow_empty_file = 'False' AND no_bytes THEN 'no_bytes'
                ELSE 'ok' END AS verdict""",
    )


def reconcile_summary_totals(lines_df: DataFrame) -> DataFrame:
    """Check that the completed file and folder transfers in each log summary add up to its total."""
    has_label = {
        name: F.col("line_text").contains(label)
        for name, label in SUMMARY_LABELS.items()
    }
    count = F.regexp_extract("line_text", r"\d+", 0).try_cast("bigint")
    summaries_df = (
        lines_df.filter(F.greatest(*has_label.values()))
        .groupBy("call_id")
        .agg(
            *(
                F.max_by(count, F.when(condition, F.col("line_no"))).alias(name)
                for name, condition in has_label.items()
            )
        )
    )
    balance_sql = "CAST(total AS decimal(21)) - files_completed - folders_completed"
    return summaries_df.selectExpr(
        "*",
        f"try_cast({balance_sql} AS bigint) AS balance",
        f"CASE WHEN {balance_sql} = 0 THEN 'ok' WHEN {balance_sql} <> 0 THEN 'unbalanced' ELSE 'incomplete' END AS verdict",
    )


def classify_retry_outcomes(
    calls_df: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Classify each transfer's retry outcome as ``clean``, ``recovered``, ``exhausted`` or ``abandoned``."""
    transfers_df = calls_df.groupBy("transfer_id").agg(
        F.count("*").alias("call_count"),
        F.count_if(F.col("exit_code") != 0).alias("failed_calls"),
        F.max(F.struct("attempt_no", "call_id", "exit_code")).alias("last"),
        F.floor(seconds_between(F.min("started_at"), F.max("started_at")))
        .cast("bigint")
        .alias("elapsed_seconds"),
    )
    return transfers_df.selectExpr(
        "transfer_id",
        "call_count",
        "failed_calls",
        "last.call_id AS last_call_id",
        "last.exit_code AS last_exit_code",
        "elapsed_seconds",
        f"call_count > {max_attempts:d} AS over_limit",
        f"""CASE WHEN failed_calls = 0 THEN 'clean'
                 WHEN last.exit_code = 0 THEN 'recovered'
                 WHEN call_count >= {max_attempts:d} THEN 'exhausted'
                 ELSE 'abandoned' END AS outcome""",
    )
