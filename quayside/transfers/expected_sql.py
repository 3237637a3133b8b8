"""Independent DuckDB SQL reference implementations of the transfer queries."""


def _json_object_sql(expr: str) -> str:
    return f"CASE WHEN json_valid({expr}) THEN CASE WHEN json_type({expr}) = 'OBJECT' THEN {expr} END END"


def _json_string_sql(expr: str, key: str) -> str:
    return f"if(json_type({expr}, '$.{key}') = 'VARCHAR', json_extract_string({expr}, '$.{key}'), NULL)"


def _latest_counter_sql(key: str) -> str:
    digits = rf"regexp_extract(json_extract_string(content, '$.{key}'), '^[+-]?\d+$')"
    return f"arg_max(try_cast({digits} AS bigint), line_no)"


CALL_COUNTERS = f"""(
    WITH outer_level AS (SELECT call_id, line_no, {_json_object_sql("line_text")} AS line FROM transfer_lines),
    messages AS (
        SELECT *, {_json_string_sql("line", "MessageType")} AS kind,
               if(kind IN ('Progress', 'EndOfJob'), {_json_string_sql("line", "MessageContent")}, NULL) AS text
        FROM outer_level
    )
    SELECT call_id, {_latest_counter_sql("TotalTransfers")} AS total, {_latest_counter_sql("TransfersCompleted")} AS completed,
           {_latest_counter_sql("TransfersFailed")} AS failed, arg_max({_json_string_sql("content", "JobStatus")}, line_no) AS job_status,
           max(line_no) FILTER (content IS NOT NULL) AS last_line_no,
           bool_or(kind = 'EndOfJob' AND content IS NOT NULL) AS has_ended,
           CASE WHEN total = 0 THEN 'no_op' WHEN failed > 0 THEN 'error'
                WHEN completed != total THEN 'warn' ELSE 'ok' END AS verdict
    FROM (SELECT *, {_json_object_sql("text")} AS content FROM messages) GROUP BY call_id
)"""

TRANSFER_LOG_VERDICT = f"SELECT call_id, total, completed, failed, job_status, verdict FROM {CALL_COUNTERS}"

TRANSFER_EXIT_VERDICT = """
SELECT call_id, coalesce(allow_zero_file = 'True' AND file_exists IS NOT TRUE, false) AS excused,
       CASE WHEN excused AND (exit_code = 0 OR contains(printed, 'no such file or directory')) THEN 'ok'
            WHEN exit_code != 0 THEN 'exit_error'
            WHEN contains(printed, 'Total Number of Transfers: 0') THEN 'no_transfers'
            WHEN allow_empty_file = 'False' AND contains(printed, 'TotalBytesTransferred: 0') THEN 'no_bytes'
            ELSE 'ok' END AS verdict
FROM transfer_calls
LEFT JOIN (SELECT call_id, string_agg(line_text, chr(10)) AS printed FROM transfer_lines GROUP BY 1) USING (call_id)
"""


def _summary_count_sql(label: str) -> str:
    last_line = f"arg_max(line_text, line_no) FILTER (line_text LIKE '%{label}%')"
    return rf"try_cast(regexp_extract({last_line}, '\d+') AS bigint)"


TRANSFER_BALANCE = f"""
SELECT call_id, {_summary_count_sql("Total Number of Transfers")} AS total,
       {_summary_count_sql("Number of File Transfers Completed")} AS files_completed,
       {_summary_count_sql("Number of Folder Transfers Completed")} AS folders_completed,
       total - files_completed - folders_completed AS balance,
       CASE WHEN balance IS NULL THEN 'incomplete' WHEN balance = 0 THEN 'ok' ELSE 'unbalanced' END AS verdict
FROM transfer_lines
WHERE regexp_matches(line_text, 'Total Number of Transfers|Number of (File|Folder) Transfers Completed')
GROUP BY call_id
"""

TRANSFER_RETRY_OUTCOME = """
SELECT transfer_id, count(*) AS call_count, count(*) FILTER (exit_code != 0) AS failed_calls,
       last(call_id ORDER BY attempt_no, call_id) AS last_call_id,
       last(exit_code ORDER BY attempt_no, call_id) AS last_exit_code,
       (epoch_us(max(started_at)) - epoch_us(min(started_at))) // 1000000 AS elapsed_seconds,
       call_count > 5 AS over_limit,
       if(last_exit_code = 0, if(failed_calls = 0, 'clean', 'recovered'), if(call_count >= 5, 'exhausted', 'abandoned'))
           AS outcome
FROM transfer_calls GROUP BY transfer_id
"""
