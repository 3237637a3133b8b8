"""Independent DuckDB reference SQL for the control queries."""

from quayside.inbound.expected_sql import LANDED

CONTROL_FILES_FROM_LANDED = rf"""
WITH dated AS (
    SELECT *, regexp_extract(file_name, '.*(\d{{8}}_\d+_\d{{8}})', 1) AS span,
           if(span = '', last_digits, span[:9] || span[-8:]) AS date_of_data
    FROM {LANDED}
    WHERE job_folder IS NOT NULL AND regexp_full_match(file_name, regexp_escape(segments[2]) || '_\d{{8}}.*\.csv')
)
SELECT job_folder AS source_dir, date_of_data, segments[2] || '_' || date_of_data || '.ctl' AS control_file,
       strftime(current_date, '%Y%m%d') AS date_of_generated_data, sum(records)::bigint AS number_of_records,
       string_agg(file_name, ',' ORDER BY file_name) AS source_file_name
FROM dated GROUP BY ALL
"""


def delivery_summary_sql(batch_no_pattern: str) -> str:
    """Build a subquery that summarises each delivery's files; ``batch_no_pattern`` is the batch number regex."""
    return rf"""(
        WITH files AS (
            SELECT regexp_replace(file_path, '(_batch-\d+\.dat|\.ctl)$', '') AS delivery,
                   file_path LIKE '%.ctl' AS is_control,
                   try_cast(regexp_extract(file_path, '(\d+)\.dat$', 1) AS bigint) AS batch_no,
                   regexp_extract_all(decode(file_bytes), '(?:[^"\n]|"[^"]*(?:"|$))+\n?|\n') AS records,
                   regexp_replace(records[2], '\r?\n$', '').split_part('|', 1).replace('"', '') AS first_field
            FROM inbound_files WHERE regexp_matches(file_path, '(_batch-{batch_no_pattern}\.dat|\.ctl)$')
        )
        SELECT delivery, count(*) FILTER (NOT is_control) AS file_count, bool_or(is_control) AS has_control,
               coalesce(max(batch_no) + 1 - count(DISTINCT batch_no), 0) AS missing_files,
               max(try_cast(regexp_extract(first_field, '^\d{{1,18}}$') AS bigint)) FILTER (is_control)
                   AS declared_count,
               sum(if(is_control, 0, greatest(len(records) - 1, 0)))::bigint AS actual_count
        FROM files GROUP BY delivery
    )"""


CONTROL_RECONCILE = f"""
SELECT delivery, file_count, missing_files, declared_count, actual_count,
       CASE WHEN NOT has_control THEN 'no_control' WHEN declared_count IS NULL THEN 'bad_control'
            WHEN file_count = 0 THEN 'no_data' WHEN missing_files > 0 THEN 'gap'
            WHEN declared_count != actual_count THEN 'mismatch' ELSE 'ok' END AS verdict
FROM {delivery_summary_sql("[0-9]{1,9}")}
"""
