"""Independent DuckDB SQL that computes the expected results of selected inbound file queries."""

from quayside.schedule.expected_sql import is_business_day, shift_business_days

LANDED = r"""(
    SELECT *, string_split(file_path, '/') AS segments, segments[-1] AS file_name,
           coalesce(array_to_string(segments[:-2], '/'), '') AS folder,
           if(len(segments) > 2, segments[1] || '/' || segments[2], NULL) AS job_folder,
           nullif(right(regexp_extract_all(file_name, '\d{8,}')[-1], 8), '') AS last_digits,
           octet_length(file_bytes) AS size_bytes, sha256(file_bytes) AS sha256,
           len(string_split(regexp_replace(file_bytes::varchar, '\\x0A$', ''), '\x0A')) - 1 AS records
    FROM inbound_files
)"""

FILE_INVENTORY = rf"""
SELECT file_path, folder, file_name, file_name[:length(file_name) - length(extension)] AS stem, extension,
       try_strptime(if(last_digits LIKE '0000%', NULL, last_digits), '%Y%m%d')::date AS name_date,
       size_bytes, modified_at
FROM (SELECT *, regexp_extract(ltrim(file_name, '.'), '\.[^.]*$') AS extension FROM {LANDED})
"""

DUPLICATE_DELIVERIES = f"""
SELECT file_path, first_value(file_path) OVER (copies ORDER BY modified_at, file_path) AS original_path,
       size_bytes, sha256, count(*) OVER copies AS group_size
FROM {LANDED} WHERE job_folder IS NOT NULL AND size_bytes > 0
WINDOW copies AS (PARTITION BY job_folder, file_bytes)
QUALIFY file_path != original_path
"""

DELIVERY_LATENESS = f"""
WITH deliveries AS (
    SELECT job_folder AS source_dir, name_date AS pos_dt, count(*) AS file_count, max(modified_at) AS completed_at
    FROM {LANDED} JOIN (SELECT file_path, name_date FROM ({FILE_INVENTORY})) USING (file_path)
    WHERE job_folder IS NOT NULL AND name_date IS NOT NULL GROUP BY 1, 2
)
SELECT *, (SELECT count(*) FROM unnest(range(due_date, completed_at::date, INTERVAL 1 DAY)) passed(day)
           WHERE {is_business_day("day::date")}) AS days_late
FROM (SELECT *, {shift_business_days("pos_dt", 1)} AS due_date FROM deliveries)
"""
