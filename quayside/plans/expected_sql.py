"""Independent DuckDB reference SQL for the expected result of the configured job's query."""

CONFIGURED_JOB_ENTRY = """
WITH day AS (
    SELECT count(*) AS n, greatest((n + 999) // 1000, 1) AS small_files, greatest((n + 9999) // 10000, 1) AS large_files
    FROM purchase_refs WHERE trns_date = '2025-04-01'
)
SELECT call_no::int AS call_no, if(call_no = 4, 'FAILED', 'SUCCESS') AS job_status,
       CASE call_no WHEN 1 THEN small_files WHEN 2 THEN small_files + 1 ELSE large_files + 1 END AS staged_files,
       if(call_no = 1, 0, small_files + 1) AS published_files, if(call_no = 1, 0, n) AS published_records,
       calls.call_no AS log_rows
FROM day, range(1, 5) calls(call_no)
"""
