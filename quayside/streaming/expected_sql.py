"""Expected final results of the streaming jobs, expressed as batch queries in DuckDB SQL."""

from quayside.control.expected_sql import delivery_summary_sql
from quayside.inbound.expected_sql import LANDED
from quayside.runs.expected_sql import LATEST_FIRST, RUNS
from quayside.transfers.expected_sql import CALL_COUNTERS

STREAM_TABLE_LANDING = """
SELECT trns_date AS pos_dt, count(*) AS record_count, count(DISTINCT pur_ref_no) AS reference_count,
       sum(fac_fee_amt)::decimal(28, 2) AS fee_total, max(updated_at) AS last_updated_at
FROM (SELECT DISTINCT * FROM purchase_refs) WHERE trns_date IS NOT NULL GROUP BY trns_date
"""

STREAM_FILE_CONTROL_TOTALS = f"""
SELECT job_folder AS source_dir, last_digits AS date_of_data, count(*) AS file_count,
       sum(records)::bigint AS number_of_records, sum(size_bytes)::bigint AS total_bytes,
       max(modified_at) AS last_modified_at
FROM {LANDED} WHERE job_folder IS NOT NULL AND last_digits IS NOT NULL AND ends_with(file_name, '.csv') GROUP BY 1, 2
"""

STREAM_DELIVERY_RELEASE = f"""
SELECT delivery, file_count, declared_count, actual_count,
       CASE WHEN declared_count IS NULL THEN 'awaiting_control'
            WHEN file_count = 0 OR actual_count < declared_count THEN 'awaiting_data'
            WHEN actual_count > declared_count THEN 'excess' ELSE 'ready' END AS state
FROM {delivery_summary_sql("[0-9]+")}
"""

STREAM_TRANSFER_MONITOR = f"""
SELECT call_id, last_line_no, total, completed, failed, if(has_ended, verdict, 'running') AS state
FROM {CALL_COUNTERS} WHERE last_line_no IS NOT NULL
"""

STREAM_RUN_STATUS_UPSERT = f"""
SELECT job_nm, pos_dt, job_status, job_start_datetime, job_end_datetime,
       max(job_end_datetime) FILTER (job_status = 'SUCCESS') OVER day AS last_success_at
FROM job_runs WINDOW day AS (PARTITION BY job_nm, pos_dt)
QUALIFY row_number() OVER (day ORDER BY {LATEST_FIRST}) = 1
"""

STREAM_FAILURE_WINDOWS = f"""
SELECT area, time_bucket(INTERVAL 30 MINUTES, job_end_datetime) - to_minutes(minutes) AS window_start,
       count(*) AS run_count, count(*) FILTER (job_status = 'FAILED') AS failed_count,
       failed_count >= 3 AND failed_count >= run_count / 10 AS alert
FROM {RUNS}, unnest([0, 30]) shifts(minutes) WHERE job_end_datetime IS NOT NULL GROUP BY 1, 2
"""
