"""Independent DuckDB SQL reference implementations of the run log queries."""

from quayside.publishing.expected_sql import LISTED_NAMES
from quayside.schedule.expected_sql import PERIOD, is_business_day

RUNS = "(SELECT *, coalesce(lower(area_nm), '') AS area FROM (SELECT DISTINCT * FROM job_runs))"
LATEST_FIRST = (
    "job_start_datetime DESC NULLS LAST, job_end_datetime DESC NULLS LAST, job_status"
)

RUN_LOG_APPEND = """
SELECT * REPLACE (
    coalesce(job_message, '') AS job_message, coalesce(target_file_path, '') AS target_file_path,
    if(len(extract_file_path) > 0, extract_file_path, ['']) AS extract_file_path,
    if(len(files_size) > 0, files_size, [0]) AS files_size
) FROM job_runs
"""

RUN_LOG_LATEST = f"""
SELECT job_nm, pos_dt, job_status, scheduler_id, job_start_datetime, job_end_datetime,
       count(*) OVER day AS run_count, count(*) FILTER (job_status = 'FAILED') OVER day AS failed_count
FROM {RUNS} WINDOW day AS (PARTITION BY job_nm, pos_dt)
QUALIFY row_number() OVER (day ORDER BY {LATEST_FIRST}, scheduler_id NULLS LAST) = 1
"""

RUN_DAILY_HEALTH = f"""
WITH errors AS (
    SELECT area, pos_dt,
           if(regexp_matches(job_message, '^[A-Za-z0-9_]+:'), split_part(job_message, ':', 1), 'Unknown') AS top_error
    FROM {RUNS} WHERE job_status = 'FAILED' GROUP BY 1, 2, 3
    QUALIFY row_number() OVER (PARTITION BY area, pos_dt ORDER BY count(*) DESC, top_error) = 1
)
SELECT area, pos_dt, count(*) AS run_count, count(DISTINCT job_nm) AS job_count,
       count(*) FILTER (job_status = 'FAILED') AS failed_count,
       coalesce(sum(len([1 FOR p IN extract_file_path IF p != ''])) FILTER (job_status = 'SUCCESS'), 0)::bigint
           AS file_count,
       coalesce(sum(list_sum(files_size)) FILTER (job_status = 'SUCCESS'), 0)::bigint AS total_bytes, top_error
FROM {RUNS} LEFT JOIN errors USING (area, pos_dt) GROUP BY area, pos_dt, top_error
"""

RUN_FAILURE_RECOVERY = """
WITH starts AS (SELECT DISTINCT job_nm, pos_dt, job_status, job_start_datetime AS start FROM job_runs),
failures AS (
    SELECT *, (SELECT min(s.start) FROM starts s WHERE s.job_nm = f.job_nm AND s.pos_dt = f.pos_dt
               AND s.job_status = 'SUCCESS' AND s.start >= f.start) AS recovered_at
    FROM starts f WHERE job_status = 'FAILED' AND start IS NOT NULL
)
SELECT job_nm, pos_dt, min(start) AS first_failed_at, max(start) AS last_failed_at, count(*) AS failed_runs,
       recovered_at, (epoch_us(recovered_at) - epoch_us(min(start))) // 1000000 AS recovery_seconds
FROM failures GROUP BY job_nm, pos_dt, recovered_at
"""

RUN_OVERLAPS = f"""
WITH spans AS MATERIALIZED (
    SELECT row_number() OVER () AS id, job_nm, pos_dt, job_start_datetime AS start, job_end_datetime AS stop
    FROM {RUNS} WHERE stop > start
),
met AS (
    SELECT job_nm, pos_dt, a.start, count(*) > 1 AS has_company, count(*) FILTER (b.start <= a.start) AS active
    FROM spans a JOIN spans b USING (job_nm, pos_dt) WHERE a.start < b.stop AND b.start < a.stop
    GROUP BY job_nm, pos_dt, a.id, a.start
)
SELECT job_nm, pos_dt, count(*) AS run_count, count(*) FILTER (has_company) AS overlapping_runs,
       max(active) AS peak_runs, min(start) FILTER (active > 1) AS first_overlap_at
FROM met GROUP BY job_nm, pos_dt HAVING peak_runs > 1
"""

RUN_FILES_UNPUBLISHED = f"""
SELECT area, job_nm, pos_dt, file_name, max(size) AS size_bytes
FROM (
    SELECT area, job_nm, pos_dt, split_part(unnest(extract_file_path), '/', -1) AS file_name, unnest(files_size) AS size
    FROM {RUNS} WHERE job_status = 'SUCCESS' AND area_nm IS NOT NULL
) ANTI JOIN {LISTED_NAMES} ON area = area_nm AND file_name = name
WHERE file_name != '' GROUP BY ALL
"""

MISSED_RUNS = f"""
WITH due AS (
    SELECT jobs.job_nm, day, count(job_status) AS run_count, count(*) FILTER (job_status = 'SUCCESS') > 0 AS done
    FROM (SELECT job_nm, day FROM job_configs, {PERIOD} WHERE {is_business_day("day")}) jobs
    LEFT JOIN {RUNS} runs ON runs.job_nm = jobs.job_nm AND pos_dt = day::varchar GROUP BY 1, 2
)
SELECT job_nm, day AS pos_dt, run_count, if(run_count = 0, 'never_ran', 'only_failed') AS reason,
       (SELECT max(day) FROM due good WHERE good.done AND good.job_nm = due.job_nm AND good.day < due.day)
           AS last_success
FROM due WHERE NOT done
"""

EXTRACT_VOLUME_ANOMALIES = r"""
WITH days AS (
    SELECT job_nm, try_cast(regexp_extract(pos_dt, '^\d{4}-\d\d-\d\d$') AS date) AS day,
           max(list_sum(files_size))::bigint AS total_bytes
    FROM job_runs WHERE job_status = 'SUCCESS' AND day IS NOT NULL AND list_sum(files_size) > 0 GROUP BY 1, 2
)
SELECT job_nm, day AS pos_dt, total_bytes,
       if(count(*) OVER recent = 5, quantile_disc(total_bytes, 0.5) OVER recent, NULL) AS baseline_bytes,
       CASE WHEN baseline_bytes IS NULL THEN 'no_baseline' WHEN 3 * total_bytes < baseline_bytes THEN 'low'
            WHEN total_bytes > 3 * baseline_bytes THEN 'high' ELSE 'normal' END AS verdict
FROM days WINDOW recent AS (PARTITION BY job_nm ORDER BY day ROWS BETWEEN 5 PRECEDING AND 1 PRECEDING)
"""
