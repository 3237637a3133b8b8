"""Expected results of the publishing queries, implemented independently in DuckDB SQL."""

from quayside.inbound.expected_sql import LANDED
from quayside.schedule.expected_sql import PERIOD, formatted

_FILE_NAME_SQL = (
    "entry_text.replace('INFO: ', '').split_part(';', 1).split_part('/', -1).trim('.')"
)
LISTED_NAMES = f"(SELECT DISTINCT area_nm, {_FILE_NAME_SQL} AS name FROM cloud_listing WHERE name != '')"

_DAY = "DATE '2025-04-01'"
_PREFIX = f"""if(contains(file_pattern, 'YYYYMMDD'),
                 split_part(file_pattern, 'YYYYMMDD', 1) || {formatted(_DAY)}, file_pattern)"""
_CONFIG_INCOMPLETE = "area_nm IS NULL OR source_dir IS NULL OR file_pattern IS NULL"


def _file_match_predicate(date_sql: str) -> str:
    pattern_sql = f"replace(file_pattern, 'YYYYMMDD', {formatted(date_sql)})"
    regex_sql = rf"regexp_escape({pattern_sql}).replace('\*', '.*').replace('\?', '.')"
    return f"folder = source_dir AND regexp_full_match(file_name, {regex_sql}, 's')"


DATED_FILE_SELECT = f"""
SELECT job_nm, day AS pos_dt, file_name, size_bytes FROM job_configs, {PERIOD}, {LANDED} WHERE {_file_match_predicate("day")}
"""

FILE_PUBLISH = f"""
SELECT job_nm, coalesce(file_name, '') AS file_name,
       CASE WHEN total IS NULL THEN 'no_files' WHEN total = 0 THEN 'zero_bytes' ELSE 'published' END AS status,
       if(total > 0, size_bytes, NULL) AS size_bytes, if(total > 0, sha256, NULL) AS sha256
FROM (
    SELECT *, sum(size_bytes) OVER (PARTITION BY job_nm) AS total
    FROM job_configs LEFT JOIN {LANDED} ON {_file_match_predicate(_DAY)}
    WHERE source_dir IS NOT NULL AND file_pattern IS NOT NULL
)
"""

STAGED_INTAKE_APPEND = rf"""
WITH selected AS (
    SELECT job_nm, lower(area_nm) AS target_dir, source_dir || '/' || file_name AS source, file_name, records,
           if(contains(file_pattern, 'YYYYMMDD'), {_PREFIX}, regexp_replace(file_pattern, '\.[^.]*$', '')) || '.ctl'
               AS control_file
    FROM job_configs JOIN {LANDED} ON {_file_match_predicate(_DAY)} WHERE area_nm IS NOT NULL AND load_mode = 'IN_APPEND'
), claims AS (
    SELECT job_nm, target_dir, file_name, [source] AS content FROM selected
    UNION ALL SELECT job_nm, target_dir, control_file, list(source ORDER BY source) FROM selected GROUP BY ALL
), losers AS (
    SELECT job_nm FROM claims
    QUALIFY content <> first(content) OVER (PARTITION BY target_dir, file_name ORDER BY job_nm)
), taken AS (
    SELECT job_nm, target_dir, count(*) AS file_count, control_file, sum(records)::bigint AS number_of_records,
           string_agg(file_name, ',' ORDER BY file_name) AS source_file_name
    FROM selected ANTI JOIN losers USING (job_nm) GROUP BY ALL
)
SELECT job_nm,
       CASE WHEN {_CONFIG_INCOMPLETE} THEN 'bad_config' WHEN job_nm IN (FROM losers) THEN 'failed'
            WHEN file_count IS NULL THEN 'no_files' ELSE 'ok' END AS status,
       taken.* EXCLUDE (job_nm)
FROM job_configs LEFT JOIN taken USING (job_nm) WHERE load_mode = 'IN_APPEND'
"""

STAGED_INTAKE_REPLACE = rf"""
SELECT job_nm,
       CASE WHEN load_mode != 'IN_REPLACE' THEN 'invalid_mode' WHEN {_CONFIG_INCOMPLETE} THEN 'bad_config'
            WHEN file_path IS NULL THEN 'no_files' ELSE 'ok' END AS status,
       if(status = 'ok', lower(area_nm), NULL) AS target_dir, file_name AS source_file_name,
       regexp_replace(file_name, '\.[^.]*$', '') || '.ctl' AS control_file, records AS number_of_records, sha256
FROM job_configs LEFT JOIN {LANDED}
    ON file_path = if(load_mode = 'IN_REPLACE' AND area_nm IS NOT NULL, source_dir || '/' || file_pattern, NULL)
WHERE load_mode != 'IN_APPEND'
"""

FILESET_DIFFERENCE = f"""
WITH landed AS (SELECT segments[1] AS area_nm, file_name FROM {LANDED})
SELECT *, 'local_only' AS side FROM (FROM landed EXCEPT FROM {LISTED_NAMES})
UNION ALL
SELECT *, 'remote_only' FROM (FROM {LISTED_NAMES} EXCEPT FROM landed)
"""

FILESET_SUBSET_CHECK = f"""
SELECT job_folder AS source_dir, count(*) AS name_count, count(*) - count(name) AS missing_count,
       missing_count = 0 AS is_subset,
       coalesce(string_agg(file_name, ',' ORDER BY file_name) FILTER (name IS NULL), '') AS missing_names
FROM (SELECT DISTINCT job_folder, segments[1] AS area, file_name FROM {LANDED} WHERE job_folder IS NOT NULL)
LEFT JOIN {LISTED_NAMES} ON area = area_nm AND file_name = name
GROUP BY job_folder
"""

REMOTE_CLEANUP_PLAN = f"""
SELECT job_nm, name AS file_name, area_nm, prefix
FROM (SELECT job_nm, lower(area_nm) AS area_nm, {_PREFIX} AS prefix FROM job_configs) JOIN {LISTED_NAMES} USING (area_nm)
WHERE starts_with(name, prefix) AND NOT ends_with(name, '.ctl')
"""

UNCLAIMED_FILES = f"""
SELECT file_path, modified_at,
       if(folder IN (SELECT source_dir FROM job_configs WHERE file_pattern IS NOT NULL), 'no_pattern', 'no_job')
           AS reason
FROM {LANDED} WHERE file_path NOT IN (SELECT file_path FROM job_configs, {PERIOD}, {LANDED} WHERE {_file_match_predicate("day")})
"""

REMOTE_SIZE_MISMATCH = rf"""
WITH sizes AS (
    SELECT area_nm, {_FILE_NAME_SQL} AS name,
           1024 ** coalesce(list_position(['Ki', 'Mi', 'Gi', 'Ti'], entry_text[-3:-2]), 0) AS unit,
           try_cast(regexp_extract(entry_text, 'Length: (\S+)', 1) AS decimal(9, 2)) * 100 * unit AS centibytes
    FROM cloud_listing
)
SELECT file_path, size_bytes, floor(max(centibytes) / 100)::bigint AS listed_bytes
FROM {LANDED} JOIN sizes ON area_nm = segments[1] AND name = file_name
GROUP BY ALL HAVING NOT bool_or(size_bytes * 100 >= centibytes - unit AND size_bytes * 100 < centibytes + unit)
"""
