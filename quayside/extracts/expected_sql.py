"""Independent DuckDB SQL that computes the expected results of the extract queries."""

import re

from quayside.schedule.expected_sql import PERIOD, shift_business_days
from quayside.sources.datasets import SCHEMAS

_TYPES = dict(re.findall(r"(\w+) ([a-z_]+)", SCHEMAS["purchase_refs"]))
_ORDER = "ORDER BY pur_ref_no, version_no"
_FEE_TOTAL = "sum(fac_fee_amt)::decimal(28, 2) AS fee_total"


def _text_sql(column: str) -> str:
    text_expr = {
        "boolean": f"CASE {column} WHEN true THEN 'True' WHEN false THEN 'False' END",
        "timestamp_ntz": f"replace(strftime({column}, '%Y-%m-%d %H:%M:%S.%f'), '.000000', '')",
    }.get(_TYPES.get(column), f"{column}::varchar")
    return f"coalesce({text_expr}, '')"


def _quoted_record_sql(*columns: str) -> str:
    fields = (
        f"""'"' || {_text_sql(column)}.replace('\\', '\\\\').replace('"', '""') || '"'"""
        for column in columns
    )
    return f"concat_ws('|', {', '.join(fields)})"


def _minimal_record_sql(*columns: str) -> str:
    field_expr = r"""if(regexp_matches(text, '[,"\r\n]'), '"' || replace(text, '"', '""') || '"', text)"""
    return f"array_to_string([{field_expr} FOR text IN [{', '.join(map(_text_sql, columns))}]], ',')"


def _stem(date_expr: str) -> str:
    return f"'purchase_refs_' || strftime({date_expr}, '%Y%m%d')"


TABLE_EXTRACT_DAILY = f"""
SELECT 'purchase_refs_20250401_part-' || place // 1000 || '.csv' AS file_name, place % 1000 + 1 AS record_no,
       {_quoted_record_sql(*_TYPES)} AS record, count(*) OVER () AS control_count
FROM (SELECT *, row_number() OVER ({_ORDER}) - 1 AS place FROM purchase_refs WHERE trns_date = '2025-04-01')
"""

TABLE_EXTRACT_SNAPSHOT = f"""
WITH files AS (
    SELECT (place // 10000)::int AS part_number, count(*) AS record_count,
           min(pur_ref_no) AS first_ref, max(pur_ref_no) AS last_ref,
           '"{'"|"'.join(_TYPES)}"' || chr(13) || chr(10)
               || string_agg({_quoted_record_sql(*_TYPES)} || chr(13) || chr(10), '' ORDER BY place) AS content
    FROM (SELECT *, row_number() OVER ({_ORDER}) - 1 AS place FROM purchase_refs) GROUP BY 1
)
SELECT part_number, 'purchase_all_20250401_part-' || part_number || '.csv' AS file_name,
       record_count, first_ref, last_ref, strlen(content) AS size_bytes, sha256(content) AS sha256
FROM files
"""

_AUDIT_TIMES = (
    f"strftime({column}, '%Y-%m-%d %H:%M:%S')" for column in ("trns_date", "updated_at")
)
TABLE_EXTRACT_SINGLE_FILE = f"""
SELECT 'purchase_audit_' || strftime(trns_date, '%Y%m%d') || '.csv' AS file_name,
       row_number() OVER (PARTITION BY trns_date {_ORDER}) AS record_no,
       {_quoted_record_sql("pur_ref_no", "version_no", "class_level", *_AUDIT_TIMES, "update_by")} AS record
FROM purchase_refs WHERE trns_date IS NOT NULL
"""

TABLE_EXTRACT_PREVIOUS_BUSINESS_DAY = f"""
WITH runs AS (
    SELECT moment::date AS run_date, {shift_business_days("moment::date", -1)} AS pos_dt
    FROM range(DATE '2025-03-17', DATE '2025-04-22', INTERVAL 1 DAY) days(moment)
)
SELECT run_date, pos_dt, {_stem("pos_dt")} || '.ctl' AS control_file,
       greatest((count(pur_ref_no) + 999) // 1000, 1) AS file_count, count(pur_ref_no) AS record_count, {_FEE_TOTAL}
FROM runs LEFT JOIN purchase_refs ON trns_date = pos_dt GROUP BY run_date, pos_dt
"""

TABLE_EXTRACT_ZERO_RECORDS = f"""
WITH counts AS (
    SELECT day, count(pur_ref_no) AS n FROM {PERIOD} LEFT JOIN purchase_refs ON trns_date = day GROUP BY day
)
SELECT day AS pos_dt, allowed AS allow_zero_record, if(allowed OR n > 0, 'SUCCESS', 'FAILED') AS job_status,
       greatest((n + 9999) // 10000, allowed::int) AS file_count, n AS record_count,
       if(allowed OR n > 0, n, NULL) AS control_count
FROM counts, unnest([true, false]) settings(allowed)
"""

TABLE_EXTRACT_RERUN = f"""
WITH days AS (
    SELECT {_stem("day")} AS stem, sum(weight)::bigint AS n, day = '2025-04-01' AS rewritten,
           if(rewritten, 10000, 1000) AS batch
    FROM (SELECT trns_date AS day, 1 AS weight FROM purchase_refs UNION ALL SELECT DATE '2025-04-01', 0)
    WHERE day IS NOT NULL GROUP BY day
)
SELECT stem || '.ctl' AS file_name, 1::bigint AS record_count, n AS declared_count, rewritten FROM days
UNION ALL
SELECT stem || '_part-' || start // batch || '.csv', least(batch, n - start), NULL, rewritten
FROM days, unnest(range(0, greatest(n, 1), batch)) parts(start)
"""

TABLE_EXTRACT_BACKFILL = f"""
WITH placed AS (
    SELECT *, ((row_number() OVER (PARTITION BY trns_date {_ORDER}) - 1) // 1000)::int AS part_number,
           count(*) OVER (PARTITION BY trns_date) AS control_count
    FROM purchase_refs WHERE trns_date IS NOT NULL
)
SELECT trns_date AS pos_dt, part_number, {_stem("trns_date")} || '_part-' || part_number || '.csv' AS file_name,
       count(*) AS record_count, min(pur_ref_no) AS first_ref, max(pur_ref_no) AS last_ref, {_FEE_TOTAL}, control_count
FROM placed GROUP BY trns_date, part_number, control_count
"""

LATE_ROWS_REEXTRACT = f"""
SELECT pos_dt, final_count - late_count AS first_count, late_count, final_count, fee_total,
       CASE late_count WHEN 0 THEN 'kept' WHEN final_count THEN 'new' ELSE 'replaced' END AS action
FROM (
    SELECT trns_date AS pos_dt, count(*) FILTER (updated_at >= '2025-04-08') AS late_count,
           count(*) AS final_count, {_FEE_TOTAL}
    FROM purchase_refs WHERE trns_date IS NOT NULL GROUP BY trns_date
)
"""

EXTRACT_CONTENT_CHECK = """
SELECT trns_date AS pos_dt, count(*) AS source_count, count(*) AS delivered_count, count(*) AS control_count,
       'ok' AS verdict
FROM purchase_refs WHERE trns_date IS NOT NULL GROUP BY trns_date
"""

CHANGE_EXTRACT_MERGE = """
SELECT DISTINCT ON (pur_ref_no) pur_ref_no, version_no, client_code, trns_date, fac_fee_amt, close_date, updated_at
FROM purchase_refs ORDER BY version_no DESC
"""

ROW_LIMIT_EXTRACT = """
SELECT row_number() OVER (ORDER BY updated_at DESC NULLS LAST, pur_ref_no, version_no)::int AS row_no,
       pur_ref_no, version_no, client_code, fac_fee_amt, updated_at, least(count(*) OVER (), 300) AS control_count
FROM purchase_refs QUALIFY row_no <= 300
"""

_MINIMAL_COLUMNS = (
    "debtor_code",
    "trns_date",
    "fac_fee_amt",
    "updated_at",
    "reverse_ar",
    "remark",
)
DELIMITED_MINIMAL_QUOTING = f"""
SELECT pur_ref_no, version_no, {_minimal_record_sql("pur_ref_no", "version_no", *_MINIMAL_COLUMNS)} AS record
FROM purchase_refs
"""

COLUMN_MAPPING_LOAD = r"""
SELECT pur_ref_no AS ref_no, version_no, try_cast(regexp_extract(org_code, '^ *([+-]?\d+) *$', 1) AS int) AS org_no,
       upper(currency) AS currency, upper(update_by) AS updated_by, fac_fee_amt AS fee,
       updated_at::date AS updated_date, maturity_date, month(maturity_date)::int AS maturity_month
FROM purchase_refs WHERE year(maturity_date) = 2025
"""
