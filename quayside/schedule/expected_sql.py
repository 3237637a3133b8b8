"""Independent DuckDB SQL reference implementations of the calendar queries."""

PERIOD = "(SELECT range::date AS day FROM range(DATE '2025-03-17', DATE '2025-04-19', INTERVAL 1 DAY))"

_HOLIDAY_LINES = r"""(
    SELECT file_name, try_cast(regexp_extract(line_text, '^\s*(\d{4}-\d\d-\d\d)\s*$', 1) AS date) AS holiday
    FROM holiday_lines WHERE file_name GLOB 'holiday_*.txt' AND holiday IS NOT NULL
)"""


def is_business_day(day: str) -> str:
    return (
        f"(isodow({day}) < 6 AND {day} NOT IN (SELECT holiday FROM {_HOLIDAY_LINES}))"
    )


def shift_business_days(day: str, offset: int) -> str:
    """Build SQL that shifts ``day`` by ``offset`` business days by scanning consecutive calendar days."""
    candidate = f"({day} {'-' if offset < 0 else '+'} step::int)"
    return f"""(
        SELECT list(if(year({candidate}) BETWEEN 1 AND 9999, {candidate}, NULL) ORDER BY step)[{max(abs(offset), 1)}]
        FROM range({int(offset != 0)}, 40) steps(step) WHERE {is_business_day(candidate)}
    )"""


def formatted(day: str) -> str:
    return f"""coalesce(date_format, 'YYYYMMDD').replace('YYYY', strftime({day}, '%Y'))
        .replace('MM', strftime({day}, '%m')).replace('M', strftime({day}, '%-m'))
        .replace('DD', strftime({day}, '%d')).replace('D', strftime({day}, '%-d'))"""


HOLIDAY_CALENDAR = f"""
SELECT holiday, row_number() OVER (ORDER BY holiday)::int AS holiday_no,
       count(DISTINCT file_name) AS file_count, count(*) AS line_count
FROM {_HOLIDAY_LINES} GROUP BY holiday
"""

BUSINESS_DAY_OFFSETS = f"""
SELECT pur_ref_no, version_no, maturity_date,
       {shift_business_days("maturity_date", -2)} AS minus_2, {shift_business_days("maturity_date", -1)} AS minus_1,
       {shift_business_days("maturity_date", 0)} AS plus_0, {shift_business_days("maturity_date", 1)} AS plus_1,
       {shift_business_days("maturity_date", 5)} AS plus_5
FROM purchase_refs
"""

JOB_DATE_CONTEXT = f"""
WITH days AS (SELECT day AS run_date, {shift_business_days("day", -1)} AS day_before FROM {PERIOD})
SELECT job_nm, run_date,
       CASE coalesce(source_type, '') WHEN '' THEN run_date WHEN 'lpm' THEN day_before END AS pos_dt,
       strftime(pos_dt, '%Y') AS ptn_yyyy, strftime(pos_dt, '%m') AS ptn_mm, strftime(pos_dt, '%d') AS ptn_dd,
       '0' || quarter(pos_dt) AS ptn_qtr, (year(pos_dt) + 543)::varchar AS ptn_yyyy_be,
       replace(file_pattern, 'YYYYMMDD', {formatted("pos_dt")}) AS dated_pattern
FROM job_configs, days
"""
