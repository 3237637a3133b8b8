"""Independent DuckDB reference SQL for the card queries that use no encryption. Lines are parsed as hex strings."""

_LINES = "(SELECT *, hex(raw_bytes) AS line FROM card_lines)"

CARD_TRAILER_CHECK = f"""
SELECT feed, pos_dt, file_no, arg_min(line, line_no) LIKE '48%' AS has_header,
       count(*) FILTER (line LIKE '3032%') AS detail_count,
       count(*) FILTER (NOT regexp_matches(line, '^(48|3032|54)')) AS other_count,
       try_cast(decode(unhex(regexp_extract(arg_max(line, line_no), '^54....((3[0-9]){{15}})', 1))) AS bigint)
           AS declared_count,
       CASE WHEN NOT has_header THEN 'no_header' WHEN declared_count IS NULL THEN 'no_trailer'
            WHEN declared_count != detail_count THEN 'mismatch' WHEN other_count > 0 THEN 'stray_lines'
            ELSE 'ok' END AS verdict
FROM {_LINES} GROUP BY feed, pos_dt, file_no
"""

KEY_LOOKUP_COVERAGE = f"""
WITH uses AS (
    SELECT feed, pos_dt, trim(decode(unhex(
        CASE WHEN starts_with(feed, 'cardtxn_') AND line LIKE '3032%' THEN line[3001:3064]
             WHEN starts_with(feed, 'cardmst_') AND line LIKE '48%' THEN line[131:194] END
    )), ' ' || chr(9)) AS used
    FROM {_LINES}
)
SELECT used AS wrapped_key, count(*) AS use_count, count(DISTINCT (feed, pos_dt)) AS delivery_count,
       min(pos_dt) AS first_date, max(pos_dt) AS last_date,
       any_value(CASE WHEN hsm_keys.wrapped_key IS NULL THEN 'unknown'
                      WHEN clear_key != '' AND strlen(clear_key) % 16 = 0 THEN 'ok' ELSE 'unusable' END) AS status
FROM uses LEFT JOIN hsm_keys ON used = hsm_keys.wrapped_key WHERE used != '' GROUP BY used
"""
