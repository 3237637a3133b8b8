WITH due AS (
    SELECT trns_date, client_code, fac_fee_amt FROM purchase_refs WHERE trns_date <= DATE '{{ pos_dt }}'
)
SELECT trns_date, client_code, count(*), sum(fac_fee_amt), CAST(count(*) AS DOUBLE) / (SELECT count(*) FROM due)
FROM due
GROUP BY trns_date, client_code
ORDER BY trns_date NULLS FIRST, client_code NULLS FIRST;
