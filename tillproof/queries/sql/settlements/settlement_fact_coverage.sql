SELECT settlement_date::date AS settlement_day, count(*) AS settlement_rows,
       count(*) FILTER (facts = 0) AS no_fact, count(*) FILTER (facts > 1) AS many_facts,
       count(*) FILTER (zeros > 0) AS unknown_mcc, count(*) FILTER (dashes > 0) AS unknown_origin,
       coalesce(sum(gross_amount * greatest(facts - 1, 0)), 0)::decimal(28, 2) AS inflated_amount
FROM settlements s, LATERAL (
    SELECT count(*) AS facts, count(*) FILTER (mcc_code = '0') AS zeros,
           count(*) FILTER (transaction_origin = '-') AS dashes
    FROM transaction_facts f WHERE f.transaction_code = s.transaction_code)
GROUP BY ALL
