-- uses: fee_applied_groups, rate_card_current
WITH counted AS (
    SELECT *,
           (SELECT count(*) FROM rate_card_current r WHERE r.join_key = g.join_key) AS known,
           (SELECT count(*) FROM rate_card_current r
            WHERE r.join_key = g.join_key AND g.trx_date BETWEEN start_date AND end_date)
                AS in_force
    FROM fee_applied_groups g
)
SELECT merchant_id,
       CASE WHEN join_key IS NULL THEN 'no_key' WHEN trx_date IS NULL THEN 'no_date'
            WHEN known = 0 THEN 'unknown_key' WHEN in_force = 0 THEN 'no_period'
            WHEN in_force > 1 THEN 'overlap' ELSE 'audited' END AS status,
       count(*) AS fee_groups, sum(trx_count)::bigint AS trx_count,
       coalesce(sum(sales_volume), 0)::decimal(28, 2) AS sales_volume
FROM counted
GROUP BY ALL
