-- uses: fee_discrepancies
WITH monthly AS (
    SELECT strftime(trx_date, '%Y-%m') AS periodo, merchant_id,
           sum(quantified_error) FILTER (quantified_error > 0) AS overcharged,
           coalesce(sum(quantified_error) FILTER (quantified_error < 0), 0) AS undercharged,
           sum(trx_count)::bigint AS affected_transactions
    FROM fee_discrepancies
    GROUP BY ALL
)
SELECT periodo,
       row_number() OVER (PARTITION BY periodo ORDER BY overcharged DESC, merchant_id)::int
           AS sort_position,
       * EXCLUDE (periodo)
FROM monthly
WHERE overcharged > 0
QUALIFY sort_position <= 10
