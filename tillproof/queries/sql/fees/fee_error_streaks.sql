-- uses: fee_discrepancies
SELECT merchant_id, error_classification, min(trx_date) AS first_day, max(trx_date) AS last_day,
       count(DISTINCT trx_date)::int AS day_count, sum(trx_count)::bigint AS affected_transactions,
       coalesce(sum(quantified_error), 0) AS total_quantified_error
FROM (SELECT *, trx_date - dense_rank() OVER (
                    PARTITION BY merchant_id, error_classification ORDER BY trx_date)::int AS run
      FROM fee_discrepancies)
GROUP BY merchant_id, error_classification, run
HAVING day_count >= 3
