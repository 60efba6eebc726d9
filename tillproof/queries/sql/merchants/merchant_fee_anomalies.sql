WITH cents AS (
    SELECT merchant_id, transaction_date::date AS trx_date,
           (100 * sum(commission_amount))::hugeint AS fee, (100 * sum(gross_amount))::hugeint
               AS sales
    FROM settlements
    WHERE gross_amount > 0 AND merchant_id IS NOT NULL AND transaction_date IS NOT NULL
      AND commission_amount IS NOT NULL
    GROUP BY ALL
), centred AS (
    SELECT merchant_id, trx_date, (sign(fee) * ((100000 * abs(fee) // sales + 5) // 10))::bigint
        AS fee_bp,
           quantile_disc(fee_bp, 0.5) OVER (PARTITION BY merchant_id) AS median_bp
    FROM cents
    QUALIFY count(*) OVER (PARTITION BY merchant_id) >= 10
)
SELECT *, quantile_disc(abs(fee_bp - median_bp), 0.5) OVER (PARTITION BY merchant_id) AS spread_bp
FROM centred
QUALIFY abs(fee_bp - median_bp) > greatest(10, 5 * spread_bp)
