WITH paydays AS (
    SELECT merchant_id, transaction_code, settlement_date::date AS day
    FROM settlements
    WHERE transaction_type ^@ 'VENTA' AND is_installment = 1
)
SELECT merchant_id, transaction_code, later.day AS settlement_day, max(earlier.day) AS previous_day,
       (settlement_day - previous_day)::int AS gap_days, if(gap_days < 20, 'early', 'late') AS fault
FROM paydays later JOIN paydays earlier USING (merchant_id, transaction_code)
WHERE earlier.day < later.day
GROUP BY 1, 2, 3
HAVING gap_days NOT BETWEEN 20 AND 40
