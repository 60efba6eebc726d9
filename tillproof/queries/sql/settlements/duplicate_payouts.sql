SELECT transaction_code, settlement_date::date AS settlement_day, gross_amount,
       count(DISTINCT id) AS payouts, min(id) AS first_id, max(id) AS last_id,
       (gross_amount * (payouts - 1))::decimal(28, 2) AS excess_amount
FROM settlements
WHERE transaction_code IS NOT NULL AND settlement_date IS NOT NULL AND gross_amount IS NOT NULL
GROUP BY 1, 2, 3
HAVING payouts > 1
