WITH prices AS (
    SELECT transaction_date::date AS trx_date, applied_exchange_rate, count(*) AS settlement_rows,
           first_value(applied_exchange_rate) OVER (
               PARTITION BY trx_date ORDER BY count(*) DESC, applied_exchange_rate) AS usual_rate,
           coalesce(sum(fixed_fee_rate), 0) AS units
    FROM settlements
    WHERE transaction_date IS NOT NULL AND applied_exchange_rate IS NOT NULL
    GROUP BY 1, 2
)
SELECT * EXCLUDE (units),
       round(units * (applied_exchange_rate - usual_rate), 2)::decimal(28, 2) AS fixed_fee_error
FROM prices
WHERE applied_exchange_rate <> usual_rate
