WITH sales AS (
    SELECT merchant_id, transaction_date, gross_amount,
           lag(transaction_date) OVER (PARTITION BY merchant_id ORDER BY transaction_date)
               AS earlier
    FROM settlements
    WHERE transaction_type ^@ 'VENTA' AND variable_fee_rate = 0
      AND merchant_id IS NOT NULL AND transaction_date IS NOT NULL
)
SELECT merchant_id, min(transaction_date) AS first_sale, max(transaction_date) AS last_sale,
       count(*) AS sale_rows, coalesce(sum(gross_amount), 0)::decimal(28, 2) AS sales_volume
FROM (SELECT *, count(*) FILTER (transaction_date > earlier + INTERVAL 24 HOURS)
                    OVER (PARTITION BY merchant_id ORDER BY transaction_date) AS incident
      FROM sales)
GROUP BY merchant_id, incident
