-- uses: fee_repaired_settlements, rate_card_current
WITH sales AS (
    SELECT *, (variable_fee_rate * 100)::decimal(12, 6) AS fee,
           left(merchant_id, -2) || '-' || mcc_code_corrected || '-' || card_brand || '-'
               || category AS join_key,
           count(fee) OVER (PARTITION BY join_key, card_present_flag, fee) AS uses
    FROM fee_repaired_settlements
    WHERE transaction_type ^@ 'VENTA'
)
SELECT join_key, min(transaction_date)::date AS start_date,
       first(fee ORDER BY uses DESC, fee) FILTER (card_present_flag = 'Si') AS fee_card_present,
       first(fee ORDER BY uses DESC, fee) FILTER (card_present_flag = 'No') AS fee_card_not_present,
       count(*) AS sale_rows, coalesce(sum(gross_amount), 0)::decimal(28, 2) AS sales_volume
FROM sales ANTI JOIN rate_card_current USING (join_key)
WHERE join_key IS NOT NULL
GROUP BY join_key
