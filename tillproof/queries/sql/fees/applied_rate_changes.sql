-- uses: fee_applied_groups
WITH prevailing AS (
    SELECT join_key, card_present_flag, trx_date, applied_var_fee AS fee
    FROM fee_applied_groups
    WHERE transaction_type ^@ 'VENTA' AND card_present_flag IN ('Si', 'No')
      AND join_key IS NOT NULL AND trx_date IS NOT NULL AND applied_var_fee IS NOT NULL
    GROUP BY 1, 2, 3, 4
    QUALIFY row_number() OVER (PARTITION BY join_key, card_present_flag, trx_date
                               ORDER BY sum(trx_count) DESC, applied_var_fee) = 1
)
SELECT join_key, card_present_flag, trx_date, lag(trx_date) OVER days AS previous_date,
       lag(fee) OVER days AS previous_fee, fee AS new_fee
FROM prevailing
WINDOW days AS (PARTITION BY join_key, card_present_flag ORDER BY trx_date)
QUALIFY previous_fee <> new_fee
