-- Fee groups within each selection of the step called "audited".
SELECT selection, card_present_flag, mcc_code_corrected,
       count(DISTINCT transaction_code) AS trx_count,
       sum(gross_amount)::decimal(28, 2) AS sales_volume,
       sum(round(commission_amount / 1.19)::hugeint)::decimal(28, 0) AS total_fee,
       applied_exchange_rate, merchant_id, transaction_date::date AS trx_date, card_brand,
       transaction_origin, category, transaction_type, is_installment,
       (variable_fee_rate * 100)::decimal(12, 6) AS applied_var_fee,
       fixed_fee_rate AS applied_fixed_fee, theoretical_fee_lookup,
       left(merchant_id, -2) || '-' || mcc_code_corrected || '-' || card_brand || '-' || category
           AS join_key
FROM audited
GROUP BY ALL
