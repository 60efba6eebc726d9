-- uses: selection_comparisons
SELECT selection, merchant_id, mcc_code_corrected, card_brand, category, transaction_origin,
       transaction_type, card_present_flag, is_installment, trx_date, start_date, end_date,
       sales_volume, trx_count, total_fee,
       applied_var_fee AS applied_fee_var, applied_fixed_fee AS applied_fee_fixed,
       fee_card_present AS theoretical_fee_cp, fee_card_not_present AS theoretical_fee_cnp,
       theoretical_fee_lookup, fee_comparison, fee_difference,
       if(card_present_flag = 'Si', fee_card_present, fee_card_not_present) AS theoretical_fee,
       (fee_difference * sales_volume * 0.01)::decimal(38, 10) AS quantified_error,
       CASE WHEN mcc_code_corrected = '0' THEN 'Error 1: MCC en 0'
            WHEN is_installment = 0 AND applied_var_fee = 0 THEN 'Error 2: Tarifa en 0 sin cuotas'
            WHEN is_installment IS DISTINCT FROM 1 THEN 'No clasificados'
            WHEN applied_var_fee = 0 THEN 'Error 3: Tarifa en 0 para Cuotas'
            WHEN applied_var_fee = 1 THEN 'Error 4: Cuotas con tarifa modificada'
            WHEN applied_var_fee > 1 THEN 'Error 5: Cuotas con tarifa internacional'
            ELSE 'No clasificados' END AS error_classification
FROM selection_comparisons
WHERE NOT fee_comparison
