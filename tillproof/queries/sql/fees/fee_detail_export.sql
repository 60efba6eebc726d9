-- uses: latest_periods as audited, current_rate_pairs as rate_pairs, selection_discrepancies
SELECT DATE '2025-06-24' AS run_date, selection AS audit_scope,
       * EXCLUDE (selection) REPLACE (
           nullif(merchant_id, '') AS merchant_id,
           nullif(mcc_code_corrected, '') AS mcc_code_corrected,
           nullif(card_brand, '') AS card_brand,
           nullif(category, '') AS category,
           nullif(transaction_origin, '') AS transaction_origin,
           nullif(transaction_type, '') AS transaction_type,
           nullif(card_present_flag, '') AS card_present_flag)
FROM selection_discrepancies
