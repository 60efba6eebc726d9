WITH families AS (
    SELECT transaction_id,
           coalesce(max(mcc_code) FILTER (mcc_code <> '0'), '0') AS best_mcc,
           coalesce(max(transaction_origin) FILTER (transaction_origin <> '-'), '-') AS best_origin,
           max(fee_percentage) AS best_fee
    FROM transaction_facts
    GROUP BY transaction_id
), repaired AS (
    SELECT s.*, f.transaction_id, f.card_present_flag,
           if(s.transaction_type ^@ 'ANULACION', best_mcc, f.mcc_code) AS mcc_code_corrected,
           CASE WHEN s.card_brand = 'AMEX'
                THEN if(s.issuer_name = '999999-BCO_GENERICO', 'Internacional', 'Nacional')
                WHEN f.transaction_origin = '-' THEN best_origin
                ELSE f.transaction_origin END AS transaction_origin,
           if(s.transaction_type ^@ 'ANULACION' AND s.variable_fee_rate <> 0, best_fee, NULL) AS fee
    FROM settlements s
    LEFT JOIN transaction_facts f ON f.transaction_code = s.transaction_code
    LEFT JOIN families ON families.transaction_id = f.transaction_id
)
SELECT * EXCLUDE (fee),
       if(transaction_origin = 'Internacional', 'INTERNACIONAL', product_category) AS category,
       fee AS theoretical_fee_lookup
FROM repaired
